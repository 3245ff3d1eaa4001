"""Packing, token pieces and benchmark passages against plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from paysift.llm.packing import VOCABULARY, pack, plan
from paysift.llm.passages import FMIndex, find_passages, remove_passages

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(150))
def test_plan_is_best_fit_decreasing(seed):
    draw = random.Random(seed)
    capacity = draw.choice([1, 5, 10, 16, 37])
    lengths = [draw.randint(1, capacity) for _ in range(draw.randint(0, 60))]
    filled, placed = defaultdict(int), Counter()
    for p in plan(Counter(lengths), capacity):
        for k in range(p.count):
            sequence = p.sequence + k // p.each
            assert p.offset + k % p.each * p.length == filled[sequence]
            filled[sequence] += p.length
            placed[p.length] += 1
    assert placed == Counter(lengths)
    assert sorted(capacity - used for used in filled.values()) == plain_best_fit(lengths, capacity)


def test_pack_keeps_every_token(spark):
    texts = [None, "", "Hello, World!", "don't  stop now\n\nÄÖÜ İstanbul,, ΣΑΣ", "a<|endoftext|> b", "word " * 9000,
             "same text", "same text", "é́ 1234 ... !?", "x" * 5000]
    rows = list(enumerate(texts)) + [(6, "same text")]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("1 AS length", "text", "doc_id")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for k, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            expected[doc_id, k, start, len(part), part.tobytes()] += 1
    assert Counter((p.doc_id, p.piece, p.start, p.length, bytes(p.ids)) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 4096
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", range(100))
def test_index_finds_every_occurrence(seed):
    draw = random.Random(seed)
    symbols = draw.choice([1, 2, 4, 9])
    text = [draw.randint(0, symbols) for _ in range(draw.randint(1, 80))]
    length = draw.randint(1, 4)
    phrases = [[draw.randint(1, symbols + 1) for _ in range(length)] for _ in range(8)]
    which, at = FMIndex(np.array(text)).search(np.array(phrases))
    assert sorted(zip(which.tolist(), at.tolist())) == [
        (k, p) for k, phrase in enumerate(phrases) for p in range(len(text) - length + 1) if text[p:p + length] == phrase]


def words(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_passages(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        phrase = words(item_text)
        for k in range(max(1, len(phrase) - 9) if phrase else 0):
            window = phrase[k:k + 10]
            for p in range(len(own) - len(window) + 1):
                if own[p:p + len(window)] == window:
                    hit.update(range(p, p + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


ITEMS = [(1, "One two three four five six seven eight nine ten eleven twelve."), (2, "ten eleven"), (3, None), (4, "..."),
         (10, "a a a a a a a a a a a a"), (2, "Ünï cödé"), (None, "never looked for")]
TEXTS = [None, "", "nothing to see", "Well: ONE two, three-four five six seven eight nine ten. Eleven; twelve thirteen",
         "one two three four five six seven eight nine", "a " * 25, "ünï cödé and Ünï cödé", "ten. eleven ten ten eleven",
         "zzz " * 3000 + "two three four five six seven eight nine ten eleven" + " yyy" * 3000]


@pytest.mark.parametrize("pass_bytes", [1 << 20, 10])
def test_passages_match_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr("paysift.llm.passages.PASS_BYTES", pass_bytes)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("'s' AS spans", "doc_id", "text")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in find_passages(docs, items).collect()}
    known = [(k, text) for k, text in ITEMS if k is not None]
    assert found == {k: plain_passages(text, known) for k, text in enumerate(TEXTS)}


def test_removal_leaves_no_passage(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("text", "1 AS n_hit", "doc_id")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    clean = remove_passages(docs, items)
    assert clean.columns == docs.columns
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert kept[0] is None and kept[1] == "" and kept[2] == TEXTS[2] and kept[4] == TEXTS[4]
    assert kept[3] == "Well: … thirteen" and kept[7] == "… ten …"
    assert all(r.n_hit == 0 for r in find_passages(clean, items).collect())
    assert remove_passages(docs, items.limit(0)).count() == len(TEXTS)
    assert find_passages(docs.limit(0), items).count() == 0
