"""Collocations against plain counting, on texts that the test makes up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from paysift.llm import collocations
from paysift.llm.collocations import DoubleArray

DOCS = "n long, lang string, text string"


def plain_collocations(rows, least, best):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, sizes, ranked = Counter(), Counter(), {}
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, n in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and counts[(p[0], *p[i:j])] <= n}
    for phrase, a in frequent.items():
        if phrase not in inside:
            lang, n = phrase[0], sizes[phrase[0]]
            score, cut = min((1000 * a * n // (counts[phrase[:k]] * counts[(lang, *phrase[k:])]), k) for k in range(2, len(phrase)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(phrase[1:]).encode(), counts[phrase[:cut]], counts[(lang, *phrase[cut:])]))
    return [(lang, k + 1, p.decode(), -a, left, right, sizes[lang], -score) for lang in sorted(ranked)
            for k, (score, a, p, left, right) in enumerate(sorted(ranked[lang])[:best])]


@pytest.mark.parametrize("least, best, tries", [(5, 2000, 400_000), (12, 20, 50)])
def test_like_plain_counting(spark, monkeypatch, least, best, tries):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", tries)  # many small tries must give the same
    draw = random.Random(least)
    words = ["The", "É", "é", "new", "york", "\x00", "a b", "–", "z"] + [f"w{k}" for k in range(30)]
    rows = [(k, draw.choice(["en", "de", None, "und"]), "".join(
        draw.choice(words[:draw.choice([4, 9, 39])]) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", "\r\n", "."]) for _ in range(draw.randint(0, 60))))
        for k in range(300)]
    rows += [(900, "en", None), (901, "en", ""), (902, "fr", "ab " * 3000), rows[0], rows[0]]
    found = collocations.collocations(spark.createDataFrame(rows, DOCS).repartition(4), least, best).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, least, best)


def test_phrases_whose_hashes_begin_alike_stay_apart(spark):
    words = [f"v{k}" for k in range(400_000)]
    halves = collocations.hashed_words("en", " ".join(words).encode()) >> np.uint64(32)
    order = np.argsort(halves, kind="stable")
    alike = order[:-1][np.diff(halves[order]) == 0][0]
    one, other = (words[k] for k in np.flatnonzero(halves == halves[alike])[:2])
    # Made-up texts: "big" meets both words 4 times, and "old" meets one of them 7 times and the other once.
    rows = [(k, "en", text) for k, text in enumerate(
        4 * [f"big {one}. big {other}"] + 7 * [f"old {one} sat"] + [f"old {other} sat"] + 9 * [f"{one}. {other}. big. old. sat"])]
    found = collocations.collocations(spark.createDataFrame(rows, DOCS), 5).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 5, 2000)
    assert [r.phrase for r in found] == [f"old {one} sat"]


def test_phrases_are_shuffled_by_one_number_and_added_up_once_there(spark):
    texts = spark.createDataFrame([("en", "a b a b")], "lang string, text string")
    single = collocations.word_counts(texts).select("hash", "lang", "phrase")
    plan = collocations.longer_phrases(texts, single, 2, 1)._jdf.queryExecution().executedPlan().toString()
    above, exchange, below = plan.partition("Exchange hashpartitioning(pair")
    assert exchange and "HashAggregate" in above and "HashAggregate" not in below and "Exchange" not in above + below


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_double_array_finds_each_sequence_and_no_other():
    draw = np.random.default_rng(2)
    rows = np.unique(np.where(np.arange(4) < draw.integers(1, 5, (5000, 1)), draw.integers(1, 40, (5000, 4)), 0), axis=0)
    trie = DoubleArray(rows)
    known = {tuple(r[r > 0].tolist()): e for r, e in zip(rows, trie.ends)}
    assert len(set(trie.ends.tolist())) == len(rows)
    openings = {s[:k] for s in known for k in range(len(s) + 1)}
    for sequence in [*known, *map(tuple, draw.integers(1, 40, (3000, 4)).tolist())]:
        state = 0
        for k, symbol in enumerate(sequence):
            following = trie.base[state] + symbol
            assert (trie.check[following] == state) == (sequence[:k + 1] in openings)
            if trie.check[following] != state:
                break
            state = following
        else:
            assert known.get(tuple(sequence), state) == state
