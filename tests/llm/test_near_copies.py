"""Fingerprints, linking and groups against plain Python over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from paysift.llm.near_copies import close_pairs, keep_first_of_group, near_copy_groups, simhash
from paysift.operators.components import connected_components


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """Smallest reachable id, by comparing all pairs."""
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one TWO", "a b c", "a b c d e f a b c",
                                  "Ünïcode Wörter bleiben GROß " * 20, "x " * 500])
def test_fingerprint(text):
    assert simhash(text) == plain_fingerprint(text)


def test_long_text_is_hashed_in_parts(monkeypatch):
    text = " ".join(str(k) for k in range(1000))
    whole = simhash(text)
    monkeypatch.setattr("paysift.llm.near_copies.CHUNK", 7)
    assert simhash(text) == whole == plain_fingerprint(text)


def test_close_pairs_loses_none(spark):
    draw = random.Random(5)
    marks = [draw.getrandbits(64) for _ in range(40)]
    for mark in list(marks):
        for bits in (1, 2, 3, 3, 4):
            marks.append(mark ^ sum(1 << b for b in draw.sample(range(64), bits)))
    marks = sorted(set(marks))
    rows = [(k, int(np.uint64(m).astype(np.int64))) for k, m in enumerate(marks)]
    found = {tuple(r) for r in close_pairs(spark.createDataFrame(rows, "id long, fingerprint long")).collect()}
    assert found == {(a, b) for b in range(len(marks)) for a in range(b) if (marks[a] ^ marks[b]).bit_count() <= 3}


def test_keys_of_all_fingerprints_are_not_broadcast(spark, capsys):
    close_pairs(spark.createDataFrame([(1, 5), (2, 4)], "id long, fingerprint long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_paths_rings_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(1, 50), (50, 7), (7, 1), (9, 9)] + [(200, k) for k in range(201, 230)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 141)}, 1: 1, 50: 1, 7: 1, **{k: 200 for k in range(200, 230)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def documents():
    draw = random.Random(2)
    base = " ".join(draw.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(draw.randrange(99)) for _ in range(300))
    texts = [base, base, base + " one", base.replace("alpha", "Alpha"), "short", None, "", "  ", "Short", "other words here"]
    texts += [" ".join(str(draw.randrange(10 ** 6)) for _ in range(30)) for _ in range(10)]
    return [(40 - k, text) for k, text in enumerate(texts)]


def test_groups_match_all_pairs(spark):
    rows = documents()
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS component_id", "'x' AS fingerprint")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_copy_groups(table).collect()}
    marks = {k: plain_fingerprint(text) for k, text in rows}
    groups = plain_groups(marks)
    assert found == {k: (f"{marks[k]:016x}", groups[k]) for k in marks}


def test_first_of_each_group_stays_with_its_columns(spark):
    rows = documents()
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "doc_id", "doc_id * 2 AS later_id", "NULL AS extra")
    kept = keep_first_of_group(table)
    assert kept.columns == table.columns
    groups = plain_groups({k: plain_fingerprint(text) for k, text in rows})
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_empty_table_and_missing_ids(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    assert near_copy_groups(rows).count() == 3
    assert keep_first_of_group(rows).count() == 3
