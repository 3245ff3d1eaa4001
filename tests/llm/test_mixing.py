"""Source mixes on documents that the test makes up."""

import math
import random

import pytest

from paysift.llm.mixing import MOST_COPIES, mix, shared_out

DOCS = "size string, doc_id long, source string, text string"


def test_sources_near_their_targets(spark):
    draw = random.Random(4)
    rows = [("x", k, draw.choice(["a", "a", "a", "b", "c", None]), "word\t" * draw.choice([1, 3, 10, 40, 41, 300])) for k in range(600)]
    rows += [("x", 1000, "a", None), ("x", 1001, "b", ""), ("x", 1002, "c", "word " * 20000), ("x", 1003, "tiny", "one two"), ("x", 1004, "empty", " ")]
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), (None, 1.0), ("tiny", 3.0), ("empty", 5.0), ("unknown", 9.0)],
                                    "source string, weight double")
    docs = spark.createDataFrame(rows, DOCS)
    found = mix(docs.repartition(5), weights).collect()
    assert sorted(found) == sorted(mix(docs.repartition(2, "text"), weights).collect())
    assert sorted(r.doc_id for r in found) == sorted(r[1] for r in rows)
    source, words = {r[1]: r[2] for r in rows}, {r[1]: len((r[3] or "").split()) for r in rows}
    given, own, target = {}, {}, {}
    for r in found:
        assert r.size == words[r.doc_id] and 0 <= r.copies <= MOST_COPIES
        name = source[r.doc_id]
        given[name] = given.get(name, 0) + r.size * r.copies
        own[name] = own.get(name, 0) + r.size
        target[name] = r.target
        assert r.target <= 3 * r.source_size
    assert all(r.source_size == own[source[r.doc_id]] for r in found)
    assert given["tiny"] == target["tiny"] == 6
    assert math.isclose(sum(target.values()), sum(own.values()))
    assert all(abs(given[s] - target[s]) <= 2 for s in ("a", "b", None))
    assert abs(given["c"] - target["c"]) <= 10000  # one document holds most of this source


@pytest.mark.parametrize("sizes, weights, targets", [
    ([100, 100], [1, 3], [50, 150]), ([100, 10], [1, 9], [80, 30]), ([100, 10, 1], [1, 1, 9], [78, 30, 3]),
    ([10, 20], [0, 1], [0, 30]), ([10, 90], [1, 0], [30, 0]), ([0, 7], [5, 1], [0, 7])])
def test_no_source_gives_more_than_three_times_its_words(spark, sizes, weights, targets):
    table = spark.createDataFrame([(str(k), s, w) for k, (s, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight long")
    assert [r.target for r in shared_out(table).sort("source").collect()] == pytest.approx(targets)


def test_odd_tables(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix(spark.createDataFrame([], DOCS), weights).count() == 0
    repeated = spark.createDataFrame([("x", 1, "a", "b c")] * 3 + [("x", 2, "z", "b")], DOCS)
    found = mix(repeated, weights).collect()
    assert sum(r.copies for r in found if r.doc_id == 1) in (3, 4) and [r.copies for r in found if r.doc_id == 2] == [0]
