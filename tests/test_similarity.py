"""Similar merchant names against all pairs."""

import re

from paysift.operators.similarity import similar_names
from paysift.plans.merchants import similar_merchant_names


def parts(name):
    return {name[k:k + 3] for k in range(max(1, len(name) - 2))}


def best_partners(names):
    """Each name's highest similarity to another one, from all pairs."""
    own, found = {n: parts(n) for n in names}, {}
    for a in names:
        found[a] = max((len(own[a] & own[b]) / len(own[a] | own[b]) for b in names if a != b), default=0)
    return {n: s for n, s in found.items() if s >= 0.5}


def test_nearly_every_best_partner_is_found(spark, odd, sf001):
    for data in (odd, sf001):
        cleaned = [re.sub(r"[\x00-\x20]+", " ", r.merchant_name or "").strip(" ").lower() for r in spark.read.parquet(f"{data}/merchants.parquet").collect()]
        expected, found = best_partners({n for n in cleaned if n}), similar_merchant_names(spark, data).collect()
        assert {r.name for r in found} <= set(expected) and len({r.name for r in found}) == len(found)
        for r in found:
            assert r.merchant_count == cleaned.count(r.name) and r.name != r.similar_name
            assert r.similarity == len(parts(r.name) & parts(r.similar_name)) / len(parts(r.name) | parts(r.similar_name)) >= 0.5
        assert sum(r.similarity == expected[r.name] for r in found) >= 0.9 * len(expected)


def test_spellings_of_one_brand(spark):
    names = ["Corvella Travel", " CORVELLA  TRAVEL ", "Corvella Travels", "Corvela Travel", "Other", None, "", " ", "ab", "AB", "x"]
    found = {r.name: r for r in similar_names(spark.createDataFrame([(n,) for n in names], "merchant_name string")).collect()}
    assert set(found) == {"corvella travel", "corvella travels", "corvela travel"}
    assert (found["corvella travel"].merchant_count, found["corvella travel"].similar_name) == (2, "corvella travels")
    assert similar_names(spark.createDataFrame([], "merchant_name string")).count() == 0


def test_pairs_are_not_sorted_to_find_the_best(spark, capsys):
    similar_names(spark.createDataFrame([("Corvella",), ("Corvellas",)], "merchant_name string")).explain()
    assert "SortAggregate" not in capsys.readouterr().out
