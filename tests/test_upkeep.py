"""Stored results that are kept up to date, against results computed from scratch."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from paysift.operators.asof import asof_join
from paysift.operators.search import search
from paysift.plans import payments, upkeep
from paysift.sources import clustering

UTC = dt.timezone.utc
CUTOFF = dt.datetime(2026, 5, 1, tzinfo=UTC)


def files(spark, table):
    """Data files of a stored table by partition folder, with their times."""
    found = {}
    for uri in spark.table(table).inputFiles():
        path = uri.removeprefix("file:")
        found.setdefault(os.path.basename(os.path.dirname(path)), set()).add((os.path.basename(path), os.stat(path).st_mtime_ns))
    return found


def test_search_ranks_like_a_full_scan(spark, odd, tmp_path):
    searches = [*upkeep.SEARCHES, "ACTIVE, completed; completed!", "travel Corvella", "no-such-word", "", "medium desktop us retail"]
    found = upkeep.search_payments(spark, odd, searches, k=25, path=str(tmp_path)).collect()
    words = lambda text: set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower()))
    entries = {r.transaction_id: words("\n".join(x for x in [r.merchant_name, r.status, r.combined_risk_level, *(r.any_other_derived or {}).values()] if x))
               for r in payments.payment_index(spark, odd).collect()}
    holding = Counter(w for own in entries.values() for w in own)
    expected = []
    for text in searches:
        scores = {e: math.fsum(math.log(1 + len(entries) / holding[w]) for w in words(text) & own) for e, own in entries.items()}
        best = sorted((-round(s, 4), e) for e, s in scores.items() if s)[:25]
        expected += [(text, k + 1, e, -s) for k, (s, e) in enumerate(best)]
    assert expected and sorted(map(tuple, found)) == sorted(expected)
    assert search(spark, str(tmp_path), ["RETAIL completed"], 3).drop("search").collect() == search(
        spark, str(tmp_path), ["completed... retail, retail"], 3).drop("search").collect()


@pytest.mark.parametrize("bucket_seconds", [50, 86_400])
def test_asof_join_finds_the_last_version(spark, bucket_seconds):
    draw = random.Random(bucket_seconds)
    at = lambda seconds: None if seconds is None else dt.datetime.fromtimestamp(1_770_000_000 + seconds, UTC)
    left = [(k, draw.choice(["hot", "hot", "a", "b", "lone", None]), draw.choice([None, *range(0, 1000, 7)])) for k in range(300)]
    left += left[:3]
    right = [(draw.choice(["hot", "a", "b", "unused", None]), t, draw.choice([None, f"v{t}"]), t) for t in range(10, 900, 3)]
    joined = asof_join(spark.createDataFrame([(k, key, at(t)) for k, key, t in left], "id int, key string, ts timestamp").repartition(3),
                       spark.createDataFrame([(key, at(t), v, n) for key, t, v, n in right], "key string, since timestamp, v string, n int"),
                       "key", "ts", "since", ["v", "n"], bucket_seconds)
    assert joined.columns == ["id", "key", "ts", "v", "n"]

    def last(key, t):
        return next(((v, n) for k, since, v, n in reversed(right) if key is not None and k == key and t is not None and since <= t), (None, None))

    assert sorted((r.id, r.v or "", r.n or 0) for r in joined.collect()) == sorted((k, v or "", n or 0) for k, key, t in left for v, n in [last(key, t)])


def test_asof_join_takes_its_buckets_from_a_wider_table(spark):
    at = lambda day: dt.datetime(2026, 3, day, tzinfo=UTC)
    every = spark.createDataFrame([(1, "a", at(2)), (2, "a", at(9)), (3, "b", at(9)), (4, None, at(9)), (5, "a", None), (6, "a", at(1))], "id int, key string, ts timestamp")
    versions = spark.createDataFrame([("a", at(1) + dt.timedelta(hours=1), "first"), ("a", at(4), "second"), ("b", at(10), "late")], "key string, since timestamp, v string")
    joined = asof_join(every.where("id > 1"), versions, "key", "ts", "since", ["v"], times=every)
    assert sorted((r.id, r.v) for r in joined.collect()) == [(2, "second"), (3, None), (4, None), (5, None), (6, None)]


@pytest.mark.parametrize("days", [(dt.date(2026, 3, 15), dt.date(2026, 5, 14)), (dt.date(2026, 4, 1), dt.date(2026, 4, 1)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))])
def test_profile_is_near_the_exact_one(spark, odd, tmp_path, days):
    found = {r.column_name: r for r in upkeep.profile_payments(spark, odd, *days, path=str(tmp_path)).collect()}
    rows = [r.asDict() for r in spark.read.parquet(f"{odd}/payments.parquet").where(F.to_date("transaction_ts").between(*days)).collect()]
    schema = spark.read.parquet(f"{odd}/payments.parquet").schema
    assert set(found) == set(schema.names)
    for field in schema.fields:
        r, values = found[field.name], [row[field.name] for row in rows if row[field.name] is not None]
        assert (r.row_count, r.null_count) == (len(rows), len(rows) - len(values))
        assert abs(r.approx_distinct - len(set(values))) <= 0.1 * len(set(values))
        if field.dataType.typeName() == "string":
            counts = Counter(values)
            assert {v for v, n in counts.items() if n >= 0.05 * len(values)} <= set(r.frequent_values)
            assert all(counts[v] >= 0.04 * len(values) for v in r.frequent_values)
        else:
            assert r.frequent_values is None
        if field.name == "amount" and values:
            values.sort()
            assert r.approx_median in values
            assert any(values[k] == r.approx_median and abs(k + 1 - 0.5 * len(values)) <= 0.01 * len(values) + 1 for k in range(len(values)))
        else:
            assert r.approx_median is None


@pytest.mark.parametrize("count", [64, 7])
def test_clustered_files_keep_all_rows_and_can_be_skipped(spark, odd, tmp_path, count):
    found = upkeep.cluster_payment_files(spark, odd, count, str(tmp_path)).collect()
    payments_in, stored = spark.read.parquet(f"{odd}/payments.parquet"), spark.read.parquet(str(tmp_path))
    assert sorted(map(str, stored.select(payments_in.columns).collect())) == sorted(map(str, payments_in.collect()))
    assert len(stored.inputFiles()) == count
    sizes = [r["count"] for r in stored.groupBy("_file").count().collect()]
    assert max(sizes) <= min(sizes) + 2
    for field in ("payment_date", "merchant_id"):
        ranges = stored.groupBy("_file").agg(F.min(field).cast("string"), F.max(field).cast("string")).collect()
        exact = {str(r[0]): r[1] for r in stored.where(F.col(field).isNotNull()).groupBy(field).count().collect()}
        own = [r for r in found if r.field == field]
        assert {r.value: r.row_count for r in own} == exact
        assert all(r.files_to_read == sum(low is not None and low <= r.value <= high for _, low, high in ranges) >= 1 for r in own)
        assert sum(r.files_to_read for r in own) / len(own) <= 2 * math.sqrt(count)


def test_clustered_files_of_few_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, None, "a"), (1, "x", "b"), (None, None, "c")], "first int, second string, id string")
    for name, frame in (("few", rows), ("none", rows.limit(0))):
        clustering.write_clustered(frame, str(tmp_path / name), "first", "second", 16, "id")
    stored = spark.read.parquet(str(tmp_path / "few"))
    assert sorted(r.id for r in stored.collect()) == ["a", "b", "c"] and len(stored.inputFiles()) == 3
