"""Patterns over several stream events against plain loops, and incremental copies of a database."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from paysift.functions import rules
from paysift.plans import streams
from paysift.streaming import patterns

UTC = dt.timezone.utc


def two_runs(spark, odd, tmp_path, table, job):
    """The result of ``job`` after a first half of ``table``, a restart, and the rest in another file."""
    rows, target = spark.read.parquet(f"{odd}/{table}.parquet"), tmp_path / "in" / f"{table}.parquet"
    half = F.pmod(F.hash(*rows.columns[:2]), F.lit(2)) == 0
    rows.where(half).coalesce(2).write.parquet(str(target))
    job(str(tmp_path / "in"), str(tmp_path / "out"))
    rows.where(~half).coalesce(2).write.mode("append").parquet(str(target))
    return job(str(tmp_path / "in"), str(tmp_path / "out")).collect()


@pytest.mark.parametrize("window", [600, 40_000])
def test_retries_of_declined_payments(spark, odd, tmp_path, window):
    found = two_runs(spark, odd, tmp_path, "payments", lambda data, path: streams.stream_payment_retries(spark, data, window, path))
    rows = spark.read.parquet(f"{odd}/payments.parquet").withColumn("status", rules.normalize_status("status")).sort("created_at").collect()
    first = {}
    for r in rows:
        first.setdefault(r.transaction_id, r)
    by_user, expected = {}, {}
    for r in first.values():
        by_user.setdefault(r.user_id, []).append(r)
    for r in first.values():
        if r.status == "DECLINED":
            later = [(o.transaction_ts, o.transaction_id, o) for o in by_user[r.user_id] if r.user_id is not None
                     and 0 < (o.transaction_ts - r.transaction_ts).total_seconds() <= window]
            retry = min(later)[2] if later else None
            expected[r.transaction_id] = (r.user_id, r.transaction_ts, *((None,) * 4 if retry is None else (
                retry.transaction_id, retry.status, (retry.transaction_ts - r.transaction_ts).total_seconds(),
                r.merchant_id is not None and r.merchant_id == retry.merchant_id)))
    assert {r.transaction_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert window == 600 or any(r.retry_id for r in found)


def test_incidents_across_a_restart(spark, odd, tmp_path):
    thresholds = [100, 0.01, 0, 0.02, 0.01]
    found = two_runs(spark, odd, tmp_path, "ad_events", lambda data, path: streams.fraud_incidents(spark, data, thresholds, path))
    counts = {}
    for r in spark.read.parquet(f"{odd}/ad_events.parquet").where("is_fraud = 1").selectExpr("unix_seconds(click_time) DIV 60 AS minute").collect():
        counts[r.minute] = counts.get(r.minute, 0) + 1
    assert sorted(map(tuple, found)) == sorted(plain_incidents(counts, set(thresholds)))


def plain_incidents(counts, thresholds):
    for threshold in thresholds:
        run = []
        for minute in range(min(counts), max(counts) + 2):
            if counts.get(minute, 0) / 60 > threshold:
                run.append(minute)
                continue
            if len(run) >= 5:
                at = lambda m: dt.datetime.fromtimestamp(m * 60)
                own = [counts[m] for m in run]
                yield float(threshold), at(run[0]), at(run[-1] + 1), sum(own), max(own) / 60
            run = []


def test_only_lasting_rates_are_incidents(spark):
    counts = {**{k: 2 for k in range(100, 105)}, **{k: 9 for k in range(200, 204)}, 300: 1000, **{k: k for k in range(400, 420)}}
    minutes = spark.createDataFrame(list(counts.items()), "minute long, fraud_count long")
    found = patterns.fraud_incidents(minutes, [0.01, 6.75]).collect()
    assert sorted(map(tuple, found)) == sorted(plain_incidents(counts, {0.01, 6.75}))
    assert [(r.threshold, r.fraud_count) for r in sorted(found)] == [(0.01, 10), (0.01, sum(range(400, 420))), (6.75, sum(range(406, 420)))]
