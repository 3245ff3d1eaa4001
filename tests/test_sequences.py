"""Bucketed running totals, neighbours and sliding counts against brute force on built rows."""

import datetime as dt
import random

import pytest

from paysift.operators.sequences import neighbor_time, row_index, sliding_counts

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _events(seed=3, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about half of the rows; ties at the same instant are common.
        key = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])
        t = BASE + dt.timedelta(seconds=rng.choice([0, 30, 59, 60, 61]) + rng.randrange(0, 4 * 3600, 7))
        user = rng.choice(["u1", "u2", "u3", "u4", None])
        rows.append((f"e{i:04d}", key, t, user))
    return rows


@pytest.fixture(scope="module")
def events(spark):
    return _events(), spark.createDataFrame(_events(), "id string, k string, t timestamp, u string")


@pytest.mark.parametrize("bucket", [1, 60, 900])
def test_sliding_counts_match_brute_force(spark, events, bucket):
    rows, df = events
    df = df.where("k IS NOT NULL")
    got = {r["id"]: (r["window_count"], r["window_distinct"])
           for r in sliding_counts(df, "k", "t", "id", 3600, distinct_col="u", bucket_seconds=bucket).collect()}
    want = {}
    for rid, k, t, _ in rows:
        if k is None:
            continue
        near = [r for r in rows if r[1] == k and t - dt.timedelta(seconds=3600) <= r[2] <= t]
        want[rid] = (len(near), len({r[3] for r in near if r[3] is not None}))
    assert got == want


@pytest.mark.parametrize("seconds", [0, 1, 600, 86400])
def test_sliding_counts_of_odd_rows(spark, seconds):
    """Rows at the very edge of the window, before 1970, repeated, and without a group, a time or a value."""
    edge = dt.timedelta(seconds=seconds)
    tick = dt.timedelta(microseconds=1)
    old = dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    times = [t + k * edge + d for t in (BASE, old) for k in (0, 1, 2) for d in (-tick, 0 * tick, tick)]
    rows = [(f"e{i}", key, t, user) for i, t in enumerate(times) for key, user in (("a", "u1"), ("a", f"u{i % 3}"), ("b", None))]
    rows += [rows[0], rows[0], ("no group", None, BASE, "u1"), ("no time", "a", None, "u1")]
    df = spark.createDataFrame(rows, "id string, k string, t timestamp, u string")
    want = []
    for rid, k, t, _ in rows:
        if k and t:
            near = [r for r in rows if r[1] == k and r[2] and t - edge <= r[2] <= t]
            want.append((rid, len(near), len({r[3] for r in near} - {None})))
    assert sorted(map(tuple, sliding_counts(df, "k", "t", "id", seconds, distinct_col="u").collect())) == sorted(want)
    assert sorted(map(tuple, sliding_counts(df, "k", "t", "id", seconds).collect())) == sorted(w[:2] for w in want)
    assert sliding_counts(df.limit(0), "k", "t", "id", seconds, distinct_col="u").count() == 0


def test_sliding_counts_shuffle_once(spark, events):
    counts = sliding_counts(events[1], "k", "t", "id", 3600, distinct_col="u")
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


@pytest.mark.parametrize("previous", [True, False])
def test_neighbor_time_matches_brute_force(spark, events, previous):
    rows, df = events
    rows = [r for r in rows if r[1] is not None]
    df = df.where("k IS NOT NULL")
    got = {r["id"]: r["n"] for r in neighbor_time(df, ["k"], "t", ["id"], "n", previous=previous,
                                                  bucket_seconds=60).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        ordered = sorted([r for r in rows if r[1] == key], key=lambda r: (r[2], r[0]))
        for i, r in enumerate(ordered):
            j = i - 1 if previous else i + 1
            want[r[0]] = ordered[j][2] if 0 <= j < len(ordered) else None
    got = {k: (v.replace(tzinfo=dt.timezone.utc) if v else None) for k, v in got.items()}
    assert got == {k: v for k, v in want.items()}


def test_row_index_is_a_permutation_in_order(spark, events):
    rows, df = events
    got = {r["id"]: r["pos"] for r in row_index(df, "t", ["id"], "pos", bucket_seconds=60).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    assert got == {r[0]: i for i, r in enumerate(ordered)}
