"""Linked accounts against plain Python."""

import datetime as dt
import itertools

from paysift.operators.accounts import linked_accounts
from paysift.operators.payments import current_versions
from paysift.plans import payments as jobs

DAY = dt.timedelta(days=1)
SCHEMA = "user_id string, device_id string, transaction_ts timestamp"


def plain_groups(rows, window=DAY):
    """Merge groups along every pair of payments that links two users."""
    group = {r.user_id: {r.user_id} for r in rows if r.user_id is not None}
    devices = {}
    for r in rows:
        if None not in (r.user_id, r.device_id, r.transaction_ts):
            devices.setdefault(r.device_id, []).append(r)
    for own in devices.values():
        for a, b in itertools.combinations(own, 2):
            if abs(a.transaction_ts - b.transaction_ts) <= window and group[a.user_id] is not group[b.user_id]:
                joined = group[a.user_id] | group[b.user_id]
                group.update(dict.fromkeys(joined, joined))
    return {(u, min(g), len(g)) for u, g in group.items() if len(g) > 1}


def test_groups_match_all_pairs(spark, odd, tiny):
    for data in (odd, tiny):
        current = current_versions(spark.read.parquet(f"{data}/payments.parquet")).collect()
        found = [tuple(r) for r in jobs.linked_accounts(spark, data).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_groups(current)


def test_window_edges_and_missing_values(spark):
    start = dt.datetime(2026, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    tick = dt.timedelta(microseconds=1)
    rows = [("a", "x", start), ("b", "x", start + DAY), ("c", "x", start + 2 * DAY + tick), ("B", "y", start), ("b", "y", start),
            ("d", "z", start), ("d", "z", start), ("e", "z", start + DAY + tick), (None, "z", start), ("f", None, start), ("a", None, start),
            ("g", "w", None), ("h", "w", start), ("i", "v", dt.datetime(1969, 12, 31, 23, tzinfo=dt.timezone.utc)),
            ("j", "v", dt.datetime(1970, 1, 1, 1, tzinfo=dt.timezone.utc))]
    found = {tuple(r) for r in linked_accounts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("a", "B", 3), ("b", "B", 3), ("B", "B", 3), ("i", "i", 2), ("j", "i", 2)}
    assert linked_accounts(spark.createDataFrame([], SCHEMA)).count() == 0
