"""Ordered computations that stay parallel when one group is huge.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task, so one shared IP address or hot merchant holding a third of the
rows would run on a single core. The helpers here cut each group's time line
into fixed time buckets: row-level windows run per (group, bucket), which is
bounded by the arrival rate, and only one row per bucket travels through
the per-group window that stitches buckets together. The number of buckets
per group is bounded by the time span, not by the data volume.
Counts in a sliding window need no stitching: their buckets are as long as the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60
_UNBOUNDED = Window.unboundedPreceding


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Integer bucket of a timestamp: whole ``bucket_seconds`` since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def running_total(df: DataFrame, group_cols: Sequence[str], bucket_col: str,
                  order_cols: Sequence[Column | str], value_col: str | Sequence[str],
                  out_col: str | Sequence[str]) -> DataFrame:
    """Cumulative sums of ``value_col`` per group in (bucket, order) order, row inclusive.

    ``bucket_col`` must be non-decreasing along ``order_cols`` within a group.
    Rows are summed inside each (group, bucket); earlier buckets contribute
    one carried total each, computed over a table of one row per bucket.
    Several value columns may be summed in the same pass. Group keys must
    not be NULL (plain equality keeps the join on the window's partitioning).
    """
    group_cols = list(group_cols)
    values = [value_col] if isinstance(value_col, str) else list(value_col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    inner = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols).rowsBetween(_UNBOUNDED, 0)
    within = df.select("*", *[F.sum(v).over(inner).alias(o) for v, o in zip(values, outs)])
    # Bucket totals come from the windowed rows, which are already partitioned
    # by (group, bucket): no second shuffle and no second pass over the input.
    totals = within.groupBy(*group_cols, bucket_col).agg(
        *[F.sum(v).alias(f"_bucket_total{i}") for i, v in enumerate(values)])
    across = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(_UNBOUNDED, -1)
    carry = totals.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                          F.col(bucket_col).alias("_gb"),
                          *[F.coalesce(F.sum(f"_bucket_total{i}").over(across), F.lit(0)).alias(f"_carry{i}")
                            for i in range(len(values))])
    cond = [within[c] == carry[f"_g{i}"] for i, c in enumerate(group_cols)]
    cond.append(within[bucket_col] == carry["_gb"])
    joined = within.join(carry, on=cond, how="inner")
    return joined.select(*[within[c] for c in within.columns if c not in outs],
                         *[(within[o] + carry[f"_carry{i}"]).alias(o) for i, o in enumerate(outs)])


def neighbor_time(df: DataFrame, group_cols: Sequence[str], ts_col: str,
                  tie_cols: Sequence[str], out_col: str, *, previous: bool = True,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Timestamp of the previous (or next) row of the same group.

    Rows are ordered by ``ts_col`` then ``tie_cols``. NULL for the first (or
    last) row of a group. Group keys must not be NULL.
    """
    group_cols = list(group_cols)
    order = [F.col(ts_col), *[F.col(c) for c in tie_cols]]
    bucketed = df.withColumn("_bucket", time_bucket(ts_col, bucket_seconds))
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    step = F.lag if previous else F.lead
    bucketed = bucketed.withColumn(out_col, step(ts_col).over(inner))
    edge = F.max(ts_col) if previous else F.min(ts_col)
    edges = bucketed.groupBy(*group_cols, "_bucket").agg(edge.alias("_edge"))
    across = Window.partitionBy(*group_cols).orderBy("_bucket")
    edges = edges.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                         F.col("_bucket").alias("_gb"), step("_edge").over(across).alias("_carry"))
    cond = [bucketed[c] == edges[f"_g{i}"] for i, c in enumerate(group_cols)]
    cond.append(bucketed["_bucket"] == edges["_gb"])
    joined = bucketed.join(edges, on=cond, how="inner")
    keep = [bucketed[c] for c in bucketed.columns if c not in (out_col, "_bucket")]
    return joined.select(*keep, F.coalesce(bucketed[out_col], edges["_carry"]).alias(out_col))


def sliding_counts(events: DataFrame, group_col: str, ts_col: str, id_col: str,
                   window_seconds: int, distinct_col: str | None = None,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per row: rows of its group with time in [t - window, t]; optionally distinct values too.

    Time is cut into blocks one microsecond longer than the window. A row then counts
    in its own block from its time on, and in the next block until as far into it.
    Every row goes to both, so one shuffle by group and block brings together all
    that a count needs, and a task never needs more of a group than two blocks.
    A value is present from its first row until its latest one leaves the window.
    Rows without a group or a time are left out. ``bucket_seconds`` changes nothing here.
    Returns ``id_col``, ``window_count`` and (if asked) ``window_distinct``.
    """
    length = window_seconds * 1_000_000 + 1
    value = F.col(distinct_col) if distinct_col is not None else F.lit(None)
    rows = events.where(F.col(group_col).isNotNull() & F.col(ts_col).isNotNull()).select(
        F.col(group_col).alias("_group"), F.unix_micros(ts_col).alias("_t"), value.alias("_value"), F.col(id_col).alias("_id"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("_leaves"))
    leaves = F.col("_leaves")
    rows = rows.select("_group", "_t", "_value", "_leaves", F.when(~leaves, F.col("_id")).alias("_id"),
                       (F.col("_t") - F.pmod("_t", F.lit(length)) + F.when(leaves, length).otherwise(0)).alias("_block")
                       ).repartition("_group", "_block")  # serves the windows by value too
    block = Window.partitionBy("_group", "_block")
    until_now = block.orderBy(F.col("_t") + F.when(leaves, length).otherwise(0))
    whole = until_now.rowsBetween(_UNBOUNDED, Window.unboundedFollowing)

    def present(comes: Column, goes: Column) -> Column:
        """What came in the block before or in this one until now, without what has gone."""
        return (F.sum(F.when(leaves, comes).otherwise(0)).over(whole)
                + F.sum(F.when(leaves, -goes).otherwise(comes)).over(until_now)).cast("long")

    counts = {"window_count": present(F.lit(1), F.lit(1))}
    if distinct_col is not None:
        same_value = Window.partitionBy("_group", "_block", "_value").orderBy("_t")
        before, after = F.col("_t") - F.lag("_t").over(same_value), F.lead("_t").over(same_value) - F.col("_t")
        rows = rows.select("*", *[(F.col("_value").isNotNull() & (gap.isNull() | (gap >= length))).cast("int").alias(name)
                                  for name, gap in (("_comes", before), ("_goes", after))])
        counts["window_distinct"] = present(F.col("_comes"), F.col("_goes"))
    return rows.select("_leaves", F.col("_id").alias(id_col), *[c.alias(name) for name, c in counts.items()]).where(
        ~leaves).drop("_leaves")


def row_index(df: DataFrame, ts_col: str, tie_cols: Sequence[str], out_col: str,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """0-based position of each row in (ts, ties) order over the whole table.

    Positions inside a time bucket come from a per-bucket window; each
    bucket's offset is the running total of earlier bucket sizes, over one
    row per bucket.
    """
    bucketed = df.withColumn("_bucket", time_bucket(ts_col, bucket_seconds)).withColumn("_one", F.lit(1))
    ranked = running_total(bucketed, [], "_bucket", [ts_col, *tie_cols], "_one", out_col)
    return ranked.withColumn(out_col, (F.col(out_col) - 1).cast("long")).drop("_bucket", "_one")
