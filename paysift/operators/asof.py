"""As-of join: each row meets the last row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.operators.sequences import time_bucket


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, columns: Sequence[str],
              bucket_seconds: int = 86_400, times: DataFrame | None = None) -> DataFrame:
    """``left`` with ``columns`` of the last ``right`` row of the same key at or before ``left_time``.

    Rows without such a row, without a key or without a time get NULLs; no row of ``left`` is lost or
    repeated. Of ``right`` rows with equal key and time, the one with the greatest values counts.

    Both tables are put in order together, within time buckets of each key. Each bucket also gets the
    last value of the buckets before it, for which only one row per bucket is compared. So the
    work is a sort, however many versions a key has, and a key with very many rows is
    spread over as many tasks as it has buckets.

    ``times`` may be a table that is cheaper to compute than ``left`` and has at least all its keys
    and times, in columns of the same names. It tells which buckets need a value.
    """
    value = F.struct(*columns)
    rows = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
                       F.struct(*left.columns).alias("_row"), F.lit(None).cast(right.select(value.alias("v")).schema["v"].dataType).alias("_value"))
    versions = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.lit(0).alias("_side"),
        F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), value.alias("_value"))
    both = rows.union(versions).withColumn("_bucket", time_bucket("_time", bucket_seconds))
    within = Window.partitionBy("_key", "_bucket").orderBy("_time", "_side", "_value").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_found", F.last("_value", ignorenulls=True).over(within))
    # The last version of every bucket, carried over to the buckets after it that have rows of the left table.
    ends = versions.groupBy("_key", time_bucket("_time", bucket_seconds).alias("_bucket")).agg(F.max(F.struct("_time", "_value")).alias("_end"))
    asked = (left if times is None else times).select(F.col(key).alias("_key"), time_bucket(left_time, bucket_seconds).alias("_bucket")).distinct()
    asked = asked.withColumn("_end", F.lit(None).cast(ends.schema["_end"].dataType))
    before = Window.partitionBy("_key").orderBy("_bucket", F.col("_end").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    carried = asked.union(ends).select(F.col("_key").alias("_k"), F.col("_bucket").alias("_b"), F.col("_end").isNull().alias("_asked"),
                                       F.last("_end._value", ignorenulls=True).over(before).alias("_before")).where("_asked")
    joined = found.where("_side = 1").join(
        carried.where("_before IS NOT NULL"), (F.col("_key") == F.col("_k")) & (F.col("_bucket") == F.col("_b")), "left")
    return joined.select("_row.*", F.coalesce("_found", "_before").alias("_version")).select(
        *[F.col(c) for c in left.columns], *[F.col(f"_version.{c}").alias(c) for c in columns])
