"""Column profiles of payments over any days, from summaries stored per day.

Each day has one summary per column: counts, and mergeable sketches of the distinct, the frequent and
the middle values. A range of days is answered by merging their summaries, without the
payments themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paysift.functions.calendar import utc_date

#: Distinct counts are off by about 0.8%: 1.04 / sqrt(2 ** DISTINCT_BITS).
DISTINCT_BITS = 14
#: The median's rank is off by about 0.3% of all values.
MEDIAN_SIZE = 1_000
#: Counts of frequent values are off by less than 0.4% of all values.
FREQUENT_COUNTERS = 1_024
#: From this share of a column's values on, a value is frequent.
FREQUENT_SHARE = 0.045


def daily_summaries(payments: DataFrame, middle: str = "amount") -> DataFrame:
    """One row per UTC day of payment and column: ``payment_date``, ``column_name``, counts and sketches.

    Repeated rows count each time. Only text columns have frequent values, and only the
    column ``middle``, an amount of money, has middle ones.
    """
    parts = []
    for field in payments.schema.fields:
        text = f"`{field.name}`" if isinstance(field.dataType, StringType) else "CAST(NULL AS string)"
        cents = f"CAST(`{field.name}` * 100 AS bigint)" if field.name == middle else "CAST(NULL AS bigint)"
        parts.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(field.name).isNull()).alias("null_count"),
            F.hll_sketch_agg(F.col(field.name).cast("string"), F.lit(DISTINCT_BITS)).alias("distinct_sketch"),
            F.expr(f"approx_top_k_accumulate({text}, {FREQUENT_COUNTERS})").alias("frequent_sketch"),
            F.expr(f"kll_sketch_agg_bigint({cents}, {MEDIAN_SIZE})").alias("middle_sketch")))
    return payments.groupBy(utc_date("transaction_ts").alias("payment_date")).agg(F.array(*parts).alias("parts")).select(
        "payment_date", F.inline("parts"))


def profile(summaries: DataFrame, schema: StructType, from_date: dt.date, to_date: dt.date, middle: str = "amount") -> DataFrame:
    """One row per column of ``schema`` over the days from ``from_date`` to ``to_date``, both included.

    ``row_count`` and ``null_count`` are exact, ``approx_distinct``, ``frequent_values`` and ``approx_median`` are
    estimates within the errors above. Columns that are no text have NULL for frequent values, and days
    without payments count as none.
    """
    spark = summaries.sparkSession
    names = spark.createDataFrame([(f.name, isinstance(f.dataType, StringType)) for f in schema.fields], "name string, is_text boolean")
    days = summaries.where(F.col("payment_date").between(F.lit(from_date), F.lit(to_date)))
    merged = days.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("approx_distinct"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent_sketch), {int(1 / FREQUENT_SHARE) + 2})").alias("frequent"),
        F.expr("kll_merge_agg_bigint(middle_sketch)").alias("middle"))
    values = F.col("row_count") - F.col("null_count")
    frequent = F.transform(F.filter("frequent", lambda f: f["item"].isNotNull() & (f["count"] >= FREQUENT_SHARE * values)), lambda f: f["item"])
    median = F.expr("CAST(kll_sketch_get_quantile_bigint(middle, 0.5D) / 100 AS decimal(12,2))")
    none = F.lit(0).cast("bigint")
    return names.join(merged, F.col("name") == F.col("column_name"), "left").select(
        F.col("name").alias("column_name"), *[F.coalesce(c, none).alias(c) for c in ("row_count", "null_count", "approx_distinct")],
        F.when(F.col("is_text"), F.coalesce(frequent, F.array().cast("array<string>"))).alias("frequent_values"),
        F.when((F.col("name") == middle) & (values > 0), median).alias("approx_median"))
