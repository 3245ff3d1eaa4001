"""Patterns in streams that span several events: payments tried again, and lasting fraud.

Late events count however late they are, so nothing is decided for good while the stream runs. The stream
keeps what it has to remember (each payment's first record, each minute's count) in its state and
in a log per batch. The pattern is found over the latest of these after each run, and stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import rules
from paysift.operators.sequences import neighbor_time

INCIDENT_SECONDS = 300
_MINUTE = 60


def first_payment_records(payments: DataFrame) -> DataFrame:
    """Streaming aggregate: each transaction as it was first recorded, with its status normalized."""
    fields = ["created_at", "transaction_ts", "user_id", "merchant_id", "status"]
    first = payments.groupBy("transaction_id").agg(F.min(F.struct(*fields)).alias("_first"))
    return first.select("transaction_id", *[F.col(f"_first.{c}") for c in fields[1:4]], rules.normalize_status("_first.status").alias("status"))


def payment_retries(first: DataFrame, window: float = 600) -> DataFrame:
    """Every declined payment with the same user's next payment within ``window`` seconds, if there is one.

    ``first`` has one row per payment. Of payments at the same time the smallest id is next. The next time comes from
    bucketed neighbours, so a user with very many payments is spread over many tasks.
    """
    attempts = first.where("user_id IS NOT NULL").groupBy("user_id", "transaction_ts").agg(
        F.min(F.struct("transaction_id", "status", "merchant_id")).alias("_next"))
    times = neighbor_time(attempts.select("user_id", "transaction_ts"), ["user_id"], "transaction_ts", [], "_next_ts", previous=False)
    gap = (F.unix_micros("_next_ts") - F.unix_micros("transaction_ts")) / 1e6
    followed = times.withColumn("seconds_to_retry", gap).where(F.col("seconds_to_retry") <= window)
    retries = followed.join(attempts.withColumnRenamed("transaction_ts", "_next_ts"), ["user_id", "_next_ts"]).select(
        F.col("user_id").alias("_user"), F.col("transaction_ts").alias("_ts"), "_next", "seconds_to_retry")
    same = F.coalesce(F.col("merchant_id") == F.col("_next.merchant_id"), F.lit(False))
    return (first.where("status = 'DECLINED'")
            .join(retries, (F.col("user_id") == F.col("_user")) & (F.col("transaction_ts") == F.col("_ts")), "left")
            .select("transaction_id", "user_id", "transaction_ts", F.col("_next.transaction_id").alias("retry_id"),
                    F.col("_next.status").alias("retry_status"), "seconds_to_retry",
                    F.when(F.col("_next").isNotNull(), same).alias("same_merchant")))


def fraud_minutes(clicks: DataFrame) -> DataFrame:
    """Streaming aggregate: fraud-labelled clicks per minute."""
    minute = F.floor(F.unix_micros("click_time") / (_MINUTE * 1_000_000)).cast("bigint")
    return clicks.where("is_fraud = 1").groupBy(minute.alias("minute")).agg(F.count("*").alias("fraud_count"))


def fraud_incidents(minutes: DataFrame, thresholds: Sequence[float], least_seconds: int = INCIDENT_SECONDS) -> DataFrame:
    """Unbroken runs of minutes, ``least_seconds`` or longer, whose fraud clicks per second all exceed a threshold.

    One row per threshold and run, with its start, end, clicks and highest rate. ``minutes`` holds one row
    per minute with such clicks, which is all that grows: half a million a year.
    """
    rate = F.col("fraud_count") / _MINUTE
    hot = minutes.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in dict.fromkeys(thresholds)]))).where(
        rate > F.greatest(F.col("threshold"), F.lit(0.0)))
    # Minutes of one run have the same difference between their time and their place.
    run = F.col("minute") - F.row_number().over(Window.partitionBy("threshold").orderBy("minute"))
    seconds = F.timestamp_seconds(F.min("minute") * _MINUTE), F.timestamp_seconds((F.max("minute") + 1) * _MINUTE)
    return (hot.withColumn("_run", run).groupBy("threshold", "_run").agg(
        seconds[0].alias("incident_start"), seconds[1].alias("incident_end"), F.sum("fraud_count").alias("fraud_count"),
        F.max(rate).alias("peak_per_second"), F.count("*").alias("_minutes"))
        .where(F.col("_minutes") * _MINUTE >= least_seconds).drop("_run", "_minutes"))
