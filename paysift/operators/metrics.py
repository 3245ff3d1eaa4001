"""Daily payment metrics that are kept up to date by their changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import rules
from paysift.functions.calendar import utc_date
from paysift.operators.payments import current_versions
from paysift.sources.changes import replace_partitions, stored_rows

GROUP = ["metric_date", "status", "currency"]
#: Table property with the time up to which records are merged, in microseconds since 1970.
MERGED_UNTIL = "metrics.merged_until"


def _groups(versions: DataFrame, sign: int = 1) -> DataFrame:
    """Number of payments, of amounts, and their total per day, status and currency, or the same to subtract."""
    return versions.groupBy(utc_date("transaction_ts").alias("metric_date"), rules.normalize_status("status").alias("status"), "currency").agg(
        (F.count("*") * sign).alias("payment_count"), (F.count("amount") * sign).alias("amount_count"),
        (F.coalesce(F.sum("amount"), F.lit(0)) * sign).cast("decimal(22,2)").alias("total_amount"))


def _rows(groups: DataFrame, at: dt.datetime, merged_until: int) -> DataFrame:
    """Groups as they are stored. Without any amount the total is NULL, not zero."""
    return groups.select(
        "status", "currency", "payment_count", "amount_count",
        F.when(F.col("amount_count") > 0, F.col("total_amount")).cast("decimal(22,2)").alias("total_amount"),
        F.lit(at).cast("timestamp").alias("refreshed_at"), F.lit(merged_until).cast("bigint").alias("merged_until"), "metric_date")


def _remember(spark: SparkSession, table: str, merged_until: int) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{MERGED_UNTIL}' = '{merged_until}')")


def create_daily_metrics(payments: DataFrame, table: str, cutoff: dt.datetime) -> None:
    """Store the metrics of the payment records up to ``cutoff``, partitioned by day."""
    until = int(cutoff.timestamp() * 1_000_000)
    groups = _groups(current_versions(payments.where(F.unix_micros("created_at") <= until)))
    _rows(groups, cutoff, until).hint("rebalance", "metric_date").write.partitionBy("metric_date").saveAsTable(table)
    _remember(payments.sparkSession, table, until)


def refresh_daily_metrics(payments: DataFrame, table: str, as_of: dt.datetime) -> None:
    """Merge the records that arrived since the last refresh into the stored metrics.

    Each payment with a new record takes its old version out of the metrics and puts the latest
    one in, so only new records and the earlier ones of the same payments are counted. Days
    without a change keep their partition; groups and days without payments disappear.

    Every stored row says up to when it is merged. A refresh that broke off can be run again, and
    then leaves out the days that it had replaced. A refresh without new records changes nothing.
    """
    spark = payments.sparkSession
    since = int({r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}[MERGED_UNTIL])
    recorded = F.unix_micros("created_at")
    later = payments.where(recorded > since)
    until = later.agg(F.max(recorded)).first()[0]
    if until is None:
        return
    before = payments.where(recorded <= since).join(later.select("transaction_id").distinct(), "transaction_id", "left_semi")
    changes = stored_rows(spark, _groups(current_versions(before), -1).union(_groups(current_versions(later))))
    metrics = spark.table(table)
    done = metrics.where(F.col("merged_until") >= until).select("metric_date").distinct()
    open_changes = changes.join(done, "metric_date", "left_anti").select(changes.columns)
    touched = open_changes.select("metric_date").distinct()
    merged = metrics.join(touched, "metric_date", "left_semi").select(changes.columns).union(open_changes).groupBy(*GROUP).agg(
        *[F.sum(c).alias(c) for c in ("payment_count", "amount_count", "total_amount")]).where("payment_count > 0")
    replace_partitions(spark, table, _rows(merged, as_of, until), touched)
    _remember(spark, table, until)
