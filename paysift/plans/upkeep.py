"""Jobs that keep stored results up to date, and jobs that answer from stored summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.calendar import utc_date
from paysift.operators import metrics, profiles, search
from paysift.plans.payments import payment_index
from paysift.plans.tables import run_namespace
from paysift.session import work_path
from paysift.sources import clustering
from paysift.sources.tables import load

SEARCHES = ("Corvella refunded travel", "HIGH mobile GB", "müller")


def search_payments(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, k: int = 10,
                    path: str | None = None) -> DataFrame:
    """Search the payment index by words: the ``k`` best payments of each search, best first.

    The words of all entries are stored as an inverted index in ``path``, from which the searches are
    answered. See ``operators.search.search`` for the ranking.
    """
    path = path or work_path(spark, "search_index")
    search.store_search_index(payment_index(spark, data_dir), path)
    return search.search(spark, path, searches, k)


def refresh_daily_metrics(spark: SparkSession, data_dir: str,
                          cutoff: dt.datetime = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc),
                          as_of: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc), table: str | None = None) -> DataFrame:
    """Merge the payment records after ``cutoff`` into the stored daily metrics, changing only the days they affect.

    Without ``table`` the metrics of the records up to ``cutoff`` are stored first. Refreshing again
    changes nothing.
    """
    payments = load(spark, data_dir, "payments")
    if table is None:
        table = f"{run_namespace(spark, 'metrics')}.daily_metrics"
        metrics.create_daily_metrics(payments, table, cutoff)
    metrics.refresh_daily_metrics(payments, table, as_of)
    return spark.table(table).select("metric_date", "status", "currency", "payment_count", "total_amount", "refreshed_at")


def profile_payments(spark: SparkSession, data_dir: str, from_date: dt.date = dt.date(2026, 3, 15),
                     to_date: dt.date = dt.date(2026, 5, 14), path: str | None = None) -> DataFrame:
    """Profile every payment column over a range of days: missing, distinct, frequent and middle values.

    The payments are read once, to store a summary per day and column in ``path``. The range is
    answered from these alone, as any other range can be with ``operators.profiles.profile``.
    """
    payments = load(spark, data_dir, "payments")
    path = path or work_path(spark, "payment_summaries")
    summaries = profiles.daily_summaries(payments)
    summaries.write.mode("overwrite").parquet(path)
    return profiles.profile(spark.read.schema(summaries.schema).parquet(path), payments.schema, from_date, to_date)


def cluster_payment_files(spark: SparkSession, data_dir: str, files: int = 64, path: str | None = None) -> DataFrame:
    """Store payments in ``files`` files, arranged so that a read of one day or one merchant skips most of them.

    Returns, for every UTC day and merchant, its stored rows and the files that a read must open.
    """
    path = path or work_path(spark, "clustered_payments")
    payments = load(spark, data_dir, "payments").withColumn("payment_date", utc_date("transaction_ts"))
    clustering.write_clustered(payments, path, "payment_date", "merchant_id", files, "transaction_id")
    stored = spark.read.schema(payments.schema.add(clustering.FILE, "integer")).parquet(path)
    parts = [clustering.files_to_read(stored, field).select(F.lit(field).alias("field"), F.col("value").cast("string"), "row_count", "files_to_read")
             for field in ("payment_date", "merchant_id")]
    return parts[0].union(parts[1])
