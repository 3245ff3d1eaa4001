"""Stream jobs over the recorded topic and click log in the input folder.

The folder's ``payment_messages`` and ``ad_events`` tables are read as file
streams (the same jobs take a Kafka source in production). Each job runs
until the available input is processed, with its checkpoint and output in
a new location under the shared folder, and returns the stored result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.schemas import AD_EVENTS, PAYMENTS
from paysift.session import table_path, work_path
from paysift.sources.tables import load
from paysift.streaming import jobs, patterns, topics


def _as_stream(path: str) -> str:
    """``path`` as a pattern: a stream then takes one file as well as a folder of files."""
    return re.sub(r"(\w)$", r"[\1]", path)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded payment topic in ``data_dir`` as a stream of broker records."""
    return topics.read_topic_stream(spark, fmt="parquet",
                                    path=_as_stream(table_path(data_dir, "payment_messages")))


def click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log in ``data_dir`` as a stream."""
    return spark.readStream.schema(AD_EVENTS).parquet(_as_stream(table_path(data_dir, "ad_events")))


def stream_ingest_payments(spark: SparkSession, data_dir: str, table_path: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Ingest the topic into a table of decoded records, resumable from its checkpoint."""
    base = work_path(spark, "payment_stream")
    table_path = table_path or base + "/table"
    query = jobs.ingest_payment_stream(topic_records(spark, data_dir), table_path,
                                       checkpoint or base + "/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(table_path)


def stream_decode_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded message the stream emitted, micro-batches appended."""
    base = work_path(spark, "decoded_stream")
    query = jobs.emit_decoded(topic_records(spark, data_dir), base + "/checkpoint", sink="parquet",
                              path=base + "/out", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(base + "/out")


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per transaction id: the earliest by timestamp, partition, offset."""
    base = work_path(spark, "dedupe_stream")
    first = jobs.first_message_per_id(topic_records(spark, data_dir))
    query = jobs.run_update_log(first, base + "/log", base + "/checkpoint", available_now=True)
    query.awaitTermination()
    return jobs.latest_from_log(spark, base + "/log", ["tx_id"], first.schema)


def stream_merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count and amount total per merchant and ten-minute window of broker time."""
    base = work_path(spark, "merchant_counts")
    counts = jobs.merchant_window_counts(topic_records(spark, data_dir))
    query = jobs.run_update_log(counts, base + "/log", base + "/checkpoint", available_now=True)
    query.awaitTermination()
    return jobs.latest_from_log(spark, base + "/log", ["window_start", "merchant_id"], counts.schema)


def fraud_rate_alerts(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """Five-minute windows whose fraud-labelled clicks per second exceed ``threshold``."""
    base = work_path(spark, "fraud_alerts")
    alerts = jobs.fraud_rate_windows(click_stream(spark, data_dir), threshold)
    query = jobs.run_update_log(alerts, base + "/log", base + "/checkpoint", available_now=True)
    query.awaitTermination()
    return jobs.latest_from_log(spark, base + "/log", ["window_start"], alerts.schema)


def stream_fraud_signals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Screen the topic for likely fraud; returns the signals that stand.

    Signals are published by batch to the topic folder ``path``/signals. A batch that is
    repeated after a failure replaces its own messages, and the checkpoint beside them lets a
    restart go on from there.
    """
    base = path or work_path(spark, "fraud_signals")
    signals = jobs.fraud_signals(topic_records(spark, data_dir), load(spark, data_dir, "merchants"))
    query = jobs.publish_fraud_signals(signals, base + "/signals", base + "/checkpoint", available_now=True)
    query.awaitTermination()
    return jobs.latest_from_log(spark, base + "/signals", ["key"], signals.schema).where("value IS NOT NULL").drop("key", "value", "records")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row as a keyed JSON message, not published."""
    return topics.encode_messages(load(spark, data_dir, "payments"))


def publish_payment_messages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish every payment as a keyed message and return what the topic holds."""
    target = path or work_path(spark, "payment_topic")
    topics.publish_messages(topics.encode_messages(load(spark, data_dir, "payments")), fmt="parquet", path=target)
    published = spark.read.parquet(target)
    return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


# Portable SQL of the decoded topic and of the stream results over the whole topic.
_DECODED_SQL = (
    "WITH r AS (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM payment_messages), "
    "d AS (SELECT *, CASE WHEN regexp_full_match(txt, '\\s*\\{[\\s\\S]*\\}\\s*') AND json_valid(txt) "
    "THEN CAST(txt AS JSON) END AS j FROM r) "
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    "json_extract_string(j, '$.tx_id') AS tx_id, json_extract_string(j, '$.user_id') AS user_id, "
    "json_extract_string(j, '$.merchant_id') AS merchant_id, "
    "CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
    "THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount, "
    "json_extract_string(j, '$.currency') AS currency, json_extract_string(j, '$.status') AS status, "
    "json_extract_string(j, '$.failure_reason') AS failure_reason, "
    "json_extract_string(j, '$.payment_method') AS payment_method FROM d")

STREAM_INGEST_PAYMENTS_SQL = _DECODED_SQL

STREAM_DECODE_PAYMENTS_SQL = (
    "SELECT tx_id, user_id, merchant_id, amount, currency, status, failure_reason, payment_method FROM ("
    + _DECODED_SQL + ")")

STREAM_DEDUPE_MESSAGES_SQL = (
    "SELECT tx_id, \"partition\", \"offset\", \"timestamp\", user_id, merchant_id, amount, currency, status, "
    "failure_reason, payment_method FROM (" + _DECODED_SQL + ") WHERE tx_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY \"timestamp\", \"partition\", \"offset\") = 1")

STREAM_MERCHANT_COUNTS_SQL = (
    "SELECT time_bucket(INTERVAL 10 MINUTE, timezone('UTC', \"timestamp\")) AS window_start, "
    "time_bucket(INTERVAL 10 MINUTE, timezone('UTC', \"timestamp\")) + INTERVAL 10 MINUTE AS window_end, merchant_id, "
    "count(*) AS message_count, sum(amount) AS amount_total FROM (" + _DECODED_SQL + ") GROUP BY 1, 2, 3")

FRAUD_RATE_ALERTS_SQL = (
    "SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', click_time)) AS window_start, "
    "time_bucket(INTERVAL 5 MINUTE, timezone('UTC', click_time)) + INTERVAL 5 MINUTE AS window_end, "
    "count(*) FILTER (WHERE is_fraud = 1) AS fraud_count, "
    "count(*) FILTER (WHERE is_fraud = 1) / 300.0 AS fraud_per_second FROM ad_events GROUP BY 1, 2 "
    "HAVING count(*) FILTER (WHERE is_fraud = 1) / 300.0 > 100")


def stream_payment_retries(spark: SparkSession, data_dir: str, window: float = 600, path: str | None = None) -> DataFrame:
    """Declined payments of the payment stream, each with the user's next attempt within ``window`` seconds.

    The checkpoint and the log of first records in ``path`` keep progress and open declines. A later run with the
    same ``path`` goes on from there and stores the matches anew.
    """
    base = path or work_path(spark, "payment_retries")
    payments = spark.readStream.schema(PAYMENTS).parquet(_as_stream(table_path(data_dir, "payments")))
    first = patterns.first_payment_records(payments)
    jobs.run_update_log(first, base + "/first_records", base + "/checkpoint", available_now=True).awaitTermination()
    known = jobs.latest_from_log(spark, base + "/first_records", ["transaction_id"], first.schema)
    matches = patterns.payment_retries(known, window)
    matches.write.mode("overwrite").parquet(base + "/retries")
    return spark.read.schema(matches.schema).parquet(base + "/retries")


def fraud_incidents(spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (100, 0.01), path: str | None = None) -> DataFrame:
    """One alert per time in which fraud-labelled clicks stay above a rate per second for five minutes or longer.

    Counts per minute are kept in ``path`` together with the checkpoint, so incidents that were open when a
    run ended go on in the next one.
    """
    base = path or work_path(spark, "fraud_incidents")
    minutes = patterns.fraud_minutes(click_stream(spark, data_dir))
    jobs.run_update_log(minutes, base + "/minutes", base + "/checkpoint", available_now=True).awaitTermination()
    alerts = patterns.fraud_incidents(jobs.latest_from_log(spark, base + "/minutes", ["minute"], minutes.schema), thresholds)
    alerts.write.mode("overwrite").parquet(base + "/alerts")
    return spark.read.schema(alerts.schema).parquet(base + "/alerts")
