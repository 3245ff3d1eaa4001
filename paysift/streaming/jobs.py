"""Streaming jobs: ingest, console decode, de-duplication, window counts and alerts.

Stateful results use update output mode: each micro-batch emits the groups
it changed, and ``foreachBatch`` writes them into a log partitioned by batch
id. Rewriting a batch's partition is idempotent, so a batch replayed after
a failure leaves one copy; the current result is the latest logged row of
each group. The checkpoint keeps offsets and aggregation state, so a
restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paysift.functions import rules
from paysift.schemas import MESSAGE_COLUMNS
from paysift.streaming.topics import decode_records


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_payment_stream(records: DataFrame, table_path: str | None, checkpoint: str,
                          available_now: bool = False, table: str | None = None) -> StreamingQuery:
    """Append decoded records to a Parquet folder or a catalog table; exactly once across restarts.

    The file sink commits each batch in its own log together with the
    checkpointed offsets, so a restart resumes after the last stored record
    and never stores one twice. With ``table`` the records go to that
    catalog table (created on first use).
    """
    decoded = decode_records(records)
    writer = (decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    if table:
        return writer.toTable(table)
    return writer.option("path", table_path).start()


def emit_decoded(records: DataFrame, checkpoint: str, sink: str = "console",
                 path: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Emit every micro-batch of decoded messages, appending only and untruncated."""
    decoded = decode_records(records, keep_position=False)
    writer = decoded.writeStream.format(sink).outputMode("append").option("checkpointLocation", checkpoint)
    if sink == "console":
        writer = writer.option("truncate", "false")
    if path:
        writer = writer.option("path", path)
    return _start(writer, available_now)


def _log_writer(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(log_path))
    return write


def run_update_log(aggregated: DataFrame, log_path: str, checkpoint: str,
                   available_now: bool = False) -> StreamingQuery:
    """Run a streaming aggregation in update mode into an idempotent per-batch log."""
    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_log_writer(log_path)))
    return _start(writer, available_now)


def _read_log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest_from_log(spark: SparkSession, log_path: str, keys: Sequence[str],
                    schema: T.StructType) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it.

    ``schema`` is the aggregate's schema; a log without any batch yet reads
    as an empty table.
    """
    log = _read_log(spark, log_path, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return log.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_batch")


def first_message_per_id(records: DataFrame, with_records: bool = False) -> DataFrame:
    """Streaming aggregate keeping, per tx_id, the earliest record (timestamp, partition, offset).

    ``with_records`` adds how many records of the id came so far, as ``records``.
    """
    decoded = decode_records(records).where(F.col("tx_id").isNotNull())
    others = [c for c in MESSAGE_COLUMNS if c != "tx_id"]
    first = F.min(F.struct("timestamp", "partition", "offset", *others)).alias("_first")
    return decoded.groupBy("tx_id").agg(first, F.count(F.lit(1)).alias("records")).select(
        "tx_id", "_first.partition", "_first.offset", "_first.timestamp", *[F.col("_first." + c) for c in others],
        *(["records"] if with_records else []))


def fraud_signals(records: DataFrame, merchants: DataFrame) -> DataFrame:
    """Streaming screen of each transaction's earliest record, with the message to publish.

    ``key`` is the transaction id and ``value`` the signal as JSON, NULL if the payment is not
    suspicious. An unknown merchant has no risk, but status and reason can still flag the payment.
    ``records`` is the number of records of the transaction so far.
    """
    risks = merchants.select(F.col("merchant_id").alias("_merchant"), F.col("risk_score").alias("_risk"))
    first = first_message_per_id(records, with_records=True)
    screened = (first.join(risks, F.col("merchant_id") == F.col("_merchant"), "left")
                .withColumn("amount", F.round(F.col("amount").try_cast("decimal(38,10)"), 2).try_cast("decimal(12,2)"))
                .withColumn("status", rules.normalize_status("status"))
                .withColumn("risk_score", rules.risk_score("amount", "_risk", "payment_method")))
    signal = [F.col("tx_id"), F.col("timestamp").alias("message_ts"), *map(F.col, (
        "user_id", "merchant_id", "amount", "status", "failure_reason", "risk_score"))]
    flagged = rules.fraud_flag("risk_score", "status", "failure_reason")
    return screened.select(*signal, F.col("tx_id").alias("key"), F.when(flagged, F.to_json(F.struct(*signal))).alias("value"), "records")


def publish_fraud_signals(signals: DataFrame, topic_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish what ``fraud_signals`` finds, by batch; a batch that is repeated replaces its own messages.

    Clean payments publish nothing. Only where an earlier batch published a signal, and an earlier
    record arrived since that is not suspicious, a message without a value withdraws the signal.
    """
    write = _log_writer(topic_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sent = (_read_log(batch.sparkSession, topic_path, signals.schema).where((F.col("_batch") < batch_id) & F.col("value").isNotNull())
                .select("key", F.lit(True).alias("_sent")).distinct())
        changed = batch.where("value IS NOT NULL OR records > 1").join(sent, "key", "left")
        write(changed.where("value IS NOT NULL OR _sent").select(*batch.columns), batch_id)

    return _start(signals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish), available_now)


def merchant_window_counts(records: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Streaming count and amount total per merchant in tumbling windows of broker time."""
    decoded = decode_records(records)
    grouped = decoded.groupBy(F.window("timestamp", window).alias("_w"), "merchant_id").agg(
        F.count(F.lit(1)).alias("message_count"), F.sum("amount").alias("amount_total"))
    return grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                          "merchant_id", "message_count", "amount_total")


def fraud_rate_windows(clicks: DataFrame, threshold_per_second: float = 100.0,
                       window_seconds: int = 300) -> DataFrame:
    """Streaming alert rows: tumbling windows whose fraud clicks per second exceed the threshold.

    Counts only grow, so once a window passes the threshold it stays in the
    result; late clicks still count because no watermark drops them.
    """
    grouped = clicks.groupBy(F.window("click_time", f"{window_seconds} seconds").alias("_w")).agg(
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"))
    rated = grouped.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                           "fraud_count", (F.col("fraud_count") / F.lit(float(window_seconds))).alias(
                               "fraud_per_second"))
    return rated.where(F.col("fraud_per_second") > F.lit(float(threshold_per_second)))
