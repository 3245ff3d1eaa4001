"""Stream jobs over recorded topic files: restarts, late copies and equality with batch results."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysift.plans import streams as stream_jobs
from paysift.schemas import AD_EVENTS
from paysift.session import work_path
from paysift.streaming import jobs, topics
from tests.compare import assert_same, duck


def _split_topic(spark, data_dir, parts=4):
    """Copy the recorded topic into ``parts`` files so a stream sees several arrivals."""
    records = spark.read.parquet(os.path.join(data_dir, "payment_messages.parquet"))
    bucket = F.pmod(F.col("offset"), F.lit(parts))
    folders = []
    for i in range(parts):
        path = work_path(spark, f"topic_part{i}")
        records.where(bucket == i).coalesce(1).write.parquet(path)
        folders.append(path)
    return records, folders


def _stage(spark, source, target):
    spark.read.parquet(source).coalesce(1).write.mode("append").parquet(target)


def _stream(spark, folder):
    return topics.read_topic_stream(spark, fmt="parquet", path=folder, options={"maxFilesPerTrigger": "1"})


def _key_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_resumes_without_loss_or_repeats(spark, sf001):
    records, parts = _split_topic(spark, sf001)
    incoming = work_path(spark, "incoming")
    table, checkpoint = work_path(spark, "ingested"), work_path(spark, "ckpt")
    for p in parts[:2]:
        _stage(spark, p, incoming)
    jobs.ingest_payment_stream(_stream(spark, incoming), table, checkpoint, available_now=True).awaitTermination()
    first = spark.read.parquet(table).count()
    for p in parts[2:]:
        _stage(spark, p, incoming)
    jobs.ingest_payment_stream(_stream(spark, incoming), table, checkpoint, available_now=True).awaitTermination()
    stored = spark.read.parquet(table)
    expected = topics.decode_records(records)
    cols = ["topic", "partition", "offset", "tx_id", "amount", "status"]
    assert 0 < first < stored.count()
    assert _key_rows(stored, cols) == _key_rows(expected, cols)


def test_decode_stream_equals_batch(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "payment_messages.parquet"))
    out, ckpt = work_path(spark, "decoded"), work_path(spark, "ckpt")
    stream = topics.read_topic_stream(spark, fmt="parquet", path=sf001,
                                      options={"pathGlobFilter": "payment_messages.parquet"})
    jobs.emit_decoded(stream, ckpt, sink="parquet", path=out, available_now=True).awaitTermination()
    cols = ["tx_id", "user_id", "merchant_id", "amount", "currency", "status", "failure_reason", "payment_method"]
    got = spark.read.parquet(out)
    assert got.columns == cols
    assert _key_rows(got.fillna("~"), cols) == _key_rows(topics.decode_records(records, False).fillna("~"), cols)


def test_dedupe_keeps_earliest_even_when_late(spark, sf001):
    records, parts = _split_topic(spark, sf001)
    incoming, log, ckpt = work_path(spark, "incoming"), work_path(spark, "log"), work_path(spark, "ckpt")
    # Arrival order differs from time order: the last part arrives first.
    for batch in (parts[3:], parts[:3]):
        for p in batch:
            _stage(spark, p, incoming)
        agg = jobs.first_message_per_id(_stream(spark, incoming))
        jobs.run_update_log(agg, log, ckpt, available_now=True).awaitTermination()
    got = jobs.latest_from_log(spark, log, ["tx_id"], agg.schema)
    decoded = topics.decode_records(records).where(F.col("tx_id").isNotNull())
    w = Window.partitionBy("tx_id").orderBy("timestamp", "partition", "offset")
    want = decoded.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    cols = ["tx_id", "partition", "offset", "timestamp", "amount"]
    assert got.count() == want.count() == decoded.select("tx_id").distinct().count()
    assert _key_rows(got, cols) == _key_rows(want, cols)


def test_merchant_window_counts_equal_batch(spark, sf001):
    records, parts = _split_topic(spark, sf001)
    incoming, log, ckpt = work_path(spark, "incoming"), work_path(spark, "log"), work_path(spark, "ckpt")
    for p in parts:
        _stage(spark, p, incoming)
    agg = jobs.merchant_window_counts(_stream(spark, incoming))
    jobs.run_update_log(agg, log, ckpt, available_now=True).awaitTermination()
    got = jobs.latest_from_log(spark, log, ["window_start", "merchant_id"], agg.schema)
    decoded = topics.decode_records(records)
    want = decoded.groupBy(F.window("timestamp", "10 minutes").alias("w"), "merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")).select(
        F.col("w.start"), "merchant_id", "n", F.round("s", 6))
    got = got.select("window_start", "merchant_id", "message_count", F.round("amount_total", 6))
    assert _key_rows(got.fillna("~"), got.columns) == _key_rows(want.fillna("~"), want.columns)


@pytest.mark.parametrize("threshold", [0.001, 0.01, 100.0])
def test_fraud_alerts_equal_batch(spark, sf001, threshold):
    log, ckpt = work_path(spark, "log"), work_path(spark, "ckpt")
    stream = (spark.readStream.schema(AD_EVENTS).option("pathGlobFilter", "ad_events.parquet").parquet(sf001))
    alerts = jobs.fraud_rate_windows(stream, threshold)
    jobs.run_update_log(alerts, log, ckpt, available_now=True).awaitTermination()
    got = jobs.latest_from_log(spark, log, ["window_start"], alerts.schema)
    clicks = spark.read.parquet(os.path.join(sf001, "ad_events.parquet"))
    want = clicks.groupBy(F.window("click_time", "5 minutes").alias("w")).agg(
        F.count_if(F.col("is_fraud") == 1).alias("n")).where(F.col("n") / 300.0 > threshold).select("w.start", "n")
    assert _key_rows(got, ["window_start", "fraud_count"]) == _key_rows(want, want.columns)


SQL_CASES = [
    ("stream_ingest_payments", stream_jobs.STREAM_INGEST_PAYMENTS_SQL),
    ("stream_decode_payments", stream_jobs.STREAM_DECODE_PAYMENTS_SQL),
    ("stream_dedupe_messages", stream_jobs.STREAM_DEDUPE_MESSAGES_SQL),
    ("stream_merchant_counts", stream_jobs.STREAM_MERCHANT_COUNTS_SQL),
    ("fraud_rate_alerts", stream_jobs.FRAUD_RATE_ALERTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_jobs_match_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(stream_jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_console_sink_emits_every_batch(spark, tiny):
    stream = topics.read_topic_stream(spark, fmt="parquet", path=tiny,
                                      options={"pathGlobFilter": "payment_messages.parquet"})
    query = jobs.emit_decoded(stream, work_path(spark, "console_ckpt"), sink="console", available_now=True)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 160


def test_ingest_into_catalog_table_resumes(spark, sf001):
    records, parts = _split_topic(spark, sf001, parts=2)
    incoming, ckpt = work_path(spark, "incoming"), work_path(spark, "ckpt")
    namespace = f"s_{os.getpid()}_{len(parts)}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{work_path(spark, namespace)}'")
    table = f"{namespace}.payment_records"
    for p in parts:
        _stage(spark, p, incoming)
        jobs.ingest_payment_stream(_stream(spark, incoming), None, ckpt, available_now=True,
                                   table=table).awaitTermination()
    stored = spark.table(table)
    assert stored.count() == records.count()
    assert stored.select("topic", "partition", "offset").distinct().count() == records.count()
