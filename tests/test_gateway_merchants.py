"""Gateway-drop and merchant jobs against SQL statements, plus rerun and order laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysift.operators import merchants as merchant_ops
from paysift.plans import gateway as gw
from paysift.plans import merchants as mjobs
from paysift.session import work_path
from paysift.sources import gateway
from tests.compare import assert_same, duck, spark_rows

CASES = [
    (gw, "fix_timestamps", gw.FIX_TIMESTAMPS_SQL),
    (gw, "conform_schema", gw.CONFORM_SCHEMA_SQL),
    (gw, "ingest_gateway_drops", gw.INGEST_GATEWAY_DROPS_SQL),
    (gw, "incremental_load", gw.INCREMENTAL_LOAD_SQL),
    (mjobs, "upsert_merchants", mjobs.UPSERT_MERCHANTS_SQL),
    (mjobs, "merchant_history", mjobs.MERCHANT_HISTORY_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, module, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(module, name)(spark, data_dir), duck(data_dir), sql)


def test_quarantine_holds_exactly_the_unreadable_lines(spark, odd):
    drops = spark.read.parquet(f"{odd}/gateway_drops.parquet")
    as_of = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    rows, quarantined = gateway.ingest_gateway_drops(drops, as_of, work_path(spark, "raw"), work_path(spark, "q"))
    distinct = drops.select("file_name", "line_no").distinct().count()
    assert rows.count() + quarantined.count() == distinct
    assert quarantined.count() > 0
    assert quarantined.join(rows, ["file_name", "line_no"]).count() == 0


def test_incremental_load_is_idempotent_and_order_free(spark, sf001):
    drops = spark.read.parquet(f"{sf001}/gateway_drops.parquet")
    as_of = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    days = ["2026-04-01", "2026-04-02", "2026-04-03"]
    forward, backward = work_path(spark, "fwd"), work_path(spark, "bwd")
    for day in days:
        gateway.incremental_load(spark, drops, day, as_of, forward, work_path(spark, "q1"))
    for day in reversed(days):
        gateway.incremental_load(spark, drops, day, as_of, backward, work_path(spark, "q2"))
    before = spark_rows(spark.read.parquet(forward))[1]
    assert before == spark_rows(spark.read.parquet(backward))[1]
    gateway.incremental_load(spark, drops, days[1], as_of, forward, work_path(spark, "q1"))
    assert spark_rows(spark.read.parquet(forward))[1] == before
    assert {str(r[0]) for r in spark.read.parquet(forward).select("processing_date").distinct().collect()} == set(days)


def test_upsert_twice_equals_once(spark, odd):
    merchants = spark.read.parquet(f"{odd}/merchants.parquet")
    updates = spark.read.parquet(f"{odd}/merchant_updates.parquet")
    once = merchant_ops.upsert_merchants(merchants, updates)
    twice = merchant_ops.upsert_merchants(once, updates)
    assert spark_rows(once)[1] == spark_rows(twice)[1]
    assert once.count() == once.select("merchant_id").distinct().count()


def test_history_has_one_open_version_per_merchant(spark, odd):
    history = mjobs.merchant_history(spark, odd)
    per = history.groupBy("merchant_id").agg(F.count_if("is_current").alias("open"))
    assert per.where("open <> 1").count() == 0


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_raw_drop_files_round_trip(spark, odd, fmt):
    drops = spark.read.parquet(f"{odd}/gateway_drops.parquet")
    path = work_path(spark, f"drops_{fmt}")
    writer = drops.write.mode("overwrite")
    options = {}
    if fmt == "csv":
        # CSV needs an explicit NULL marker to keep empty text apart from NULL.
        options = {"nullValue": "\\N"}
        (writer.option("header", "true").option("escape", '"').option("nullValue", "\\N")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    else:
        writer.option("ignoreNullFields", "false").json(path)
    back = gateway.read_drop_files(spark, path, fmt, options)
    assert spark_rows(back)[1] == spark_rows(drops)[1]
