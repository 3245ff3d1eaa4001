"""Small built-row cases: filters, SQL over views and folder writes."""

from decimal import Decimal

from paysift.operators import payments as ops
from paysift.session import work_path
from paysift.sources import sinks


def test_status_filter_keeps_completed_rows(spark):
    df = spark.createDataFrame([("t1", Decimal("10.50"), "COMPLETED"), ("t2", Decimal("200.00"), "COMPLETED"),
                                ("t3", Decimal("55.00"), "PENDING"), ("t4", Decimal("1.00"), None),
                                ("t5", Decimal("2.00"), "Completed")],
                               "transaction_id string, amount decimal(12,2), status string")
    got = sorted(r[0] for r in ops.completed_payments(df).collect())
    assert got == ["t1", "t2"]


def test_amount_threshold_parameter(spark):
    df = spark.createDataFrame([("a", "u1", Decimal("29.99")), ("b", "u2", Decimal("15.50")),
                                ("c", "u3", Decimal("42.00")), ("d", "u4", None), ("e", "u5", Decimal("20.00"))],
                               "transaction_id string, user_id string, amount decimal(12,2)")
    got = {r[0]: r[3] for r in ops.amount_threshold(df, 20).collect()}
    assert got == {"a": Decimal("59.98"), "c": Decimal("84.00")}


def test_sql_over_a_view_and_its_replacement(spark, tiny):
    import os

    from paysift.plans.payments import sql_over_view

    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, letter string")
    first.createOrReplaceTempView("letters")
    assert [r[0] for r in spark.sql("SELECT id FROM letters WHERE letter = 'a'").collect()] == [1]
    spark.createDataFrame([(3, "a")], "id int, letter string").createOrReplaceTempView("letters")
    assert [r[0] for r in spark.sql("SELECT id FROM letters WHERE letter = 'a'").collect()] == [3]
    counted = sql_over_view(spark, tiny, view="pay_view", statement="SELECT count(*) AS n FROM pay_view")
    assert counted.first()["n"] == spark.read.parquet(os.path.join(tiny, "payments.parquet")).count()


def test_written_folder_is_not_empty(spark):
    import os

    path = work_path(spark, "written")
    sinks.overwrite_parquet(spark.createDataFrame([(1, "credit", 10.0), (2, "debit", 20.0)],
                                                  "id int, type string, amount double"), path)
    local = path.replace("file:", "")
    assert any(name.endswith(".parquet") for name in os.listdir(local))
    assert spark.read.parquet(path).count() == 2


def test_drop_declined_switch(spark):
    df = spark.createDataFrame([("a", "DECLINED"), ("b", "declined\t"), ("c", None), ("d", "COMPLETED")],
                               "transaction_id string, status string")
    assert sorted(r[0] for r in ops.drop_declined(df).collect()) == ["b", "c", "d"]
    assert ops.drop_declined(df, enabled=False).count() == 4


def test_metrics_runs_append_and_return_their_own_records(spark, tiny):
    from paysift.plans.payments import dataset_metrics

    path = work_path(spark, "metrics_table")
    first = dataset_metrics(spark, tiny, metrics_path=path)
    second = dataset_metrics(spark, tiny, metrics_path=path)
    assert first.count() == second.count() == 3
    assert spark.read.parquet(path).count() == 6


def test_stamps_share_one_value_per_run(spark, tiny):
    import datetime as dt

    from pyspark.sql import functions as F

    from paysift.plans.payments import stamp_ingested_at, stamp_processing_date

    stamped = stamp_ingested_at(spark, tiny)
    assert stamped.select("ingested_at").distinct().count() == 1
    fixed = stamp_ingested_at(spark, tiny, as_of=dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    assert fixed.select(F.date_format("ingested_at", "yyyy-MM-dd")).distinct().collect()[0][0] == "2026-06-01"
    dated = stamp_processing_date(spark, tiny, run_date=dt.date(2026, 6, 1))
    assert [r[0] for r in dated.select("processing_date").distinct().collect()] == ["2026-06-01"]
    today = stamp_processing_date(spark, tiny).select("processing_date").distinct().collect()
    assert len(today) == 1 and today[0][0] == dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
