"""Physical plans: filters and columns pushed to the scan, no Python evaluation, partial limits."""

import contextlib
import io

import pytest

from paysift.plans import clicks, gateway, merchants, payments


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = [payments.merchant_refund_summary, payments.daily_metrics, payments.quality_report,
        payments.payment_fraud_screen, payments.usd_daily_volume, payments.mask_sensitive,
        payments.derived_attributes, payments.ip_payment_velocity, payments.top_merchants_by_volume,
        payments.user_spend_by_country, gateway.fix_timestamps, gateway.conform_schema,
        merchants.merchant_history, clicks.click_frequency, clicks.click_gap, clicks.clean_clicks]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_refund_filters_reach_the_scan(spark, sf001):
    plan = plan_of(payments.merchant_refund_summary(spark, sf001))
    assert "EqualTo(status,REFUNDED)" in plan and "IsNull(reason_code)" in plan
    assert "ReadSchema: struct<merchant_id:string,amount:decimal(12,2),status:string,reason_code:string>" in plan


def test_average_reads_only_amount(spark, sf001):
    plan = plan_of(payments.average_amount(spark, sf001))
    assert "ReadSchema: struct<amount:decimal(12,2)>" in plan


def test_current_versions_limit_before_shuffle(spark, sf001):
    plan = plan_of(payments.latest_payment_state(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("Exchange") < tree.rindex("WindowGroupLimit")


def test_catalog_join_is_broadcast(spark, sf001):
    plan = plan_of(payments.join_method_catalog(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_aggregates_are_partial_before_shuffle(spark, sf001):
    tree = plan_of(payments.user_totals(spark, sf001)).split("\n\n")[0]
    assert tree.count("HashAggregate") == 2


def test_reads_of_one_day_touch_one_partition(spark, tiny):
    import datetime as dt

    from pyspark.sql import functions as F

    from paysift.session import work_path

    path = work_path(spark, "index_pruning")
    payments.payment_index(spark, tiny, path=path)
    one_day = spark.read.parquet(path).where(F.col("payment_date") == F.lit(dt.date(2026, 4, 1)))
    plan = plan_of(one_day)
    assert "PartitionFilters: [isnotnull(payment_date" in plan and "(payment_date" in plan
