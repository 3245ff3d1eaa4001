"""Payment jobs against their SQL statements on the sample tables and the odd-row tables."""

import pytest

from paysift.plans import payments as jobs
from tests.compare import assert_same, duck

CASES = [
    ("completed_payments", jobs.COMPLETED_PAYMENTS_SQL),
    ("plain_refunds", jobs.PLAIN_REFUNDS_SQL),
    ("amount_threshold", jobs.AMOUNT_THRESHOLD_SQL),
    ("drop_declined", jobs.DROP_DECLINED_SQL),
    ("active_merchants", jobs.ACTIVE_MERCHANTS_SQL),
    ("sql_over_view", jobs.SQL_OVER_VIEW_SQL),
    ("join_method_catalog", jobs.JOIN_METHOD_CATALOG_SQL),
    ("active_merchant_payments", jobs.ACTIVE_MERCHANT_PAYMENTS_SQL),
    ("join_merchants", jobs.JOIN_MERCHANTS_SQL),
    ("join_users", jobs.JOIN_USERS_SQL),
    ("convert_currency", jobs.CONVERT_CURRENCY_SQL),
    ("merchant_refund_summary", jobs.MERCHANT_REFUND_SUMMARY_SQL),
    ("row_count", jobs.ROW_COUNT_SQL),
    ("large_payment_stats", jobs.LARGE_PAYMENT_STATS_SQL),
    ("user_totals", jobs.USER_TOTALS_SQL),
    ("distinct_users", jobs.DISTINCT_USERS_SQL),
    ("repartitioned_total", jobs.REPARTITIONED_TOTAL_SQL),
    ("average_amount", jobs.AVERAGE_AMOUNT_SQL),
    ("latest_payment_state", jobs.LATEST_PAYMENT_STATE_SQL),
    ("daily_metrics", jobs.DAILY_METRICS_SQL),
    ("quality_report", jobs.QUALITY_REPORT_SQL),
    ("dataset_metrics", jobs.DATASET_METRICS_SQL),
    ("usd_daily_volume", jobs.USD_DAILY_VOLUME_SQL),
    ("top_merchants_by_volume", jobs.TOP_MERCHANTS_BY_VOLUME_SQL),
    ("refund_rate_by_merchant", jobs.REFUND_RATE_BY_MERCHANT_SQL),
    ("user_spend_by_country", jobs.USER_SPEND_BY_COUNTRY_SQL),
    ("merchant_daily_rolling_volume", jobs.MERCHANT_DAILY_ROLLING_VOLUME_SQL),
    ("late_arrival_report", jobs.LATE_ARRIVAL_REPORT_SQL),
    ("normalize_status", jobs.NORMALIZE_STATUS_SQL),
    ("score_risk", jobs.SCORE_RISK_SQL),
    ("flag_fraud", jobs.FLAG_FRAUD_SQL),
    ("risk_level", jobs.RISK_LEVEL_SQL),
    ("payment_fraud_screen", jobs.PAYMENT_FRAUD_SCREEN_SQL),
    ("classify_device", jobs.CLASSIFY_DEVICE_SQL),
    ("band_amount", jobs.BAND_AMOUNT_SQL),
    ("mask_sensitive", jobs.MASK_SENSITIVE_SQL),
    ("status_message", jobs.STATUS_MESSAGE_SQL),
    ("masked_payment_export", jobs.MASKED_PAYMENT_EXPORT_SQL),
    ("ip_payment_velocity", jobs.IP_PAYMENT_VELOCITY_SQL),
    ("payment_index", jobs.PAYMENT_INDEX_SQL),
    ("derived_attributes", jobs.DERIVED_ATTRIBUTES_SQL),
    ("lowercase_text", jobs.LOWERCASE_TEXT_SQL),
    ("merchant_fraud_exposure", jobs.MERCHANT_FRAUD_EXPOSURE_SQL),
    ("daily_fee_revenue", jobs.DAILY_FEE_REVENUE_SQL),
    ("merchant_daily_settlement", jobs.MERCHANT_DAILY_SETTLEMENT_SQL),
    ("user_signup_conversion", jobs.USER_SIGNUP_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


def test_payment_index_rerun_leaves_table_unchanged(spark, odd):
    from paysift.session import work_path
    from tests.compare import spark_rows

    path = work_path(spark, "index")
    first = spark_rows(jobs.payment_index(spark, odd, path=path))[1]
    second = spark_rows(jobs.payment_index(spark, odd, path=path))[1]
    assert first == second
    dates = {r[0] for r in spark.read.parquet(path).select("payment_date").distinct().collect()}
    assert len(dates) > 1


ZONE_CASES = ["daily_metrics", "usd_daily_volume", "late_arrival_report", "merchant_daily_rolling_volume",
              "payment_index", "convert_currency", "daily_fee_revenue"]


@pytest.mark.parametrize("name", ZONE_CASES)
def test_utc_days_do_not_depend_on_session_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(jobs, name)(spark, sf001)
        assert_same(df, duck(sf001), getattr(jobs, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_payment_index_switches(spark, odd):
    import os

    from pyspark.sql import functions as F

    current = spark.read.parquet(os.path.join(odd, "payments.parquet")).select("transaction_id").distinct().count()
    everything = jobs.payment_index(spark, odd, keep_inactive=True, filter_declined=False)
    assert everything.count() == current
    assert everything.where(~F.col("merchant_active_flag")).count() > 0
    default = jobs.payment_index(spark, odd)
    assert default.where(F.col("status") == "DECLINED").count() == 0
    assert default.where(~F.col("merchant_active_flag")).count() == 0
    assert everything.where(F.col("status") == "DECLINED").count() > 0
