"""Reports on hand-written rows with hand-counted results. All payments and clicks are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from paysift.operators import reports, summaries
from paysift.sources.gateway import type_drops

PAYMENT = ("transaction_id string, merchant_id string, amount decimal(12,2), currency string, status string, "
           "payment_method string, transaction_ts timestamp, created_at timestamp, user_id string, reason_code string")


def at(day, hour=12, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def payment(key, merchant="M1", amount="100.00", currency="USD", status="COMPLETED", method="CARD", day=2, created=None,
            user="U1", reason=None):
    return key, merchant, amount and D(amount), currency, status, method, at(day), created or at(day, 13), user, reason


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([("USD", dt.date(2026, 3, 2), D("1")), ("EUR", dt.date(2026, 3, 2), D("1.105"))],
                                 "currency string, rate_date date, usd_rate decimal(12,6)")


@pytest.fixture(scope="module")
def methods(spark):
    return spark.createDataFrame([("CARD", 250)], "payment_method string, fee_bps int")


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=str)


def test_settlement(spark, rates, methods):
    table = spark.createDataFrame([
        payment("sale"), payment("euro", amount="10.01", currency="EUR"), payment("no fee", amount="5.00", method="CASH"),
        payment("returned", created=at(2, 13)), payment("returned", status="Refunded", created=at(3)),
        payment("no rate", day=5, amount="7.00"), payment("other", currency="NZD", amount="3.00"),
        payment("open", status="PENDING"), payment("none", amount=None), payment("no merchant", merchant=None)], PAYMENT)
    day, later = dt.date(2026, 3, 2), dt.date(2026, 3, 5)
    # 100 + 5 + 11.06 completed; fees 2.50 and 0.25 EUR = 0.28 USD; the refund is not taken off again.
    assert rows(reports.settlement_in_usd(table, methods, rates)) == sorted([
        ("M1", day, True, "USD", D("116.06"), D("100.00"), D("2.78"), D("113.28")),
        ("M1", day, False, "NZD", D("3.00"), D("0.00"), D("0.08"), D("2.92")),
        ("M1", later, False, "USD", D("7.00"), D("0.00"), D("0.18"), D("6.82"))], key=str)
    own = summaries.merchant_daily_settlement(table, methods).where("currency = 'EUR'")
    assert rows(own, "completed_amount", "refunded_amount", "fee_amount", "net_amount") == [
        (D("10.01"), D("0.00"), D("0.25"), D("9.76"))]


def test_refund_summary(spark):
    table = spark.createDataFrame([
        payment("a", status="REFUNDED", amount="10.00"), payment("b", status="REFUNDED", amount="20.00"),
        payment("c", status="REFUNDED", reason="None"), payment("d", status="refunded"), payment("e"),
        payment("f", merchant=None, status="REFUNDED", amount=None)], PAYMENT)
    assert rows(summaries.merchant_refund_summary(table), "merchant_id", "avg_spend", "transaction_count",
                "sum_amount_per_merchant") == [("M1", 15.0, 2, D("30.00")), (None, None, 1, None)]


def test_thresholds(spark):
    merchants = spark.createDataFrame([("M1", "n", "ACTIVE", "x", D("5.0"), "US")],
                                      "merchant_id string, merchant_name string, status string, industry string, "
                                      "risk_score decimal(3,1), country_code string")
    table = spark.createDataFrame([
        payment("6", amount="100.00"), payment("8", amount="300.00"), payment("rule", amount="1.00", status="FAILED", reason="ExpiredCard"),
        payment("unknown", merchant="M9", amount="9999.00"), payment("no status", status=None, amount="900.00")], PAYMENT)
    assert rows(reports.fraud_threshold_report(table, merchants, ["5.5", "8.0"])) == [
        (D("5.50"), 3, 0.6, D("401.00"), 2), (D("8.00"), 1, 0.2, D("1.00"), 0)]
    assert rows(reports.fraud_threshold_report(table.limit(0), merchants, ["8.0"])) == [(D("8.00"), 0, None, None, 0)]


def test_file_audit(spark):
    def line(file, number, amount, time):
        return ("2026-03-01", file, number, "t", "u", "m", amount, "USD", "ok", None, "CARD", time, None, None, None)

    drops = spark.createDataFrame([
        line("a", 1, "1.50", "2026-03-01T00:00:00Z"), line("a", 1, "1.50", "2026-03-01T00:00:00Z"), line("a", 4, "x", "never"),
        line("a", 3, None, " "), line("b", -1, "2", "N/A")],
        "drop_date string, file_name string, line_no int, txnId string, userRef string, merchantRef string, amt string, ccy string, "
        "state string, reason string, method string, eventTime string, clientIp string, deviceId string, userAgent string")
    assert rows(reports.gateway_file_audit(drops, type_drops(drops, at(1)))) == [
        ("a", 4, 3, 1, 1, 1, 1, 2, D("1.50")), ("b", 1, 1, 0, 1, 0, 1, 0, None)]


def test_transitions(spark):
    table = spark.createDataFrame([
        payment("a", status="PENDING", created=at(2, 0)), payment("a", status="pending ", created=at(2, 0)),
        payment("a", status="complete", created=at(2, 1)), payment("a", status=None, created=at(2, 3)),
        payment("b", status="PENDING", created=at(2, 0)), payment("b", status="COMPLETED", created=at(2, 3)), payment("c")], PAYMENT)
    assert rows(reports.payment_status_transitions(table)) == [
        ("COMPLETED", None, 1, 7200.0, 7200.0), ("PENDING", "COMPLETED", 2, 7200.0, 10800.0)]


def test_regions(spark, rates):
    places = spark.createDataFrame([("L1", "US", "North", "Ayton"), ("L2", "US", None, "Ayton")],
                                   "location_id string, country string, region string, city string")
    based = spark.createDataFrame([("M1", "L1"), ("M2", "L2"), ("M3", "L9")], "merchant_id string, location_id string")
    table = spark.createDataFrame([payment("a"), payment("b", amount="1.00"), payment("c", merchant="M2", currency="NZD"),
                                   payment("d", merchant="M3"), payment("e", merchant=None), payment("f", status="FAILED")], PAYMENT)
    found = rows(reports.regional_sales_report(table, based, places, rates))
    assert found == sorted([
        ("total", None, None, None, 5, 3, D("301.00"), 1), ("country", "US", None, None, 3, 2, D("101.00"), 1),
        ("country", None, None, None, 2, 1, D("200.00"), 0), ("region", "US", "North", None, 2, 1, D("101.00"), 0),
        ("region", "US", None, None, 1, 1, None, 1), ("region", None, None, None, 2, 1, D("200.00"), 0),
        ("city", "US", "North", "Ayton", 2, 1, D("101.00"), 0), ("city", "US", None, "Ayton", 1, 1, None, 1),
        ("city", None, None, None, 2, 1, D("200.00"), 0)], key=str)
    assert reports.regional_sales_report(table.limit(0), based, places, rates).count() == 0


def test_facts_keep_the_merchant_of_the_time(spark, rates):
    merchant = ("merchant_id string, merchant_name string, status string, industry string, risk_score decimal(3,1), "
                "country_code string, onboard_date date, extra_metadata string")
    base = spark.createDataFrame([("M1", "n", "ACTIVE", "old", D("1.0"), "US", dt.date(2020, 1, 1), None)], merchant)
    feed = spark.createDataFrame([
        ("M1", "n", "ACTIVE", "new", D("2.0"), "US", dt.date(2020, 1, 1), None, at(3)),
        ("M2", "n", "ACTIVE", "late", D("3.0"), "GB", dt.date(2020, 1, 1), None, at(4))], merchant + ", updated_at timestamp")
    users = spark.createDataFrame([("U1", "NZ")], "user_id string, country string")
    table = spark.createDataFrame([payment("before"), payment("moment", day=3), payment("too early", merchant="M2", user=None),
                                   payment("after", merchant="M2", day=5, user="U9")], PAYMENT)
    assert rows(reports.payment_facts(table, base, feed, users, rates), "transaction_id", "industry", "user_country", "amount_usd") == sorted([
        ("before", "old", "NZ", D("100.00")), ("moment", "new", "NZ", None), ("too early", None, None, D("100.00")),
        ("after", "late", None, None)], key=str)
    # Current versions are found once, with a limit before and one after the shuffle.
    plan = reports.payment_facts(table, base, feed, users, rates)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_drift(spark):
    def click(key, group, day):
        return key, 1, group, "exact", at(day), "Mozilla", 0

    clicks = spark.createDataFrame([click("1", "a", 2), click("2", "b", 2), click("3", "a", 9), click("4", "a", 15), click("5", "c", 16)],
                                   "event_id string, campaign_id long, ad_group string, keyword_type string, click_time timestamp, "
                                   "user_agent string, is_fraud long")
    parts = spark.createDataFrame([(str(k), "train" if k < 3 else "test") for k in range(1, 6)], "event_id string, split string")
    report = reports.click_drift_report(clicks, parts)
    assert rows(report.where("feature = 'ad_group'"), "week_start", "row_count", "drift") == [
        (dt.date(2026, 3, 16), 1, 1.0), (dt.date(2026, 3, 9), 2, 0.5)]
    assert {r.drift for r in report.where("feature = 'keyword_type'").collect()} == {0.0}
    untrained = reports.click_drift_report(clicks, parts.withColumn("split", parts.split.substr(9, 1)))
    assert {r.drift for r in untrained.collect()} == {None}
