"""Jobs on a few made-up rows, with their results written out by hand.

The payments hold a repeated row, two versions of one payment, a guest, missing merchants, amounts
and statuses, and references to a merchant and a user that do not exist.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from paysift.operators import clicks
from paysift.plans import merchants, payments
from paysift.schemas import MERCHANTS, PAYMENTS, USERS
from tests.compare import spark_rows

UTC = dt.timezone.utc


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def payment(transaction_id, user, merchant, amount, currency, status, reason, method, paid, recorded, agent=None):
    return (transaction_id, user, merchant, amount and D(amount), currency, status, reason, method, paid, recorded, None, None, agent)


FIRST = payment("t1", "U1", "M1", "550.00", "USD", "completed", None, "CREDIT_CARD", at(2, 23, 30), at(2, 23, 31), "Mobile X")
PAYMENT_ROWS = [
    FIRST, FIRST,
    payment("t2", None, "M2", "100.00", "EUR", "DECLINED", "ExpiredCard", "PAYPAL", at(3), at(3, 0, 1)),
    payment("t3", "U9", "M9", None, "USD", "PENDING", None, "BANK_TRANSFER", at(3, 12), at(3, 12)),
    payment("t3", "U9", "M1", "50.00", "USD", " Complete ", None, None, at(3, 12), at(4)),
    payment("t4", "U1", None, "-5.00", None, None, None, None, at(3, 13), at(3, 13))]
JOINED = dt.date(2025, 1, 1)
SHOP = ("M1", "Ünï Shop", "ACTIVE", "RETAIL", D("3.0"), "US", JOINED, None)
MERCHANT_ROWS = [SHOP, ("M2", "B", "INACTIVE", "TRAVEL", None, "GB", JOINED, None), ("M3", None, " Active ", None, D("9.9"), None, JOINED, "x")]
SUSPENDED = ("M1", None, "SUSPENDED", "RETAIL", D("4.0"), "US", JOINED, None, at(5))
UPDATE_ROWS = [SUSPENDED, SUSPENDED, ("M7", "New", "ACTIVE", None, None, None, JOINED, None, at(6))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("written")
    methods = [("CREDIT_CARD", "Card", 290), ("PAYPAL", "PayPal", 349), ("GIFT_CARD", "Gift", 0)]
    for name, rows, schema in [
            ("payments", PAYMENT_ROWS, PAYMENTS), ("merchants", MERCHANT_ROWS, MERCHANTS),
            ("merchant_updates", UPDATE_ROWS, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MERCHANTS) + ", updated_at timestamp"),
            ("app_users", [("U1", "Ann", "ann@x.example", None, "US", JOINED), ("U2", "Bo", None, None, None, JOINED)], USERS),
            ("payment_methods", methods, "payment_method string, description string, fee_bps int")]:
        spark.createDataFrame(rows, schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


MERCHANT_FIELDS = ("Ünï Shop", D("3.0"), True)
USER_FIELDS = ("Ann", "ann@x.example", "US", JOINED)


@pytest.mark.parametrize("job, expected", [
    (payments.active_merchants, [SHOP]),
    (payments.join_method_catalog, [(6, 3)]),
    (payments.active_merchant_payments, [FIRST, FIRST, PAYMENT_ROWS[4]]),
    (payments.join_merchants, [
        ("t1", "M1", D("550.00"), "completed", *MERCHANT_FIELDS), ("t1", "M1", D("550.00"), "completed", *MERCHANT_FIELDS),
        ("t2", "M2", D("100.00"), "DECLINED", "B", None, False), ("t3", "M9", None, "PENDING", None, None, None),
        ("t3", "M1", D("50.00"), " Complete ", *MERCHANT_FIELDS), ("t4", None, D("-5.00"), None, None, None, None)]),
    (payments.join_users, [
        ("t1", "U1", D("550.00"), *USER_FIELDS), ("t1", "U1", D("550.00"), *USER_FIELDS), ("t2", None, D("100.00"), None, None, None, None),
        ("t3", "U9", None, None, None, None, None), ("t3", "U9", D("50.00"), None, None, None, None), ("t4", "U1", D("-5.00"), *USER_FIELDS)]),
    (payments.row_count, [(6,)]),
    (payments.large_payment_stats, [(2, 1100.0)]),
    (payments.repartitioned_total, [(D("1245.00"),)]),
    (payments.average_amount, [(249.0,)]),
    (payments.daily_metrics, [
        (dt.date(2026, 3, 2), "COMPLETED", "USD", 1, D("550.00")), (dt.date(2026, 3, 3), "DECLINED", "EUR", 1, D("100.00")),
        (dt.date(2026, 3, 3), "COMPLETED", "USD", 1, D("50.00")), (dt.date(2026, 3, 3), None, None, 1, D("-5.00"))]),
    # Rows, payments, repeated rows; merchants missing, unknown; users missing, unknown; unknown status; amounts missing, not positive.
    (payments.quality_report, [(6, 4, 1, 1, 1, 1, 2, 1, 1, 1)]),
])
def test_job(spark, folder, job, expected):
    assert sorted(map(str, spark_rows(job(spark, folder)))) == sorted(map(str, spark_rows(spark.createDataFrame(expected, job(spark, folder).schema))))


def test_risk_level(spark, folder):
    # 3.0 for the merchant, 5.50 for the amount and 0.5 for the card are over 8.
    found = payments.risk_level(spark, folder)
    levels = sorted((r.transaction_id, r[found.columns[-1]] or "") for r in found.collect())
    assert levels == [("t1", "HIGH"), ("t1", "HIGH"), ("t2", ""), ("t3", ""), ("t3", "LOW"), ("t4", "")]


def test_payment_index(spark, folder):
    found = {r.transaction_id: r for r in payments.payment_index(spark, folder).collect()}
    assert set(found) == {"t1", "t3"}  # t2 was declined, and t4 has no merchant
    first, third = found["t1"], found["t3"]
    assert (first.merchant_id, first.user_id, first.status, first.amount, first.merchant_name, first.merchant_active_flag,
            first.combined_risk_level) == ("M1", "U1", "COMPLETED", D("550.00"), "Ünï Shop", True, "HIGH")
    assert (third.merchant_id, third.user_id, third.status, third.amount, third.combined_risk_level) == ("M1", "U9", "COMPLETED", D("50.00"), "LOW")
    assert first.any_other_derived == {"source": "MOBILE", "region": "US", "merchant_category": "RETAIL", "amount_band": "LARGE"}
    assert third.any_other_derived == {"region": "US", "merchant_category": "RETAIL", "amount_band": "SMALL"}


def test_merchant_history(spark, folder):
    found = merchants.merchant_history(spark, folder).selectExpr(
        "merchant_id", "status", "day(valid_from)", "day(valid_to)", "is_current").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("M1", "ACTIVE", None, 5, False), ("M1", "SUSPENDED", 5, None, True), ("M2", "INACTIVE", None, None, True),
        ("M3", " Active ", None, None, True), ("M7", "ACTIVE", 6, None, True)]))


def test_click_times_and_weights(spark):
    # 1 March 2026 was a Sunday.
    rows = spark.createDataFrame([("a", at(1, 0, 30), 1), ("b", at(7, 23, 59), 0), ("b", at(7, 23, 59), 0), ("c", None, None)],
                                 "event_id string, click_time timestamp, is_fraud long")
    assert sorted(map(str, map(tuple, clicks.click_time_features(rows).collect()))) == sorted(map(str, [("a", 0, 1), ("b", 23, 7), ("b", 23, 7), ("c", None, None)]))
    assert sorted(map(str, map(tuple, clicks.balance_classes(rows).collect()))) == sorted(map(str, [("a", 1, 5.0), ("b", 0, 1.0), ("b", 0, 1.0), ("c", None, 1.0)]))
