"""Rule expressions on hand-built rows, including blanks, controls and NULLs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysift.functions import messages, rules, timeparse


def _apply(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) if not isinstance(v, tuple) else v for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_normalize_status(spark):
    values = [" complete ", "Completed", "\tdeclined\n", " on hold ", "  ", None, "completed\x00", "Refunded",
              "\x1fpending\x1f", "in progress"]
    got = _apply(spark, values, "s string", rules.normalize_status("s"))
    assert got == ["COMPLETED", "COMPLETED", "DECLINED", "ON HOLD", "", None, "COMPLETED", "REFUNDED",
                   "PENDING", "IN PROGRESS"]


def test_risk_score(spark):
    rows = [(Decimal("123.45"), Decimal("5.4"), "CREDIT_CARD"), (Decimal("0.50"), Decimal("0.0"), "PAYPAL"),
            (Decimal("999.99"), Decimal("10.0"), "APPLE_PAY"), (Decimal("100.00"), Decimal("1.0"), "GOOGLE_PAY"),
            (Decimal("100.00"), Decimal("1.0"), None), (None, Decimal("9.0"), "CREDIT_CARD"),
            (Decimal("900.00"), None, "CREDIT_CARD"), (Decimal("-50.00"), Decimal("1.0"), "credit_card"),
            (Decimal("100.50"), Decimal("0.0"), "BANK_TRANSFER")]
    df = spark.createDataFrame(rows, "a decimal(12,2), r decimal(3,1), m string")
    got = [r[0] for r in df.select(rules.risk_score("a", "r", "m")).collect()]
    assert got == [Decimal("7.13"), Decimal("0.31"), Decimal("20.20"), Decimal("2.20"), Decimal("2.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.50"), Decimal("1.01")]
    assert df.select(rules.risk_score("a", "r", "m")).schema[0].dataType.simpleString() == "decimal(14,2)"


def test_fraud_flag(spark):
    rows = [(Decimal("8.00"), "COMPLETED", None), (Decimal("8.01"), "COMPLETED", None),
            (Decimal("1.00"), "FAILED", "ExpiredCard"), (Decimal("0.00"), "DECLINED", "InsufficientFunds"),
            (Decimal("1.00"), "DECLINED", "LimitExceeded"), (Decimal("1.00"), "DECLINED", None),
            (Decimal("1.00"), "failed", "ExpiredCard"), (None, "FAILED", "ExpiredCard"), (Decimal("9.00"), None, None),
            (Decimal("1.00"), "FAILED", "None")]
    df = spark.createDataFrame(rows, "k decimal(14,2), s string, r string")
    got = [r[0] for r in df.select(rules.fraud_flag("k", "s", "r")).collect()]
    assert got == [False, True, True, True, False, False, False, False, False, False]


def test_device_class(spark):
    values = ["IPHONE", "ExampleBot Android", "Robotics/1.0", "", None, "Mozilla/5.0 (Windows)", "MoBiLe safari"]
    got = _apply(spark, values, "u string", rules.device_class("u"))
    assert got == ["MOBILE", "MOBILE", "BOT", "DESKTOP", None, "DESKTOP", "MOBILE"]


def test_amount_band(spark):
    values = [Decimal(v) if v is not None else None for v in ["-5.00", "9.99", "10.00", "100.00", "499.99", "500.00",
                                                                None, "250000.00"]]
    got = _apply(spark, values, "a decimal(12,2)", rules.amount_band("a"))
    assert got == ["MICRO", "MICRO", "SMALL", "MEDIUM", "MEDIUM", "LARGE", None, "LARGE"]


def test_mask_value(spark):
    # Made-up addresses for the test.
    cases = {"192.168.1.10": "192.168.1.XXX", "999.999.999.9999": "999.999.999.XXX", "1.2.3.4\n": "MASKED",
             "::1": "MASKED", "sam@example.com": "s***@example.com", "s@example.com": "****@example.com",
             "@example.com": "****@example.com", "ab@c@": "a***@c", "": "MASKED", "a@": "MASKED", "@": "MASKED",
             "a@b@c": "MASKED", " a@b.c ": " ***@b.c ", "ab@c\n": "a***@c\n", "élève@école.fr": "é***@école.fr",
             "ab@@": "MASKED", "unknown": "MASKED"}
    values = list(cases) + [None]
    got = _apply(spark, values, "v string", rules.mask_value("v"))
    assert got == list(cases.values()) + [None]


def test_status_message(spark):
    values = ["COMPLETED", "DECLINED", "PENDING", "REFUNDED", None, "completed", ""]
    got = _apply(spark, values, "s string", rules.status_message("s"))
    assert got == ["All good!", "Payment was declined.", "Awaiting further action.", "Unknown status: REFUNDED",
                   "Unknown status: null", "Unknown status: completed", "Unknown status: "]


def test_lower_text_is_idempotent(spark):
    values = ["ACME Corp", "İstanbul Bazaar", "  CafÉ  ", None, "ΣΟΦΙΑ"]
    df = spark.createDataFrame([(v,) for v in values], "n string")
    once = [r[0] for r in df.select(rules.lower_text("n")).collect()]
    twice = [r[0] for r in df.select(rules.lower_text(rules.lower_text("n"))).collect()]
    assert once == twice
    assert once[0] == "acme corp" and once[1] == "i̇stanbul bazaar" and once[3] is None


def test_derived_attributes_drop_nulls(spark):
    df = spark.createDataFrame([("Mozilla", "US", "Retail", Decimal("5.00")), (None, None, None, None)],
                               "ua string, c string, i string, a decimal(12,2)")
    got = [r[0] for r in df.select(rules.derived_attributes(
        rules.device_class("ua"), "c", "i", rules.amount_band("a"))).collect()]
    assert got[0] == {"source": "DESKTOP", "region": "US", "merchant_category": "Retail", "amount_band": "MICRO"}
    assert got[1] == {}


def test_parse_event_time(spark):
    utc = dt.timezone.utc
    at = dt.datetime(2026, 4, 2, 10, 15, 30, tzinfo=utc)
    cases = {"2026-04-02T10:15:30Z": at, "2026-04-02 10:15:30": at, " 2026-04-02T12:15:30+02:00 ": at,
             "2026-04-02T08:15:30-02:00": at, "02/04/2026 10:15:30": at, str(int(at.timestamp())): at,
             "N/A": None, "": None, "2026-02-30 10:00:00": None, "31/02/2026 10:00:00": None,
             "2026-04-02T10:15:30": None, "12345678": None, "2026-04-02 25:00:00": None}
    values = list(cases) + [None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(F.date_format(timeparse.parse_event_time("t"), "yyyy-MM-dd HH:mm:ss")).collect()]
    want = [v.strftime("%Y-%m-%d %H:%M:%S") if v else None for v in cases.values()] + [None]
    assert got == want


def test_parse_amount_text(spark):
    cases = {"12.50": "12.50", "  12.50 ": "12.50", "1,234.50": "1234.50", "12.5": "12.50", "-3": "-3.00",
             "abc": None, "": None, "12.": None, "1,23.00": None, "12.345": None, ".5": None, "1,234,567": "1234567.00"}
    values = list(cases) + [None]
    got = _apply(spark, values, "a string", timeparse.parse_amount_text("a"))
    assert got == [Decimal(v) if v else None for v in cases.values()] + [None]


@pytest.mark.parametrize("payload,expected", [
    ('\n{"tx_id": "t1", "amount": 2.5, "status": " done "}\n\n', ("t1", 2.5, " done ")),
    ('{"tx_id": 7, "amount": "1.5", "status": "x"}', ("7", None, "x")),
    ('{"Amount": 3, "tx_id": "d", "extra": 1}', ("d", None, None)),
    ('{"tx_id": "c"', (None, None, None)),
    ('{"tx_id": "a"} trailing', (None, None, None)),
    ('[{"tx_id": "a"}]', (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
])
def test_decode_message(spark, payload, expected):
    df = spark.createDataFrame([(payload.encode() if payload is not None else None,)], "v binary")
    row = df.select(messages.decode_message("v").alias("m")).select("m.tx_id", "m.amount", "m.status").first()
    assert tuple(row) == expected


def test_encode_then_decode_round_trip(spark):
    rows = [("t1", None, "M1", Decimal("12.30"), "USD", "COMPLETED", None, "PAYPAL"),
            ('q"uote\\', "Ué\n", None, None, None, "\ttab", "None", None)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, merchant_id string, "
                               "amount decimal(12,2), currency string, status string, reason_code string, "
                               "payment_method string")
    encoded = df.select(messages.encode_message().alias("value"))
    assert all('"failure_reason":null' in r[0] or '"failure_reason":"None"' in r[0] for r in encoded.collect())
    decoded = encoded.select(messages.decode_message("value").alias("m")).select("m.*").collect()
    assert [tuple(r) for r in decoded] == [
        ("t1", None, "M1", 12.3, "USD", "COMPLETED", None, "PAYPAL"),
        ('q"uote\\', "Ué\n", None, None, None, "\ttab", "None", None)]
