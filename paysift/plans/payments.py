"""Payment jobs over the stored payments table and its dimensions.

Each job reads the tables it needs from ``data_dir`` and returns a
DataFrame. The ``*_SQL`` constants state the same results in portable SQL
over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from paysift.functions import rules
from paysift.operators import accounts, summaries
from paysift.operators import payments as ops
from paysift.schemas import PAYMENT_COLUMNS
from paysift.sources.tables import load

# Load time used by jobs that stamp their output when no time is given.
DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 0, 0, tzinfo=dt.timezone.utc)

# SQL building blocks (portable to DuckDB).
_STRIP = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_NORM = ("CASE WHEN lower(" + _STRIP + ") IN ('complete', 'completed') THEN 'COMPLETED' "
         "ELSE upper(lower(" + _STRIP + ")) END")
_CURRENT = ("SELECT * FROM payments QUALIFY row_number() OVER "
            "(PARTITION BY transaction_id ORDER BY created_at DESC) = 1")
_UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"
_RISK = ("CASE WHEN {a} IS NULL OR {r} IS NULL THEN CAST(0 AS DECIMAL(14,2)) ELSE CAST("
         "{r} + round({a} * 0.01, 2) + CASE {m} WHEN 'CREDIT_CARD' THEN 0.5 WHEN 'PAYPAL' THEN 0.3 "
         "WHEN 'APPLE_PAY' THEN 0.2 WHEN 'GOOGLE_PAY' THEN 0.2 ELSE 0 END AS DECIMAL(14,2)) END")
_FRAUD = ("CASE WHEN {s} IS NULL THEN false ELSE coalesce(({k}) > 8.0 OR ({s} IN ('FAILED', 'DECLINED') "
          "AND {rc} IN ('InsufficientFunds', 'ExpiredCard')), false) END")
_DEVICE = ("CASE WHEN {u} IS NULL THEN NULL WHEN lower({u}) LIKE '%mobile%' OR lower({u}) LIKE '%iphone%' "
           "OR lower({u}) LIKE '%android%' THEN 'MOBILE' WHEN lower({u}) LIKE '%bot%' THEN 'BOT' "
           "ELSE 'DESKTOP' END")
_BAND = ("CASE WHEN {a} IS NULL THEN NULL WHEN {a} < 10 THEN 'MICRO' WHEN {a} < 100 THEN 'SMALL' "
         "WHEN {a} < 500 THEN 'MEDIUM' ELSE 'LARGE' END")
_MASK = ("CASE WHEN {v} IS NULL THEN NULL "
         "WHEN regexp_full_match({v}, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') "
         "THEN regexp_replace({v}, '\\.[0-9]+$', '.XXX') "
         "WHEN regexp_full_match({v}, '[^@]*@[^@]+@*') THEN CASE "
         "WHEN length(regexp_extract({v}, '^([^@]*)@', 1)) >= 2 "
         "THEN substr({v}, 1, 1) || '***@' || regexp_extract({v}, '^[^@]*@([^@]+)', 1) "
         "ELSE '****@' || regexp_extract({v}, '^[^@]*@([^@]+)', 1) END "
         "ELSE 'MASKED' END")


def _norm(c: str) -> str:
    return _NORM.format(c=c)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "payments")


# --- filters and projections -------------------------------------------------

def completed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with status exactly COMPLETED: id, amount, status."""
    return ops.completed_payments(_payments(spark, data_dir))


COMPLETED_PAYMENTS_SQL = "SELECT transaction_id, amount, status FROM payments WHERE status = 'COMPLETED'"


def plain_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds that carry no reason code, with the fields the refund summary needs."""
    return ops.plain_refunds(_payments(spark, data_dir))


PLAIN_REFUNDS_SQL = ("SELECT transaction_id, merchant_id, currency, status, payment_method, amount, "
                     "reason_code FROM payments WHERE status = 'REFUNDED' AND reason_code IS NULL")


def amount_threshold(spark: SparkSession, data_dir: str, threshold: float | int = 200) -> DataFrame:
    """Payments above ``threshold`` with the doubled amount."""
    return ops.amount_threshold(_payments(spark, data_dir), threshold)


AMOUNT_THRESHOLD_SQL = ("SELECT transaction_id, user_id, amount, CAST(amount * 2 AS DECIMAL(13,2)) AS amount2 "
                        "FROM payments WHERE amount > 200")


def drop_declined(spark: SparkSession, data_dir: str, enabled: bool = True) -> DataFrame:
    """Payments without the rows whose status is exactly DECLINED."""
    return ops.drop_declined(_payments(spark, data_dir), enabled)


DROP_DECLINED_SQL = "SELECT * FROM payments WHERE status IS DISTINCT FROM 'DECLINED'"


def stamp_ingested_at(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Users with the load time added (the run's start unless ``as_of`` is given)."""
    return ops.stamp_ingested_at(load(spark, data_dir, "app_users"), as_of)


def stamp_processing_date(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Merchants with the run date added as yyyy-MM-dd text (today's UTC date by default)."""
    return ops.stamp_processing_date(load(spark, data_dir, "merchants"), run_date)


def active_merchants(spark: SparkSession, data_dir: str, field: str = "status",
                     value: str = "ACTIVE") -> DataFrame:
    """Merchants whose ``field`` equals ``value`` exactly."""
    return ops.active_merchants(load(spark, data_dir, "merchants"), field, value)


ACTIVE_MERCHANTS_SQL = "SELECT * FROM merchants WHERE status = 'ACTIVE'"


def sql_over_view(spark: SparkSession, data_dir: str, view: str = "pay",
                  statement: str = "SELECT payment_method, count(*) AS n FROM pay GROUP BY payment_method") -> DataFrame:
    """Register payments as a temporary view and run a SQL statement over it."""
    _payments(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(statement)


SQL_OVER_VIEW_SQL = "SELECT payment_method, count(*) AS n FROM payments GROUP BY payment_method"


# --- joins ---------------------------------------------------------------------

def join_method_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join payments to the payment-method catalog; count joined and matched rows.

    Spark broadcasts the catalog while its size allows.
    """
    payments = _payments(spark, data_dir).select("payment_method")
    catalog = load(spark, data_dir, "payment_methods").select(
        F.col("payment_method").alias("_pm"), F.lit(True).alias("_matched"))
    joined = payments.join(catalog, payments["payment_method"] == catalog["_pm"], "left")
    return joined.agg(F.count(F.lit(1)).alias("joined_rows"),
                      F.count_if(F.col("_matched").isNotNull()).alias("matched_rows"))


JOIN_METHOD_CATALOG_SQL = ("SELECT count(*) AS joined_rows, count(m.payment_method) AS matched_rows "
                           "FROM payments p LEFT JOIN payment_methods m ON p.payment_method = m.payment_method")


def active_merchant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments made at merchants whose status is exactly ACTIVE."""
    return ops.active_merchant_payments(_payments(spark, data_dir), load(spark, data_dir, "merchants"))


ACTIVE_MERCHANT_PAYMENTS_SQL = ("SELECT * FROM payments p WHERE p.merchant_id IN "
                                "(SELECT merchant_id FROM merchants WHERE status = 'ACTIVE')")


def join_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with merchant name, risk and active flag."""
    return ops.join_merchants(_payments(spark, data_dir), load(spark, data_dir, "merchants"))


JOIN_MERCHANTS_SQL = ("SELECT p.transaction_id, p.merchant_id, p.amount, p.status, m.merchant_name, "
                      "m.risk_score AS merchant_risk, CASE WHEN m.status IS NULL THEN NULL "
                      "ELSE m.status = 'ACTIVE' END AS merchant_active_flag "
                      "FROM payments p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id")


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its user's attributes; guests keep NULLs."""
    return ops.join_users(_payments(spark, data_dir), load(spark, data_dir, "app_users"))


JOIN_USERS_SQL = ("SELECT p.transaction_id, p.user_id, p.amount, u.user_name, u.email, "
                  "u.country AS user_country, u.created_at AS user_created_at "
                  "FROM payments p LEFT JOIN app_users u ON p.user_id = u.user_id")


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the day's USD rate of its currency and the converted amount."""
    out = ops.convert_currency(_payments(spark, data_dir), load(spark, data_dir, "fx_rates"))
    return out.select("transaction_id", "currency", "amount", "usd_rate", "amount_usd")


CONVERT_CURRENCY_SQL = ("SELECT p.transaction_id, p.currency, p.amount, f.usd_rate, "
                        "CAST(round(p.amount * f.usd_rate, 2) AS DECIMAL(20,2)) AS amount_usd "
                        "FROM payments p LEFT JOIN fx_rates f ON p.currency = f.currency AND f.rate_date = "
                        + _UTC_DATE.format(c="p.transaction_ts"))


# --- aggregates ------------------------------------------------------------------

def merchant_refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: average, count and total of refunds that carry no reason code."""
    return summaries.merchant_refund_summary(_payments(spark, data_dir))


MERCHANT_REFUND_SUMMARY_SQL = (
    "SELECT merchant_id, CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_spend, "
    "count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS sum_amount_per_merchant "
    "FROM payments WHERE status = 'REFUNDED' AND reason_code IS NULL GROUP BY merchant_id")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored payment rows."""
    return summaries.row_count(_payments(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM payments"


def large_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean doubled amount of payments above 200, in one pass."""
    return summaries.large_payment_stats(_payments(spark, data_dir))


LARGE_PAYMENT_STATS_SQL = ("SELECT count(*) AS large_count, CAST(sum(amount * 2) AS DOUBLE) / count(amount) "
                           "AS avg_amount2 FROM payments WHERE amount > 200")


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per user; guests form one group."""
    return summaries.user_totals(_payments(spark, data_dir))


USER_TOTALS_SQL = ("SELECT user_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount "
                   "FROM payments GROUP BY user_id")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying users, guests counted as one."""
    return summaries.distinct_users(_payments(spark, data_dir))


DISTINCT_USERS_SQL = "SELECT count(*) AS distinct_users FROM (SELECT DISTINCT user_id FROM payments)"


def repartitioned_total(spark: SparkSession, data_dir: str, partitions: int | None = None,
                        columns: list[str] | None = None) -> DataFrame:
    """Total of all amounts, whatever the redistribution."""
    return summaries.repartitioned_total(_payments(spark, data_dir), partitions, columns)


REPARTITIONED_TOTAL_SQL = "SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount FROM payments"


def average_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payment amount, reading only the amount column."""
    return summaries.average_amount(_payments(spark, data_dir))


AVERAGE_AMOUNT_SQL = "SELECT CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amt FROM payments"


def latest_payment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently recorded version of each transaction, unchanged."""
    return ops.current_versions(_payments(spark, data_dir).select(*PAYMENT_COLUMNS))


LATEST_PAYMENT_STATE_SQL = _CURRENT


def daily_metrics(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Count and total per UTC day, normalized status and currency, over current versions.

    Stored as a table partitioned by metric_date, replaced as a whole, and read back.
    """
    from paysift.session import work_path
    from paysift.sources.sinks import write_partitioned

    metrics = summaries.daily_metrics(_payments(spark, data_dir))
    target = path or work_path(spark, "daily_metrics")
    write_partitioned(metrics, target, ["metric_date"])
    return spark.read.schema(metrics.schema).parquet(target).select(*metrics.columns)


DAILY_METRICS_SQL = (
    "SELECT " + _UTC_DATE.format(c="transaction_ts") + " AS metric_date, " + _norm("status")
    + " AS status, currency, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount "
    "FROM (" + _CURRENT + ") GROUP BY 1, 2, 3")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count and quality checks over the payment table."""
    return summaries.quality_report(_payments(spark, data_dir), load(spark, data_dir, "merchants"),
                                    load(spark, data_dir, "app_users"))


QUALITY_REPORT_SQL = (
    "SELECT count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_transactions, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS repeated_rows, "
    "count(*) FILTER (WHERE merchant_id IS NULL) AS null_merchant, "
    "count(*) FILTER (WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants)) "
    "AS orphan_merchant, "
    "count(*) FILTER (WHERE user_id IS NULL) AS null_user, "
    "count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)) AS orphan_user, "
    "count(*) FILTER (WHERE coalesce(CASE WHEN upper(" + _STRIP.format(c="status") + ") = 'COMPLETE' "
    "THEN 'COMPLETED' ELSE upper(" + _STRIP.format(c="status") + ") END "
    "NOT IN ('COMPLETED', 'PENDING', 'DECLINED', 'FAILED', 'REFUNDED'), true)) AS unknown_status, "
    "count(*) FILTER (WHERE amount IS NULL) AS null_amount, "
    "count(*) FILTER (WHERE amount <= 0) AS non_positive_amount FROM payments")


def dataset_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    metrics_path: str | None = None) -> DataFrame:
    """One metrics record each for payments, merchants and app_users, appended to a metrics table.

    Returns this run's three records; earlier runs' records stay in the table.
    """
    from paysift.session import work_path

    tables = {name: load(spark, data_dir, name) for name in ("payments", "merchants", "app_users")}
    records = summaries.dataset_metrics(tables, as_of, {"payments": "amount"})
    target = metrics_path or work_path(spark, "metrics")
    records.write.mode("append").parquet(target)
    return records


DATASET_METRICS_SQL = (
    "SELECT 'payments' AS datasetName, count(*) AS recordCount, CAST(sum(amount) AS DOUBLE) AS totalAmount, "
    "TIMESTAMPTZ '2026-06-30 00:00:00+00' AS processingTimestamp FROM payments UNION ALL "
    "SELECT 'merchants', count(*), CAST(NULL AS DOUBLE), TIMESTAMPTZ '2026-06-30 00:00:00+00' FROM merchants "
    "UNION ALL SELECT 'app_users', count(*), CAST(NULL AS DOUBLE), TIMESTAMPTZ '2026-06-30 00:00:00+00' "
    "FROM app_users")


def usd_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD volume of current payments at each day's rate."""
    return summaries.usd_daily_volume(_payments(spark, data_dir), load(spark, data_dir, "fx_rates"))


USD_DAILY_VOLUME_SQL = (
    "SELECT " + _UTC_DATE.format(c="p.transaction_ts") + " AS metric_date, "
    "count(*) FILTER (WHERE p.amount IS NOT NULL AND f.usd_rate IS NOT NULL) AS converted_count, "
    "count(*) FILTER (WHERE p.amount IS NOT NULL AND f.usd_rate IS NULL) AS unconverted_count, "
    "CAST(sum(round(p.amount * f.usd_rate, 2)) AS DECIMAL(22,2)) AS usd_total "
    "FROM (" + _CURRENT + ") p LEFT JOIN fx_rates f ON p.currency = f.currency AND f.rate_date = "
    + _UTC_DATE.format(c="p.transaction_ts") + " GROUP BY 1")


def top_merchants_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest completed volume, ranked."""
    return summaries.top_merchants_by_volume(_payments(spark, data_dir), load(spark, data_dir, "merchants"), k)


TOP_MERCHANTS_BY_VOLUME_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY v.volume DESC, v.merchant_id) AS INTEGER) AS rank, v.merchant_id, "
    "m.merchant_name, v.volume, v.payment_count FROM (SELECT merchant_id, CAST(sum(amount) AS DECIMAL(22,2)) "
    "AS volume, count(*) AS payment_count FROM (" + _CURRENT + ") WHERE upper(" + _STRIP.format(c="status")
    + ") IN ('COMPLETED', 'COMPLETE') AND merchant_id IS NOT NULL AND amount IS NOT NULL GROUP BY merchant_id "
    "ORDER BY volume DESC, merchant_id LIMIT 10) v LEFT JOIN merchants m ON v.merchant_id = m.merchant_id")


def refund_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each merchant's current payments that end refunded, with industry."""
    return summaries.refund_rate_by_merchant(_payments(spark, data_dir), load(spark, data_dir, "merchants"))


REFUND_RATE_BY_MERCHANT_SQL = (
    "SELECT c.merchant_id, m.industry, count(*) AS payment_count, "
    "count(*) FILTER (WHERE " + _norm("c.status") + " = 'REFUNDED') AS refund_count, "
    "CAST(count(*) FILTER (WHERE " + _norm("c.status") + " = 'REFUNDED') AS DOUBLE) / count(*) AS refund_rate "
    "FROM (" + _CURRENT + ") c LEFT JOIN merchants m ON c.merchant_id = m.merchant_id "
    "WHERE c.merchant_id IS NOT NULL GROUP BY c.merchant_id, m.industry")


def user_spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed spending per user country and currency."""
    return summaries.user_spend_by_country(_payments(spark, data_dir), load(spark, data_dir, "app_users"))


USER_SPEND_BY_COUNTRY_SQL = (
    "SELECT u.country, c.currency, count(*) AS payment_count, count(DISTINCT c.user_id) AS distinct_users, "
    "CAST(sum(c.amount) AS DECIMAL(22,2)) AS total_amount FROM (" + _CURRENT + ") c "
    "LEFT JOIN app_users u ON c.user_id = u.user_id WHERE " + _norm("c.status") + " = 'COMPLETED' "
    "GROUP BY u.country, c.currency")


def merchant_daily_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and day: volume and trailing seven-day total."""
    return summaries.merchant_daily_rolling_volume(_payments(spark, data_dir))


MERCHANT_DAILY_ROLLING_VOLUME_SQL = (
    "WITH d AS (SELECT merchant_id, " + _UTC_DATE.format(c="transaction_ts") + " AS metric_date, "
    "sum(amount) AS day_amount FROM (" + _CURRENT + ") WHERE merchant_id IS NOT NULL AND amount IS NOT NULL "
    "GROUP BY 1, 2) SELECT a.merchant_id, a.metric_date, CAST(a.day_amount AS DECIMAL(22,2)) AS day_amount, "
    "CAST(sum(b.day_amount) AS DECIMAL(22,2)) AS rolling_7d_amount FROM d a JOIN d b "
    "ON a.merchant_id = b.merchant_id AND b.metric_date BETWEEN a.metric_date - 6 AND a.metric_date "
    "GROUP BY a.merchant_id, a.metric_date, a.day_amount")


def late_arrival_report(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Rows, late rows and largest recording delay per UTC day of payment."""
    return summaries.late_arrival_report(_payments(spark, data_dir), lateness_seconds)


LATE_ARRIVAL_REPORT_SQL = (
    "SELECT " + _UTC_DATE.format(c="transaction_ts") + " AS metric_date, count(*) AS row_count, "
    "count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(transaction_ts) > 3600000000) AS late_count, "
    "max((epoch_us(created_at) - epoch_us(transaction_ts)) / 1000000.0) AS max_delay_seconds "
    "FROM payments GROUP BY 1")


def approx_distinct_users_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying users per merchant."""
    return summaries.approx_distinct_users_per_merchant(_payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amount per currency."""
    return summaries.approx_amount_quantiles(_payments(spark, data_dir))


# --- rules -------------------------------------------------------------------------

def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment's status in canonical upper-case form."""
    return _payments(spark, data_dir).select(
        "transaction_id", "status", rules.normalize_status("status").alias("status_norm"))


NORMALIZE_STATUS_SQL = "SELECT transaction_id, status, " + _norm("status") + " AS status_norm FROM payments"


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_rules(_payments(spark, data_dir), load(spark, data_dir, "merchants"))


def score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score of every payment from merchant risk, amount and method."""
    return _scored(spark, data_dir).select("transaction_id", "amount", "merchant_risk", "payment_method",
                                           "risk_score")


SCORE_RISK_SQL = ("SELECT p.transaction_id, p.amount, m.risk_score AS merchant_risk, p.payment_method, "
                  + _RISK.format(a="p.amount", r="m.risk_score", m="p.payment_method") + " AS risk_score "
                  "FROM payments p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id")


def flag_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud flag of every payment from risk score, normalized status and reason."""
    return _scored(spark, data_dir).select("transaction_id", "risk_score",
                                           F.col("status_norm").alias("status"), "reason_code", "fraud_flag")


_SCORED_SQL = ("SELECT p.*, m.risk_score AS merchant_risk, m.country_code AS merchant_country, "
               "m.industry AS merchant_industry, " + _norm("p.status") + " AS status_norm, "
               + _RISK.format(a="p.amount", r="m.risk_score", m="p.payment_method") + " AS risk "
               "FROM {src} p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id")

FLAG_FRAUD_SQL = ("SELECT transaction_id, risk AS risk_score, status_norm AS status, reason_code, "
                  + _FRAUD.format(k="risk", s="status_norm", rc="reason_code") + " AS fraud_flag FROM ("
                  + _SCORED_SQL.format(src="payments") + ")")


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH or LOW combined risk per payment; NULL without a merchant risk."""
    scored = _scored(spark, data_dir)
    return scored.select("transaction_id", "merchant_id",
                         rules.risk_level("merchant_risk", "fraud_flag").alias("combined_risk_level"))


RISK_LEVEL_SQL = ("SELECT transaction_id, merchant_id, CASE WHEN merchant_risk IS NULL THEN NULL WHEN "
                  + _FRAUD.format(k="risk", s="status_norm", rc="reason_code") + " THEN 'HIGH' ELSE 'LOW' END "
                  "AS combined_risk_level FROM (" + _SCORED_SQL.format(src="payments") + ")")


def _screened_current(spark: SparkSession, data_dir: str) -> DataFrame:
    current = ops.current_versions(_payments(spark, data_dir).select(
        "transaction_id", "created_at", "merchant_id", "amount", "status", "reason_code", "payment_method"))
    return ops.with_rules(current, load(spark, data_dir, "merchants"))


def payment_fraud_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every current payment: normalized status, merchant risk, risk score, fraud flag."""
    return _screened_current(spark, data_dir).select(
        "transaction_id", "merchant_id", F.col("status_norm").alias("status"), "merchant_risk", "risk_score",
        "fraud_flag")


PAYMENT_FRAUD_SCREEN_SQL = ("SELECT transaction_id, merchant_id, status_norm AS status, merchant_risk, "
                            "risk AS risk_score, " + _FRAUD.format(k="risk", s="status_norm", rc="reason_code")
                            + " AS fraud_flag FROM (" + _SCORED_SQL.format(src="(" + _CURRENT + ")") + ")")


def classify_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device class of every payment's user agent."""
    return _payments(spark, data_dir).select("transaction_id", "user_agent",
                                             rules.device_class("user_agent").alias("device_class"))


CLASSIFY_DEVICE_SQL = ("SELECT transaction_id, user_agent, " + _DEVICE.format(u="user_agent")
                       + " AS device_class FROM payments")


def band_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size band of every payment amount."""
    return _payments(spark, data_dir).select("transaction_id", "amount",
                                             rules.amount_band("amount").alias("amount_band"))


BAND_AMOUNT_SQL = "SELECT transaction_id, amount, " + _BAND.format(a="amount") + " AS amount_band FROM payments"


def mask_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's email masked."""
    return load(spark, data_dir, "app_users").select("user_id", "email",
                                                     rules.mask_value("email").alias("masked_email"))


MASK_SENSITIVE_SQL = "SELECT user_id, email, " + _MASK.format(v="email") + " AS masked_email FROM app_users"


def status_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-readable message for every payment's status."""
    return _payments(spark, data_dir).select("transaction_id", "status",
                                             rules.status_message("status").alias("message"))


STATUS_MESSAGE_SQL = ("SELECT transaction_id, status, CASE status WHEN 'COMPLETED' THEN 'All good!' "
                      "WHEN 'DECLINED' THEN 'Payment was declined.' WHEN 'PENDING' THEN 'Awaiting further action.' "
                      "ELSE 'Unknown status: ' || coalesce(status, 'null') END AS message FROM payments")


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant names lower-cased for search."""
    return load(spark, data_dir, "merchants").select(
        "merchant_id", "merchant_name", rules.lower_text("merchant_name").alias("merchant_name_lower"))


def derived_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map of device source, merchant region, category and amount band per payment."""
    scored = _scored(spark, data_dir)
    return scored.select("transaction_id", rules.derived_attributes(
        rules.device_class("user_agent"), "merchant_country", "merchant_industry",
        rules.amount_band("amount")).alias("any_other_derived"))


def masked_payment_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Current payments with IP and email masked, written to a folder and read back.

    Raw addresses never reach the written files: masking happens before the
    write and only masked columns are selected.
    """
    from paysift.session import work_path

    current = ops.current_versions(_payments(spark, data_dir).select(*PAYMENT_COLUMNS))
    users = load(spark, data_dir, "app_users").select(F.col("user_id").alias("_u_id"), "email")
    joined = current.join(users, current["user_id"] == users["_u_id"], "left")
    export = joined.select(
        "transaction_id", "user_id", "merchant_id", "amount", "currency", "status", "transaction_ts",
        rules.mask_value("ip_address").alias("masked_ip"), rules.mask_value("email").alias("masked_email"),
        rules.device_class("user_agent").alias("device_class"))
    target = path or work_path(spark, "masked_payment_export")
    export.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


MASKED_PAYMENT_EXPORT_SQL = (
    "SELECT c.transaction_id, c.user_id, c.merchant_id, c.amount, c.currency, c.status, c.transaction_ts, "
    + _MASK.format(v="c.ip_address") + " AS masked_ip, " + _MASK.format(v="u.email") + " AS masked_email, "
    + _DEVICE.format(u="c.user_agent") + " AS device_class FROM (" + _CURRENT + ") c "
    "LEFT JOIN app_users u ON c.user_id = u.user_id")


# --- time-window and index jobs ------------------------------------------------------

def ip_payment_velocity(spark: SparkSession, data_dir: str, window_seconds: int = 3600) -> DataFrame:
    """Per current payment with an IP: payments and distinct users from that IP in the past hour.

    The address and time travel with the id, so nothing is joined back. Counted
    by address and time block (``operators.sequences.sliding_counts``), so
    a shared proxy address with a large share of traffic is spread over many
    tasks instead of one window partition.
    """
    from paysift.operators.sequences import sliding_counts

    current = ops.current_versions(_payments(spark, data_dir).select(
        "transaction_id", "created_at", "ip_address", "transaction_ts", "user_id"))
    current = current.where(F.col("ip_address").isNotNull()).drop("created_at")
    current = current.withColumn("payment", F.struct("transaction_id", "ip_address", "transaction_ts"))
    counts = sliding_counts(current, "ip_address", "transaction_ts", "payment", window_seconds, distinct_col="user_id")
    return counts.select(
        "payment.*",
        F.col("window_count").alias("payments_last_hour"),
        F.col("window_distinct").alias("distinct_users_last_hour"))


IP_PAYMENT_VELOCITY_SQL = (
    "WITH c AS (SELECT * FROM (" + _CURRENT + ") WHERE ip_address IS NOT NULL) "
    "SELECT a.transaction_id, a.ip_address, a.transaction_ts, count(*) AS payments_last_hour, "
    "count(DISTINCT b.user_id) AS distinct_users_last_hour FROM c a JOIN c b ON a.ip_address = b.ip_address "
    "AND b.transaction_ts BETWEEN a.transaction_ts - INTERVAL 3600 SECOND AND a.transaction_ts "
    "GROUP BY a.transaction_id, a.ip_address, a.transaction_ts")


_DERIVED_SQL = (
    "map_from_entries(list_filter([{{'k': 'source', 'v': " + _DEVICE.format(u="{u}") + "}}, "
    "{{'k': 'region', 'v': {c}}}, {{'k': 'merchant_category', 'v': {i}}}, "
    "{{'k': 'amount_band', 'v': " + _BAND.format(a="{a}") + "}}], lambda e: e.v IS NOT NULL))")

PAYMENT_INDEX_SQL = (
    "WITH c AS (SELECT * EXCLUDE (status), " + _norm("status") + " AS status FROM (" + _CURRENT + ")) "
    "SELECT c.transaction_id, c.merchant_id, c.user_id, c.status, c.amount, m.merchant_name, "
    "true AS merchant_active_flag, CASE WHEN m.risk_score IS NULL THEN NULL WHEN "
    + _FRAUD.format(k=_RISK.format(a="c.amount", r="m.risk_score", m="c.payment_method"), s="c.status",
                    rc="c.reason_code")
    + " THEN 'HIGH' ELSE 'LOW' END AS combined_risk_level, "
    "TIMESTAMPTZ '2026-06-30 00:00:00+00' AS index_created_at, "
    + _DERIVED_SQL.format(u="c.user_agent", c="m.country_code", i="m.industry", a="c.amount")
    + " AS any_other_derived FROM c JOIN merchants m ON c.merchant_id = m.merchant_id AND m.status = 'ACTIVE' "
    "WHERE c.status IS DISTINCT FROM 'DECLINED'")

DERIVED_ATTRIBUTES_SQL = (
    "SELECT p.transaction_id, " + _DERIVED_SQL.format(u="p.user_agent", c="m.country_code", i="m.industry",
                                                       a="p.amount")
    + " AS any_other_derived FROM payments p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id")

# Unicode default lower-casing maps U+0130 to 'i' + U+0307; the rest is the simple mapping.
LOWERCASE_TEXT_SQL = ("SELECT merchant_id, merchant_name, lower(replace(merchant_name, chr(304), 'i' || chr(775))) "
                      "AS merchant_name_lower FROM merchants")


def linked_accounts(spark: SparkSession, data_dir: str, window_seconds: int = 86400) -> DataFrame:
    """Groups of users who pay from the same devices within a day of each other."""
    return accounts.linked_accounts(ops.current_versions(load(spark, data_dir, "payments")), window_seconds)


def payment_index(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  path: str | None = None, table: str | None = None, keep_inactive: bool = False,
                  filter_declined: bool = True) -> DataFrame:
    """Build the enriched payment index and store it partitioned by UTC payment date.

    The stored index is replaced as a whole, so no entry of an earlier build
    stays behind. With ``table`` the folder is also registered in the catalog,
    with the partitions it has now.
    """
    from paysift.schemas import PAYMENT_INDEX
    from paysift.session import work_path

    from paysift.sources.sinks import write_partitioned

    index = ops.payment_index(_payments(spark, data_dir), load(spark, data_dir, "merchants"), as_of,
                              keep_inactive=keep_inactive, filter_declined=filter_declined)
    target = path or work_path(spark, "payment_index")
    write_partitioned(index, target, ["payment_date"])
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{target}'")
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    schema = StructType([*PAYMENT_INDEX.fields, StructField("payment_date", DateType())])
    stored = spark.read.schema(schema).parquet(target)
    return stored.drop("payment_date")


def refresh_payment_index(spark: SparkSession, data_dir: str,
                          cutoff: dt.datetime = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc),
                          as_of: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc),
                          table: str | None = None) -> DataFrame:
    """Merge the payment records after ``cutoff`` into the stored index, a table partitioned by payment date.

    A payment with a later record is judged afresh on its latest one: its entry is replaced,
    added or removed, and only the dates concerned are rewritten. Without ``table`` an index of
    the records up to ``cutoff`` is built first. Refreshing again changes nothing.
    """
    from paysift.plans.tables import run_namespace
    from paysift.sources.changes import upsert_rows

    records, merchants = _payments(spark, data_dir), load(spark, data_dir, "merchants")
    if table is None:
        table = f"{run_namespace(spark, 'index')}.payment_index"
        first = ops.payment_index(records.where(F.col("created_at") <= F.lit(cutoff)), merchants, cutoff)
        first.hint("rebalance", "payment_date").write.partitionBy("payment_date").saveAsTable(table)
    later = records.where(F.col("created_at") > F.lit(cutoff))
    upsert_rows(spark, table, ops.payment_index(later, merchants, as_of), ["transaction_id"], replaced=later)
    return spark.table(table).drop("payment_date")


# --- further reports ------------------------------------------------------------------

def merchant_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: how many current payments the screen flags and how much money they carry."""
    return summaries.merchant_fraud_exposure(_screened_current(spark, data_dir))


MERCHANT_FRAUD_EXPOSURE_SQL = (
    "WITH s AS (" + PAYMENT_FRAUD_SCREEN_SQL.replace("SELECT transaction_id, merchant_id, status_norm AS status,",
                                                     "SELECT transaction_id, merchant_id, amount, "
                                                     "status_norm AS status,", 1) + ") "
    "SELECT merchant_id, count(*) AS screened_count, count(*) FILTER (WHERE fraud_flag) AS flagged_count, "
    "CAST(sum(amount) FILTER (WHERE fraud_flag) AS DECIMAL(22,2)) AS flagged_amount, "
    "CAST(count(*) FILTER (WHERE fraud_flag) AS DOUBLE) / count(*) AS flagged_share FROM s GROUP BY merchant_id")


def daily_fee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and method: completed current payments, their volume and catalog fees."""
    return summaries.daily_fee_revenue(_payments(spark, data_dir), load(spark, data_dir, "payment_methods"))


DAILY_FEE_REVENUE_SQL = (
    "SELECT " + _UTC_DATE.format(c="c.transaction_ts") + " AS metric_date, c.payment_method, "
    "count(*) AS payment_count, CAST(sum(c.amount) AS DECIMAL(22,2)) AS volume, "
    "CAST(sum(round(c.amount * m.fee_bps * 0.0001, 2)) AS DECIMAL(22,2)) AS fee_total "
    "FROM (" + _CURRENT + ") c LEFT JOIN payment_methods m ON c.payment_method = m.payment_method "
    "WHERE " + _norm("c.status") + " = 'COMPLETED' GROUP BY 1, 2")


def merchant_daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, UTC day and currency: completed, refunded, fees and net payout."""
    return summaries.merchant_daily_settlement(_payments(spark, data_dir), load(spark, data_dir, "payment_methods"))


MERCHANT_DAILY_SETTLEMENT_SQL = (
    "WITH c AS (SELECT *, " + _norm("status") + " AS s FROM (" + _CURRENT + ") WHERE merchant_id IS NOT NULL), "
    "k AS (SELECT c.*, m.fee_bps FROM c LEFT JOIN payment_methods m ON c.payment_method = m.payment_method "
    "WHERE c.s IN ('COMPLETED', 'REFUNDED')), g AS (SELECT merchant_id, "
    + _UTC_DATE.format(c="transaction_ts") + " AS metric_date, currency, "
    "sum(amount) FILTER (WHERE s = 'COMPLETED') AS cp, sum(amount) FILTER (WHERE s = 'REFUNDED') AS rf, "
    "sum(round(amount * fee_bps * 0.0001, 2)) FILTER (WHERE s = 'COMPLETED') AS fe FROM k GROUP BY 1, 2, 3) "
    "SELECT merchant_id, metric_date, currency, CAST(coalesce(cp, 0) AS DECIMAL(22,2)) AS completed_amount, "
    "CAST(coalesce(rf, 0) AS DECIMAL(22,2)) AS refunded_amount, CAST(coalesce(fe, 0) AS DECIMAL(22,2)) AS fee_amount, "
    "CAST(coalesce(cp, 0) - coalesce(fe, 0) AS DECIMAL(22,2)) AS net_amount FROM g")


def user_signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up month: users and the share whose first completed payment came within 30 days."""
    return summaries.user_signup_conversion(_payments(spark, data_dir), load(spark, data_dir, "app_users"))


USER_SIGNUP_CONVERSION_SQL = (
    "WITH f AS (SELECT user_id, min(" + _UTC_DATE.format(c="transaction_ts") + ") AS first_day FROM ("
    + _CURRENT + ") WHERE user_id IS NOT NULL AND " + _norm("status") + " = 'COMPLETED' GROUP BY user_id) "
    "SELECT strftime(u.created_at, '%Y-%m') AS signup_month, count(*) AS users, "
    "count(*) FILTER (WHERE f.first_day - u.created_at BETWEEN 0 AND 30) AS converted_users, "
    "CAST(count(*) FILTER (WHERE f.first_day - u.created_at BETWEEN 0 AND 30) AS DOUBLE) / count(*) "
    "AS conversion_rate FROM app_users u LEFT JOIN f ON u.user_id = f.user_id GROUP BY 1")
