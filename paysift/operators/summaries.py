"""Aggregations over payments: refund summary, daily metrics, quality and reports.

All of them are built-in aggregates, so Spark combines partial results on
the map side before shuffling; a hot merchant or user adds one partial row
per task, not its whole share of the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.calendar import utc_date
from paysift.functions import rules
from paysift.operators.payments import current_versions


def _sum_decimal(col: str) -> F.Column:
    return F.sum(col).cast("decimal(22,2)")


def merchant_refund_summary(payments: DataFrame) -> DataFrame:
    """Average, count and total of plain refunds (status REFUNDED, no reason) per merchant.

    Every stored row counts. NULL merchant_id forms a group. The average is
    the decimal sum as a double over the number of non-NULL amounts.
    """
    refunds = payments.where((F.col("status") == "REFUNDED") & F.col("reason_code").isNull())
    grouped = refunds.groupBy("merchant_id").agg(
        F.sum("amount").alias("_sum"), F.count("amount").alias("_n"), F.count(F.lit(1)).alias("transaction_count"))
    return grouped.select(
        "merchant_id",
        (F.col("_sum").cast("double") / F.col("_n")).alias("avg_spend"),
        "transaction_count",
        F.col("_sum").cast("decimal(22,2)").alias("sum_amount_per_merchant"))


def daily_metrics(payments: DataFrame) -> DataFrame:
    """Count and total per UTC day, normalized status and currency over current versions."""
    current = current_versions(payments.select("transaction_id", "created_at", "transaction_ts",
                                               "status", "currency", "amount"))
    return current.groupBy(
        utc_date("transaction_ts").alias("metric_date"),
        rules.normalize_status("status").alias("status"),
        "currency",
    ).agg(F.count(F.lit(1)).alias("payment_count"), _sum_decimal("amount").alias("total_amount"))


def quality_report(payments: DataFrame, merchants: DataFrame, users: DataFrame) -> DataFrame:
    """One row of data-quality counts over all stored payment rows.

    Each check is an aggregate over the few columns it needs, so no whole row is shuffled. Rows that agree
    in transaction and recording time (if payments have one) are copies. Unknown merchants are found by a join
    that Spark can split where one merchant is hot, unknown users among the counts per user.
    """
    norm = F.upper(rules.strip_controls("status"))
    norm = F.when(norm == "COMPLETE", F.lit("COMPLETED")).otherwise(norm)
    rows = payments.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("merchant_id").isNull()).alias("null_merchant"), F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(~F.coalesce(norm.isin(*rules.KNOWN_STATUSES), F.lit(False))).alias("unknown_status"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"), F.count_if(F.col("amount") <= 0).alias("non_positive_amount"))
    known = merchants.select(F.col("merchant_id").alias("_known")).distinct()
    # A null-safe join shuffles the distinct keys once more; only then can Spark split a hot merchant.
    screened = payments.join(known, F.col("merchant_id").eqNullSafe(F.col("_known")), "left")
    versions = screened.groupBy(*[c for c in ("transaction_id", "created_at") if c in payments.columns]).agg(
        (F.count("*") - 1).alias("copies"),
        F.count_if(F.col("merchant_id").isNotNull() & F.col("_known").isNull()).alias("orphans"))
    repeated = versions.groupBy("transaction_id").agg(F.sum("copies").alias("copies"), F.sum("orphans").alias("orphans")).agg(
        F.count("transaction_id").alias("distinct_transactions"), F.sum("copies").alias("repeated_rows"),
        F.sum("orphans").alias("orphan_merchant"))
    per_user = payments.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("n"))
    orphan_users = per_user.join(users.select("user_id"), "user_id", "left_anti").agg(F.sum("n").alias("orphan_user"))
    parts = [rows, repeated, orphan_users]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (
        "row_count", "distinct_transactions", "repeated_rows", "null_merchant", "orphan_merchant",
        "null_user", "orphan_user", "unknown_status", "null_amount", "non_positive_amount")])


def dataset_metrics(tables: dict[str, DataFrame], as_of: dt.datetime,
                    amount_col: dict[str, str] | None = None) -> DataFrame:
    """One record per dataset: name, row count, optional amount total and processing time."""
    amount_col = amount_col or {}
    parts = []
    for name, df in tables.items():
        total = (F.sum(amount_col[name]).cast("double") if name in amount_col
                 else F.lit(None).cast("double"))
        parts.append(df.agg(F.count(F.lit(1)).alias("recordCount"), total.alias("totalAmount"))
                     .select(F.lit(name).alias("datasetName"), "recordCount", "totalAmount",
                             F.lit(as_of).cast("timestamp").alias("processingTimestamp")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_count(payments: DataFrame) -> DataFrame:
    """Number of stored rows."""
    return payments.agg(F.count(F.lit(1)).alias("row_count"))


def large_payment_stats(payments: DataFrame, threshold: float | int = 200) -> DataFrame:
    """Count and mean doubled amount of rows above ``threshold``, in one pass."""
    large = payments.where(F.col("amount") > F.lit(threshold))
    return large.agg(F.count(F.lit(1)).alias("large_count"),
                     (F.sum(F.col("amount") * 2).cast("double") / F.count("amount")).alias("avg_amount2"))


def user_totals(payments: DataFrame) -> DataFrame:
    """Sum of amounts per user id; guests (NULL) form one group."""
    return payments.groupBy("user_id").agg(_sum_decimal("amount").alias("total_amount"))


def distinct_users(payments: DataFrame) -> DataFrame:
    """Distinct user ids, counting NULL (guests) as one more when present."""
    return payments.agg(
        (F.count_distinct("user_id") + F.coalesce(F.max(F.col("user_id").isNull().cast("int")), F.lit(0)))
        .cast("long")
        .alias("distinct_users"))


def repartitioned_total(payments: DataFrame, partitions: int | None = None,
                        columns: list[str] | None = None) -> DataFrame:
    """Sum of all amounts, optionally after redistributing the rows first.

    Redistribution never changes the result; it is only useful to set the
    parallelism of earlier stages. By default nothing is redistributed.
    """
    df = payments.select(*(columns or []), "amount") if columns else payments.select("amount")
    if partitions and columns:
        df = df.repartition(partitions, *columns)
    elif partitions:
        df = df.repartition(partitions)
    return df.agg(_sum_decimal("amount").alias("total_amount"))


def average_amount(payments: DataFrame) -> DataFrame:
    """Mean of non-NULL amounts as a double; only the amount column is read."""
    return payments.agg((F.sum("amount").cast("double") / F.count("amount")).alias("avg_amt"))


def late_arrival_report(payments: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Rows, late rows (recorded more than the lateness after payment) and maximum delay per UTC day."""
    delay = (F.unix_micros("created_at") - F.unix_micros("transaction_ts")) / F.lit(1_000_000.0)
    return payments.groupBy(utc_date("transaction_ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay > F.lit(float(lateness_seconds))).alias("late_count"),
        F.max(delay).alias("max_delay_seconds"))


def approx_distinct_users_per_merchant(payments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL user ids per merchant (fixed-size sketch per group)."""
    return payments.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users"))


def approx_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of amount per currency (mergeable sketches)."""
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    grouped = payments.where(F.col("amount").isNotNull()).groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_amounts"), q.alias("_q"))
    return grouped.select("currency", "n_amounts",
                          F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                          F.col("_q")[1].cast("decimal(12,2)").alias("p95"))


def usd_daily_volume(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per UTC day: converted and unconverted payment counts and the USD total, over current versions."""
    from paysift.operators.payments import convert_currency

    current = current_versions(payments.select("transaction_id", "created_at", "transaction_ts",
                                               "currency", "amount"))
    converted = convert_currency(current, fx_rates)
    return converted.groupBy(utc_date("transaction_ts").alias("metric_date")).agg(
        F.count_if(F.col("amount_usd").isNotNull()).alias("converted_count"),
        F.count_if(F.col("amount").isNotNull() & F.col("usd_rate").isNull()).alias("unconverted_count"),
        _sum_decimal("amount_usd").alias("usd_total"))


def top_merchants_by_volume(payments: DataFrame, merchants: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest completed volume over current versions.

    Ranked by volume descending then merchant_id. The top-k is taken per
    partition before merging, and only ``k`` rows are joined to names.
    """
    current = current_versions(payments.select("transaction_id", "created_at", "merchant_id",
                                               "status", "amount"))
    status = F.upper(rules.strip_controls("status"))
    done = current.where(status.isin("COMPLETED", "COMPLETE") & F.col("merchant_id").isNotNull()
                         & F.col("amount").isNotNull())
    volumes = done.groupBy("merchant_id").agg(_sum_decimal("amount").alias("volume"),
                                              F.count(F.lit(1)).alias("payment_count"))
    names = merchants.select(F.col("merchant_id").alias("_m_id"), "merchant_name")
    # Names are joined per merchant (dimension-sized on both sides) before the
    # top-k, so the payment aggregate is computed once.
    named = volumes.join(names, F.col("merchant_id") == F.col("_m_id"), "left")
    named = named.orderBy(F.col("volume").desc(), F.col("merchant_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("volume").desc(), F.col("merchant_id").asc()))
    return named.select(rank.cast("int").alias("rank"), "merchant_id", "merchant_name", "volume", "payment_count")


def refund_rate_by_merchant(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Share of each merchant's current payments whose normalized status is REFUNDED."""
    current = current_versions(payments.select("transaction_id", "created_at", "merchant_id", "status"))
    current = current.where(F.col("merchant_id").isNotNull())
    counts = current.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(rules.normalize_status("status") == "REFUNDED").alias("refund_count"))
    dim = merchants.select(F.col("merchant_id").alias("_m_id"), "industry")
    joined = counts.join(dim, counts["merchant_id"] == dim["_m_id"], "left")
    return joined.select("merchant_id", "industry", "payment_count", "refund_count",
                         (F.col("refund_count") / F.col("payment_count")).cast("double").alias("refund_rate"))


def user_spend_by_country(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Completed spending per user country and currency over current versions.

    Guests, unknown users and users without a country share the NULL country.
    Payments are summed per (user, currency) first, so the hot user and the
    guest group reach the country join as a single row each.
    """
    current = current_versions(payments.select("transaction_id", "created_at", "user_id",
                                               "status", "currency", "amount"))
    done = current.where(rules.normalize_status("status") == "COMPLETED")
    per_user = done.groupBy("user_id", "currency").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"), F.count("amount").alias("_n_amount"))
    dim = users.select(F.col("user_id").alias("_u_id"), F.col("country"))
    joined = per_user.join(dim, per_user["user_id"] == dim["_u_id"], "left")
    return joined.groupBy("country", "currency").agg(
        F.sum("_n").cast("long").alias("payment_count"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("_sum").cast("decimal(22,2)").alias("total_amount"))


def merchant_daily_rolling_volume(payments: DataFrame, days: int = 7) -> DataFrame:
    """Per merchant and UTC day: day volume and its trailing ``days``-day total.

    Days are summed first, so the rolling window runs over at most one row
    per merchant and day, however many payments a hot merchant has.
    """
    current = current_versions(payments.select("transaction_id", "created_at", "merchant_id",
                                               "transaction_ts", "amount"))
    current = current.where(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    daily = current.groupBy("merchant_id", utc_date("transaction_ts").alias("metric_date")).agg(
        F.sum("amount").alias("_day"))
    w = (Window.partitionBy("merchant_id").orderBy(F.unix_date("metric_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("merchant_id", "metric_date",
                        F.col("_day").cast("decimal(22,2)").alias("day_amount"),
                        F.sum("_day").over(w).cast("decimal(22,2)").alias("rolling_7d_amount"))


def merchant_fraud_exposure(screened: DataFrame) -> DataFrame:
    """Per merchant: screened current payments, flagged ones, their amount and share.

    ``screened`` holds one row per current payment with merchant_id, amount
    and fraud_flag. NULL merchant_id forms its own group. Rebalancing between
    the merchant join and the grouping lets Spark split a hot merchant in the join.
    """
    return screened.select("merchant_id", "amount", "fraud_flag").hint("rebalance").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("screened_count"),
        F.count_if(F.col("fraud_flag")).alias("flagged_count"),
        F.sum(F.when(F.col("fraud_flag"), F.col("amount"))).cast("decimal(22,2)").alias("flagged_amount"),
        (F.count_if(F.col("fraud_flag")) / F.count(F.lit(1))).cast("double").alias("flagged_share"))


def daily_fee_revenue(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Per UTC day and payment method: completed current payments, volume and fees.

    Fees are amount x fee_bps / 10000 rounded half-up to cents per payment;
    methods missing from the catalog (or NULL) keep a NULL fee.
    """
    current = current_versions(payments.select("transaction_id", "created_at", "transaction_ts", "status",
                                               "payment_method", "amount"))
    done = current.where(rules.normalize_status("status") == "COMPLETED")
    catalog = methods.select(F.col("payment_method").alias("_pm"), "fee_bps")
    joined = done.join(catalog, done["payment_method"] == catalog["_pm"], "left")
    fee = F.round(F.col("amount") * F.col("fee_bps").cast("decimal(10,0)") / F.lit(10000), 2)
    return joined.groupBy(utc_date("transaction_ts").alias("metric_date"), "payment_method").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount").cast("decimal(22,2)").alias("volume"),
        F.sum(fee).cast("decimal(22,2)").alias("fee_total"))


def merchant_daily_settlement(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Per merchant, UTC day and currency: completed and refunded amounts, catalog fees and the net.

    Over current versions with a merchant; status normalized. Fees are
    charged on completed payments at the catalog's fee_bps (half-up cents;
    methods without a catalog row pay none). net_amount = completed -
    fees: a refunded payment is no longer among the completed ones. Groups without completed or refunded payments are left
    out; currencies are kept apart.
    """
    current = current_versions(payments.select("transaction_id", "created_at", "merchant_id", "transaction_ts",
                                               "status", "currency", "payment_method", "amount"))
    status = rules.normalize_status("status")
    kept = current.where(F.col("merchant_id").isNotNull() & status.isin("COMPLETED", "REFUNDED")).withColumn(
        "_status", status)
    catalog = methods.select(F.col("payment_method").alias("_pm"), "fee_bps")
    joined = kept.join(catalog, kept["payment_method"] == catalog["_pm"], "left")
    done = F.col("_status") == "COMPLETED"
    fee = F.round(F.col("amount") * F.col("fee_bps").cast("decimal(10,0)") / F.lit(10000), 2)
    daily = joined.groupBy("merchant_id", utc_date("transaction_ts").alias("metric_date"), "currency").agg(
        F.sum(F.when(done, F.col("amount"))).alias("_completed"),
        F.sum(F.when(~done, F.col("amount"))).alias("_refunded"),
        F.sum(F.when(done, fee)).alias("_fees"))
    zero = F.lit(0).cast("decimal(22,2)")
    return daily.select(
        "merchant_id", "metric_date", "currency",
        F.coalesce(F.col("_completed").cast("decimal(22,2)"), zero).alias("completed_amount"),
        F.coalesce(F.col("_refunded").cast("decimal(22,2)"), zero).alias("refunded_amount"),
        F.coalesce(F.col("_fees").cast("decimal(22,2)"), zero).alias("fee_amount"),
        (F.coalesce(F.col("_completed"), zero) - F.coalesce(F.col("_fees"), zero)).cast("decimal(22,2)").alias("net_amount"))


def user_signup_conversion(payments: DataFrame, users: DataFrame, days: int = 30) -> DataFrame:
    """Per sign-up month: users, users whose first completed payment came within ``days`` of sign-up, and the rate.

    The first completed payment is the earliest UTC payment date among a
    user's current payments with normalized status COMPLETED; a user
    converts when it falls 0 to ``days`` days after created_at. Payments are
    reduced to one row per user before meeting the user table.
    """
    current = current_versions(payments.select("transaction_id", "created_at", "user_id", "status",
                                               "transaction_ts"))
    done = current.where(F.col("user_id").isNotNull() & (rules.normalize_status("status") == "COMPLETED"))
    first = done.groupBy(F.col("user_id").alias("_u")).agg(F.min(utc_date("transaction_ts")).alias("_first"))
    joined = users.join(first, users["user_id"] == first["_u"], "left")
    gap = F.datediff(F.col("_first"), F.col("created_at"))
    converted = F.coalesce((gap >= 0) & (gap <= days), F.lit(False))
    grouped = joined.groupBy(F.date_format("created_at", "yyyy-MM").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(converted).alias("converted_users"))
    return grouped.select("signup_month", "users", "converted_users",
                          (F.col("converted_users") / F.col("users")).cast("double").alias("conversion_rate"))
