"""Payment-table transforms: versions, filters, stamps, enrichment and rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.calendar import utc_date, utc_today
from paysift.functions import rules
from paysift.schemas import PAYMENT_COLUMNS


def current_versions(payments: DataFrame, key: str = "transaction_id",
                     version_col: str = "created_at") -> DataFrame:
    """The latest recorded version of each transaction: greatest ``created_at`` per id.

    Rows sharing id and time are copies, so any one of them is the answer.
    A row_number()=1 filter lets Spark limit each id per partition before
    the shuffle (partial window group limit), so re-sent copies do not all
    travel across the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return payments.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1).drop("_version_rank")


def completed_payments(payments: DataFrame) -> DataFrame:
    """Rows whose status is exactly COMPLETED, with id, amount and status."""
    return payments.where(F.col("status") == "COMPLETED").select("transaction_id", "amount", "status")


def plain_refunds(payments: DataFrame) -> DataFrame:
    """Rows with status exactly REFUNDED and no reason code (the text 'None' is a reason)."""
    return payments.where((F.col("status") == "REFUNDED") & F.col("reason_code").isNull()).select(
        "transaction_id", "merchant_id", "currency", "status", "payment_method", "amount", "reason_code")


def amount_threshold(payments: DataFrame, threshold: float | int = 200) -> DataFrame:
    """Rows with amount strictly above ``threshold`` and their doubled amount ``amount2``."""
    return payments.where(F.col("amount") > F.lit(threshold)).select(
        "transaction_id", "user_id", "amount", (F.col("amount") * 2).cast("decimal(13,2)").alias("amount2"))


def drop_declined(payments: DataFrame, enabled: bool = True) -> DataFrame:
    """Remove rows whose status is exactly DECLINED when ``enabled``; NULL status stays."""
    if not enabled:
        return payments
    return payments.where(~F.col("status").eqNullSafe("DECLINED"))


def stamp_ingested_at(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add ``ingested_at``: ``as_of`` or the query's start time, one instant for all rows."""
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return df.withColumn("ingested_at", stamp)


def stamp_processing_date(df: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Add ``processing_date``: the run date (default today's UTC date) as yyyy-MM-dd text."""
    if run_date is None:
        day = utc_today()
    else:
        day = F.lit(str(run_date)[:10]).cast("date")
    return df.withColumn("processing_date", F.date_format(day, "yyyy-MM-dd"))


def active_merchants(merchants: DataFrame, field: str = "status", value: str = "ACTIVE") -> DataFrame:
    """Merchants whose ``field`` equals ``value`` exactly."""
    return merchants.where(F.col(field) == F.lit(value))


def active_merchant_payments(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payments at merchants with status exactly ACTIVE; a semi join never multiplies rows."""
    active = active_merchants(merchants).select("merchant_id")
    return payments.join(active, on="merchant_id", how="left_semi").select(*payments.columns)


def _merchant_lookup(merchants: DataFrame, columns: Sequence[Column]) -> DataFrame:
    # Merchant ids are unique, so a left join keeps exactly one row per payment.
    return merchants.select(F.col("merchant_id").alias("_m_id"), *columns)


def join_merchants(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add merchant_name, merchant_risk and merchant_active_flag to every payment."""
    dim = _merchant_lookup(merchants, [
        F.col("merchant_name"), F.col("risk_score").alias("merchant_risk"),
        F.when(F.col("status").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("status") == "ACTIVE").alias("merchant_active_flag")])
    joined = payments.join(dim, payments["merchant_id"] == dim["_m_id"], "left")
    return joined.select("transaction_id", "merchant_id", "amount", "status",
                         "merchant_name", "merchant_risk", "merchant_active_flag")


def join_users(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Add user_name, email, user_country and user_created_at; guests keep NULLs."""
    dim = users.select(F.col("user_id").alias("_u_id"), "user_name", "email",
                       F.col("country").alias("user_country"),
                       F.col("created_at").alias("user_created_at"))
    joined = payments.join(dim, payments["user_id"] == dim["_u_id"], "left")
    return joined.select("transaction_id", "user_id", "amount", "user_name", "email",
                         "user_country", "user_created_at")


def convert_currency(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add usd_rate of the payment's currency on its UTC day and amount_usd (half-up cents).

    Only that day's rate is used; no rate leaves both NULL.
    """
    rates = fx_rates.select(
        F.col("currency").alias("_fx_currency"), F.col("rate_date").alias("_fx_date"), "usd_rate")
    day = utc_date(payments["transaction_ts"])
    joined = payments.join(rates, (payments["currency"] == rates["_fx_currency"]) & (day == rates["_fx_date"]), "left")
    return joined.withColumn(
        "amount_usd", F.round(F.col("amount") * F.col("usd_rate"), 2).cast("decimal(20,2)"))


def with_rules(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payments with merchant attributes, normalized status, risk score and fraud flag.

    Adds merchant_risk, merchant_status, merchant_name, merchant_country,
    merchant_industry, status_norm, risk_score and fraud_flag.
    """
    dim = _merchant_lookup(merchants, [
        F.col("risk_score").alias("merchant_risk"), F.col("status").alias("merchant_status"),
        F.col("merchant_name"), F.col("country_code").alias("merchant_country"),
        F.col("industry").alias("merchant_industry")])
    joined = payments.join(dim, payments["merchant_id"] == dim["_m_id"], "left").drop("_m_id")
    joined = joined.withColumn("status_norm", rules.normalize_status("status"))
    joined = joined.withColumn("risk_score", rules.risk_score("amount", "merchant_risk", "payment_method"))
    return joined.withColumn("fraud_flag", rules.fraud_flag("risk_score", "status_norm", "reason_code"))


def payment_index(payments: DataFrame, merchants: DataFrame, as_of: dt.datetime,
                  keep_inactive: bool = False, filter_declined: bool = True) -> DataFrame:
    """The enriched payment index over current payment versions.

    Status is normalized; with ``filter_declined`` normalized DECLINED rows
    are removed, and unless ``keep_inactive`` only payments at merchants with
    status exactly ACTIVE stay (kept ones carry their active flag). Adds
    merchant fields, the combined risk level and a map of derived
    attributes; ``index_created_at`` is ``as_of``.
    """
    current = current_versions(payments.select(*PAYMENT_COLUMNS))
    current = current.withColumn("status", rules.normalize_status("status"))
    current = drop_declined(current, filter_declined)
    dim = _merchant_lookup(merchants, [
        F.col("merchant_name"), F.col("status").alias("_m_status"), F.col("risk_score").alias("_m_risk"),
        F.col("country_code").alias("_m_country"), F.col("industry").alias("_m_industry")])
    if not keep_inactive:
        dim = dim.where(F.col("_m_status") == "ACTIVE")
    how = "inner" if not keep_inactive else "left"
    joined = current.join(dim, current["merchant_id"] == dim["_m_id"], how)
    score = rules.risk_score("amount", "_m_risk", "payment_method")
    flag = rules.fraud_flag(score, "status", "reason_code")
    return joined.select(
        "transaction_id", "merchant_id", "user_id", "status", "amount", "merchant_name",
        F.when(F.col("_m_status").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("_m_status") == "ACTIVE").alias("merchant_active_flag"),
        rules.risk_level("_m_risk", flag).alias("combined_risk_level"),
        F.lit(as_of).cast("timestamp").alias("index_created_at"),
        rules.derived_attributes(rules.device_class("user_agent"), "_m_country", "_m_industry",
                                 rules.amount_band("amount")).alias("any_other_derived"),
        utc_date("transaction_ts").alias("payment_date"),
    )
