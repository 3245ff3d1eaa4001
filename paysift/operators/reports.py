"""Reports for finance, risk and operations: settlement, thresholds, file audits, sales, facts and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import rules
from paysift.functions.calendar import utc_date, utc_day_of_week, utc_hour
from paysift.operators.asof import asof_join
from paysift.operators.payments import convert_currency, current_versions, with_rules


def _money(value: Column | str, precision: int = 28) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(f"decimal({precision},2)")


def settlement_in_usd(payments: DataFrame, methods: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per merchant and UTC day, what is settled in US dollars and what cannot be converted.

    Completed and refunded amounts and the fees of completed payments are summed per
    currency first; each sum is then converted at the day's rate and rounded to cents.
    Sums without a rate keep their currency, one row each. The payout is completed amounts
    minus fees: a refunded payment is no longer among the completed ones.
    """
    current = current_versions(payments.select("transaction_id", "created_at", "merchant_id", "transaction_ts",
                                               "status", "currency", "payment_method", "amount"))
    current = current.withColumn("status", rules.normalize_status("status")).where(
        "merchant_id IS NOT NULL AND amount IS NOT NULL AND status IN ('COMPLETED', 'REFUNDED')")
    catalog = methods.select(F.col("payment_method").alias("_method"), "fee_bps")
    done = F.col("status") == "COMPLETED"
    fee = F.round(F.col("amount") * F.col("fee_bps").cast("decimal(10,0)") / 10000, 2)
    sums = ["completed_amount", "refunded_amount", "fee_amount"]
    daily = (current.join(catalog, F.col("payment_method") == F.col("_method"), "left")
             .groupBy("merchant_id", utc_date("transaction_ts").alias("settlement_date"), "currency")
             .agg(*[F.coalesce(F.sum(F.when(when, value)), F.lit(0)).alias(name) for name, when, value in (
                 (sums[0], done, F.col("amount")), (sums[1], ~done, F.col("amount")), (sums[2], done, fee))]))
    rates = fx_rates.select(F.col("currency").alias("_currency"), "rate_date", "usd_rate")
    rated = daily.join(rates, (F.col("currency") == F.col("_currency")) & (F.col("settlement_date") == F.col("rate_date")), "left")
    converted = F.col("usd_rate").isNotNull()
    totals = (rated.groupBy("merchant_id", "settlement_date", converted.alias("converted"),
                            F.when(converted, "USD").otherwise(F.col("currency")).alias("currency"))
              .agg(*[_money(F.sum(F.round(F.col(c) * F.coalesce("usd_rate", F.lit(1)), 2))).alias(c) for c in sums]))
    return totals.withColumn("net_payout", _money(F.col("completed_amount") - F.col("fee_amount")))


def fraud_threshold_report(payments: DataFrame, merchants: DataFrame, thresholds: Sequence[str]) -> DataFrame:
    """For each threshold, the current payments that it would flag, in one pass over them."""
    current = current_versions(payments.select("transaction_id", "created_at", "merchant_id", "amount", "status",
                                               "reason_code", "payment_method"))
    screened = with_rules(current, merchants).select("amount", "risk_score", "status_norm", "reason_code").hint("rebalance")
    by_rule = rules.fraud_flag(F.lit(0), "status_norm", "reason_code", "9999.99")
    found = []
    for threshold in thresholds:
        flag = rules.fraud_flag("risk_score", "status_norm", "reason_code", threshold)
        found.append(F.struct(F.lit(threshold).cast("decimal(6,2)").alias("threshold"), F.count_if(flag).alias("flagged_count"),
                              F.try_divide(F.count_if(flag).cast("double"), F.count("*")).alias("flagged_share"),
                              _money(F.sum(F.when(flag, F.col("amount"))), 22).alias("flagged_amount"),
                              F.count_if(flag & ~by_rule).alias("score_only_count")))
    return screened.agg(F.array(*found).alias("found")).select(F.inline("found"))


def gateway_file_audit(drops: DataFrame, typed: DataFrame) -> DataFrame:
    """Per drop file: lines delivered, missing, unreadable and loaded. ``typed`` has each line of ``drops`` once."""
    delivered = drops.groupBy("file_name").agg(F.count("*").alias("delivered_lines"))
    filled = {c: F.coalesce(F.trim(c), F.lit("")) != "" for c in ("amt", "eventTime")}
    loaded = F.col("_readable")
    lines = typed.groupBy(F.col("file_name").alias("_file")).agg(
        F.count("*").alias("distinct_lines"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_if(F.col("line_no") >= 1)).cast("bigint").alias("missing_lines"),
        F.count_if(~loaded).alias("quarantined_lines"),
        F.count_if(filled["amt"] & F.col("amount").isNull()).alias("bad_amount_lines"),
        F.count_if(filled["eventTime"] & F.col("transaction_ts").isNull()).alias("bad_time_lines"),
        F.count_if(loaded).alias("loaded_lines"), _money(F.sum(F.when(loaded, F.col("amount"))), 22).alias("loaded_amount"))
    return delivered.join(lines, F.col("file_name").eqNullSafe(F.col("_file"))).drop("_file")


def payment_status_transitions(payments: DataFrame) -> DataFrame:
    """How often a payment's next version changes one status to another, and after how long."""
    versions = payments.select("transaction_id", "created_at", rules.normalize_status("status").alias("to_status")).dropDuplicates(
        ["transaction_id", "created_at"])
    order = Window.partitionBy("transaction_id").orderBy("created_at")
    changes = versions.select(F.lag("to_status").over(order).alias("from_status"), "to_status",
                              ((F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(order))) / 1e6).alias("seconds"))
    return changes.where("seconds IS NOT NULL").groupBy("from_status", "to_status").agg(
        F.count("*").alias("transition_count"), F.avg("seconds").alias("avg_seconds"), F.max("seconds").alias("max_seconds"))


def regional_sales_report(payments: DataFrame, merchant_locations: DataFrame, locations: DataFrame,
                          fx_rates: DataFrame) -> DataFrame:
    """Completed sales by the merchant's country, region and city, with subtotals and a total.

    Payments are summed per merchant before they meet the locations, so that a hot merchant
    is one row there and merchants are counted without a distinct.
    """
    current = current_versions(payments.select("transaction_id", "created_at", "merchant_id", "transaction_ts", "status",
                                               "currency", "amount"))
    done = convert_currency(current.where(rules.normalize_status("status") == "COMPLETED"), fx_rates)
    sales = done.groupBy("merchant_id").agg(
        F.count("*").alias("n"), F.sum("amount_usd").alias("usd"),
        F.count_if(F.col("amount").isNotNull() & F.col("usd_rate").isNull()).alias("unconverted"))
    place = merchant_locations.select(F.col("merchant_id").alias("_merchant"), "location_id").join(
        locations.select("location_id", "country", "region", "city"), "location_id")
    placed = sales.join(place, F.col("merchant_id") == F.col("_merchant"), "left")
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "city", 1, "region", 3, "country", 7, "total")]),
                         F.grouping_id().cast("int"))
    return placed.rollup("country", "region", "city").agg(
        level.alias("level"), F.sum("n").alias("payment_count"), F.count("merchant_id").alias("merchant_count"),
        _money(F.sum("usd")).alias("volume_usd"), F.sum("unconverted").alias("unconverted_count")).select(
        "level", "country", "region", "city", "payment_count", "merchant_count", "volume_usd", "unconverted_count")


def payment_facts(payments: DataFrame, merchants: DataFrame, updates: DataFrame, users: DataFrame,
                  fx_rates: DataFrame) -> DataFrame:
    """Each current payment with its merchant as it stood at the time, the user's country and US dollars."""
    current = convert_currency(current_versions(payments.select(
        "transaction_id", "created_at", "transaction_ts", "merchant_id", "user_id", "status", "payment_method", "currency",
        "amount")), fx_rates).select("transaction_id", "transaction_ts", "merchant_id", "user_id", "status", "payment_method",
                                     "currency", "amount", "amount_usd")
    attributes = {"merchant_status": "status", "industry": "industry", "merchant_risk": "risk_score", "merchant_country": "country_code"}
    changed = updates.select("merchant_id", "updated_at", F.struct(*[F.col(c).alias(a) for a, c in attributes.items()]).alias("_changed"))
    first = merchants.select(F.col("merchant_id").alias("_merchant"), F.struct(*[F.col(c).alias(a) for a, c in attributes.items()]).alias("_first"))
    # A merchant that is new in the change feed has no row before its first change.
    at_the_time = (asof_join(current, changed, "merchant_id", "transaction_ts", "updated_at", ["_changed"], times=payments)
                   .join(first, F.col("merchant_id") == F.col("_merchant"), "left")
                   .withColumn("_version", F.coalesce("_changed", "_first")).select("*", "_version.*"))
    countries = users.select(F.col("user_id").alias("_user"), F.col("country").alias("user_country"))
    return (at_the_time.join(countries, F.col("user_id") == F.col("_user"), "left")
            .select("transaction_id", utc_date("transaction_ts").alias("payment_date"), "transaction_ts", "merchant_id",
                    "user_id", rules.normalize_status("status").alias("status"), "payment_method", "currency", "amount",
                    "amount_usd", "merchant_status", "industry", "merchant_risk", "merchant_country", "user_country"))


def click_drift_report(clean: DataFrame, split: DataFrame) -> DataFrame:
    """Per week and feature, how far clicks after the training part have moved from it.

    Drift is half the summed difference between the shares of all values: 0 for equal
    shares, 1 if no value is common.
    """
    features = {"ad_group": F.col("ad_group"), "keyword_type": F.col("keyword_type"), "campaign_id": F.col("campaign_id"),
                "hour_of_day": utc_hour("click_time"), "device_class": rules.device_class("user_agent"),
                "is_fraud": F.col("is_fraud")}
    monday = F.date_sub(utc_date("click_time"), (utc_day_of_week("click_time") + 5) % 7)
    values = clean.join(split, "event_id").select(
        F.when(F.col("split") != "train", monday).alias("week_start"),
        F.explode(F.create_map(*[x for name, value in features.items() for x in (F.lit(name), value.cast("string"))]))
        .alias("feature", "value"))
    counts = values.groupBy("feature", "week_start", "value").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("feature", "week_start"))
    shares = counts.select("*", total.alias("row_count"), (F.col("n") / total).alias("share"))
    base = shares.where("week_start IS NULL").select(F.col("feature").alias("_feature"), F.col("value").alias("_value"),
                                                     F.col("share").alias("base"))
    has_base = base.select(F.col("_feature").alias("_known")).distinct()
    weeks = (shares.where("week_start IS NOT NULL")
             .join(base, (F.col("feature") == F.col("_feature")) & F.col("value").eqNullSafe(F.col("_value")), "left")
             .join(has_base, F.col("feature") == F.col("_known"), "left"))
    # Training values that the week lacks differ by their whole share.
    base_share = F.coalesce("base", F.lit(0.0))
    drift = (F.sum(F.abs(F.col("share") - base_share)) + 1 - F.sum(base_share)) / 2
    return weeks.groupBy("feature", "week_start").agg(
        F.max("row_count").alias("row_count"), F.when(F.max("_known").isNotNull(), F.greatest(drift, F.lit(0.0))).alias("drift"))
