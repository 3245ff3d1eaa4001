"""Report jobs over the stored payments, drops, locations and clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import clicks, reports
from paysift.plans.gateway import DEFAULT_AS_OF
from paysift.session import work_path
from paysift.sources.gateway import type_drops
from paysift.sources.sinks import write_partitioned
from paysift.sources.tables import load

#: Thresholds compared when none are given; payments are screened at 8.0.
FRAUD_THRESHOLDS = ("2.0", "4.0", "6.0", "8.0", "10.0", "12.0")


def settlement_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily merchant settlement in US dollars, unconverted amounts apart."""
    return reports.settlement_in_usd(*(load(spark, data_dir, t) for t in ("payments", "payment_methods", "fx_rates")))


def fraud_threshold_report(spark: SparkSession, data_dir: str,
                           thresholds: Sequence[float | str] = FRAUD_THRESHOLDS) -> DataFrame:
    """What each candidate fraud threshold would flag, to choose one."""
    return reports.fraud_threshold_report(load(spark, data_dir, "payments"), load(spark, data_dir, "merchants"),
                                          [str(t) for t in thresholds])


def gateway_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which gateway drop files are incomplete or unreadable and should be requested again."""
    drops = load(spark, data_dir, "gateway_drops")
    return reports.gateway_file_audit(drops, type_drops(drops, DEFAULT_AS_OF))


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How payments move from status to status, and how long it takes."""
    return reports.payment_status_transitions(load(spark, data_dir, "payments"))


def regional_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales by country, region and city of the merchant, with subtotals."""
    return reports.regional_sales_report(*(load(spark, data_dir, t) for t in (
        "payments", "merchant_locations", "locations", "fx_rates")))


def payment_fact_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The payment fact table, stored by payment date and read back."""
    facts = reports.payment_facts(*(load(spark, data_dir, t) for t in (
        "payments", "merchants", "merchant_updates", "app_users", "fx_rates")))
    target = path or work_path(spark, "payment_facts")
    write_partitioned(facts, target, ["payment_date"])
    return spark.read.schema(facts.schema).parquet(target).select(facts.columns)


def click_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's clicks have moved away from those the fraud model was trained on."""
    clean = clicks.clean_clicks(load(spark, data_dir, "ad_events"))
    return reports.click_drift_report(clean, clicks.chronological_split(clean))
