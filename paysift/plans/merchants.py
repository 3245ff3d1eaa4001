"""Merchant dimension jobs: merged table and type-2 history, each stored and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import merchants as ops
from paysift.schemas import MERCHANTS
from paysift.session import work_path
from paysift.operators.similarity import similar_names
from paysift.sources.tables import load


def upsert_merchants(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the change feed into the merchant table and store the merged table."""
    merged = ops.upsert_merchants(load(spark, data_dir, "merchants"), load(spark, data_dir, "merchant_updates"))
    target = path or work_path(spark, "merchants")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(MERCHANTS).parquet(target)


UPSERT_MERCHANTS_SQL = (
    "SELECT merchant_id, merchant_name, status, industry, risk_score, country_code, onboard_date, "
    "extra_metadata FROM merchants WHERE merchant_id NOT IN (SELECT merchant_id FROM merchant_updates) "
    "UNION ALL SELECT merchant_id, merchant_name, status, industry, risk_score, country_code, onboard_date, "
    "extra_metadata FROM merchant_updates QUALIFY row_number() OVER (PARTITION BY merchant_id "
    "ORDER BY updated_at DESC) = 1")


def merchant_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Type-2 merchant history with half-open validity, stored and read back."""
    history = ops.merchant_history(load(spark, data_dir, "merchants"), load(spark, data_dir, "merchant_updates"))
    target = path or work_path(spark, "merchant_history")
    history.write.mode("overwrite").parquet(target)
    return spark.read.schema(history.schema).parquet(target)


MERCHANT_HISTORY_SQL = (
    "WITH v AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM merchants UNION ALL "
    "SELECT DISTINCT ON (merchant_id, updated_at) merchant_id, merchant_name, status, industry, risk_score, "
    "country_code, onboard_date, extra_metadata, updated_at AS valid_from FROM merchant_updates) "
    "SELECT *, lead(valid_from) OVER (PARTITION BY merchant_id ORDER BY valid_from ASC NULLS FIRST) AS valid_to, "
    "lead(valid_from) OVER (PARTITION BY merchant_id ORDER BY valid_from ASC NULLS FIRST) IS NULL AS is_current "
    "FROM v")


def similar_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each merchant name the most similar other one, if they share at least half of their parts."""
    return similar_names(load(spark, data_dir, "merchants"))
