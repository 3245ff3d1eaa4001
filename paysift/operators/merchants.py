"""Merchant dimension maintenance: merging a change feed and keeping history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.payments import current_versions
from paysift.operators.sequences import neighbor_time
from paysift.schemas import MERCHANT_COLUMNS


def upsert_merchants(merchants: DataFrame, updates: DataFrame) -> DataFrame:
    """Merchant table after merging the feed: latest update per merchant wins, new ones are added.

    A merchant with updates takes all eight columns of its latest update,
    NULLs included; others keep their row. Applying the same feed twice
    gives the same table.
    """
    latest = current_versions(updates, key="merchant_id", version_col="updated_at").select(*MERCHANT_COLUMNS)
    untouched = merchants.select(*MERCHANT_COLUMNS).join(
        latest.select("merchant_id"), on="merchant_id", how="left_anti")
    return untouched.unionByName(latest)


def merchant_history(merchants: DataFrame, updates: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Type-2 history: one version per merchant row and distinct update time, half-open validity.

    The base row is valid from the start (valid_from NULL) until the
    merchant's first change; each distinct updated_at opens a new version,
    valid until the next one; is_current marks the open version. The next
    change time comes from bucketed neighbours and the first change from a
    partial aggregate, so a merchant with a huge change feed is still spread
    over many tasks.
    """
    changes = updates.select(*MERCHANT_COLUMNS, F.col("updated_at").alias("valid_from")).dropDuplicates(
        ["merchant_id", "valid_from"])
    versions = neighbor_time(changes, ["merchant_id"], "valid_from", [], "valid_to", previous=False,
                             bucket_seconds=bucket_seconds)
    first = changes.groupBy(F.col("merchant_id").alias("_m_id")).agg(F.min("valid_from").alias("_first"))
    base = merchants.join(first, merchants["merchant_id"] == first["_m_id"], "left").select(
        *[merchants[c] for c in MERCHANT_COLUMNS], F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("_first").alias("valid_to"))
    history = base.unionByName(versions.select(*MERCHANT_COLUMNS, "valid_from", "valid_to"))
    return history.withColumn("is_current", F.col("valid_to").isNull())
