"""Hot keys: a key with a third of the rows must not end up in a single join or aggregate task."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from paysift.operators.payments import join_merchants, with_rules
from paysift.operators.summaries import merchant_fraud_exposure, quality_report


def _final_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture
def split_small_partitions(spark):
    """No broadcasts, and partitions small enough for the test's rows to be split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_payments(spark):
    """300,000 payments, a third of them at one merchant, and the merchants."""
    payments = spark.range(300_000).select(
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit("M1000"))
        .otherwise(F.concat(F.lit("M"), (F.col("id") % 2000 + 2000).cast("string"))).alias("merchant_id"),
        F.concat(F.lit("U"), F.col("id").cast("string")).alias("user_id"),
        (F.col("id") % 1000).cast("decimal(12,2)").alias("amount"),
        F.lit("COMPLETED").alias("status"), F.lit("PAYPAL").alias("payment_method"), F.lit(None).cast("string").alias("reason_code"))
    merchants = spark.range(1000, 4000).select(
        F.concat(F.lit("M"), F.col("id").cast("string")).alias("merchant_id"),
        F.concat(F.lit("name "), F.col("id").cast("string")).alias("merchant_name"),
        F.lit("ACTIVE").alias("status"), F.lit(5.0).cast("decimal(3,1)").alias("risk_score"),
        F.lit("US").alias("country_code"), F.lit("retail").alias("industry"))
    return payments, merchants


def test_adaptive_execution_splits_a_hot_merchant(spark, split_small_partitions):
    payments, merchants = hot_payments(spark)
    joined = join_merchants(payments, merchants)
    assert len(joined.collect()) == 300_000
    assert "skew=true" in _final_plan(joined)
    assert joined.where(F.col("merchant_id") == "M1000").where(F.col("merchant_name").isNull()).count() == 0


def test_reports_split_a_hot_merchant(spark, split_small_partitions):
    payments, merchants = hot_payments(spark)
    exposure = merchant_fraud_exposure(with_rules(payments, merchants))
    hot = [r for r in exposure.collect() if r.merchant_id == "M1000"]
    assert hot[0].screened_count == 100_000 and "skew=true" in _final_plan(exposure)
    quality = quality_report(payments, merchants, payments.select("user_id").limit(1000))
    assert quality.collect()[0].row_count == 300_000 and "skew=true" in _final_plan(quality)
