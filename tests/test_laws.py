"""Queries without one fixed answer, checked by their laws on the sample and odd-row tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysift.functions.messages import decode_message
from paysift.plans import payments, streams


@pytest.mark.parametrize("job", [streams.encode_messages, streams.publish_payment_messages],
                         ids=["encode", "publish"])
def test_messages_decode_back_to_rows(spark, odd, job):
    source = spark.read.parquet(os.path.join(odd, "payments.parquet"))
    messages = job(spark, odd)
    assert messages.count() == source.count()
    decoded = messages.select("key", decode_message(F.col("value").cast("binary")).alias("m")).select("key", "m.*")
    expected = source.select(
        F.col("transaction_id").alias("key"), F.col("transaction_id").alias("tx_id"), "user_id", "merchant_id",
        F.col("amount").cast("double").alias("amount"), "currency", "status",
        F.col("reason_code").alias("failure_reason"), "payment_method")
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0
    keys = set(messages.select(F.from_json(F.col("value"), "map<string,string>").alias("m"))
               .select(F.explode(F.map_keys("m"))).distinct().toPandas().iloc[:, 0])
    assert keys == {"tx_id", "user_id", "merchant_id", "amount", "currency", "status", "failure_reason",
                    "payment_method"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_users_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = payments.approx_distinct_users_per_merchant(spark, data_dir)
    exact = (spark.read.parquet(os.path.join(data_dir, "payments.parquet"))
             .where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
             .agg(F.count_distinct("user_id").alias("exact")))
    joined = got.join(exact, "merchant_id", "full")
    assert joined.where(F.col("approx_users").isNull() | F.col("exact").isNull()).count() == 0
    bad = joined.where(((F.col("exact") == 0) & (F.col("approx_users") != 0))
                       | (F.abs(F.col("approx_users") - F.col("exact")) > 0.15 * F.col("exact")))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["currency"]: r for r in payments.approx_amount_quantiles(spark, data_dir).collect()}
    amounts = spark.read.parquet(os.path.join(data_dir, "payments.parquet")).where(F.col("amount").isNotNull())
    ranked = amounts.withColumn("r", F.row_number().over(Window.partitionBy("currency").orderBy("amount")))
    for currency, row in got.items():
        group = ranked.where(F.col("currency").eqNullSafe(currency))
        n = group.count()
        assert row["n_amounts"] == n
        for q, value in ((0.5, row["p50"]), (0.95, row["p95"])):
            ranks = [r[0] for r in group.where(F.col("amount") == value).select("r").collect()]
            assert ranks, "quantile must be a value present in the group"
            assert min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)
