"""Click-fraud jobs over the ad click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import clicks, model
from paysift.session import checkpointed, work_path
from paysift.sources.tables import load


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.clean_clicks(load(spark, data_dir, "ad_events"))


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks without NULLs, cost outliers, invalid IPs or repeats."""
    return _clean(spark, data_dir)


CLEAN_CLICKS_SQL = (
    "SELECT DISTINCT * FROM ad_events WHERE event_id IS NOT NULL AND campaign_id IS NOT NULL "
    "AND ad_group IS NOT NULL AND keyword_type IS NOT NULL AND click_time IS NOT NULL AND ip_address IS NOT NULL "
    "AND device_id IS NOT NULL AND user_agent IS NOT NULL AND click_cost IS NOT NULL AND is_fraud IS NOT NULL "
    "AND click_cost BETWEEN 0.10 AND 5.00 "
    "AND regexp_full_match(ip_address, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}') "
    "AND list_bool_and(list_transform(string_split(ip_address, '.'), lambda x: CAST(x AS INTEGER) <= 255))")


def click_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks from the same IP in the hour up to each click."""
    return clicks.click_frequency(_clean(spark, data_dir))


CLICK_FREQUENCY_SQL = (
    "WITH c AS (" + CLEAN_CLICKS_SQL + ") SELECT a.event_id, a.ip_address, a.click_time, count(*) AS "
    "clicks_last_hour FROM c a JOIN c b ON a.ip_address = b.ip_address AND b.click_time BETWEEN "
    "a.click_time - INTERVAL 3600 SECOND AND a.click_time GROUP BY a.event_id, a.ip_address, a.click_time")


def click_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous click from the same IP."""
    return clicks.click_gap(_clean(spark, data_dir))


CLICK_GAP_SQL = (
    "WITH c AS (" + CLEAN_CLICKS_SQL + ") SELECT event_id, ip_address, (epoch_us(click_time) - "
    "epoch_us(lag(click_time) OVER (PARTITION BY ip_address ORDER BY click_time, event_id))) / 1000000.0 "
    "AS gap_seconds FROM c")


def click_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and day of week of each click."""
    return clicks.click_time_features(_clean(spark, data_dir))


CLICK_TIME_FEATURES_SQL = (
    "WITH c AS (" + CLEAN_CLICKS_SQL + ") SELECT event_id, CAST(hour(timezone('UTC', click_time)) AS INTEGER) "
    "AS hour_of_day, CAST(dayofweek(timezone('UTC', click_time)) + 1 AS INTEGER) AS day_of_week FROM c")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test parts of 70%, 15% and 15% by time."""
    return clicks.chronological_split(_clean(spark, data_dir))


CHRONOLOGICAL_SPLIT_SQL = (
    "WITH c AS (" + CLEAN_CLICKS_SQL + "), n AS (SELECT count(*) AS n FROM c), "
    "r AS (SELECT event_id, row_number() OVER (ORDER BY click_time, event_id) - 1 AS pos FROM c) "
    "SELECT event_id, CASE WHEN pos < floor(CAST(0.7 AS DOUBLE) * n) THEN 'train' "
    "WHEN pos < floor(CAST(0.7 AS DOUBLE) * n) + floor(CAST(0.15 AS DOUBLE) * n) "
    "THEN 'validation' ELSE 'test' END AS split FROM r, n")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric click features standardized with training statistics."""
    table = checkpointed(clicks.feature_table(_clean(spark, data_dir)))
    return clicks.scale_features(table, clicks.scaling_stats(table).first().asDict())


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical click features indexed by the training categories."""
    clean = _clean(spark, data_dir)
    with_split = checkpointed(clean.join(clicks.chronological_split(clean), "event_id"))
    return clicks.one_hot_features(with_split, clicks.category_index(with_split))


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight of every clean click: fraud five times the rest."""
    return clicks.balance_classes(_clean(spark, data_dir))


BALANCE_CLASSES_SQL = ("WITH c AS (" + CLEAN_CLICKS_SQL + ") SELECT event_id, is_fraud, "
                       "CASE WHEN is_fraud = 1 THEN 5.0 ELSE 1.0 END AS weight FROM c")


def undersample_clicks(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Training clicks with as many of the larger class as the smaller one has."""
    clean = checkpointed(_clean(spark, data_dir))
    training = clicks.chronological_split(clean).where("split = 'train'").select("event_id")
    return clicks.undersample_clicks(checkpointed(clean.join(training, "event_id")), seed)


def _fit(spark: SparkSession, data_dir: str, path: str):
    rows, stats, index = model.prepare(_clean(spark, data_dir))
    rows = checkpointed(rows)
    fitted, reg_param = model.train(rows)
    fitted.write().overwrite().save(path + "/model")
    spark.createDataFrame([{**stats, "reg_param": float(reg_param)}]).write.mode("overwrite").parquet(
        path + "/scaling")
    index.write.mode("overwrite").parquet(path + "/categories")
    return fitted, rows


def score_clicks(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train the weighted logistic classifier, store it with its preparation, score every clean click."""
    target = path or work_path(spark, "click_model")
    fitted, rows = _fit(spark, data_dir, target)
    return model.score(fitted, rows)


def click_fraud_training(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The whole click-fraud job: returns test clicks with label and score.

    Stores the model with its preparation, the test scores, and a metrics
    row with precision, recall, F1 and ROC AUC under ``path``.
    """
    target = path or work_path(spark, "click_fraud")
    fitted, rows = _fit(spark, data_dir, target)
    test = model.score(fitted, rows).where(F.col("split") == "test").select("event_id", "is_fraud", "score")
    test.write.mode("overwrite").parquet(target + "/test_scores")
    stored = spark.read.parquet(target + "/test_scores")
    metrics = model.classification_metrics(stored)
    auc = model.roc_auc(stored).first()["auc"]
    metrics.withColumn("auc", F.lit(auc).cast("double")).write.mode("overwrite").parquet(target + "/metrics")
    return stored


ONE_HOT_FEATURES_SQL = (
    "WITH c AS (" + CLEAN_CLICKS_SQL + "), s AS (" + CHRONOLOGICAL_SPLIT_SQL + "), "
    "cs AS (SELECT c.*, s.split FROM c JOIN s ON c.event_id = s.event_id), "
    "f AS (SELECT event_id, split, 'ad_group' AS feature, ad_group AS category FROM cs UNION ALL "
    "SELECT event_id, split, 'keyword_type', keyword_type FROM cs UNION ALL "
    "SELECT event_id, split, 'campaign_id', CAST(campaign_id AS VARCHAR) FROM cs), "
    "t AS (SELECT feature, category, CAST(dense_rank() OVER (PARTITION BY feature ORDER BY category) - 1 "
    "AS INTEGER) AS category_index FROM (SELECT DISTINCT feature, category FROM f WHERE split = 'train')), "
    "n AS (SELECT feature, CAST(count(*) AS INTEGER) AS vector_size FROM t GROUP BY feature) "
    "SELECT f.event_id, f.feature, f.category, t.category_index, CAST(coalesce(n.vector_size, 0) AS INTEGER) "
    "AS vector_size FROM f LEFT JOIN t ON f.feature = t.feature AND f.category = t.category "
    "LEFT JOIN n ON f.feature = n.feature")
