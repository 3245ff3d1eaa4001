"""Click-fraud preparation against SQL, scaling and encoding laws, and the trained model."""

import pytest
from pyspark.sql import functions as F

from paysift.operators import clicks as ops
from paysift.operators import model
from paysift.plans import clicks as jobs
from tests.compare import assert_same, duck

CASES = [
    ("clean_clicks", jobs.CLEAN_CLICKS_SQL),
    ("click_frequency", jobs.CLICK_FREQUENCY_SQL),
    ("click_gap", jobs.CLICK_GAP_SQL),
    ("click_time_features", jobs.CLICK_TIME_FEATURES_SQL),
    ("chronological_split", jobs.CHRONOLOGICAL_SPLIT_SQL),
    ("balance_classes", jobs.BALANCE_CLASSES_SQL),
    ("one_hot_features", jobs.ONE_HOT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_clean_clicks_rejects_bad_rows(spark):
    rows = [("e1", 1, "search", "exact", "2026-03-01 00:00:00", "10.0.0.1", "d", "ua", 0.10, 0),
            ("e2", 1, "search", "exact", "2026-03-01 00:00:00", "256.0.0.1", "d", "ua", 1.0, 0),
            ("e3", 1, "Search ", "exact", "2026-03-01 00:00:00", "010.0.0.255", "d", "ua", 5.0, 1),
            ("e4", 1, "search", "exact", "2026-03-01 00:00:00", "10.0.0", "d", "ua", 1.0, 0),
            ("e5", 1, "search", "exact", "2026-03-01 00:00:00", "10.0.0.1", None, "ua", 1.0, 0),
            ("e6", 1, "search", "exact", "2026-03-01 00:00:00", "10.0.0.1", "d", "ua", 5.01, 0),
            ("e1", 1, "search", "exact", "2026-03-01 00:00:00", "10.0.0.1", "d", "ua", 0.10, 0)]
    df = spark.createDataFrame(rows, "event_id string, campaign_id bigint, ad_group string, keyword_type string, "
                               "t string, ip_address string, device_id string, user_agent string, "
                               "click_cost double, is_fraud bigint").withColumn(
        "click_time", F.to_timestamp("t")).drop("t")
    assert sorted(r[0] for r in ops.clean_clicks(df).select("event_id").collect()) == ["e1", "e3"]


def test_split_sizes_and_order(spark, sf001):
    clean = jobs.clean_clicks(spark, sf001)
    split = jobs.chronological_split(spark, sf001).join(clean, "event_id")
    n = clean.count()
    counts = {r[0]: r[1] for r in split.groupBy("split").count().collect()}
    assert counts["train"] == int(0.7 * n) and counts["validation"] == int(0.15 * n)
    bounds = {r[0]: (r[1], r[2]) for r in split.groupBy("split").agg(F.min("click_time"), F.max("click_time")).collect()}
    assert bounds["train"][1] <= bounds["validation"][0] and bounds["validation"][1] <= bounds["test"][0]


def test_scaled_training_rows_have_zero_mean_unit_sd(spark, odd):
    scaled = jobs.scale_features(spark, odd).where(F.col("split") == "train")
    for c in ["click_cost_scaled", "clicks_last_hour_scaled", "gap_seconds_scaled"]:
        mean, sd = scaled.agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(mean) < 1e-9 and abs(sd - 1) < 1e-9
    assert scaled.count() == scaled.select("event_id").distinct().count()


def test_one_hot_index_follows_training_categories(spark, odd):
    out = jobs.one_hot_features(spark, odd)
    clean = jobs.clean_clicks(spark, odd).join(jobs.chronological_split(spark, odd), "event_id")
    train_groups = sorted({r[0] for r in clean.where("split = 'train'").select("ad_group").collect()})
    groups = out.where(F.col("feature") == "ad_group")
    assert {r[0] for r in groups.select("vector_size").distinct().collect()} == {len(train_groups)}
    for row in groups.select("category", "category_index").distinct().collect():
        expect = train_groups.index(row[0]) if row[0] in train_groups else None
        assert row[1] == expect
    assert out.count() == 3 * clean.count()


def test_training_scores_every_test_click(spark, sf001):
    out = jobs.click_fraud_training(spark, sf001)
    split = jobs.chronological_split(spark, sf001).where("split = 'test'")
    assert out.count() == split.count() == out.select("event_id").distinct().count()
    assert out.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    assert model.roc_auc(out).first()["auc"] >= 0.6


def test_metrics_on_built_scores(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.7), (0, 0.1), (0, 0.5), (1, 0.5)]
    df = spark.createDataFrame(rows, "is_fraud bigint, score double")
    m = model.classification_metrics(df).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (1, 1, 2, 2)
    assert m.precision == 0.5 and m.recall == pytest.approx(1 / 3) and m.f1 == pytest.approx(0.4)
    pairs = [(p, n) for p in [s for y, s in rows if y] for n in [s for y, s in rows if not y]]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    assert model.roc_auc(df).first()["auc"] == pytest.approx(want)
    none = model.classification_metrics(df.where("score < 0.2")).first()
    assert none.precision is None and none.f1 is None
    assert model.roc_auc(df.where("is_fraud = 1")).first()["auc"] is None


def test_time_features_do_not_depend_on_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(jobs.click_time_features(spark, sf001), duck(sf001), jobs.CLICK_TIME_FEATURES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_oversample_repeats_fraud_rows(spark, odd):
    clean = jobs.clean_clicks(spark, odd)
    out = ops.oversample_fraud(clean, 5)
    fraud, other = clean.where("is_fraud = 1").count(), clean.where("is_fraud = 0").count()
    assert out.count() == 5 * fraud + other
    assert out.where("is_fraud = 1").groupBy("event_id").count().where("count <> 5").count() == 0


def test_split_sizes_use_double_precision(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"e{i:03d}", base + dt.timedelta(minutes=7 * i)) for i in range(90)]
    df = spark.createDataFrame(rows, "event_id string, click_time timestamp")
    counts = {r[0]: r[1] for r in ops.chronological_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 62, "validation": 13, "test": 15}


def test_training_stores_model_preparation_and_metrics(spark, sf001):
    from pyspark.ml.classification import LogisticRegressionModel

    from paysift.session import work_path

    path = work_path(spark, "fraud_job")
    jobs.click_fraud_training(spark, sf001, path=path)
    fitted = LogisticRegressionModel.load(path + "/model")
    assert fitted.numFeatures > 5
    metrics = spark.read.parquet(path + "/metrics").first().asDict()
    assert {"tp", "fp", "tn", "fn", "precision", "recall", "f1", "auc"} <= set(metrics)
    assert metrics["auc"] >= 0.6
    scaling = spark.read.parquet(path + "/scaling").first().asDict()
    assert {"click_cost_mean", "click_cost_sd", "reg_param"} <= set(scaling)
    assert spark.read.parquet(path + "/categories").select("feature").distinct().count() == 3


def test_undersampling_draws_equally_many_of_both_classes(spark, odd, sf001):
    for data in (odd, sf001):
        clean = {r.event_id: r for r in jobs.clean_clicks(spark, data).collect()}
        training = [clean[r.event_id] for r in jobs.chronological_split(spark, data).collect() if r.split == "train"]
        fraud = {r for r in training if r.is_fraud == 1}
        drawn = jobs.undersample_clicks(spark, data).collect()
        smaller = min(len(fraud), len(training) - len(fraud))
        assert 0 < smaller and len(drawn) == len(set(drawn)) == 2 * smaller and set(drawn) <= set(training)
        assert sum(r.is_fraud for r in drawn) == smaller
        assert set(jobs.undersample_clicks(spark, data).collect()) == set(drawn) != set(jobs.undersample_clicks(spark, data, seed=1).collect())


def test_undersampling_needs_both_classes(spark, sf001):
    clean = jobs.clean_clicks(spark, sf001)
    assert ops.undersample_clicks(clean.where("is_fraud = 0")).count() == ops.undersample_clicks(clean.limit(0)).count() == 0
    few = clean.where("is_fraud = 0").limit(3).union(clean.where("is_fraud = 1").limit(3))
    assert ops.undersample_clicks(few.repartition(3)).count() == 6
