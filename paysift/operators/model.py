"""Fraud classifier over click features, and the metrics that evaluate fraud scores."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import clicks
from paysift.session import checkpointed


def _indicator_array(column: str, categories: dict[str, int], size: int) -> F.Column:
    value = F.col(column).cast("string")
    return F.array(*[F.when(value == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0))
                     for cat, _ in sorted(categories.items(), key=lambda kv: kv[1])][:size])


def prepare(clean: DataFrame, fraud_weight: float = 5.0) -> tuple[DataFrame, dict, DataFrame]:
    """Model-ready rows (event_id, split, is_fraud, weight, features) plus the fitted preparation.

    Numeric features are standardized with training statistics (a NULL gap
    becomes 0 after scaling), categories are one-hot encoded by the training
    categories, and hour and weekday are added. Returns the rows, the
    scaling statistics and the category index.
    """
    # The feature table feeds two statistics passes, the encoding and the
    # model rows: materialize it once in the shared checkpoint folder.
    table = checkpointed(clicks.feature_table(clean))
    stats = clicks.scaling_stats(table).first().asDict()
    index = clicks.category_index(table)
    # The training categories are few (one per ad group, keyword type and
    # campaign), so their list is small enough to turn into expressions.
    by_feature: dict[str, dict[str, int]] = {}
    for row in index.collect():
        by_feature.setdefault(row["feature"], {})[row["category"]] = row["category_index"]
    numeric = [F.coalesce(c, F.lit(0.0)) for c in clicks.scaled_columns(stats)]
    parts = [F.array(*numeric, F.col("hour_of_day").cast("double"), F.col("day_of_week").cast("double"))]
    for c in clicks.CATEGORICAL_FEATURES:
        cats = by_feature.get(c, {})
        if cats:
            parts.append(_indicator_array(c, cats, len(cats)))
    features = array_to_vector(F.concat(*parts)).alias("features")
    rows = table.select("event_id", "split", "is_fraud", clicks.class_weight(fraud_weight).alias("weight"),
                       F.col("is_fraud").cast("double").alias("label"), features)
    return rows, stats, index


def train(rows: DataFrame, reg_params: tuple[float, ...] = (0.0, 0.01, 0.1),
          max_iter: int = 100) -> tuple[LogisticRegressionModel, float]:
    """Weighted logistic regression fitted on training rows only; is_fraud is only the label.

    One model is fitted per regularisation strength; the one with the best
    ROC AUC on the validation rows is returned with its strength (the first
    one when the validation part has a single class).
    """
    train_rows = rows.where(F.col("split") == "train")
    valid_rows = rows.where(F.col("split") == "validation")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC")
    classes = valid_rows.select("label").distinct().count()
    best = None
    for reg in reg_params:
        lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                regParam=reg, maxIter=max_iter)
        fitted = lr.fit(train_rows)
        if classes < 2:
            return fitted, reg
        auc = evaluator.evaluate(fitted.transform(valid_rows))
        if best is None or auc > best[0]:
            best = (auc, fitted, reg)
    return best[1], best[2]


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Probability of fraud for every row."""
    scored = model.transform(rows)
    return scored.select("event_id", "split", "is_fraud",
                         vector_to_array("probability")[1].alias("score"))


def classification_metrics(scored: DataFrame, label_col: str = "is_fraud", score_col: str = "score",
                           threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and F1 at ``threshold`` (score > threshold predicts fraud)."""
    pred = F.col(score_col) > F.lit(threshold)
    actual = F.col(label_col) == 1
    counts = scored.agg(
        F.count_if(pred & actual).alias("tp"), F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & ~actual).alias("tn"), F.count_if(~pred & actual).alias("fn"))
    p = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    r = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    with_pr = counts.select("tp", "fp", "tn", "fn", p.alias("precision"), r.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.select("tp", "fp", "tn", "fn", "precision", "recall", f1.alias("f1"))


def roc_auc(scored: DataFrame, label_col: str = "is_fraud", score_col: str = "score") -> DataFrame:
    """Exact area under the ROC curve (every distinct score a threshold; ties count half).

    Uses MLlib's distributed sort-based computation with binning off; NULL
    when either class is empty.
    """
    spark: SparkSession = scored.sparkSession
    data = scored.select(F.col(score_col).cast("double").alias("raw"),
                         F.col(label_col).cast("double").alias("label"))
    classes = data.agg(F.count_if(F.col("label") == 1).alias("pos"),
                       F.count_if(F.col("label") == 0).alias("neg")).first()
    if not classes["pos"] or not classes["neg"]:
        return spark.createDataFrame([(None,)], "auc double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return spark.createDataFrame([(float(evaluator.evaluate(data)),)], "auc double")
