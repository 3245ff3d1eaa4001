"""Click-fraud data preparation: cleaning, features, time split, scaling and encoding.

Per-IP features use the bucketed helpers in ``operators.sequences``: fraud
clicks cluster on a few addresses in bursts, so a plain per-IP window would
put the busiest address in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.calendar import utc_day_of_week, utc_hour
from paysift.operators.sequences import neighbor_time, row_index, sliding_counts
from paysift.schemas import AD_EVENT_COLUMNS

_IPV4_GROUPS = r"\A\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\z"

NUMERIC_FEATURES = ["click_cost", "clicks_last_hour", "gap_seconds"]
CATEGORICAL_FEATURES = ["ad_group", "keyword_type", "campaign_id"]
SPLIT_SHARES = (0.7, 0.15)


def valid_ipv4(ip) -> F.Column:
    """Four dot-joined groups of one to three ASCII digits, each at most 255."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    return ip.rlike(_IPV4_GROUPS) & F.forall(F.split(ip, r"\."), lambda part: part.cast("int") <= 255)


def clean_clicks(events: DataFrame, min_cost: float = 0.10, max_cost: float = 5.00) -> DataFrame:
    """Drop clicks with a NULL column, a cost outside [min_cost, max_cost] or an invalid IPv4; keep one per event_id."""
    complete = events.select(*AD_EVENT_COLUMNS).dropna(how="any")
    kept = complete.where(F.col("click_cost").between(min_cost, max_cost) & valid_ipv4("ip_address"))
    return kept.dropDuplicates(["event_id"])


def click_frequency(clean: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Clicks from the same IP in [t - window, t] for every click, itself included."""
    clicks = clean.withColumn("click", F.struct("event_id", "ip_address", "click_time"))
    counts = sliding_counts(clicks, "ip_address", "click_time", "click", window_seconds)
    return counts.select("click.*", F.col("window_count").alias("clicks_last_hour"))


def click_gap(clean: DataFrame) -> DataFrame:
    """Seconds since the previous click of the same IP (ordered by time, then event_id)."""
    prev = neighbor_time(clean.select("event_id", "ip_address", "click_time"), ["ip_address"],
                         "click_time", ["event_id"], "_prev", previous=True)
    gap = (F.unix_micros("click_time") - F.unix_micros("_prev")) / F.lit(1_000_000.0)
    return prev.select("event_id", "ip_address", gap.alias("gap_seconds"))


def click_time_features(clean: DataFrame) -> DataFrame:
    """UTC hour of day and weekday (1 = Sunday) of every click."""
    return clean.select("event_id", utc_hour("click_time").alias("hour_of_day"),
                        utc_day_of_week("click_time").alias("day_of_week"))


def chronological_split(clean: DataFrame, shares: tuple[float, float] = SPLIT_SHARES) -> DataFrame:
    """Label clicks train/validation/test by position in (click_time, event_id) order.

    The first floor(0.7 n) positions train, the next floor(0.15 n) validate,
    the rest test; positions come from bucketed running totals.
    """
    n = clean.count()
    n_train = int(shares[0] * n)
    n_valid = int(shares[1] * n)
    indexed = row_index(clean.select("event_id", "click_time"), "click_time", ["event_id"], "_pos")
    split = (F.when(F.col("_pos") < n_train, F.lit("train"))
             .when(F.col("_pos") < n_train + n_valid, F.lit("validation"))
             .otherwise(F.lit("test")))
    return indexed.select("event_id", split.alias("split"))


def feature_table(clean: DataFrame) -> DataFrame:
    """Clean clicks with split, numeric and time features, one row per event_id."""
    freq = click_frequency(clean).select("event_id", "clicks_last_hour")
    gap = click_gap(clean).select("event_id", "gap_seconds")
    split = chronological_split(clean)
    return (clean.join(split, "event_id").join(freq, "event_id").join(gap, "event_id")
            .withColumns({"hour_of_day": utc_hour("click_time"), "day_of_week": utc_day_of_week("click_time")}))


def scaling_stats(features: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Mean and population standard deviation of each column over training rows (NULLs skipped)."""
    train = features.where(F.col("split") == "train")
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    return train.agg(*aggs)


def scaled_columns(stats_row: dict, columns: list[str] = NUMERIC_FEATURES) -> list[F.Column]:
    """(value - mean) / sd with training statistics; value - mean when sd is 0; NULL stays NULL."""
    out = []
    for c in columns:
        mean, sd = stats_row[f"{c}_mean"], stats_row[f"{c}_sd"]
        centred = F.col(c).cast("double") - F.lit(mean)
        out.append(centred / F.lit(sd) if sd else centred)
    return out


def scale_features(features: DataFrame, stats_row: dict, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Every numeric feature scaled, see ``scaled_columns``."""
    scaled = [value.alias(f"{c}_scaled") for c, value in zip(columns, scaled_columns(stats_row, columns))]
    return features.select("event_id", "split", *scaled)


def category_index(features: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Categories seen in training per feature, 0-based in code-point order, with vector_size."""
    train = features.where(F.col("split") == "train")
    seen = None
    for c in columns:
        part = train.select(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")).distinct()
        seen = part if seen is None else seen.unionByName(part)
    by_feature = Window.partitionBy("feature")
    return seen.select(
        "feature", "category",
        (F.dense_rank().over(by_feature.orderBy("category")) - 1).cast("int").alias("category_index"),
        F.count(F.lit(1)).over(by_feature).cast("int").alias("vector_size"))


def one_hot_features(features: DataFrame, index: DataFrame,
                     columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """One row per (event_id, feature) with the category, its training index and vector size.

    Categories unseen in training get a NULL index (no indicator set).
    """
    stacked = None
    for c in columns:
        part = features.select("event_id", F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"))
        stacked = part if stacked is None else stacked.unionByName(part)
    sizes = index.select(F.col("feature").alias("_f"), F.col("vector_size").alias("_size")).distinct()
    lookup = index.select(F.col("feature").alias("_f2"), F.col("category").alias("_c"),
                                             "category_index")
    joined = stacked.join(lookup, (stacked["feature"] == lookup["_f2"]) & (stacked["category"] == lookup["_c"]),
                          "left")
    joined = joined.join(sizes, joined["feature"] == sizes["_f"], "left")
    return joined.select("event_id", "feature", "category", "category_index",
                         F.coalesce(F.col("_size"), F.lit(0)).cast("int").alias("vector_size"))


def class_weight(fraud_weight: float = 5.0) -> F.Column:
    """``fraud_weight`` for fraud, 1.0 otherwise."""
    return F.when(F.col("is_fraud") == 1, F.lit(float(fraud_weight))).otherwise(F.lit(1.0))


def balance_classes(clean: DataFrame, fraud_weight: float = 5.0) -> DataFrame:
    """Training weight per click: ``fraud_weight`` for fraud, 1.0 otherwise."""
    return clean.select("event_id", "is_fraud", class_weight(fraud_weight).alias("weight"))


def oversample_fraud(clean: DataFrame, factor: int = 5) -> DataFrame:
    """Training rows with every fraud click repeated ``factor`` times (a resampling alternative to weights).

    Repetition is exact and deterministic: each fraud row is exploded into
    ``factor`` copies tagged with ``copy`` 1..factor; other rows keep copy 1.
    """
    copies = F.when(F.col("is_fraud") == 1, F.sequence(F.lit(1), F.lit(factor))).otherwise(F.array(F.lit(1)))
    return clean.select("*", F.explode(copies).alias("copy"))


def undersample_clicks(clicks: DataFrame, seed: int = 0) -> DataFrame:
    """All clicks of the smaller class, fraud or not, and equally many of the larger one, drawn at random.

    Every click draws a number that only depends on its ``event_id`` and ``seed``, and the lowest
    numbers win. Counts by the numbers' leading bits tell where the last winners are, so only
    clicks that share those bits are sorted. Without clicks of one class the result is empty.
    """
    drawn = (clicks.where("is_fraud IN (0, 1)").withColumn("_draw", F.xxhash64("event_id", F.lit(seed)))
             .withColumn("_part", F.shiftrightunsigned("_draw", 48)))
    counts: dict[int, dict[int, int]] = {0: {}, 1: {}}
    for row in drawn.groupBy("is_fraud", "_part").count().collect():  # at most 2 x 65,536 counts
        counts[row["is_fraud"]][row["_part"]] = row["count"]
    larger = max(counts, key=lambda label: sum(counts[label].values()))
    left, last = sum(counts[1 - larger].values()), 0
    for last in sorted(counts[larger]):
        if counts[larger][last] > left:
            break
        left -= counts[larger][last]
    else:
        last += 1
    of_larger = F.col("is_fraud") == larger
    final = drawn.where(of_larger & (F.col("_part") == last)).orderBy("_draw", "event_id").limit(left)
    return drawn.where(~of_larger | (F.col("_part") < last)).union(final).select(*AD_EVENT_COLUMNS)
