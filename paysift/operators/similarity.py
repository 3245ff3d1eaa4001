"""Similar merchant names, to spot one brand that is registered under several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions import rules
from paysift.sources.changes import stored_rows

LEAST_SIMILARITY = 0.5
#: Names meet if all hashes of one band agree. At the least similarity 98% of the pairs do, at 0.7 all but one in a million.
BANDS, BAND_HASHES = 30, 3


def clean_name(name: Column | str) -> Column:
    """A name in lower case, with single spaces between its words."""
    spaced = F.regexp_replace(name, r"[\x00-\x20]+", " ")
    return rules.lower_text(F.regexp_replace(spaced, "^ | $", ""))


def name_parts(name: Column) -> Column:
    """The different runs of three characters in a name, or all of it if it is shorter."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1))), lambda k: F.substring(name, k, F.lit(3)))
    return F.array_distinct(runs)


def _smallest_hash(seed: int) -> Column:
    """Equal for two names with a probability of their similarity."""
    return F.array_min(F.transform("parts", lambda part: F.xxhash64(part, F.lit(seed))))


def _similarity(parts: Column, others: Column) -> Column:
    """The share of all their different parts that two names have in common."""
    shared = F.size(F.array_intersect(parts, others))
    return shared / (F.size(parts) + F.size(others) - shared)


def similar_names(merchants: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """For every different name the most similar other one, with how much of their parts they share.

    Returns ``name``, ``merchant_count``, ``similar_name`` and ``similarity``; names without a partner of at least
    ``least`` are left out, as are missing and empty ones. Candidates come from hashes of the parts that
    similar names tend to have in common, so a few pairs just above the limit can be missed. What is found
    is compared exactly. Merchants of one name are counted before names are compared.

    Names are numbered in their order, and a partner's similarity and number make one decimal. Its maximum is
    kept per name while pairs are found, so that no task has to hold or sort the pairs themselves.
    """
    spark = merchants.sparkSession
    names = merchants.select(clean_name("merchant_name").alias("name")).where("name <> ''").groupBy("name").agg(F.count("*").alias("merchant_count"))
    names = stored_rows(spark, names.sort("name").select(
        F.monotonically_increasing_id().alias("id"), "name", "merchant_count", name_parts(F.col("name")).alias("parts")))
    smallest = [_smallest_hash(k) for k in range(BANDS * BAND_HASHES)]
    bands = [F.xxhash64(F.lit(b), *smallest[b * BAND_HASHES:(b + 1) * BAND_HASHES]) for b in range(BANDS)]
    keyed = stored_rows(spark, names.select("id", F.transform("parts", lambda part: F.xxhash64(part)).alias("codes"), F.explode(F.array(*bands)).alias("band")))
    other = keyed.select("band", F.col("id").alias("other_id"), F.col("codes").alias("other_codes"))
    scored = (keyed.join(other.hint("merge"), "band").where("id < other_id")
              .select("id", "other_id", _similarity(F.col("codes"), F.col("other_codes")).alias("similarity")).where(F.col("similarity") >= least)
              .withColumn("score", (F.col("similarity") * 2**53).cast("bigint").cast("decimal(16,0)") * F.expr("10000000000000000000BD")))
    best = (scored.select(F.inline(F.array(F.struct("id", "other_id", "score"), F.struct(F.col("other_id").alias("id"), F.col("id").alias("other_id"), "score"))))
            .groupBy("id").agg(F.max(F.col("score") + F.col("other_id").cast("decimal(19,0)")).alias("best"))
            .select("id", F.expr("CAST(best % 10000000000000000000BD AS bigint)").alias("other_id")))
    partners = names.select(F.col("id").alias("other_id"), F.col("name").alias("similar_name"))
    return best.join(names, "id").join(partners, "other_id").select(
        "name", "merchant_count", "similar_name",
        _similarity(name_parts(F.col("name")), name_parts(F.col("similar_name"))).alias("similarity"))
