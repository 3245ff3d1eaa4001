"""Word search over the payment index: an inverted index, and ranked retrieval from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions import rules


def text_words(text: Column) -> Column:
    """The different words of a text: runs of letters, marks and digits, in lower case."""
    found = F.regexp_extract_all(rules.lower_text(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))
    return F.array_distinct(F.coalesce(found, F.array().cast("array<string>")))


def entry_words(entries: DataFrame) -> DataFrame:
    """``word`` and ``transaction_id`` for every different word of an entry of the payment index."""
    texts = F.concat_ws("\n", "merchant_name", "status", "combined_risk_level", F.map_values("any_other_derived"))
    return entries.select(F.explode(text_words(texts)).alias("word"), "transaction_id")


def store_search_index(entries: DataFrame, path: str) -> None:
    """Replace the search index in ``path`` by one of ``entries``.

    ``postings`` holds a row per word and entry, ordered by word over all files, so that a search
    reads only the files and row groups with its words. A word that most entries have is
    spread over many files. ``words`` holds each word's number of entries and its weight,
    ln(1 + all entries / entries with the word).
    """
    spark, postings = entries.sparkSession, f"{path}/postings"
    entry_words(entries).repartitionByRange("word", "transaction_id").sortWithinPartitions("word", "transaction_id").write.mode(
        "overwrite").parquet(postings)
    words = spark.read.schema("word string, transaction_id string").parquet(postings).groupBy("word").agg(F.count("*").alias("entries"))
    words.select("word", "entries", F.log1p(entries.count() / F.col("entries")).alias("weight")).write.mode(
        "overwrite").parquet(f"{path}/words")


def search(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best entries of each search, by the summed weights of its words that an entry has.

    Only the stored index is read. Case, word order, repeated words and punctuation do not
    matter. Ties go to the smaller transaction id. A search without known words finds nothing.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(text_words(F.col("search"))).alias("word"))
    known = sorted({r["word"] for r in asked.select("word").collect()})  # literals, so that the scan skips other words
    postings = spark.read.schema("word string, transaction_id string").parquet(f"{path}/postings").where(F.col("word").isin(known))
    words = spark.read.schema("word string, entries bigint, weight double").parquet(f"{path}/words").where(F.col("word").isin(known))
    weighted = asked.join(words, "word").select("search", "word", F.col("weight").cast("decimal(28,18)").alias("weight"))
    # Only the words of the searches are broadcast, however many words the index has.
    scored = postings.join(F.broadcast(weighted), "word").groupBy("search", "transaction_id").agg(
        F.round(F.sum("weight").cast("double"), 4).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "transaction_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("search", "rank", "transaction_id", "score")
