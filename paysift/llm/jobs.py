"""Corpus jobs over a folder of tables: documents, labels, benchmark, pages, embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import (collocations, line_copies, main_text, mixing, near_copies, nearest, packing, passages, quality,
                         secret_scan, sharding, surrogates)
from paysift.operators.sequences import running_total
from paysift.session import stored, work_path
from paysift.sources.tables import load

#: Names the environment variable with the secret that surrogates are keyed by.
SURROGATE_KEY = "PAYSIFT_SURROGATE_KEY"


def surrogate_key() -> str:
    """The secret from the environment; without one, surrogates are the same for everybody."""
    return os.environ.get(SURROGATE_KEY, "")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a labelled document is kept for judging the model instead of fitting it."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced, and where it was: ``doc_id``, ``text``, ``entities``."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(), spans="entities")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality ``score`` of every document, learned from the labels that are not held out."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    ranking = quality.fit_ranking(docs, load(spark, data_dir, "labels").filter(~held_out()))
    return quality.score_quality(docs, ranking).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-copies of every document."""
    return near_copies.near_copy_groups(load(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of which ones."""
    found = passages.find_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = main_text.extract_main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written in shards; returns the shard that holds each one."""
    shards = sharding.write_shards(load(spark, data_dir, "documents"), work_path(spark, "shards"))
    return shards.select("doc_id", "text_bytes", "shard", "depth", "shard_bytes")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_vectors(load(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and where they were."""
    return line_copies.remove_repeated_units(load(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, with a digest of each piece's ids."""
    return packing.pack(load(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of them, and all spans."""
    found = secret_scan.find_secrets(load(spark, data_dir, "documents"))
    kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    known = F.filter("secrets", lambda s: s["kind"] < 3)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *[F.expr(f"CAST(size(filter(secrets, s -> s.kind = {k})) AS bigint)").alias(f"n_{name}")
                    for k, name in enumerate(secret_scan.KINDS[:3])],
        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def repeating_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """``source`` and ``weight``: 1 to ``cycle`` and again from 1 on, by the order of the names, null last."""
    names = docs.select("source").distinct().repartitionByRange(F.asc_nulls_last("source"))
    ranges = stored(names.select("source", F.isnull("source").alias("missing"), F.spark_partition_id().alias("range"),
                                 F.lit(1).alias("one")), "source-names")
    placed = running_total(ranges, [], "range", ["missing", "source"], "one", "place")
    return placed.select("source", ((F.col("place") - 1) % cycle + 1).cast("bigint").alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix whose sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, repeating_weights(docs)).withColumn("taken", F.col("size") * F.col("copies"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(load(spark, data_dir, "documents"))
