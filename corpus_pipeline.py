"""The corpus pipeline: from raw documents to packed training sequences.

Low-quality documents go, one document of each group of near-copies stays, benchmark
passages are cut out, personal data gets surrogates, and the rest is packed. Every stage
is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import jobs, near_copies, packing, passages, quality, surrogates
from paysift.session import stored
from paysift.sources.tables import load


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, of the texts as they are now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality ranking accepts."""
    ranking = quality.fit_ranking(docs, load(spark, data_dir, "labels").filter(~jobs.held_out()))
    name = "score".ljust(max(map(len, docs.columns)) + 1, "_")  # longer than any name in use
    scored = quality.score_quality(docs, ranking, name)
    return scored.filter(F.col(name) >= quality.ACCEPTED).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-copies."""
    return near_copies.keep_first_of_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with benchmark passages cut out."""
    return _recounted(passages.remove_passages(docs, load(spark, data_dir, "benchmark")))


def with_surrogates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return _recounted(surrogates.replace_personal_data(docs, jobs.surrogate_key()))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_documents),
    ("near-copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
