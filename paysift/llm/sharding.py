"""Shards of bounded size by extendible hashing.

A directory maps prefixes of hashed documents to shards. A prefix that holds more than
the byte limit is split on one more bit, so shards grow deeper only where they must.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import stored

SHARD_BYTES = 64 << 20
#: Bits of a hash: first those of the document id, then those of its text.
ID_BITS, TEXT_BITS = 40, 23
BITS = ID_BITS + TEXT_BITS
#: The directory looks so many bits beyond what evenly filled shards would need.
SPARE_BITS = 4


def _hash() -> Column:
    by_id = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 64 - ID_BITS)
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 64 - TEXT_BITS)
    return F.shiftleft(by_id, TEXT_BITS).bitwiseOR(by_text)


def _directory(rows: DataFrame, depth: int, to: int, shard_bytes: int) -> DataFrame:
    """For each prefix of ``to`` bits the shard it belongs to, split from ``depth`` bits on.

    A prefix that is still too large has no entry, unless it cannot be split.
    """
    cells = rows.groupBy(F.shiftright("hash", BITS - to).alias("cell")).agg(
        F.sum("text_bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(to)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {to} - depth)"))
    fitting = (levels.groupBy("depth", "prefix")
               .agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
               .filter((F.col("shard_bytes") <= shard_bytes) | (F.col("low") == F.col("high")))
               .drop("low", "high"))
    return (levels.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"])
            .groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("found"))
            .select("cell", "found.*"))


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with the shard of every document, so that the texts of a shard fit into ``shard_bytes``.

    Adds ``text_bytes`` (UTF-8; 0 for null), ``shard`` (the hash prefix as binary digits, ``all`` if everything
    fits into one), ``depth`` (its bits) and ``shard_bytes``; older columns of these names are replaced. The result
    depends on ids and texts alone, not on how the table is stored. A text over the limit gets a shard of its own, as do rows
    that repeat both id and text; nothing else exceeds the limit. Null ids are hashed too.

    Only hashes and sizes are grouped. The texts meet the finished directory, which has a few
    entries per shard.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    rows = stored(docs.select(size.alias("text_bytes"), _hash().alias("hash")), "document-sizes")
    kept = [c for c in docs.columns if c not in ("text_bytes", "shard", "depth", "shard_bytes")]
    longest = max(map(len, docs.columns))
    hashed, found, cell, entry = (name.ljust(longest + 1, "_") for name in ("hash", "found", "cell", "entry"))  # longer than any name in use
    none = F.lit(None).cast("struct<depth:int,prefix:bigint,shard_bytes:bigint>")
    placed, depth = docs.select(*kept, size.alias("text_bytes"), _hash().alias(hashed), none.alias(found)), 0
    while True:
        total = rows.agg(F.sum("text_bytes")).first()[0] or 0
        to = min(BITS, depth + SPARE_BITS + math.ceil(math.log2(1 + total / shard_bytes)))
        entries = stored(_directory(rows, depth, to, shard_bytes), "shard-directory").select(
            F.col("cell").alias(cell), F.struct(F.col("depth").cast("int").alias("depth"), "prefix", "shard_bytes").alias(entry))
        placed = placed.join(entries, F.shiftright(hashed, BITS - to) == F.col(cell), "left").withColumn(
            found, F.coalesce(found, entry)).drop(cell, entry)
        rows = stored(rows.join(entries, F.shiftright("hash", BITS - to) == F.col(cell), "left_anti"), "oversized-prefixes")
        if rows.isEmpty():
            break
        depth = to
    name = F.expr(f"IF({found}.depth = 0, 'all', lpad(bin({found}.prefix), {found}.depth, '0'))")
    return placed.select(*kept, "text_bytes", name.alias("shard"), f"{found}.depth", f"{found}.shard_bytes")


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Replace the folder ``path`` by ``docs``, a folder with one file per shard, and read it back.

    See ``assign_shards`` for the shards and the columns that they add. All columns of ``docs`` are stored.
    """
    table = assign_shards(docs, shard_bytes)
    table.repartition("shard").write.mode("overwrite").partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(table.schema).parquet(path).select(table.columns)
