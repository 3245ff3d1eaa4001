"""Tables keyed by id and stored in hash buckets, so that a merge leaves most of them alone.

A row's bucket follows from its key. Beside the table lies a Bloom filter of each bucket's
keys. A merge rewrites a bucket only if the filter says that it may hold one of the
changed keys. Rows with new keys are added to the other buckets as further files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.changes import stored_rows
from paysift.sources.sinks import dynamic_partition_overwrite

BUCKET = "_bucket"
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 64
#: Bits that each key sets in its bucket's filter, and bits of the filter per expected key: 1% of new keys look known.
BITS_PER_KEY, FILTER_BITS_PER_KEY = 7, 10
#: Bits in one row of a stored filter.
_ROW_BITS = 32_768


def _settings(spark: SparkSession, name: str) -> tuple[list[str], int, int]:
    """Key columns, number of buckets and filter bits per bucket of a keyed table."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return found["keyed.columns"].split(","), int(found["keyed.buckets"]), int(found["keyed.filter_bits"])


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _filter_places(rows: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    """For every row its filter places: ``_part`` and ``_place`` within it."""
    hashes = F.array(*[F.pmod(F.xxhash64(F.lit(k), *keys), F.lit(bits)) + 1 for k in range(BITS_PER_KEY)])
    return (rows.select(BUCKET, *keys, F.explode(hashes).alias("_bit"))
            .select(BUCKET, *keys, F.bitmap_bucket_number("_bit").alias("_part"), F.bitmap_bit_position("_bit").alias("_place")))


def _filters(rows: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    return _filter_places(rows, keys, bits).groupBy("_part", BUCKET).agg(
        F.bitmap_construct_agg("_place").alias("_bits")).select("_part", "_bits", BUCKET)


def create_keyed_table(df: DataFrame, name: str, keys: Sequence[str], buckets: int | None = None) -> None:
    """Create table ``name`` from ``df``, in hash buckets of ``keys``; a name that exists raises.

    By default there are enough buckets for about ``ROWS_PER_BUCKET`` rows each. The
    table has ``BUCKET`` as a further column; ``read_keyed_table`` leaves it out.
    """
    spark = df.sparkSession
    rows = stored_rows(spark, df)
    count = rows.count()
    buckets = buckets or max(LEAST_BUCKETS, -(-count // ROWS_PER_BUCKET))
    bits = _ROW_BITS * -(-max(1, FILTER_BITS_PER_KEY * count // buckets) // _ROW_BITS)
    placed = rows.withColumn(BUCKET, _bucket(keys, buckets))
    placed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).saveAsTable(name)
    _filters(placed, keys, bits).write.partitionBy(BUCKET).saveAsTable(f"{name}_filter")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('keyed.columns' = '{','.join(keys)}', "
              f"'keyed.buckets' = '{buckets}', 'keyed.filter_bits' = '{bits}')")


def read_keyed_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).drop(BUCKET)


def buckets_to_rewrite(spark: SparkSession, name: str, source: DataFrame) -> DataFrame:
    """The buckets that may hold a key of ``source``, which has the column ``BUCKET``."""
    keys, _, bits = _settings(spark, name)
    places = _filter_places(source, keys, bits)
    filters = spark.table(f"{name}_filter")
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, CAST(_place % 8 AS int)) & 1") == 1
    known = places.join(filters, [BUCKET, "_part"], "left").withColumn("_byte", F.coalesce(byte, F.lit(0)))
    return (known.groupBy(BUCKET, *keys).agg(F.every(is_set).alias("known")).where("known")
            .select(BUCKET).distinct())


def merge_rows(spark: SparkSession, name: str, source: DataFrame) -> None:
    """Merge ``source`` into a keyed table: rows with a known key are replaced, others added.

    Keys that ``source`` repeats are an error, and a NULL key matches nothing, as in MERGE. The
    filters are stored before the rows. A merge that broke off can therefore be run again: it
    then finds the keys that it had added, and replaces them. Assumes a single writer.
    """
    keys, buckets, bits = _settings(spark, name)
    table = spark.table(name)
    source = stored_rows(spark, source.withColumn(BUCKET, _bucket(keys, buckets)).select(table.columns))
    if not source.where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).groupBy(*keys).count().where("count > 1").isEmpty():
        raise ValueError("source has duplicate keys")
    rewritten = stored_rows(spark, buckets_to_rewrite(spark, name, source))
    old = spark.table(f"{name}_filter").join(source.select(BUCKET).distinct(), BUCKET, "left_semi")
    both = old.unionByName(_filters(source, keys, bits)).groupBy("_part", BUCKET).agg(F.bitmap_or_agg("_bits").alias("_bits"))
    both = stored_rows(spark, both.select("_part", "_bits", BUCKET))
    kept = table.join(rewritten, BUCKET, "left_semi").select(table.columns).join(source.select(*keys), keys, "left_anti").select(table.columns)
    replaced = stored_rows(spark, kept.union(source.join(rewritten, BUCKET, "left_semi").select(table.columns)))
    with dynamic_partition_overwrite(spark):
        both.write.insertInto(f"{name}_filter", overwrite=True)
        replaced.hint("rebalance", BUCKET).write.insertInto(name, overwrite=True)
    source.join(rewritten, BUCKET, "left_anti").select(table.columns).hint("rebalance", BUCKET).write.insertInto(name)
