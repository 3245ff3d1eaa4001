"""Writing DataFrames to Parquet folders and catalog tables.

Where a transactional table format is available, ``writeTo`` statements do
these in one commit. The built-in catalog with Parquet lacks replace, append
and partition overwrite through ``writeTo``, so each helper falls back to
the equivalent ``DataFrameWriter`` call.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: About so many storage partitions are written by one task where there are very many.
PARTITIONS_PER_TASK = 250


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the folder's contents with ``df``'s rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add ``df``'s rows to the folder, leaving existing files untouched."""
    df.write.mode("append").parquet(path)


def create_table(df: DataFrame, name: str, fmt: str = "parquet", location: str | None = None) -> None:
    """Create a new catalog table from ``df``; raises if the name is taken, changing nothing."""
    writer = df.writeTo(name).using(fmt)
    if location:
        writer = writer.tableProperty("location", location)
    writer.create()


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", location: str | None = None) -> None:
    """Create the table, or replace its schema and rows, from ``df``."""
    writer = df.writeTo(name).using(fmt)
    if location:
        writer = writer.tableProperty("location", location)
    try:
        writer.createOrReplace()
    except AnalysisException:
        out = df.write.mode("overwrite").format(fmt)
        if location:
            out = out.option("path", location)
        out.saveAsTable(name)


def append_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append ``df``'s rows to an existing table, matching columns by name."""
    if not spark.catalog.tableExists(name):
        raise AnalysisException(f"table {name} does not exist")
    columns = spark.table(name).columns
    df.select(*columns).write.insertInto(name)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Session-level dynamic partition overwrite for ``insertInto``, restored afterwards."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def overwrite_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace only the partitions of table ``name`` that ``df`` has rows for."""
    columns = spark.table(name).columns
    with dynamic_partition_overwrite(spark):
        df.select(*columns).write.insertInto(name, overwrite=True)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the folder with ``df``, one storage partition per distinct value of ``partition_by``.

    Rows are clustered by the partition columns, so each task writes few
    partitions, and the rebalance hint lets adaptive execution split a hot
    partition (one busy merchant-day) over several tasks and merge small ones.
    NULL values become Spark's default partition and read back as NULL.
    """
    df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def write_many_partitions(df: DataFrame, path: str, partition_by: list[str], spread_by: list[str]) -> None:
    """Like ``write_partitioned``, for so many partitions that making them is the work, not their bytes.

    Tasks are sized by partitions, and each gets a range of them: a partition lies in one task,
    unless it is so large that ``spread_by`` splits it. Folders of the first column are then
    mostly made by one task and put in place as a whole.
    """
    partitions = df.agg(F.approx_count_distinct(F.xxhash64(*partition_by))).first()[0]
    ranges = df.repartitionByRange(partitions // PARTITIONS_PER_TASK + 1, *partition_by, *spread_by)
    ranges.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def write_dual(spark: SparkSession, df: DataFrame, table: str | None, path: str | None,
               as_of: dt.datetime | None = None) -> bool:
    """Stamp ``ingested_at`` and write to a catalog table and then a Parquet folder.

    Blank destinations are skipped. Empty input writes nothing, so both
    destinations keep their data. One load time is used for both copies, and
    the folder copy is made from the stored table so both hold the same
    rows. Returns whether anything was written.
    """
    table = (table or "").strip() or None
    path = (path or "").strip() or None
    if table is None and path is None:
        return False
    if df.isEmpty():
        return False
    stamp = as_of or dt.datetime.now(dt.timezone.utc)
    stamped = df.withColumn("ingested_at", F.lit(stamp).cast("timestamp"))
    if table is not None:
        replace_table(stamped, table)
        if path is not None:
            overwrite_parquet(spark.table(table), path)
    else:
        overwrite_parquet(stamped, path)
    return True


def publish_in_namespace(spark: SparkSession, namespace: str, table: str, df: DataFrame,
                         location: str | None = None) -> DataFrame:
    """Create ``namespace`` when missing, publish ``df`` as ``namespace.table``, list its tables."""
    existing = {row[0] for row in spark.sql("SHOW NAMESPACES").collect()}
    if namespace not in existing:
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")
    replace_table(df, f"`{namespace}`.`{table}`")
    listed = spark.sql(f"SHOW TABLES IN `{namespace}`").where(~F.col("isTemporary"))
    return listed.select(F.col("namespace"), F.col("tableName").alias("table_name"))
