"""Readers for Parquet folders, catalog tables and relational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysift.session import table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by (namespace-qualified) name; a missing name raises."""
    return spark.read.table(name)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet folder or file with its stored (or the given) schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_database(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                  partition_column: str | None = None, lower_bound: str | None = None,
                  upper_bound: str | None = None, num_partitions: int = 1,
                  schema_ddl: str | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into ``num_partitions`` range reads.

    ``partition_column`` must be numeric, date or timestamp; the bounds only
    decide the split points, every row is read whatever they are.
    ``schema_ddl`` overrides the column types Spark derives from the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column and num_partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    if schema_ddl:
        reader = reader.option("customSchema", schema_ddl)
    return reader.load()


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Give rows an entity's column names, order and types.

    ``renames`` maps entity column -> input column (default: the same name).
    Values are cast with ``try_cast`` (unreadable values become NULL instead
    of failing under ANSI mode); entity columns missing from the input are
    NULL and extra input columns are dropped.
    """
    from pyspark.sql import functions as F

    renames = renames or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        value = F.col(source).try_cast(field.dataType) if source in present else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)
