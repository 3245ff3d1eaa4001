"""Row-level changes to stored tables: update, delete and key upsert.

Tables in a transactional format support ``UPDATE``, ``DELETE`` and
``MERGE``. For plain Parquet tables each change is a DataFrame rewrite:
the new rows are computed from the old ones, written to a staging folder,
and then replace the table (only the touched partitions for a partitioned
table). The staging step is what allows a table to be rewritten from its
own rows. The rewrite is not atomic and assumes a single writer. Staged
rows stay in the shared folder under ``paysift/staging-*``; whoever runs the
cluster sets when those folders expire.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.session import work_path
from paysift.sources.sinks import dynamic_partition_overwrite

# Emptied partitions dropped per catalog statement.
_DROP_BATCH = 500


def _expr(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _literal(value: object) -> str:
    """A partition value in SQL."""
    return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def stored_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder, safe from later changes of the table they come from."""
    staging = work_path(spark, "staging")
    rows.write.mode("overwrite").parquet(staging)
    return spark.read.schema(rows.schema).parquet(staging)


def _replace_rows(spark: SparkSession, name: str, rows: DataFrame, whole_table: bool) -> None:
    staged = stored_rows(spark, rows).select(*spark.table(name).columns)
    if whole_table:
        staged.write.insertInto(name, overwrite=True)
    else:
        with dynamic_partition_overwrite(spark):
            staged.write.insertInto(name, overwrite=True)


def _replace_emptied(spark: SparkSession, name: str, kept: DataFrame, touched: DataFrame, parts: list[str]) -> None:
    """Replace the ``touched`` partitions by ``kept``; those that get no rows are dropped."""
    staged = stored_rows(spark, kept).select(*spark.table(name).columns)
    filled = staged.select(*parts).distinct()
    emptied = touched.join(filled, on=[touched[p].eqNullSafe(filled[p]) for p in parts], how="left_anti")
    emptied = stored_rows(spark, emptied)
    with dynamic_partition_overwrite(spark):
        staged.write.insertInto(name, overwrite=True)
    specs = ("PARTITION (" + ", ".join(f"`{p}` = {_literal(row[p])}" for p in parts) + ")"
             for row in emptied.toLocalIterator())
    while batch := list(itertools.islice(specs, _DROP_BATCH)):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(batch))


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame, touched: DataFrame) -> None:
    """Make ``rows`` all that the partitions listed in ``touched`` hold; partitions without rows are dropped."""
    parts = _partition_columns(spark, name)
    _replace_emptied(spark, name, rows, stored_rows(spark, touched.select(*parts).distinct()), parts)


def update_rows(spark: SparkSession, name: str, condition: Column | str,
                assignments: Mapping[str, Column | str]) -> None:
    """Assign new values where ``condition`` is true; every value is computed from the old row.

    Rows where the condition is false or NULL stay as they are. In a
    partitioned table only partitions holding a matching row are rewritten,
    unless a partition column itself is assigned.
    """
    table = spark.table(name)
    hit = F.coalesce(_expr(condition), F.lit(False))
    new_rows = table.select(*[
        F.when(hit, _expr(assignments[c]).cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c) for c in table.columns])
    parts = _partition_columns(spark, name)
    if parts and not set(parts) & set(assignments):
        touched = table.where(hit).select(*parts).distinct()
        new_rows = new_rows.join(touched, on=[table[p].eqNullSafe(touched[p]) for p in parts],
                                 how="left_semi")
        _replace_rows(spark, name, new_rows, whole_table=False)
    else:
        _replace_rows(spark, name, new_rows, whole_table=True)


def delete_rows(spark: SparkSession, name: str, condition: Column | str) -> None:
    """Remove rows where ``condition`` is true; false or NULL keeps the row.

    In a partitioned table only partitions holding a matching row are
    rewritten; a partition left without rows is dropped, so it is empty
    afterwards.
    """
    table = spark.table(name)
    hit = F.coalesce(_expr(condition), F.lit(False))
    remaining = table.where(~hit)
    parts = _partition_columns(spark, name)
    if not parts:
        _replace_rows(spark, name, remaining, whole_table=True)
        return
    touched = table.where(hit).select(*parts).distinct()
    kept = remaining.join(touched, on=[remaining[p].eqNullSafe(touched[p]) for p in parts], how="left_semi")
    _replace_emptied(spark, name, kept, touched, parts)


def upsert_rows(spark: SparkSession, name: str, source: DataFrame, keys: list[str],
                replaced: DataFrame | None = None) -> None:
    """Merge ``source`` into the table by ``keys``: matching rows are replaced, new keys added.

    ``replaced`` names the keys whose old rows go, if those are not just the source's.

    Duplicate keys in ``source`` are an error, as in MERGE. The source is
    computed once. In a partitioned table only partitions that hold a matching
    row, or get a new one, are rewritten.
    """
    source = stored_rows(spark, source)
    dupes = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError("source has duplicate keys")
    table = spark.table(name)
    old = source.select(*keys) if replaced is None else stored_rows(spark, replaced.select(*keys).distinct())
    untouched = table.join(old, on=keys, how="left_anti")
    rows = untouched.unionByName(source.select(*table.columns))
    parts = _partition_columns(spark, name)
    if not parts:
        _replace_rows(spark, name, rows, whole_table=True)
        return
    matched = table.join(old, on=keys, how="left_semi").select(*parts)
    touched = stored_rows(spark, matched.union(source.select(*parts)).distinct())
    kept = rows.join(touched, on=[rows[p].eqNullSafe(touched[p]) for p in parts], how="left_semi")
    _replace_emptied(spark, name, kept, touched, parts)
