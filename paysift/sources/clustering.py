"""Files arranged by two columns, so that a read of one value of either skips most of them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.sequences import running_total
from paysift.sources.changes import stored_rows

FILE = "_file"


def _placed(df: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """``df`` with ``_place``, each row's position along ``order`` in its group, from 0 on, and ``_count``, the group's rows.

    The rows are sorted once over all tasks. Positions are running counts within a task's range plus
    the sizes of the ranges before it, so that a value with very many rows is spread over several tasks.
    """
    groups = [group] if group else []
    ranged = stored_rows(df.sparkSession, df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()).withColumn("_one", F.lit(1)))
    placed = running_total(ranged, groups, "_range", order, "_one", "_end").withColumn("_place", F.col("_end") - 1)
    if group:
        placed = placed.join(ranged.groupBy(group).agg(F.count("*").alias("_count")), group)
    else:
        placed = placed.withColumn("_count", F.lit(ranged.count()))
    return placed.drop("_range", "_one", "_end")


def write_clustered(df: DataFrame, path: str, first: str, second: str, files: int, spread: str) -> None:
    """Replace the folder ``path`` by ``df`` in ``files`` files of equal size, or fewer if there are fewer rows.

    The rows are cut into slices by ``first``, and each slice into cells by ``second``, about as many one
    way as the other. Each cell is a file. A value of either column therefore lies in about the square
    root of all files. ``spread`` names a column by which rows are divided that agree in both. The
    stored rows have ``FILE`` as a further column.
    """
    down = math.ceil(files / max(1, math.isqrt(files)))
    slices = _placed(df, [first, second, spread]).withColumn(
        "_slice", F.floor(F.floor(F.col("_place") * files / F.col("_count")) / down).cast("int")).drop("_place", "_count")
    cells = F.least(F.lit(down), files - F.col("_slice") * down)  # the last slice can have fewer
    numbered = _placed(slices, [second, first, spread], "_slice").withColumn(
        FILE, (F.col("_slice") * down + F.floor(F.col("_place") * cells / F.col("_count"))).cast("int"))
    (numbered.select(*df.columns, FILE).repartition(files, FILE).sortWithinPartitions(FILE, second, first)
     .write.mode("overwrite").partitionBy(FILE).parquet(path))


def files_to_read(stored: DataFrame, column: str) -> DataFrame:
    """For every ``value`` of ``column``: its rows, and how many files have a range that holds it.

    A file holds a value if it starts at or before it and does not end before it, so the
    files' first and last values are compared apart. Only these reach the driver.
    """
    ranges = stored.groupBy(FILE).agg(F.min(column).alias("low"), F.max(column).alias("high")).where("low IS NOT NULL").collect()
    values = stored.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))
    if not ranges:
        return values.withColumn("files_to_read", F.lit(0).cast("bigint"))
    begun = F.filter(F.lit([r["low"] for r in ranges]), lambda low: low <= F.col("value"))
    ended = F.filter(F.lit([r["high"] for r in ranges]), lambda high: high < F.col("value"))
    return values.withColumn("files_to_read", (F.size(begun) - F.size(ended)).cast("bigint"))
