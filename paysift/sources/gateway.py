"""Raw gateway text drops: shaping, typing, quarantining and daily loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paysift.schemas import GATEWAY_DROP
from paysift.sources.changes import stored_rows
from paysift.sources.sinks import write_partitioned
from paysift.functions.timeparse import (
    parse_amount_text, parse_event_time, parse_plain_amount, parse_strict_event_time,
)

# Gateway text column -> payments column.
RENAMES = [
    ("txnId", "transaction_id"),
    ("userRef", "user_id"),
    ("merchantRef", "merchant_id"),
    ("ccy", "currency"),
    ("state", "status"),
    ("reason", "reason_code"),
    ("method", "payment_method"),
    ("clientIp", "ip_address"),
    ("deviceId", "device_id"),
    ("userAgent", "user_agent"),
]
_RENAMED = dict(RENAMES)

TRANSACTION_ORDER = ["transaction_id", "user_id", "merchant_id", "amount", "currency", "status",
                     "reason_code", "payment_method", "transaction_ts", "created_at", "ip_address",
                     "device_id", "user_agent"]


def _renamed(name: str):
    source = [k for k, v in _RENAMED.items() if v == name][0]
    return F.col(source).alias(name)


def read_drop_files(spark: SparkSession, path: str, fmt: str = "csv",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read raw gateway drop files (CSV, JSON or Parquet) with the fixed all-text drop schema.

    Nothing is inferred: every field is read as text (line numbers as
    integers) and kept with its padding, so the typing rules of
    ``type_drops`` decide what is readable. CSV files are expected with a
    header row. Large ones are split over tasks; pass ``multiLine`` in
    ``options`` for files with line breaks inside fields.
    """
    reader = spark.read.schema(GATEWAY_DROP).format(fmt)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def conform_schema(drops: DataFrame) -> DataFrame:
    """Gateway rows in the transactions column names, order and types, without cleaning.

    amount is set only for exact plain decimal text and transaction_ts only
    for exact 'yyyy-MM-dd HH:mm:ss' or ISO-with-Z text (UTC); created_at is
    NULL. Every input row is kept, repeated ones included.
    """
    cols = []
    for name in TRANSACTION_ORDER:
        if name == "amount":
            cols.append(parse_plain_amount("amt").alias("amount"))
        elif name == "transaction_ts":
            cols.append(parse_strict_event_time("eventTime").alias("transaction_ts"))
        elif name == "created_at":
            cols.append(F.lit(None).cast("timestamp").alias("created_at"))
        else:
            cols.append(_renamed(name))
    return drops.select(*cols)


def fix_timestamps(drops: DataFrame) -> DataFrame:
    """Repair each line's event time text into a UTC timestamp (NULL when unreadable)."""
    return drops.select("file_name", "line_no", "eventTime", parse_event_time("eventTime").alias("event_ts"))


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def type_drops(drops: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Typed rows for every distinct (file, line) with a flag for unreadable lines.

    A file delivered twice contributes its lines once. Adds ``_readable``:
    false when a non-empty amount or event time fits no accepted form.
    """
    lines = drops.dropDuplicates(["file_name", "line_no"])
    amount = parse_amount_text("amt")
    ts = parse_event_time("eventTime")
    readable = (_blank("amt") | amount.isNotNull()) & (_blank("eventTime") | ts.isNotNull())
    return lines.select(
        "file_name", "line_no", F.to_date("drop_date").alias("drop_date"),
        *[_renamed(n) for n in ("transaction_id", "user_id", "merchant_id")],
        amount.alias("amount"),
        *[_renamed(n) for n in ("currency", "status", "reason_code", "payment_method")],
        ts.alias("transaction_ts"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
        *[_renamed(n) for n in ("ip_address", "device_id", "user_agent")],
        readable.alias("_readable"),
        "amt", "eventTime",
    )


def readable_lines(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("_readable")).drop("_readable", "amt", "eventTime")


def quarantined_lines(typed: DataFrame) -> DataFrame:
    """Unreadable lines with their file position and raw amount and time text."""
    return typed.where(~F.col("_readable")).select(
        "file_name", "line_no", "drop_date", "transaction_id", F.col("amt").alias("raw_amount"),
        F.col("eventTime").alias("raw_event_time"))


def ingest_gateway_drops(drops: DataFrame, as_of: dt.datetime, raw_table_path: str,
                         quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Type gateway drops, write readable rows to the raw table and the rest to quarantine.

    The lines are typed once and stored; both outputs are written from there.
    Returns (typed rows, quarantined lines).
    """
    typed = stored_rows(drops.sparkSession, type_drops(drops, as_of))
    quarantine = quarantined_lines(typed)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    rows = readable_lines(typed)
    write_partitioned(rows, raw_table_path, ["drop_date"])
    spark = drops.sparkSession
    stored = spark.read.schema(rows.schema).parquet(raw_table_path).select(*rows.columns)
    return stored, spark.read.schema(quarantine.schema).parquet(quarantine_path)


def incremental_load(spark: SparkSession, drops: DataFrame, day: str, as_of: dt.datetime,
                     table_path: str, quarantine_path: str) -> DataFrame:
    """Load one day's drop into the date-partitioned transactions table.

    The day's folders in the table and in the quarantine are replaced as a
    whole, also by nothing, so rerunning a day changes nothing, a repaired drop
    leaves no old lines, and days may be loaded in any order. Returns the
    stored partition for ``day``.
    """
    day_lines = drops.where(F.col("drop_date") == day)
    typed = type_drops(day_lines, as_of)
    typed = stored_rows(spark, typed)
    quarantined_lines(typed).write.mode("overwrite").parquet(f"{quarantine_path}/processing_date={day}")
    rows = readable_lines(typed).drop("drop_date").select("file_name", "line_no", *TRANSACTION_ORDER)
    rows.write.mode("overwrite").parquet(f"{table_path}/processing_date={day}")
    stored = spark.read.schema(StructType([*rows.schema.fields, StructField("processing_date", StringType())])).parquet(table_path)
    return stored.where(F.col("processing_date") == day)
