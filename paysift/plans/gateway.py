"""Gateway text-drop jobs: shaping, time repair, typed ingest and daily loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paysift.session import work_path
from paysift.sources import gateway
from paysift.sources.tables import load

DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 0, 0, tzinfo=dt.timezone.utc)
# Day loaded by the daily job when none is given.
DEFAULT_LOAD_DAY = "2026-04-01"


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gateway lines in the transactions schema, typed without cleaning."""
    return gateway.conform_schema(load(spark, data_dir, "gateway_drops"))


def fix_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every gateway line as a UTC timestamp."""
    return gateway.fix_timestamps(load(spark, data_dir, "gateway_drops"))


def ingest_gateway_drops(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         raw_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Typed payment rows from the gateway drops; unreadable lines go to quarantine."""
    rows, _ = gateway.ingest_gateway_drops(
        load(spark, data_dir, "gateway_drops"), as_of,
        raw_path or work_path(spark, "raw_transactions"), quarantine_path or work_path(spark, "quarantine"))
    return rows


def incremental_load(spark: SparkSession, data_dir: str, day: str = DEFAULT_LOAD_DAY,
                     as_of: dt.datetime = DEFAULT_AS_OF, table_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Load one day's drop into the date-partitioned transactions table; returns that partition."""
    return gateway.incremental_load(
        spark, load(spark, data_dir, "gateway_drops"), day, as_of,
        table_path or work_path(spark, "transactions"), quarantine_path or work_path(spark, "quarantine"))


# Portable SQL of the same results, over the tables registered under their names.
_T = "trim(eventTime)"
_EVENT_TS_SQL = (
    "CASE WHEN regexp_full_match(" + _T + r", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') "
    "THEN try_strptime(substr(" + _T + ", 1, 19), '%Y-%m-%dT%H:%M:%S') - CASE WHEN substr(" + _T + ", 20, 1) = 'Z' "
    "THEN INTERVAL 0 SECOND ELSE to_minutes((CASE WHEN substr(" + _T + ", 20, 1) = '+' THEN 1 ELSE -1 END) * "
    "(CAST(substr(" + _T + ", 21, 2) AS INTEGER) * 60 + CAST(substr(" + _T + ", 24, 2) AS INTEGER))) END "
    "WHEN regexp_full_match(" + _T + r", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    "THEN try_strptime(" + _T + ", '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match(" + _T + r", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') "
    "THEN try_strptime(" + _T + ", '%d/%m/%Y %H:%M:%S') "
    "WHEN regexp_full_match(" + _T + r", '\d{9,11}') THEN make_timestamp(CAST(" + _T + " AS BIGINT) * 1000000) END")
_AMOUNT_SQL = (r"CASE WHEN regexp_full_match(trim(amt), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?') "
               "THEN TRY_CAST(replace(trim(amt), ',', '') AS DECIMAL(12,2)) END")
_READABLE_SQL = ("(amt IS NULL OR trim(amt) = '' OR (" + _AMOUNT_SQL + ") IS NOT NULL) AND "
                 "(eventTime IS NULL OR trim(eventTime) = '' OR (" + _EVENT_TS_SQL + ") IS NOT NULL)")
_TYPED_SQL = (
    "SELECT file_name, line_no, CAST(drop_date AS DATE) AS drop_date, txnId AS transaction_id, userRef AS user_id, "
    "merchantRef AS merchant_id, " + _AMOUNT_SQL + " AS amount, ccy AS currency, state AS status, "
    "reason AS reason_code, method AS payment_method, " + _EVENT_TS_SQL + " AS transaction_ts, "
    "TIMESTAMPTZ '2026-06-30 00:00:00+00' AS created_at, clientIp AS ip_address, deviceId AS device_id, "
    "userAgent AS user_agent FROM (SELECT DISTINCT ON (file_name, line_no) * FROM gateway_drops) "
    "WHERE " + _READABLE_SQL)

FIX_TIMESTAMPS_SQL = "SELECT file_name, line_no, eventTime, " + _EVENT_TS_SQL + " AS event_ts FROM gateway_drops"

CONFORM_SCHEMA_SQL = (
    "SELECT txnId AS transaction_id, userRef AS user_id, merchantRef AS merchant_id, "
    r"CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(amt AS DECIMAL(12,2)) END "
    "AS amount, ccy AS currency, state AS status, reason AS reason_code, method AS payment_method, "
    r"CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') "
    "THEN try_strptime(substr(eventTime, 1, 19), '%Y-%m-%dT%H:%M:%S') "
    r"WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    "THEN try_strptime(eventTime, '%Y-%m-%d %H:%M:%S') END AS transaction_ts, "
    "CAST(NULL AS TIMESTAMP) AS created_at, clientIp AS ip_address, deviceId AS device_id, "
    "userAgent AS user_agent FROM gateway_drops")

INGEST_GATEWAY_DROPS_SQL = _TYPED_SQL

INCREMENTAL_LOAD_SQL = (
    "SELECT file_name, line_no, transaction_id, user_id, merchant_id, amount, currency, status, reason_code, "
    "payment_method, transaction_ts, created_at, ip_address, device_id, user_agent, "
    "'" + DEFAULT_LOAD_DAY + "' AS processing_date FROM (" + _TYPED_SQL + ") "
    "WHERE drop_date = DATE '" + DEFAULT_LOAD_DAY + "'")
