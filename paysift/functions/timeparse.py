"""Parsing of raw gateway text: event times and amounts.

All forms are recognised by anchored patterns first and then parsed with
Spark's strict datetime parser, so invalid calendar values (30 February,
hour 25, offset +25:00) give NULL instead of being rolled over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time forms a gateway sends, with how each is read. Offsets are
# applied; the forms without an offset are UTC.
_ISO_WITH_OFFSET = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"
_ISO_UTC = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
_SPACE_UTC = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DAY_FIRST_UTC = r"\A\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"
_EPOCH_SECONDS = r"\A\d{9,11}\z"

# Amount text: optional minus, digits (optionally grouped by thousands
# commas), optional point with one or two decimals.
_GROUPED_AMOUNT = r"\A-?(\d{1,3}(,\d{3})+|\d+)(\.\d{1,2})?\z"
# Plain decimal text: optional sign, digits, optional point, up to two decimals.
_PLAIN_AMOUNT = r"\A[+-]?\d+(\.\d{0,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_event_time(c: Column | str) -> Column:
    """UTC timestamp from gateway event-time text, NULL when no form fits.

    Outer spaces are removed first. Accepted: ISO with Z or a +hh:mm/-hh:mm
    offset, 'yyyy-MM-dd HH:mm:ss' (UTC), 'dd/MM/yyyy HH:mm:ss' (UTC) and 9 to
    11 digits of epoch seconds.
    """
    s = F.trim(_col(c))
    return (F.when(s.rlike(_ISO_WITH_OFFSET), _parse(s, "yyyy-MM-dd'T'HH:mm:ssXXX"))
            .when(s.rlike(_SPACE_UTC), _parse(F.concat(s, F.lit("Z")), "yyyy-MM-dd HH:mm:ssXXX"))
            .when(s.rlike(_DAY_FIRST_UTC), _parse(F.concat(s, F.lit("Z")), "dd/MM/yyyy HH:mm:ssXXX"))
            .when(s.rlike(_EPOCH_SECONDS), F.timestamp_seconds(s.cast("bigint"))))


def parse_strict_event_time(c: Column | str) -> Column:
    """UTC timestamp only for exact 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ' text."""
    s = _col(c)
    return (F.when(s.rlike(_ISO_UTC), _parse(s, "yyyy-MM-dd'T'HH:mm:ssXXX"))
            .when(s.rlike(_SPACE_UTC), _parse(F.concat(s, F.lit("Z")), "yyyy-MM-dd HH:mm:ssXXX")))


def parse_amount_text(c: Column | str) -> Column:
    """DECIMAL(12,2) from amount text such as ' 1,234.50 '; NULL when it does not fit."""
    s = F.trim(_col(c))
    return F.when(s.rlike(_GROUPED_AMOUNT),
                  F.regexp_replace(s, ",", "").try_cast("decimal(12,2)"))


def parse_plain_amount(c: Column | str) -> Column:
    """DECIMAL(12,2) only for untrimmed plain decimal text; NULL otherwise."""
    s = _col(c)
    return F.when(s.rlike(_PLAIN_AMOUNT), s.try_cast("decimal(12,2)"))
