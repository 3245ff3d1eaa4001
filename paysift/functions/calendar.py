"""UTC calendar parts of timestamps, independent of the session time zone.

Payment days, hours and weekdays are defined in UTC. These expressions work
from the epoch microseconds of a timestamp, so they give the same answer
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """UTC weekday, 1 for Sunday to 7 for Saturday (1970-01-01 was a Thursday, 5)."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY))
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_today() -> Column:
    """Today's UTC date at query start."""
    return utc_date(F.current_timestamp())


def utc_day_text(ts: Column | str) -> Column:
    """UTC date of a timestamp as yyyy-MM-dd text."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")
