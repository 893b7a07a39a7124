"""Calendar fields of epoch-millisecond timestamps.

All arithmetic is integer arithmetic on UTC epoch values or on DATE values,
so no result depends on the session time zone.  A timestamp is reduced to
its whole second first (truncating toward zero), as the time dimension
requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
SECONDS_PER_DAY = 86_400
MS_PER_DAY = 86_400_000

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: Column | str, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _col(c), F.lit(divisor))


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    c = _col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(divisor)), F.lit(divisor))


def epoch_ms_to_seconds(ms: Column | str) -> Column:
    """Whole seconds of epoch milliseconds, truncated toward zero."""
    return int_div(ms, MS_PER_SECOND)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """``1970-01-01 00:00:00`` plus ``seconds`` seconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(EPOCH_NTZ))


def _second_date(ms: Column | str) -> Column:
    seconds = epoch_ms_to_seconds(ms)
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def month_start(ms: Column | str) -> Column:
    """First day of the UTC calendar month of epoch milliseconds."""
    return F.trunc(utc_date(ms), "month")


def iso_week_start(ms: Column | str) -> Column:
    """Monday of the ISO week holding the UTC date of epoch milliseconds."""
    d = utc_date(ms)
    return F.date_sub(d, F.weekday(d))


def extract_hour(ms: Column | str) -> Column:
    """Hour 0-23 of the whole second of epoch milliseconds."""
    seconds = epoch_ms_to_seconds(ms)
    return F.call_function("div", F.pmod(seconds, F.lit(SECONDS_PER_DAY)), F.lit(3600)).cast("int")


def extract_day(ms: Column | str) -> Column:
    """Day of month, 1-31."""
    return F.dayofmonth(_second_date(ms))


def extract_week(ms: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_second_date(ms))


def extract_month(ms: Column | str) -> Column:
    """Month, 1-12."""
    return F.month(_second_date(ms))


def extract_year(ms: Column | str) -> Column:
    """Calendar (not ISO) year."""
    return F.year(_second_date(ms))


# Weekday numbering used throughout: Sunday = 0 ... Saturday = 6.
def extract_weekday(ms: Column | str) -> Column:
    """Day of week with Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(_second_date(ms)) - 1).cast("int")


def calendar_fields(ms: Column | str) -> list[Column]:
    """The six time-dimension fields, named as the ``time`` table names them."""
    return [
        extract_hour(ms).alias("hour"),
        extract_day(ms).alias("day"),
        extract_week(ms).alias("week"),
        extract_month(ms).alias("month"),
        extract_year(ms).alias("year"),
        extract_weekday(ms).alias("weekday"),
    ]
