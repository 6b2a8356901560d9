"""Time buckets computed from epoch microseconds, so they are UTC whatever
the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hour_index(ts: Column) -> Column:
    """Whole UTC hours since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(hour_index(ts) * F.lit(MICROS_PER_HOUR))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
