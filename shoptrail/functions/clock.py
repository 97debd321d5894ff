"""Timestamp parsing and bucketing by day, week or interval. The session time zone must be UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    lit,
    lpad,
    make_date,
    month,
    pmod,
    substring,
    trunc,
    unix_micros,
    when,
    year,
)

MINUTE = dt.timedelta(minutes=1)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def parse_iso_timestamp(column: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null if it is malformed.

    Spark's cast would also interpret a short number as a year and a time-only string as today, so
    the string must start with a date prefix.
    """
    return when(substring(column, 5, 1) == "-", column.try_cast("timestamp"))


def to_micros(duration: dt.timedelta) -> int:
    return duration // dt.timedelta(microseconds=1)


def time_bucket_start(timestamp: Column | str, bucket_size: dt.timedelta) -> Column:
    """Return the start of the time bucket containing the timestamp, in epoch microseconds."""
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(bucket_size)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def date_partition_columns(run_date: Column | str) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for a run date."""
    date_parts = {"year": (year, 4), "month": (month, 2), "day": (dayofmonth, 2)}
    return {
        name: lpad(extract(run_date).cast("string"), width, "0")
        for name, (extract, width) in date_parts.items()
    }


def run_date_from_partition() -> Column:
    """Derive the run date from the ``year``, ``month`` and ``day`` partition columns."""
    return make_date(*(col(name).cast("int") for name in ("year", "month", "day")))
