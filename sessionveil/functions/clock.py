"""Helpers for UTC dates and epoch-aligned intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Public calendar for time-series releases: start date (a Monday) and length in weeks.
CALENDAR_START = date(2024, 2, 5)
CALENDAR_WEEKS = 8


def interval_index(timestamp_col: Column | str, interval_seconds: int) -> Column:
    """Return the index of the epoch-aligned, start-inclusive interval containing the timestamp."""
    return floor(unix_seconds(timestamp_col) / interval_seconds)


def utc_day(timestamp_col: Column | str) -> Column:
    return date_from_unix_date(interval_index(timestamp_col, DAY_SECONDS).cast("int"))


def day_start_epoch_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY_SECONDS


def in_epoch_range(timestamp_col: str, start: int, end: int) -> Column:
    """Build a predicate for ``[start, end)`` in epoch seconds that supports Parquet pushdown."""
    lower, upper = (timestamp_seconds(lit(bound)) for bound in (start, end))
    return (col(timestamp_col) >= lower) & (col(timestamp_col) < upper)


def on_utc_day(timestamp_col: str, day: date) -> Column:
    return in_epoch_range(
        timestamp_col,
        day_start_epoch_seconds(day),
        day_start_epoch_seconds(day) + DAY_SECONDS,
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    return (datediff(end, start) / 7).cast("int")
