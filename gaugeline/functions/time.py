"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_from_unix_date, floor, lit, pmod

from gaugeline.functions.columns import ColumnLike, as_column, clamp

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
CALENDAR_START_MS = -62_135_596_800_000
CALENDAR_END_MS = 253_402_300_799_999


def epoch_ms(timestamp: str) -> int:
    """Convert a timezone-aware ISO 8601 timestamp, such as `2024-03-04T05:06:07Z`, to epoch ms."""
    return round(datetime.fromisoformat(timestamp).timestamp() * SECOND)


def window_start(time_ms: ColumnLike, size_ms: int | Column) -> Column:
    """Return the start of the epoch-aligned window containing `time_ms`, even before 1970."""
    return as_column(time_ms) - pmod(time_ms, lit(size_ms))


def window_end(time_ms: ColumnLike, size_ms: int | Column) -> Column:
    """Return the exclusive window end: the smallest multiple of `size_ms` above `time_ms`."""
    return window_start(time_ms, size_ms) + size_ms


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    value = as_column(dividend)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def utc_day(time_ms: ColumnLike) -> Column:
    """Convert epoch milliseconds to a UTC date, clamped to years 1 to 9999."""
    clamped_ms = clamp(time_ms, CALENDAR_START_MS, CALENDAR_END_MS)
    return date_from_unix_date(floor(clamped_ms / DAY).cast("int"))
