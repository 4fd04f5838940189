"""Replay stored rows in arrival order to detect late data that a streaming window would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gaugeline.functions.time import window_end
from gaugeline.operators.running import max_before
from gaugeline.operators.timeline import scan


def with_max_event_time(
    df: DataFrame, time: str, arrival_order: Sequence[str]
) -> DataFrame:
    """Add `frontier_ms`, the maximum event time of all earlier arrivals; null for the first row."""
    return scan(df, (), arrival_order, frontier_ms=max_before(time))


def is_late(time: str, size_ms: int, delay_ms: int) -> Column:
    """Return true if the watermark, `frontier_ms - delay_ms`, had reached the row's window end."""
    return (window_end(time, size_ms) + delay_ms <= col("frontier_ms")).eqNullSafe(True)


def drop_late(
    df: DataFrame, time: str, arrival_order: Sequence[str], size_ms: int, delay_ms: int
) -> DataFrame:
    """Drop rows that arrived after their window closed."""
    on_time_df = with_max_event_time(df, time, arrival_order).where(
        ~is_late(time, size_ms, delay_ms)
    )
    return on_time_df.drop("frontier_ms")
