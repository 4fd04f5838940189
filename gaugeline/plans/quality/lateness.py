"""Simulate watermarks and late data by replaying stored readings in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from gaugeline.functions.sensors import to_celsius
from gaugeline.functions.time import HOUR, MINUTE, SECOND, window_end
from gaugeline.operators.lateness import drop_late, is_late, with_max_event_time
from gaugeline.operators.windows import group_by_tumbling_window
from gaugeline.session import materialize
from gaugeline.sources.tables import (
    ARRIVAL_ORDER,
    READINGS,
    SENSOR_KEY,
    usable_readings,
)


def find_late_readings(
    readings: DataFrame, *, size_ms: int = SECOND, delay_ms: int = 5 * SECOND
) -> DataFrame:
    """Return readings that arrived after their window closed, with the watermark at arrival."""
    rows = with_max_event_time(usable_readings(readings), "event_ms", ARRIVAL_ORDER)
    return rows.where(is_late("event_ms", size_ms, delay_ms)).select(
        "seq",
        *SENSOR_KEY,
        "event_ms",
        window_end("event_ms", size_ms).alias("window_end_ms"),
        (col("frontier_ms") - delay_ms).alias("watermark_ms"),
    )


def on_time_averages(
    readings: DataFrame, *, size_ms: int = SECOND, delay_ms: int = 5 * SECOND
) -> DataFrame:
    """Recompute the Celsius averages that a streaming job would have published."""
    on_time = drop_late(
        usable_readings(readings), "event_ms", ARRIVAL_ORDER, size_ms, delay_ms
    )
    windows = group_by_tumbling_window(on_time, SENSOR_KEY, "event_ms", size_ms)
    return windows.agg(count("*").alias("n"), avg(to_celsius()).alias("avg_celsius"))


def compare_delays(
    readings: DataFrame,
    *,
    sizes_ms: Sequence[int] = (SECOND, 30 * SECOND, HOUR),
    delays_ms: Sequence[int] = (SECOND, 5 * SECOND, 10 * SECOND, MINUTE),
) -> DataFrame:
    """Count late readings for each window size and watermark delay, in a single replay."""
    late_count_aggs = [
        struct(
            lit(size_ms).cast("bigint").alias("size_ms"),
            lit(delay_ms).cast("bigint").alias("delay_ms"),
            count("*").alias("n_readings"),
            count_if(is_late("event_ms", size_ms, delay_ms)).alias("n_late"),
        )
        for size_ms, delay_ms in product(sizes_ms, delays_ms)
    ]
    rows = with_max_event_time(usable_readings(readings), "event_ms", ARRIVAL_ORDER)
    return rows.agg(array(*late_count_aggs).alias("outcomes")).select(
        inline("outcomes")
    )


def trace_watermark(readings: DataFrame, *, delay_ms: int = 5 * SECOND) -> DataFrame:
    """Return the watermark and its lag at the end of each minute of arrival time."""
    minute_stats = group_by_tumbling_window(
        usable_readings(readings), (), "arrival_ms", MINUTE
    ).agg(count("*").alias("n_readings"), F.max("event_ms").alias("newest_ms"))
    watermark = greatest("newest_ms", "frontier_ms") - delay_ms
    return with_max_event_time(
        materialize(minute_stats), "newest_ms", ["window_end_ms"]
    ).select(
        col("window_end_ms").alias("minute_end_ms"),
        "n_readings",
        watermark.alias("watermark_ms"),
        (col("window_end_ms") - watermark).alias("lag_ms"),
    )


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that a one-second window with a five-second watermark delay would drop."""
    return find_late_readings(READINGS.read(spark, data_dir))


def history_on_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-second averages, excluding late readings."""
    return on_time_averages(READINGS.read(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late readings for twelve combinations of window size and watermark delay."""
    return compare_delays(READINGS.read(spark, data_dir))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the event-time watermark with arrival time for each minute."""
    return trace_watermark(READINGS.read(spark, data_dir))
