"""Celsius rollups and resampled time series for dashboards and long-term storage."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from gaugeline.functions.sensors import to_celsius
from gaugeline.functions.time import DAY, HOUR, MINUTE, SECOND, utc_day, window_start
from gaugeline.operators.windows import (
    merge_stats_aggs,
    resample,
    partial_stats_aggs,
    group_by_tumbling_window,
)
from gaugeline.scratch import scratch_tables
from gaugeline.session import materialize, new_scratch_path
from gaugeline.sinks.folders import write_parquet_table
from gaugeline.sinks.versioned import VersionedTable
from gaugeline.sources.tables import EVENT_ORDER, READINGS, SENSOR_KEY, usable_readings


def rollups(
    readings: DataFrame, *, sizes_ms: Sequence[int] = (30 * SECOND, HOUR, DAY)
) -> DataFrame:
    """Compute per-sensor statistics for all window sizes from one pass of partial aggregation."""
    base_windows = group_by_tumbling_window(
        usable_readings(readings), SENSOR_KEY, "event_ms", math.gcd(*sizes_ms)
    )
    window_sizes = explode(lit(list(sizes_ms)).cast("array<bigint>"))
    partial_stats = base_windows.agg(*partial_stats_aggs(to_celsius())).withColumn(
        "size_ms", window_sizes
    )
    grouped = group_by_tumbling_window(
        partial_stats,
        ("size_ms", *SENSOR_KEY),
        col("window_end_ms") - 1,
        col("size_ms"),
    )
    return _finalize_celsius_statistics(grouped.agg(*merge_stats_aggs()))


class MinuteRollup:
    """An incrementally updated table of per-minute statistics that incorporates late readings.

    It stores sums and counts, so each load merges into only the affected event-date partitions
    without rereading earlier readings.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = VersionedTable(spark, folder, utc_day(col("window_end_ms") - 1))

    def load(self, readings: DataFrame, load_id: str) -> None:
        """Merge `readings` into the table, unless a load with this ID has already completed."""
        self.load_minutes(
            materialize(_aggregate_by_minute(readings, SENSOR_KEY)), load_id
        )

    def load_minutes(self, minute_stats: DataFrame, load_id: str) -> None:
        """Like `load`, but for readings already aggregated per sensor and minute."""
        self._table.merge(
            minute_stats,
            lambda df: df.groupBy(*SENSOR_KEY, "window_end_ms").agg(
                *merge_stats_aggs()
            ),
            load=load_id,
        )

    def read(self) -> DataFrame:
        """Return the current per-minute statistics."""
        return _finalize_celsius_statistics(self._table.read())


def load_minute_rollup(readings: DataFrame, folder: str) -> None:
    """Incrementally load the `MinuteRollup` in `folder`, one UTC arrival day at a time.

    Each day is loaded only once, so `readings` must contain complete days. The input is scanned once.
    """
    rollup = MinuteRollup(readings.sparkSession, folder)
    with_arrival_day = readings.withColumn("day_ms", window_start("arrival_ms", DAY))
    with scratch_tables(readings.sparkSession) as write_temp_table:
        minute_stats = write_temp_table(
            _aggregate_by_minute(with_arrival_day, ("day_ms", *SENSOR_KEY)),
            partition_by=["day_ms"],
        )
        days = sorted(
            day for (day,) in minute_stats.select("day_ms").distinct().collect()
        )
        for day in days:
            day_partition = minute_stats.where(col("day_ms") == day).drop("day_ms")
            rollup.load_minutes(day_partition, f"arrivals from {day}")
        if not days:
            rollup.load_minutes(minute_stats.drop("day_ms"), "no arrivals")


def resample_readings(
    readings: DataFrame, *, step_ms: int = SECOND, max_age_ms: int = 10 * SECOND
) -> DataFrame:
    """Forward-fill each sensor's values at `step_ms` intervals, leaving gaps after `max_age_ms`."""
    resampled = resample(
        usable_readings(readings), SENSOR_KEY, EVENT_ORDER, step_ms, max_age_ms
    )
    return resampled.select(
        *SENSOR_KEY, "tick_ms", to_celsius().alias("celsius"), "age_ms"
    )


def _aggregate_by_minute(readings: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return group_by_tumbling_window(
        usable_readings(readings), key_columns, "event_ms", MINUTE
    ).agg(*partial_stats_aggs(to_celsius()))


def _finalize_celsius_statistics(stats: DataFrame) -> DataFrame:
    renamed = stats.withColumnsRenamed(
        {"least": "min_celsius", "greatest": "max_celsius"}
    )
    return renamed.withColumn("avg_celsius", col("total") / col("n")).drop("total")


def temperature_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return 30-second, hourly and daily statistics, partitioned by window size."""
    table_path = new_scratch_path(spark, "rollups")
    return write_parquet_table(
        rollups(READINGS.read(spark, data_dir)), table_path, partition_by=["size_ms"]
    )


def incremental_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings one day at a time and return the per-minute statistics."""
    table_path = new_scratch_path(spark, "minute-rollup")
    load_minute_rollup(READINGS.read(spark, data_dir), table_path)
    return MinuteRollup(spark, table_path).read()


def resample_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's Celsius values every second, using readings under ten seconds old."""
    return resample_readings(READINGS.read(spark, data_dir))
