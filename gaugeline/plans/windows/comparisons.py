"""Windowed comparisons of two time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gaugeline.functions.sensors import gateway_number, to_celsius
from gaugeline.functions.time import HOUR, SECOND
from gaugeline.operators.joins import window_cogroup, window_join
from gaugeline.operators.windows import group_by_tumbling_window
from gaugeline.session import materialize
from gaugeline.sources.tables import (
    READINGS,
    SENSOR_KEY,
    THRESHOLDS,
    timestamped_thresholds,
    usable_readings,
)


def readings_beside_thresholds(
    readings: DataFrame, thresholds: DataFrame, *, size_ms: int = HOUR
) -> DataFrame:
    """Summarize readings and threshold updates per sensor and window; either side may be empty."""
    cogrouped = window_cogroup(
        usable_readings(readings),
        timestamped_thresholds(thresholds),
        SENSOR_KEY,
        "event_ms",
        size_ms,
    )
    return cogrouped.agg(
        count("left.seq").alias("n_readings"),
        count("right.seq").alias("n_thresholds"),
        F.max(to_celsius("left.temperature")).alias("max_celsius"),
        F.min("right.threshold").alias("min_threshold"),
    )


def compare_siblings(readings: DataFrame, *, size_ms: int = 30 * SECOND) -> DataFrame:
    """Compare the window means of sensors on the same gateway to measure offset and divergence.

    The self-join uses one mean per sensor and window, so a high-volume sensor adds no extra pairs.
    """
    grouped = group_by_tumbling_window(
        usable_readings(readings), SENSOR_KEY, "event_ms", size_ms
    )
    means = grouped.agg(avg("temperature").alias("mean")).withColumn(
        "gateway", gateway_number()
    )
    means = materialize(means).where("gateway IS NOT NULL")
    offset = col("left.mean") - col("right.mean")
    return (
        window_join(means, means, ["gateway"], "window_end_ms", size_ms)
        .where("left.sensor_id < right.sensor_id")
        .groupBy(
            col("left.sensor_id").alias("sensor_a"),
            col("right.sensor_id").alias("sensor_b"),
            "gateway",
        )
        .agg(
            count("*").alias("n_windows"),
            avg(offset).alias("mean_offset"),
            F.max(F.abs(offset)).alias("max_divergence"),
        )
    )


def cogroup_readings_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's readings and threshold updates per hour."""
    readings = READINGS.read(spark, data_dir)
    thresholds = THRESHOLDS.read(spark, data_dir)
    return readings_beside_thresholds(readings, thresholds)


def sibling_sensor_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the divergence between the 30-second means of sensors on the same gateway."""
    return compare_siblings(READINGS.read(spark, data_dir))
