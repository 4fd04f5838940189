"""Approximate aggregations using sketches: fixed-size summaries built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from gaugeline.functions.sketches import distinct_sketch, quantile_estimates
from gaugeline.functions.time import DAY, HOUR, window_end
from gaugeline.operators.windows import group_by_tumbling_window
from gaugeline.session import new_scratch_path
from gaugeline.sinks.folders import write_parquet_table
from gaugeline.sources.tables import READINGS, SENSOR_KEY, usable_readings


def temperature_quantiles(
    readings: DataFrame, *, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each sensor's p05, p50 and p95 temperature to help choose thresholds."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = quantile_estimates("temperature", quantiles, rank_error)
    return (
        usable_readings(readings)
        .groupBy(*SENSOR_KEY)
        .agg(count("*").alias("n"), *estimates)
    )


def arrival_delays(readings: DataFrame, *, rank_error: float = 0.0002) -> DataFrame:
    """Estimate arrival delay percentiles per arrival hour to help choose watermark delays."""
    delay = col("arrival_ms") - col("event_ms")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        readings.where("event_ms IS NOT NULL")
        .groupBy(window_end("arrival_ms", HOUR).alias("hour_end_ms"))
        .agg(
            count("*").alias("n"),
            F.max(delay).alias("max_ms"),
            *quantile_estimates(delay, quantiles, rank_error),
        )
    )


def hourly_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Build hourly HLL sketches of the reporting sensors, which can be stored and merged."""
    return group_by_tumbling_window(
        usable_readings(readings), (), "event_ms", HOUR
    ).agg(count("*").alias("n_readings"), distinct_sketch("sensor_id").alias("sensors"))


def active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensor counts per hour and per day by merging `hourly_sensor_sketches`."""
    exploded = sketches.withColumn(
        "size_ms", explode(lit([HOUR, DAY]).cast("array<bigint>"))
    )
    return group_by_tumbling_window(
        exploded, ["size_ms"], col("window_end_ms") - 1, col("size_ms")
    ).agg(
        F.sum("n_readings").alias("n_readings"),
        hll_sketch_estimate(hll_union_agg("sensors")).alias("n_sensors"),
    )


def chatty_sensors(readings: DataFrame, *, share: float = 0.02) -> DataFrame:
    """Find heavy hitters: all sensors with at least `share` of an hour's rows.

    Sensors below `share / 2` are never returned. A frequent-items sketch with k counters overcounts
    by at most 3.5 / k of all rows, and k is chosen to keep that error well within this margin.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    frequent_items = expr(f"approx_top_k(sensor_id, {top_k}, {max_items_tracked})")
    return (
        readings.where("sensor_id IS NOT NULL")
        .groupBy(window_end("arrival_ms", HOUR).alias("hour_end_ms"))
        .agg(count("*").alias("n_total"), frequent_items.alias("frequent"))
        .select(
            "hour_end_ms",
            "n_total",
            inline("frequent").alias("sensor_id", "n_estimate"),
        )
        .where(col("n_estimate") >= 0.75 * share * col("n_total"))
        .select("hour_end_ms", *SENSOR_KEY, "n_total", "n_estimate")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's 5th, 50th and 95th temperature percentiles, in Fahrenheit."""
    return temperature_quantiles(READINGS.read(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per hour."""
    return arrival_delays(READINGS.read(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sensors per hour and day from stored hourly sketches."""
    sketches = hourly_sensor_sketches(READINGS.read(spark, data_dir))
    return active_sensors(
        write_parquet_table(sketches, new_scratch_path(spark, "sensor-sketches"))
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which sensors sent at least 2% of an hour's rows."""
    return chatty_sensors(READINGS.read(spark, data_dir))
