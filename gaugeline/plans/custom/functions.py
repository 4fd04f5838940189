"""Queries that apply user-defined functions: flat map, rolling reduce, window and join functions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from statistics import median
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, when

from gaugeline.functions.sensors import abs_change, to_celsius
from gaugeline.functions.time import HOUR, SECOND, window_start
from gaugeline.operators.callbacks import (
    flat_map,
    rolling_reduce,
    window_apply,
    window_transform,
)
from gaugeline.operators.frames import union_all
from gaugeline.operators.joins import combine_pairs, window_join
from gaugeline.operators.lookups import lookup_join
from gaugeline.operators.quantiles import medians
from gaugeline.operators.running import key_total, running_sum
from gaugeline.operators.timeline import Timeline, scan
from gaugeline.session import materialize, materialize_in_small_tasks
from gaugeline.sources.tables import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    READINGS,
    SENSOR_KEY,
    THRESHOLDS,
    timestamped_thresholds,
    usable_readings,
)
from gaugeline.streaming.callbacks import reduce_stream, transform_closed_windows
from gaugeline.streaming.run import Run

# Fahrenheit levels that a reading is checked against, and the slew limiter's maximum step.
LEVELS = (20, 40, 50)
MAX_SLEW = 1.5

_MEDIAN_SCHEMA = "n bigint, median_temperature double, median_deviation double"


def exceeded_levels(reading: Any) -> Iterator[tuple]:
    """Yield one row for each level that the reading exceeds."""
    for level in LEVELS:
        if reading.temperature > level:
            yield reading.seq, level, reading.sensor_id, reading.temperature - level


def follow(position: float, temperature: float) -> float:
    """Return `temperature` clamped to within `MAX_SLEW` of the previous output, `position`."""
    return min(max(temperature, position - MAX_SLEW), position + MAX_SLEW)


def median_and_deviation(window: Sequence[str], readings: DataFrame) -> DataFrame:
    """Compute each window's row count, median and median absolute deviation (MAD)."""
    medians_df = medians(readings, window, ["temperature"])
    medians_df = materialize(
        medians_df.selectExpr(*window, "temperature AS median_temperature")
    )
    deviations = lookup_join(readings, medians_df, window).withColumn(
        "median_deviation", abs_change("temperature", "median_temperature")
    )
    # Join the median back: as a floating-point grouping key, it would make Spark shuffle again,
    # into fewer, larger tasks.
    return medians_df.join(
        medians(deviations, window, ["median_deviation"]), list(window)
    )


def flagged_by_each(
    window: Sequence[str], readings: DataFrame, feed: DataFrame
) -> DataFrame:
    """For each threshold update, count the readings in its window that exceed it.

    Both inputs are unioned and sorted by value, so a running count replaces a pairwise comparison.
    """
    histogram = readings.groupBy(*window, to_celsius().alias("level")).agg(
        count("*").alias("n")
    )
    thresholds = feed.selectExpr(
        *window, "seq AS threshold_seq", "threshold AS level", "0L AS n"
    )
    is_threshold = col("threshold_seq").isNotNull()
    running_counts = scan(
        materialize_in_small_tasks(union_all(histogram, thresholds)),
        window,
        ("level", "threshold_seq"),
        n_up_to=running_sum("n"),
        n_readings=key_total("n"),
        n_marks=key_total(is_threshold.cast("int")),
    )
    is_placeholder = expr("n_marks = 0 AND n_up_to = n_readings")
    n_above = col("n_readings") - col("n_up_to")
    return running_counts.where(is_threshold | is_placeholder).withColumns(
        {
            "threshold": when(is_threshold, col("level")),
            "n_above": when(is_threshold, n_above),
        }
    )


def robust_slope(_window: tuple, seconds: dict[str, list]) -> Iterator[tuple]:
    """Yield a window's point count and Theil-Sen slope (the median of all pairwise slopes)."""
    points = list(zip(seconds["second_ms"], seconds["celsius"]))
    slopes = [
        (y2 - y1) * SECOND / (t2 - t1) for (t1, y1), (t2, y2) in combinations(points, 2)
    ]
    yield len(points), median(slopes) if slopes else None


def remaining_margin(reading: Column, announcement: Column) -> dict[str, Column]:
    """Return a joined pair's sequence numbers and its margin below the threshold, in Celsius."""
    return {
        "reading_seq": reading.seq,
        "threshold_seq": announcement.seq,
        "margin": announcement.threshold - to_celsius(reading.temperature),
    }


def publish_followers(readings: DataFrame, run: Run) -> None:
    """Slew-limit each sensor's temperature in arrival order and append each value to `results`."""
    values = usable_readings(readings).selectExpr(
        "seq", *SENSOR_KEY, "temperature AS follower"
    )
    reduce_stream(values, SENSOR_KEY, ARRIVAL_ORDER, "follower", follow, run)


def window_medians(readings: DataFrame, *, size_ms: int = 30 * SECOND) -> DataFrame:
    """Compute each sensor's exact median and median absolute deviation per window."""
    inputs = [usable_readings(readings)]
    return window_transform(
        inputs, SENSOR_KEY, "event_ms", size_ms, median_and_deviation, _MEDIAN_SCHEMA
    )


def window_trends(readings: DataFrame, *, size_ms: int = 30 * SECOND) -> DataFrame:
    """Estimate each sensor's trend per window in Celsius per second, robust to isolated spikes.

    Readings are pre-aggregated to one mean per second, which bounds the Python function's input
    size regardless of the sensor's reporting rate.
    """
    second_start = window_start("event_ms", SECOND).alias("second_ms")
    means = usable_readings(readings).groupBy(*SENSOR_KEY, second_start)
    means = means.agg(avg(to_celsius()).alias("celsius"))
    schema = "n_seconds bigint, celsius_per_second double"
    return window_apply(means, SENSOR_KEY, ["second_ms"], size_ms, robust_slope, schema)


def publish_window_medians(
    readings: DataFrame,
    run: Run,
    *,
    size_ms: int = 30 * SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Append each window's median and MAD to `results` once the window has closed."""
    inputs = [usable_readings(readings)]
    transform_closed_windows(
        inputs,
        SENSOR_KEY,
        "event_ms",
        size_ms,
        median_and_deviation,
        _MEDIAN_SCHEMA,
        run,
        delay_ms=delay_ms,
    )


def publish_threshold_backtests(
    readings: DataFrame,
    thresholds: DataFrame,
    run: Run,
    *,
    size_ms: int = HOUR,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Append to `results` how many of a closed window's readings each threshold would have flagged.

    A window without threshold updates produces a single row with only its reading count.
    """
    inputs = [usable_readings(readings), timestamped_thresholds(thresholds)]
    schema = "threshold_seq bigint, threshold double, n_readings bigint, n_above bigint"
    transform_closed_windows(
        inputs,
        SENSOR_KEY,
        "event_ms",
        size_ms,
        flagged_by_each,
        schema,
        run,
        delay_ms=delay_ms,
    )


def custom_flat_map_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading and temperature level that it exceeds."""
    readings = usable_readings(READINGS.read(spark, data_dir)).select(
        "seq", *SENSOR_KEY, "temperature"
    )
    schema = "seq bigint, level int, sensor_id string, excess double"
    return flat_map(readings, exceeded_levels, schema)


def custom_reduce_slew_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slew-limit each sensor's temperature to a change of at most 1.5 degrees per reading."""
    timeline = Timeline.of(
        usable_readings(READINGS.read(spark, data_dir)), SENSOR_KEY, EVENT_ORDER
    )
    return rolling_reduce(
        timeline, "temperature", follow, output="follower", keep=["seq", *SENSOR_KEY]
    )


def stream_reduce_slew_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slew-limit each sensor's temperature stream in arrival order."""
    run = Run.in_scratch(spark, "followers")
    publish_followers(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "results")


def custom_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median temperature and MAD per sensor and 30-second window."""
    return window_medians(READINGS.read(spark, data_dir))


def stream_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's median temperature and MAD as each 30-second window closes."""
    run = Run.in_scratch(spark, "window-medians")
    publish_window_medians(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "results")


def custom_window_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the robust Celsius temperature trend per sensor and 30-second window."""
    return window_trends(READINGS.read(spark, data_dir))


def threshold_backtest_cogroup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each threshold update, count the readings of the same sensor and hour that exceed it."""
    run = Run.in_scratch(spark, "threshold-backtests")
    readings = READINGS.stream(spark, data_dir)
    thresholds = THRESHOLDS.stream(spark, data_dir)
    publish_threshold_backtests(readings, thresholds, run)
    return run.read(spark, "results")


def custom_pairs_threshold_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin between each reading and the threshold updates in the same second."""
    readings = usable_readings(READINGS.read(spark, data_dir))
    thresholds = timestamped_thresholds(THRESHOLDS.read(spark, data_dir))
    pairs = window_join(readings, thresholds, SENSOR_KEY, "event_ms", SECOND)
    margins = combine_pairs(pairs, remaining_margin)
    return margins.select(
        "reading_seq", "threshold_seq", *SENSOR_KEY, "window_end_ms", "margin"
    )
