"""Mean Celsius temperatures per event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gaugeline.functions.sensors import to_celsius
from gaugeline.functions.time import SECOND
from gaugeline.operators.windows import group_by_tumbling_window
from gaugeline.sources.tables import READINGS, SENSOR_KEY, usable_readings
from gaugeline.streaming.event_time import (
    WATERMARK_COLUMN,
    aggregate_windows,
    assign_windows,
    with_event_time,
)
from gaugeline.streaming.run import Run


def window_averages(readings: DataFrame, *, size_ms: int = SECOND) -> DataFrame:
    """Average each sensor's historical readings per tumbling window, including late arrivals."""
    grouped = group_by_tumbling_window(
        usable_readings(readings), SENSOR_KEY, "event_ms", size_ms
    )
    return grouped.agg(avg(to_celsius()).alias("avg_celsius"))


def publish_averages(
    readings: DataFrame, run: Run, *, size_ms: int = SECOND, delay_ms: int = 5 * SECOND
) -> None:
    """Append each sensor's mean per tumbling window to `averages` once the window has closed."""
    watermarked = with_event_time(usable_readings(readings), "event_ms", delay_ms, run)
    windowed = assign_windows(watermarked, "event_ms", size_ms)
    means = aggregate_windows(windowed, SENSOR_KEY, avg_celsius=avg(to_celsius()))
    run.append(means.drop(WATERMARK_COLUMN), "averages")


def publish_sliding_averages(
    readings: DataFrame,
    run: Run,
    *,
    size_ms: int = 30 * SECOND,
    slide_ms: int = 5 * SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Append each sensor's mean over a `size_ms` window sliding every `slide_ms` to `averages`."""
    watermarked = with_event_time(usable_readings(readings), "event_ms", delay_ms, run)
    windowed = assign_windows(watermarked, "event_ms", size_ms, slide_ms)
    means = aggregate_windows(
        windowed, SENSOR_KEY, n=count("*"), avg_celsius=avg(to_celsius())
    )
    run.append(means.drop(WATERMARK_COLUMN), "averages")


def publish_fleet_summary(
    readings: DataFrame,
    run: Run,
    *,
    size_ms: int = 30 * SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Roll up the sensors' one-second means into one row per window and append it to `summary`.

    Averaging per sensor first prevents sensors with higher sampling rates from biasing the result.
    """
    watermarked = with_event_time(usable_readings(readings), "event_ms", delay_ms, run)
    per_second_stats = aggregate_windows(
        assign_windows(watermarked, "event_ms", SECOND),
        SENSOR_KEY,
        n=count("*"),
        celsius=avg(to_celsius()),
    )
    summary = aggregate_windows(
        assign_windows(per_second_stats, col("window_end_ms") - 1, size_ms),
        (),
        n_sensor_seconds=count("*"),
        n_readings=F.sum("n"),
        avg_celsius=avg("celsius"),
        max_celsius=F.max("celsius"),
    )
    run.append(summary.drop(WATERMARK_COLUMN), "summary")


def history_average_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean Celsius temperature per second from historical readings."""
    return window_averages(READINGS.read(spark, data_dir))


def average_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return each sensor's mean Celsius temperature per second."""
    run = Run.in_scratch(spark, "averages")
    publish_averages(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "averages")


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's Celsius mean over 30-second windows sliding every five seconds."""
    run = Run.in_scratch(spark, "sliding-averages")
    publish_sliding_averages(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "averages")


def stream_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fleet-wide activity and temperature per 30-second window."""
    run = Run.in_scratch(spark, "fleet-summary")
    publish_fleet_summary(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "summary")
