"""Rolling smoothing: each reading is averaged with its sensor's previous smoothed value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.sensors import to_celsius
from gaugeline.operators.smoothing import rolling_smooth
from gaugeline.operators.timeline import Timeline
from gaugeline.operators.versions import latest_per_key
from gaugeline.plans.defaults import HISTORY_END_MS
from gaugeline.sinks.folders import write_parquet_table
from gaugeline.sources.tables import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    READINGS,
    SENSOR_KEY,
    usable_readings,
)
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery, for_each_delivery
from gaugeline.streaming.run import Run

_RESULT_COLUMNS = ("seq", *SENSOR_KEY, "smooth_ms", "smooth_celsius")


def smooth_readings(readings: DataFrame) -> DataFrame:
    """Smooth each sensor's historical Celsius temperatures and timestamps in event-time order."""
    return _smooth(_to_celsius_readings(readings), EVENT_ORDER).select(*_RESULT_COLUMNS)


def smoother_state(readings: DataFrame) -> DataFrame:
    """Compute the state the streaming smoother would have after these historical readings."""
    smoothed = _to_readings(_smooth(_to_celsius_readings(readings), ARRIVAL_ORDER))
    return latest_per_key(smoothed, SENSOR_KEY, ARRIVAL_ORDER)


def publish_smoothed(
    readings: DataFrame, run: Run, start: DataFrame | None = None
) -> None:
    """Smooth readings in arrival order and append the results to `smoothed`.

    Pass a persisted `smoother_state` as `start` to warm-start a new job without replaying history.
    """
    order_by = (IS_NEW_COLUMN, *ARRIVAL_ORDER)

    def process_batch(delivery: Delivery) -> None:
        combined = delivery.resume("last_results", delivery["readings"], start=start)
        smoothed = delivery.cache(_smooth(combined, order_by))
        delivery.append(
            "smoothed", smoothed.where(IS_NEW_COLUMN).select(*_RESULT_COLUMNS)
        )
        delivery.keep_latest(
            "last_results", _to_readings(smoothed), SENSOR_KEY, order_by
        )

    for_each_delivery({"readings": _to_celsius_readings(readings)}, run, process_batch)


def _to_celsius_readings(readings: DataFrame) -> DataFrame:
    celsius = to_celsius().alias("celsius")
    return usable_readings(readings).select("seq", *SENSOR_KEY, "event_ms", celsius)


def _smooth(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    timeline = Timeline.of(df, SENSOR_KEY, order_by)
    return rolling_smooth(
        timeline, time="event_ms", value="celsius", keep=[*SENSOR_KEY, *order_by]
    )


def _to_readings(smoothed: DataFrame) -> DataFrame:
    """Convert results to the readings schema so they can seed the smoother.

    A sensor's latest result passes through the smoother unchanged when it is ordered first.
    """
    return smoothed.withColumnsRenamed(
        {"smooth_ms": "event_ms", "smooth_celsius": "celsius"}
    )


def history_smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill smoothed values for historical readings in event-time order."""
    return smooth_readings(READINGS.read(spark, data_dir))


def rolling_smoother_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming smoother in arrival order and return its output."""
    run = Run.in_scratch(spark, "smoother")
    publish_smoothed(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "smoothed")


def stream_warm_start_smoother(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming smoother on new readings, with initial state computed from history."""
    run = Run.in_scratch(spark, "warm-smoother")
    is_history = col("arrival_ms") < HISTORY_END_MS
    history = READINGS.read(spark, data_dir).where(is_history)
    initial_state = write_parquet_table(smoother_state(history), run.path("start"))
    publish_smoothed(
        READINGS.stream(spark, data_dir).where(~is_history), run, initial_state
    )
    return run.read(spark, "smoothed")
