"""Danger alerts: readings whose Celsius value is strictly above their sensor's threshold.

A sensor raises no alerts until it has a threshold. Thresholds never expire, and zero is treated
like any other threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, struct, when

from gaugeline.functions.sensors import to_celsius
from gaugeline.operators.running import running_sum
from gaugeline.operators.smoothing import smooth_values
from gaugeline.operators.timeline import Timeline
from gaugeline.operators.versions import asof_join
from gaugeline.sources.tables import (
    EVENT_ORDER,
    READINGS,
    RECEIPT_ORDER,
    SENSOR_KEY,
    THRESHOLDS,
    timestamped_thresholds,
    usable_readings,
    usable_settings,
)
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.run import Run

_DANGER_CONDITION = "celsius > threshold"
_LABEL = "'danger' AS label"


def publish_danger_alerts(readings: DataFrame, thresholds: DataFrame, run: Run) -> None:
    """Append readings that exceed the latest threshold as of their arrival to `alerts`.

    All readings, including invalid ones, pass through unchanged to the `readings` output. The full
    threshold history is retained, so a reading matches the right version however late it is
    delivered.
    """

    def process_batch(delivery: Delivery) -> None:
        celsius_readings = _to_celsius_readings(delivery["readings"])
        threshold_history = delivery.resume("thresholds", delivery["thresholds"])
        joined = asof_join(
            celsius_readings,
            threshold_history,
            SENSOR_KEY,
            RECEIPT_ORDER,
            RECEIPT_ORDER,
            ["threshold"],
        )
        alerts = joined.rows.where(_DANGER_CONDITION)
        delivery.append(
            "alerts",
            alerts.selectExpr("seq", *SENSOR_KEY, "event_ms", "celsius", _LABEL),
        )
        delivery.append("readings", delivery["readings"])
        delivery.update("thresholds", delivery["thresholds"])

    threshold_updates = usable_settings(thresholds).drop("event_ms")
    for_each_delivery(
        {"readings": readings, "thresholds": threshold_updates}, run, process_batch
    )


def danger_alerts(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return historical readings that exceed the threshold in effect at their event time."""
    alerts = _join_thresholds(readings, thresholds).rows.where(_DANGER_CONDITION)
    return alerts.selectExpr(
        "seq", *SENSOR_KEY, "event_ms", "celsius", "threshold", _LABEL
    )


def episodes_of_danger(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Aggregate consecutive above-threshold readings into one row per episode, with its peak."""
    is_safe = when(expr(_DANGER_CONDITION), 0).otherwise(1)
    # Gaps and islands: readings in an episode share the same running count of safe readings.
    with_episode_ids = (
        _join_thresholds(readings, thresholds).scan(episode=running_sum(is_safe)).rows
    )
    return (
        with_episode_ids.where(_DANGER_CONDITION)
        .groupBy(*SENSOR_KEY, "episode")
        .agg(
            min_by("seq", struct(*EVENT_ORDER)).alias("start_seq"),
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            count("*").alias("n"),
            F.max("celsius").alias("peak_celsius"),
        )
        .select("start_seq", *SENSOR_KEY, "start_ms", "end_ms", "n", "peak_celsius")
    )


def damped_danger_alerts(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Alert on the smoothed temperature; `raw_above` flags whether the raw value would alert too."""
    smoothed = smooth_values(
        _join_thresholds(readings, thresholds),
        value="celsius",
        keep=["seq", *SENSOR_KEY, "celsius", "threshold"],
    )
    return smoothed.where("smooth_celsius > threshold").selectExpr(
        "seq",
        *SENSOR_KEY,
        "smooth_celsius",
        "threshold",
        f"{_DANGER_CONDITION} AS raw_above",
    )


def _to_celsius_readings(readings: DataFrame) -> DataFrame:
    return usable_readings(readings).withColumn("celsius", to_celsius())


def _join_thresholds(readings: DataFrame, thresholds: DataFrame) -> Timeline:
    celsius_readings = _to_celsius_readings(readings)
    threshold_history = timestamped_thresholds(thresholds)
    return asof_join(
        celsius_readings,
        threshold_history,
        SENSOR_KEY,
        EVENT_ORDER,
        EVENT_ORDER,
        ["threshold"],
    )


def danger_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming danger alert job in arrival order and return its alerts."""
    run = Run.in_scratch(spark, "danger-alerts")
    publish_danger_alerts(
        READINGS.stream(spark, data_dir), THRESHOLDS.stream(spark, data_dir), run
    )
    return run.read(spark, "alerts")


def history_danger_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill danger alerts from historical readings in event-time order."""
    return danger_alerts(
        READINGS.read(spark, data_dir), THRESHOLDS.read(spark, data_dir)
    )


def danger_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and peak of each danger episode."""
    return episodes_of_danger(
        READINGS.read(spark, data_dir), THRESHOLDS.read(spark, data_dir)
    )


def smoothed_danger_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return danger alerts after smoothing the temperature to dampen isolated spikes."""
    return damped_danger_alerts(
        READINGS.read(spark, data_dir), THRESHOLDS.read(spark, data_dir)
    )
