"""Session windows of sensor activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gaugeline.functions.columns import saturating_add
from gaugeline.functions.sensors import to_celsius
from gaugeline.functions.time import SECOND
from gaugeline.operators.windows import merge_sessions
from gaugeline.sources.tables import READINGS, SENSOR_KEY, usable_readings
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.reorder import route_late_rows
from gaugeline.streaming.run import Run


def publish_sessions(
    readings: DataFrame,
    run: Run,
    *,
    max_gap_ms: int = 30 * SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Append a summary to `sessions` whenever a sensor is inactive for more than `max_gap_ms`.

    State holds one row per open session. Readings behind the watermark go to the `late` output.
    """

    def process_batch(delivery: Delivery) -> None:
        on_time_readings, watermark = route_late_rows(
            delivery, delivery["readings"], "event_ms", delay_ms
        )
        single_event_sessions = on_time_readings.select(
            *SENSOR_KEY,
            col("event_ms").alias("start_ms"),
            col("event_ms").alias("last_ms"),
            expr("1L AS n"),
            to_celsius().alias("max_celsius"),
        )
        partial_sessions = delivery.resume("open", single_event_sessions)
        merge_aggs = {"n": F.sum, "max_celsius": F.max}
        sessions = delivery.cache(
            merge_sessions(partial_sessions, SENSOR_KEY, max_gap_ms, merge_aggs)
        )
        is_open = watermark.is_open(saturating_add("last_ms", max_gap_ms))
        delivery.append("sessions", sessions.where(~is_open))
        delivery.carry("open", sessions.where(is_open))

    for_each_delivery(
        {"readings": usable_readings(readings)}, run, process_batch, holds_rows=True
    )


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings with a maximum gap of 30 seconds."""
    run = Run.in_scratch(spark, "sessions")
    publish_sessions(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "sessions")
