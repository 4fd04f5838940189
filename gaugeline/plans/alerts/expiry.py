"""Alerts whose per-sensor state expires after more than `ttl_ms` of inactivity in event time.

A sensor's first reading never raises a jump alert, nor does its first reading after an expiry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugeline.functions.sensors import to_celsius
from gaugeline.functions.time import SECOND
from gaugeline.operators.changes import LastRowState
from gaugeline.operators.timeline import scan
from gaugeline.operators.versions import asof_join, versions_valid_from
from gaugeline.plans.alerts.jumps import ALERT_COLUMNS
from gaugeline.sources.tables import (
    EVENT_ORDER,
    READINGS,
    SENSOR_KEY,
    THRESHOLDS,
    timestamped_thresholds,
    usable_readings,
)
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.reorder import buffer_on_time_rows
from gaugeline.streaming.run import Run

QUICK_JUMP_LIMIT = 1.5
FEED_SCHEMA = "seq bigint, kind string, sensor_id string, alert_ms bigint"


def expiries(readings: DataFrame, *, ttl_ms: int = SECOND) -> DataFrame:
    """Return every time at which a sensor's state expired in the historical readings."""
    state = LastRowState(ttl_ms)
    rows = scan(
        usable_readings(readings), SENSOR_KEY, EVENT_ORDER, **state.neighbours()
    )
    return rows.where(state.lapses()).select(
        *SENSOR_KEY, state.deadline().alias("expired_ms")
    )


def expiring_jumps(
    readings: DataFrame, *, limit: float = QUICK_JUMP_LIMIT, ttl_ms: int = SECOND
) -> DataFrame:
    """Find historical readings that jump from their sensor's previous, unexpired reading."""
    state = LastRowState(ttl_ms)
    rows = scan(
        usable_readings(readings), SENSOR_KEY, EVENT_ORDER, **state.neighbours()
    )
    changes = rows.withColumn("diff", state.change())
    return changes.where(col("diff") > limit).select(*ALERT_COLUMNS)


def publish_expiring_jumps(
    readings: DataFrame,
    run: Run,
    *,
    limit: float = QUICK_JUMP_LIMIT,
    ttl_ms: int = SECOND,
    delay_ms: int = SECOND,
) -> None:
    """Append jumps within the TTL to `alerts`, and each expiry's sensor and time to `expiries`.

    State holds only the last `ttl_ms + delay_ms` of readings, so inactive sensors use no space.
    """
    state = LastRowState(ttl_ms)

    def process_batch(delivery: Delivery) -> None:
        buffered, watermark = buffer_on_time_rows(
            delivery, delivery["readings"], "event_ms", delay_ms
        )
        is_jump = watermark.is_due("event_ms") & (state.change() > limit)
        is_expired = watermark.is_due(state.deadline()) & state.lapses()
        events = delivery.cache(
            scan(buffered, SENSOR_KEY, EVENT_ORDER, **state.neighbours())
            .where(is_jump | is_expired)
            .withColumn("diff", when(is_jump, state.change()))
            .select(
                *ALERT_COLUMNS, when(is_expired, state.deadline()).alias("expired_ms")
            )
        )
        delivery.append("alerts", events.select(*ALERT_COLUMNS).dropna())
        delivery.append("expiries", events.select(*SENSOR_KEY, "expired_ms").dropna())
        delivery.carry("waiting", buffered.where(watermark.is_open(state.deadline())))

    for_each_delivery(
        {"readings": usable_readings(readings)}, run, process_batch, holds_rows=True
    )


def publish_alert_feed(
    readings: DataFrame,
    thresholds: DataFrame,
    run: Run,
    *,
    limit: float = QUICK_JUMP_LIMIT,
    ttl_ms: int = SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Append danger, jump and expiry events to `alerts`, partitioned by kind, in one ordered pass.

    Only readings advance the watermark. A late threshold still applies to readings that have not
    been evaluated yet.
    """
    state = LastRowState(ttl_ms)

    def process_batch(delivery: Delivery) -> None:
        buffered, watermark = buffer_on_time_rows(
            delivery, delivery["readings"], "event_ms", delay_ms
        )
        threshold_history = delivery.resume("thresholds", delivery["thresholds"])
        joined = asof_join(
            buffered,
            threshold_history,
            SENSOR_KEY,
            EVENT_ORDER,
            EVENT_ORDER,
            ["threshold"],
            **state.neighbours(),
        ).rows
        alert_times = {
            "danger": when(to_celsius() > col("threshold"), col("event_ms")),
            "jump": when(state.change() > limit, col("event_ms")),
            "expired": when(state.lapses(), state.deadline()),
        }
        feed = joined.withColumns(alert_times).unpivot(
            ["seq", *SENSOR_KEY], list(alert_times), "kind", "alert_ms"
        )
        delivery.append(
            "alerts", feed.where(watermark.is_due("alert_ms")), partition_by=["kind"]
        )
        delivery.carry("waiting", buffered.where(watermark.is_open(state.deadline())))
        delivery.carry(
            "thresholds",
            versions_valid_from(
                threshold_history, SENSOR_KEY, EVENT_ORDER, watermark.now
            ),
        )

    inputs = {
        "readings": usable_readings(readings),
        "thresholds": timestamped_thresholds(thresholds),
    }
    for_each_delivery(inputs, run, process_batch, holds_rows=True)


def expired_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every time at which a sensor's state expired after one second of inactivity."""
    return expiries(READINGS.read(spark, data_dir))


def history_expiring_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for jumps of more than 1.5 degrees within one second."""
    return expiring_jumps(READINGS.read(spark, data_dir))


def expiring_jump_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return jumps of more than 1.5 degrees within one second."""
    run = Run.in_scratch(spark, "expiring-jumps", retries=3)
    publish_expiring_jumps(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "alerts")


def combined_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a combined feed of danger, jump and expiry events."""
    run = Run.in_scratch(spark, "alert-feed")
    publish_alert_feed(
        READINGS.stream(spark, data_dir), THRESHOLDS.stream(spark, data_dir), run
    )
    return run.read(spark, "alerts", FEED_SCHEMA)
