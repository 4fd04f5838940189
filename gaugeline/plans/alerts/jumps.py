"""Jump alerts: readings that differ from the previous reading by more than a fixed limit.

Temperatures are in Fahrenheit, and a change equal to the limit does not raise an alert. The alerts
in this module compare the first reading with `initial`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugeline.functions.time import SECOND
from gaugeline.operators.changes import filter_large_changes, with_change
from gaugeline.operators.timeline import Timeline
from gaugeline.operators.versions import latest_per_key
from gaugeline.sources.replay import replay_in_deliveries
from gaugeline.sources.tables import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    READINGS,
    SENSOR_KEY,
    usable_readings,
)
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery, for_each_delivery
from gaugeline.streaming.reorder import advance_watermark
from gaugeline.streaming.run import Run

JUMP_LIMIT = 5.0
ALERT_COLUMNS = ("seq", *SENSOR_KEY, "event_ms", "temperature", "diff")


def jumps_per_sensor(
    readings: DataFrame, *, limit: float = JUMP_LIMIT, initial: float | None = 0.0
) -> DataFrame:
    """Detect jumps between each sensor's consecutive historical readings in event-time order."""
    timeline = Timeline.of(usable_readings(readings), SENSOR_KEY, EVENT_ORDER)
    return filter_large_changes(timeline, "temperature", limit, initial=initial).select(
        *ALERT_COLUMNS
    )


def jumps_across_fleet(
    readings: DataFrame, *, limit: float = JUMP_LIMIT, initial: float | None = 0.0
) -> DataFrame:
    """Detect jumps between consecutive historical readings from any sensor in event-time order."""
    timeline = Timeline.of(usable_readings(readings), (), EVENT_ORDER)
    return filter_large_changes(timeline, "temperature", limit, initial=initial).select(
        *ALERT_COLUMNS
    )


def publish_jumps(
    readings: DataFrame,
    run: Run,
    *,
    per_sensor: bool = True,
    limit: float = JUMP_LIMIT,
    initial: float | None = 0.0,
) -> None:
    """Detect jumps between consecutive readings in arrival order and append them to `alerts`.

    If `per_sensor` is false, the previous reading can come from any sensor. The state is then a
    single reading, but each micro-batch is still distributed across the whole cluster.
    """
    key = SENSOR_KEY if per_sensor else ()
    order = (IS_NEW_COLUMN, *ARRIVAL_ORDER)

    def process_batch(delivery: Delivery) -> None:
        rows = delivery.resume("last_readings", delivery["readings"])
        alerts = filter_large_changes(
            Timeline.of(rows, key, order), "temperature", limit, initial=initial
        )
        delivery.append("alerts", alerts.where(IS_NEW_COLUMN).drop(IS_NEW_COLUMN))
        delivery.keep_latest("last_readings", rows, key, order)

    stream = usable_readings(readings).select("seq", *SENSOR_KEY, "temperature")
    for_each_delivery({"readings": stream}, run, process_batch)


def publish_reordered_jumps(
    readings: DataFrame,
    run: Run,
    *,
    limit: float = JUMP_LIMIT,
    initial: float | None = 0.0,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Reorder each sensor's readings by event time, then append jumps to `alerts`.

    Readings that arrive more than `delay_ms` after their event time go to the `late` output. This
    lets the watermark follow arrival time across all sensors, so a sensor whose clock runs ahead
    cannot cause other readings to be marked late.
    """
    is_on_time = col("arrival_ms") - delay_ms <= col("event_ms")

    def process_batch(delivery: Delivery) -> None:
        new_readings = delivery["readings"]
        watermark = advance_watermark(delivery, new_readings, ["arrival_ms"], delay_ms)
        is_accepted = is_on_time & ~watermark.is_late("event_ms")
        delivery.append("late", new_readings.where(~is_accepted))

        buffered = delivery.resume(
            "waiting", new_readings.where(is_accepted).drop("arrival_ms")
        )
        is_pending = watermark.is_open("event_ms")
        timeline = Timeline.of(buffered.where(~is_pending), SENSOR_KEY, EVENT_ORDER)
        alerts = filter_large_changes(timeline, "temperature", limit, initial=initial)
        delivery.append(
            "alerts", alerts.where(watermark.is_due("event_ms")).select(*ALERT_COLUMNS)
        )
        latest_processed = latest_per_key(
            buffered.where(~is_pending), SENSOR_KEY, EVENT_ORDER
        )
        delivery.carry(
            "waiting", latest_processed.unionByName(buffered.where(is_pending))
        )

    for_each_delivery(
        {"readings": usable_readings(readings)}, run, process_batch, holds_rows=True
    )


def reconcile_alerts(readings: DataFrame, *, limit: float = JUMP_LIMIT) -> DataFrame:
    """Find jumps that occur only in arrival order (`spurious`) or event-time order (`missed`)."""
    valid_readings = usable_readings(readings)
    arrival_diffs = with_change(
        Timeline.of(valid_readings, SENSOR_KEY, ARRIVAL_ORDER), "temperature"
    )
    arrival_diffs = arrival_diffs.withColumnRenamed("diff", "arrival_diff")
    diffs = with_change(
        Timeline.of(arrival_diffs, SENSOR_KEY, EVENT_ORDER, like=valid_readings),
        "temperature",
    )
    is_arrival_jump, is_event_jump = (
        (col(name) > limit).eqNullSafe(True) for name in ("arrival_diff", "diff")
    )
    mismatch_type = when(is_arrival_jump, "spurious").otherwise("missed")
    return diffs.where(is_arrival_jump != is_event_jump).select(
        "seq",
        *SENSOR_KEY,
        "arrival_diff",
        col("diff").alias("event_diff"),
        mismatch_type.alias("verdict"),
    )


def sensor_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical readings more than 5 degrees from their sensor's previous reading."""
    return jumps_per_sensor(READINGS.read(spark, data_dir))


def history_fleet_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jumps of more than 5 degrees, treating all historical readings as one sequence."""
    return jumps_across_fleet(READINGS.read(spark, data_dir))


def fleet_jump_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return fleet-wide jumps of more than 5 degrees in arrival order."""
    run = Run.in_scratch(spark, "fleet-jumps")
    publish_jumps(READINGS.stream(spark, data_dir), run, per_sensor=False)
    return run.read(spark, "alerts")


def sensor_jump_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor jumps of more than 5 degrees in arrival order, emitted without buffering."""
    run = Run.in_scratch(spark, "sensor-jumps")
    publish_jumps(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "alerts")


def stream_reordered_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor event-time jump alerts from four micro-batches with restarts in between."""
    run = Run.in_scratch(spark, "reordered-jumps")
    replay = replay_in_deliveries(
        spark, READINGS, data_dir, run, deliveries=4, by="arrival_ms"
    )
    for readings, batch_run in replay:
        publish_reordered_jumps(readings, batch_run)
    return run.read(spark, "alerts")


def alert_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spurious and missed jump alerts caused by out-of-order arrival."""
    return reconcile_alerts(READINGS.read(spark, data_dir))
