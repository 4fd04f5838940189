"""Queries that run user-defined stateful handlers on one or two streams."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.sensors import to_celsius
from gaugeline.functions.time import SECOND
from gaugeline.sources.tables import (
    EVENT_ORDER,
    READINGS,
    RECEIPT_ORDER,
    SENSOR_KEY,
    THRESHOLDS,
    timestamped_thresholds,
    usable_readings,
)
from gaugeline.streaming.process import (
    Context,
    Input,
    keyed_process,
    process_on_arrival,
)
from gaugeline.streaming.run import Run


def publish_heat_alarms(
    readings: DataFrame,
    run: Run,
    *,
    level: float = 50.0,
    patience_ms: int = 10 * SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Emit one alarm when a sensor exceeds `level` and does not recover within `patience_ms`."""

    def on_reading(reading: Any, context: Context) -> None:
        state = context.state
        if reading.temperature <= level:
            if "start" in state:
                context.cancel_timer(state["start"]["ms"] + patience_ms)
            state.clear()
        elif not state:
            state.update(hot=True, start={"seq": reading.seq, "ms": reading.event_ms})
            context.set_timer(reading.event_ms + patience_ms)

    def on_timer(time_ms: int, context: Context) -> None:
        start = context.state.pop("start")
        context.emit(start["seq"], *context.key, start["ms"], time_ms)

    inputs = [Input(usable_readings(readings).drop("arrival_ms"), on_reading)]
    schema = "start_seq bigint, sensor_id string, start_ms bigint, alarm_ms bigint"
    keyed_process(
        inputs,
        SENSOR_KEY,
        EVENT_ORDER,
        schema,
        run,
        delay_ms=delay_ms,
        on_timer=on_timer,
    )


def publish_danger_changes(
    readings: DataFrame, thresholds: DataFrame, run: Run, *, delay_ms: int = 5 * SECOND
) -> None:
    """Emit a row whenever a reading or threshold update changes a sensor's danger state.

    Only readings advance the watermark, so the threshold stream may run ahead or go idle.
    """

    def update_danger_state(cause: str, row: Any, context: Context) -> None:
        state = context.state
        in_danger = state.get("celsius", -math.inf) > state.get("threshold", math.inf)
        if in_danger != state.get("in_danger", False):
            context.emit(cause, row.seq, row.sensor_id, row.event_ms, in_danger)
        state["in_danger"] = in_danger

    def on_threshold(update: Any, context: Context) -> None:
        context.state["threshold"] = update.threshold
        update_danger_state("threshold", update, context)

    def on_reading(reading: Any, context: Context) -> None:
        context.state["celsius"] = reading.celsius
        update_danger_state("reading", reading, context)

    common_cols = (*SENSOR_KEY, *EVENT_ORDER)
    updates = timestamped_thresholds(thresholds).select(*common_cols, "threshold")
    celsius_readings = usable_readings(readings).select(
        *common_cols, to_celsius().alias("celsius")
    )
    inputs = [
        Input(updates, on_threshold, keeps_time=False),
        Input(celsius_readings, on_reading),
    ]
    schema = (
        "cause string, seq bigint, sensor_id string, event_ms bigint, in_danger boolean"
    )
    keyed_process(inputs, SENSOR_KEY, EVENT_ORDER, schema, run, delay_ms=delay_ms)


def publish_silence_alarms(
    readings: DataFrame,
    thresholds: DataFrame,
    run: Run,
    *,
    patience_ms: int = SECOND,
    delay_ms: int = 5 * SECOND,
) -> None:
    """Emit an alarm as soon as a sensor exceeds its threshold.

    A second alarm follows if it sends no readings for `patience_ms` while in the danger state.
    """

    def on_threshold(update: Any, context: Context) -> None:
        context.state["threshold"] = update.threshold

    def on_reading(reading: Any, context: Context) -> None:
        pending = context.state.pop("pending", None)
        if pending:
            context.cancel_timer(pending["due_ms"])
        if reading.celsius > context.state.get("threshold", math.inf):
            due_ms = reading.event_ms + patience_ms
            context.state["pending"] = {"seq": reading.seq, "due_ms": due_ms}
            context.set_timer(due_ms)
            if not pending:
                context.emit(reading.seq, "raised", reading.sensor_id, reading.event_ms)

    def on_timer(time_ms: int, context: Context) -> None:
        context.emit(
            context.state.pop("pending")["seq"], "silent", *context.key, time_ms
        )

    celsius_readings = (
        usable_readings(readings)
        .withColumn("celsius", to_celsius())
        .drop("temperature")
    )
    process_on_arrival(
        [
            Input(timestamped_thresholds(thresholds), on_threshold),
            Input(celsius_readings, on_reading),
        ],
        SENSOR_KEY,
        RECEIPT_ORDER,
        "seq bigint, kind string, sensor_id string, at_ms bigint",
        run,
        time="event_ms",
        delay_ms=delay_ms,
        on_timer=on_timer,
    )


def custom_process_sustained_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for sensors that stay above 50 degrees Fahrenheit for ten seconds."""
    run = Run.in_scratch(spark, "heat-alarms")
    publish_heat_alarms(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "results")


def custom_co_process_danger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's danger state transitions and their causes."""
    run = Run.in_scratch(spark, "danger-changes")
    readings = READINGS.stream(spark, data_dir)
    thresholds = THRESHOLDS.stream(spark, data_dir)
    publish_danger_changes(readings, thresholds, run)
    return run.read(spark, "results")


def silent_danger_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on threshold breaches as rows arrive, and again if the sensor then idles for a second."""
    run = Run.in_scratch(spark, "silence-alarms")
    readings = READINGS.stream(spark, data_dir)
    thresholds = THRESHOLDS.stream(spark, data_dir)
    publish_silence_alarms(readings, thresholds, run)
    return run.read(spark, "results")
