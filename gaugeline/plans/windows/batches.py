"""Processing-time windows based on recorded arrival time or the wall clock."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from gaugeline.functions.sensors import sensor_number, to_celsius
from gaugeline.functions.time import SECOND, window_end
from gaugeline.sources.replay import replay_in_deliveries
from gaugeline.sources.tables import READINGS, SENSOR_KEY, usable_readings
from gaugeline.streaming.event_time import (
    aggregate_windows,
    assign_windows,
    with_event_time,
    with_processing_time,
    with_wall_clock,
)
from gaugeline.streaming.run import Mode, Run


def publish_arrival_batches(
    readings: DataFrame, run: Run, *, size_ms: int = 5 * SECOND, delay_ms: int = 0
) -> None:
    """Group each sensor's readings by arrival-time window and append them to `batches`.

    Arrival time is monotonic, so no watermark delay is needed unless several collectors feed the
    stream. Each batch is one output row; choose `size_ms` so the busiest sensor's batch fits in it.
    """
    watermarked = with_event_time(
        usable_readings(readings), "arrival_ms", delay_ms, run
    )
    array_columns = {
        "event_times": col("readings.event_ms"),
        "celsius": col("readings.celsius"),
    }
    run.append(
        _bundle_by_window(watermarked, "arrival_ms", size_ms)
        .withColumns(array_columns)
        .drop("readings"),
        "batches",
    )


def publish_wall_clock_batches(
    readings: DataFrame, run: Run, *, size_ms: int = 5 * SECOND
) -> None:
    """Add the processing time and its window end to each reading and append it to `batches`.

    Rows are not buffered, so the last window is emitted without waiting for more input.
    """
    celsius_readings = usable_readings(readings).select(
        "seq", *SENSOR_KEY, to_celsius().alias("celsius")
    )
    timestamped = with_processing_time(celsius_readings)
    run.append(
        timestamped.withColumn("window_end_ms", window_end("processed_ms", size_ms)),
        "batches",
    )


def publish_wall_clock_bundles(
    readings: DataFrame, run: Run, *, size_ms: int = 5 * SECOND
) -> None:
    """Group each sensor's readings by wall-clock window and append them to `bundles`.

    A bundle is emitted when its window ends, even if no more readings arrive. Drain mode also waits
    for the window to end. Each bundle is one output row; choose `size_ms` so the busiest sensor's
    bundle fits in it.
    """
    bundles = _bundle_by_window(
        with_wall_clock(usable_readings(readings)), "processed_ms", size_ms
    )
    output = with_processing_time(bundles.where(size("readings") > 0), "emitted_ms")
    if run.mode is Mode.DRAIN:
        run = replace(run, mode=Mode.CATCH_UP)
        run.append(output, "bundles")
        time.sleep(-time.time() % (size_ms / SECOND))
    run.append(output, "bundles")


def _bundle_by_window(df: DataFrame, time_column: str, size_ms: int) -> DataFrame:
    reading = struct("seq", "event_ms", to_celsius().alias("celsius"))
    sorted_readings = sort_array(
        collect_list(when(col("sensor_id").isNotNull(), reading))
    )
    bundles = aggregate_windows(
        assign_windows(df, time_column, size_ms), SENSOR_KEY, readings=sorted_readings
    )
    return bundles.select(
        *SENSOR_KEY, "window_end_ms", sensor_number().alias("sensor_no"), "readings"
    )


def arrival_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's Celsius readings in five-second batches by arrival time."""
    run = Run.in_scratch(spark, "arrival-batches")
    publish_arrival_batches(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "batches")


def wall_clock_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Celsius readings with their processing time and its five-second window."""
    run = Run.in_scratch(spark, "wall-clock-batches")
    publish_wall_clock_batches(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "batches")


def wall_clock_bundle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings in two batches and bundle them by five-second wall-clock window.

    Return one row per reading, including its position in the bundle.
    """
    run = Run.in_scratch(spark, "wall-clock-bundles")
    for readings, batch_run in replay_in_deliveries(
        spark, READINGS, data_dir, run, deliveries=2
    ):
        publish_wall_clock_bundles(readings, batch_run)
    bundles = run.read(spark, "bundles").withColumn(
        "bundle_size", size("readings").cast("long")
    )
    return bundles.select("*", posexplode("readings")).selectExpr(
        "col.seq",
        *SENSOR_KEY,
        "col.event_ms",
        "col.celsius",
        "window_end_ms",
        "bundle_size",
        "pos + 1L AS place_no",
        "emitted_ms",
    )
