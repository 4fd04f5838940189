"""Streaming jobs that deduplicate readings and maintain the latest reading per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.sensors import to_celsius
from gaugeline.operators.groups import deduplicate_within_batches
from gaugeline.sources.replay import replay_in_deliveries
from gaugeline.sources.tables import EVENT_ORDER, READINGS, SENSOR_KEY, usable_readings
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.run import Run


def maintain_latest_readings(readings: DataFrame, run: Run) -> None:
    """Upsert each sensor's latest reading into `latest`; late data never overwrites a newer row."""

    def upsert_batch(batch: Delivery) -> None:
        combined_df = batch.resume("latest", batch["readings"])
        batch.keep_latest("latest", combined_df, SENSOR_KEY, EVENT_ORDER)

    celsius = to_celsius().alias("celsius")
    stream = usable_readings(readings).select(*SENSOR_KEY, "seq", "event_ms", celsius)
    for_each_delivery({"readings": stream}, run, upsert_batch, cache_inputs=False)


def drop_resends(readings: DataFrame, run: Run) -> None:
    """Deduplicate readings by sensor, event time and temperature, and append to `measurements`.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store keeps a key
    for every measurement, on disk and distributed across all partitions.
    """
    # Add zero to normalize -0.0 to 0.0, because the state store compares keys as bytes.
    temperature = (col("temperature") + 0.0).alias("temperature")
    measurements = usable_readings(readings).select(
        *SENSOR_KEY, "event_ms", temperature
    )
    run.append(
        deduplicate_within_batches(measurements).dropDuplicates(), "measurements"
    )


def latest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per sensor after three micro-batches, restarting after each."""
    run = Run.in_scratch(spark, "latest-readings")
    for readings, current_run in replay_in_deliveries(
        spark, READINGS, data_dir, run, deliveries=3
    ):
        maintain_latest_readings(readings, current_run)
    return run.table(spark, "latest").read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate measurements across three micro-batches, restarting after each."""
    run = Run.in_scratch(spark, "measurements")
    for readings, current_run in replay_in_deliveries(
        spark, READINGS, data_dir, run, deliveries=3
    ):
        drop_resends(readings, current_run)
    return run.read(spark, "measurements")
