"""Running counts of readings above a Fahrenheit threshold, per sensor and per sensor bucket.

Buckets are derived only from the sensor number, so counts are independent of cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gaugeline.functions.columns import optimization_barrier
from gaugeline.functions.sensors import sensor_bucket
from gaugeline.operators.counting import nested_running_sums, slice_totals
from gaugeline.operators.running import running_sum
from gaugeline.operators.timeline import Timeline, scan
from gaugeline.sources.replay import replay_in_deliveries
from gaugeline.sources.tables import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    READINGS,
    SENSOR_KEY,
    usable_readings,
)
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery, for_each_delivery
from gaugeline.streaming.run import Run

# In streaming jobs, state rows hold the previous totals in `weight` and sort before new readings.
_STREAM_ORDER = (IS_NEW_COLUMN, *ARRIVAL_ORDER)
_KEYS_BY_COUNT_COLUMN = {"key_count": SENSOR_KEY, "bucket_count": ()}


def running_counts(
    readings: DataFrame, *, level: float = 20.0, buckets: int = 4
) -> DataFrame:
    """Compute running counts of stored high readings per sensor and bucket, in event-time order."""
    timeline = Timeline.of(
        _filter_high_readings(readings, level, buckets), ["bucket"], EVENT_ORDER
    )
    return nested_running_sums(timeline, "weight", _KEYS_BY_COUNT_COLUMN).drop("weight")


def publish_high_counts(
    readings: DataFrame, run: Run, *, level: float = 20.0, buckets: int = 4
) -> None:
    """Append each high reading to `counts` with the running counts for its sensor and bucket."""

    def process_batch(delivery: Delivery) -> None:
        rows = delivery.resume("totals", delivery["readings"])
        timeline = Timeline.of(rows, ["bucket"], _STREAM_ORDER)
        totals = delivery.cache(
            slice_totals(timeline, "weight", _KEYS_BY_COUNT_COLUMN, *_max_order_aggs())
        )
        counts = nested_running_sums(
            timeline, "weight", _KEYS_BY_COUNT_COLUMN, totals=totals
        )
        delivery.append(
            "counts", counts.where(IS_NEW_COLUMN).drop(IS_NEW_COLUMN, "weight")
        )
        _update_totals(delivery, totals, [*SENSOR_KEY, "bucket"])

    stream = _filter_high_readings(readings, level, buckets).drop("event_ms")
    for_each_delivery({"readings": stream}, run, process_batch)


def publish_bucket_counts(
    readings: DataFrame, run: Run, *, level: float = 50.0, buckets: int = 8
) -> None:
    """Append each high reading to `counts` with the running count for its bucket."""

    def process_batch(delivery: Delivery) -> None:
        rows = delivery.resume("totals", delivery["readings"])
        counts = scan(
            rows, ["bucket"], _STREAM_ORDER, bucket_count=running_sum("weight")
        )
        delivery.append(
            "counts", counts.where(IS_NEW_COLUMN).drop(IS_NEW_COLUMN, "weight")
        )
        _update_totals(delivery, rows, ["bucket"])

    stream = _filter_high_readings(readings, level, buckets).select(
        "seq", "bucket", "weight"
    )
    for_each_delivery({"readings": stream}, run, process_batch)


def _filter_high_readings(readings: DataFrame, level: float, buckets: int) -> DataFrame:
    high_readings = usable_readings(readings).where(col("temperature") > level)
    bucket = optimization_barrier(sensor_bucket(buckets)).alias("bucket")
    return high_readings.select(
        "seq", *SENSOR_KEY, "event_ms", bucket, expr("1L AS weight")
    )


def _max_order_aggs() -> list[Column]:
    return [F.max(name).alias(name) for name in _STREAM_ORDER]


def _update_totals(
    delivery: Delivery, df: DataFrame, key_columns: Sequence[str]
) -> None:
    totals = df.groupBy(*key_columns).agg(
        *_max_order_aggs(), F.sum("weight").alias("weight")
    )
    delivery.update("totals", totals.where(IS_NEW_COLUMN), key_columns)


def history_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill running counts of readings above 20 degrees, in event-time order."""
    return running_counts(READINGS.read(spark, data_dir))


def high_reading_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream running counts of readings above 20 degrees, restarting midway."""
    run = Run.in_scratch(spark, "high-counts", retries=3)
    for readings, current_run in replay_in_deliveries(
        spark, READINGS, data_dir, run, deliveries=2
    ):
        publish_high_counts(readings, current_run)
    return run.read(spark, "counts")


def bucket_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream running counts of readings above 50 degrees in eight buckets, restarting midway."""
    run = Run.in_scratch(spark, "bucket-counts")
    for readings, current_run in replay_in_deliveries(
        spark, READINGS, data_dir, run, deliveries=2
    ):
        publish_bucket_counts(readings, current_run)
    return run.read(spark, "counts")
