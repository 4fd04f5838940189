"""Version history and daily snapshots of the danger threshold feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline.functions.time import DAY, window_end
from gaugeline.operators.running import following, key_total, previous, running_sum
from gaugeline.operators.timeline import Timeline, scan
from gaugeline.session import materialize, new_scratch_path
from gaugeline.sinks.folders import write_parquet_table
from gaugeline.sources.tables import (
    EVENT_ORDER,
    SENSOR_KEY,
    THRESHOLDS,
    timestamped_thresholds,
)


def validity_periods(thresholds: DataFrame) -> DataFrame:
    """Compact the feed into one row per value change, valid until the next change (SCD Type 2).

    If a sensor has several updates in the same millisecond, the last to arrive is kept.
    """
    periods = (
        Timeline.of(timestamped_thresholds(thresholds), SENSOR_KEY, EVENT_ORDER)
        .scan(next_ms=following("event_ms"))
        .where("next_ms IS DISTINCT FROM event_ms")
        .scan(before=previous("threshold"))
        .where("before IS DISTINCT FROM threshold")
        .scan(valid_to_ms=following("event_ms"))
    )
    return periods.rows.selectExpr(
        *SENSOR_KEY, "event_ms AS valid_from_ms", "valid_to_ms", "threshold"
    )


def snapshots_by_day(thresholds: DataFrame) -> DataFrame:
    """Snapshot every sensor's threshold at the end of each UTC day with any threshold update.

    The days are indexed, and a sensor's last update of a day is forward-filled over the indexes up
    to its next update. The cost scales with the output size rather than days times updates.
    """
    updates = timestamped_thresholds(thresholds).withColumn(
        "day_end_ms", window_end("event_ms", DAY)
    )
    days = materialize(updates.select("day_end_ms").distinct())
    days = scan(
        days, (), ["day_end_ms"], day_no=running_sum(lit(1)), n_days=key_total(lit(1))
    )
    next_days = days.selectExpr(
        "day_end_ms AS next_day_end_ms", "day_no AS next_day_no"
    )

    latest_per_day = scan(
        updates, SENSOR_KEY, EVENT_ORDER, next_day_end_ms=following("day_end_ms")
    )
    latest_per_day = latest_per_day.where("next_day_end_ms IS DISTINCT FROM day_end_ms")
    return (
        latest_per_day.join(days, "day_end_ms")
        .join(next_days, "next_day_end_ms", "left")
        .selectExpr(
            *SENSOR_KEY,
            "threshold",
            "event_ms AS since_ms",
            "explode(sequence(day_no, coalesce(next_day_no - 1, n_days))) AS day_no",
        )
        .join(days, "day_no")
        .select("day_end_ms", *SENSOR_KEY, "threshold", "since_ms")
    )


def threshold_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the threshold history table, with one validity period per change."""
    periods = validity_periods(THRESHOLDS.read(spark, data_dir))
    return write_parquet_table(periods, new_scratch_path(spark, "threshold-periods"))


def daily_threshold_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the active thresholds."""
    return snapshots_by_day(THRESHOLDS.read(spark, data_dir))
