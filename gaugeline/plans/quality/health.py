"""Data quality profile of each sensor's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, nullifzero, when

from gaugeline.operators.running import max_before, previous
from gaugeline.operators.timeline import scan
from gaugeline.sources.tables import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    READINGS,
    SENSOR_KEY,
    is_valid_measurement,
    usable_readings,
)


def report_health(readings: DataFrame) -> DataFrame:
    """Count each sensor's unusable, duplicate and out-of-order rows, and find its longest gap."""
    usable_ms = when(is_valid_measurement(), col("event_ms"))
    rows = readings.where("sensor_id IS NOT NULL").withColumn("usable_ms", usable_ms)
    arrival_stats = (
        scan(rows, SENSOR_KEY, ARRIVAL_ORDER, newest_ms=max_before("usable_ms"))
        .groupBy(*SENSOR_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("usable_ms").isNull()).alias("n_unusable"),
            count_if(col("usable_ms") < col("newest_ms")).alias("n_out_of_order"),
            F.max("usable_ms").alias("last_event_ms"),
        )
    )
    gap = col("event_ms") - col("before_ms")
    gap_stats = (
        scan(
            usable_readings(readings),
            SENSOR_KEY,
            EVENT_ORDER,
            before_ms=previous("event_ms"),
        )
        .groupBy(*SENSOR_KEY)
        .agg(
            count_if(gap == 0).alias("n_resent"),
            F.max(nullifzero(gap)).alias("max_gap_ms"),
        )
    )
    report = arrival_stats.join(gap_stats, list(SENSOR_KEY), "left").fillna(
        0, ["n_resent"]
    )
    count_columns = ("n_rows", "n_unusable", "n_resent", "n_out_of_order")
    return report.select(*SENSOR_KEY, *count_columns, "max_gap_ms", "last_event_ms")


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusable, duplicate and out-of-order row counts and the longest gap per sensor."""
    return report_health(READINGS.read(spark, data_dir))
