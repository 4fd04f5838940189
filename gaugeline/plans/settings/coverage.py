"""Threshold and rule coverage per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from gaugeline.operators.frames import union_all
from gaugeline.operators.lookups import lookup_join
from gaugeline.operators.versions import latest_per_key
from gaugeline.plans.settings.rules import ACTIVE_RULE_CONDITION, ISSUE_ORDER
from gaugeline.sources.tables import (
    EVENT_ORDER,
    READINGS,
    RULE_UPDATES,
    SENSOR_KEY,
    THRESHOLDS,
    timestamped_thresholds,
    usable_readings,
    usable_settings,
)


def report_coverage(
    readings: DataFrame, thresholds: DataFrame, rules: DataFrame
) -> DataFrame:
    """Report the reading count and configured settings for every sensor ID in any input.

    `n_unguarded` counts the readings that precede the sensor's first threshold.
    """
    coverage_starts = (
        timestamped_thresholds(thresholds)
        .groupBy(*SENSOR_KEY)
        .agg(F.min("event_ms").alias("since_ms"))
    )
    reading_times = usable_readings(readings).select(*SENSOR_KEY, *EVENT_ORDER)
    enriched_readings = lookup_join(reading_times, coverage_starts, SENSOR_KEY, "left")
    combined = union_all(
        enriched_readings.selectExpr(
            *SENSOR_KEY, "coalesce(event_ms < since_ms, true) AS unguarded"
        ),
        coverage_starts,
        latest_per_key(usable_settings(rules), SENSOR_KEY, ISSUE_ORDER),
    )
    return combined.groupBy(*SENSOR_KEY).agg(
        count("unguarded").alias("n_readings"),
        (count("since_ms") > 0).alias("has_threshold"),
        (count_if(expr(ACTIVE_RULE_CONDITION)) > 0).alias("has_rule"),
        count_if("unguarded").alias("n_unguarded"),
    )


def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage to identify sensors with readings but no settings, and vice versa."""
    tables = (READINGS, THRESHOLDS, RULE_UPDATES)
    return report_coverage(*(table.read(spark, data_dir) for table in tables))
