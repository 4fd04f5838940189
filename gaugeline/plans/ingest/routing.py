"""Tag-based routing of readings to subscribers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from gaugeline.operators.routing import fan_out, split_tags
from gaugeline.sources.tables import READINGS, usable_readings
from gaugeline.streaming.run import Run

# Readings below this Fahrenheit threshold get the cold tags; all others get the hot tags.
COLD_THRESHOLD = 40.0
COLD_TAGS = ("cold", "low")
HOT_TAGS = ("hot", "high")

ROUTED_SCHEMA = (
    "seq bigint, sensor_id string, event_ms bigint, temperature double, tags array<string>, "
    "tag string"
)


def tag_readings(
    readings: DataFrame, *, cold_below: float = COLD_THRESHOLD
) -> DataFrame:
    """Tag each reading as cold and low, or as hot and high."""
    valid_df = usable_readings(readings).drop("arrival_ms")
    return split_tags(
        valid_df, [(col("temperature") < cold_below, COLD_TAGS)], HOT_TAGS
    )


def route_readings(
    readings: DataFrame, run: Run, *, cold_below: float = COLD_THRESHOLD
) -> None:
    """Append each reading to the `routed/tag=...` partition for each of its tags."""
    tagged_df = tag_readings(readings, cold_below=cold_below)
    run.append(
        tagged_df.withColumn("tag", explode("tags")), "routed", partition_by=["tag"]
    )


def select_readings(
    readings: DataFrame, *, selections: Sequence[str] = ("hot,high", "low,cold", "cold")
) -> DataFrame:
    """For each selection (a comma-separated tag list), return the readings with any of its tags."""
    matched_df = fan_out(
        tag_readings(readings), {name: name.split(",") for name in selections}
    )
    return matched_df.select("selection", "seq", "sensor_id", "temperature")


def route_readings_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings by tag, then read each back from the partition of its first tag."""
    run = Run.in_scratch(spark, "routing")
    route_readings(READINGS.stream(spark, data_dir), run)
    return run.read(spark, "routed", ROUTED_SCHEMA).where("tag = tags[0]").drop("tag")


def select_readings_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that match each of three subscribers' tag selections."""
    return select_readings(READINGS.read(spark, data_dir))
