"""Storage of raw readings as a validated table, an archive sharded by sensor, or text files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, timestamp_millis, when, xxhash64

from gaugeline.functions.columns import is_finite
from gaugeline.functions.sensors import format_reading
from gaugeline.functions.time import CALENDAR_END_MS, CALENDAR_START_MS, utc_day
from gaugeline.operators.frames import union_all
from gaugeline.session import run_concurrently, new_scratch_path
from gaugeline.sinks.folders import write_once
from gaugeline.sources.tables import READINGS

_TABLE_SCHEMA = "seq bigint, sensor_id string, ts timestamp, temperature double"


def load_readings(readings: DataFrame, folder: str, *, load: str) -> None:
    """Write valid readings to `folder/table` by event day and the rest to `folder/quarantine`.

    Rejected rows keep their raw values and get a `reason`. Each input needs a unique `load` name,
    because a name that was already loaded is skipped with a warning.
    """
    has_valid_time = col("event_ms").between(CALENDAR_START_MS, CALENDAR_END_MS)
    reason = (
        when(col("sensor_id").isNull(), "no_sensor")
        .when(~has_valid_time.eqNullSafe(True), "bad_time")
        .when(~is_finite("temperature").eqNullSafe(True), "bad_temperature")
    )
    valid_df = readings.where(reason.isNull()).select(
        "seq",
        "sensor_id",
        timestamp_millis("event_ms").alias("ts"),
        "temperature",
        utc_day("event_ms").alias("event_day"),
    )
    rejected_df = readings.withColumn("reason", reason).where("reason IS NOT NULL")
    writes = [
        partial(write_once, valid_df, f"{folder}/table/load={load}", ["event_day"]),
        partial(write_once, rejected_df, f"{folder}/quarantine/load={load}"),
    ]
    run_concurrently(writes)


def archive_readings(readings: DataFrame, folder: str, *, shards: int = 8) -> None:
    """Write all rows to Parquet, partitioned by shard and clustered by sensor.

    The sort uses range partitioning, so a shard, or even a sensor, may span many files and tasks.
    """
    sharded_df = readings.withColumn("shard", _shard_id(col("sensor_id"), shards))
    sharded_df.sort("shard", "sensor_id", "seq").write.partitionBy("shard").parquet(
        folder
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full archive, including the `shard` partition column."""
    return spark.read.schema(f"{READINGS.schema}, shard int").parquet(folder)


def fetch_sensor(
    archive: DataFrame, sensor_id: str | None, *, shards: int = 8
) -> DataFrame:
    """Return one sensor's rows, using partition pruning to scan only its shard."""
    target_id = lit(sensor_id).cast("string")
    in_shard = col("shard") == _shard_id(target_id, shards)
    return archive.where(in_shard & col("sensor_id").eqNullSafe(target_id))


def export_readings(readings: DataFrame, folder: str) -> None:
    """Format every row and write the results to UTF-8 text files."""
    _format_as_lines(readings).write.text(folder)


def _format_as_lines(readings: DataFrame) -> DataFrame:
    return readings.select(format_reading().alias("line"))


def _shard_id(sensor_id: Column, shards: int) -> Column:
    return pmod(xxhash64(sensor_id), lit(shards)).cast("int")


def load_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw readings and return each row's status, read back from the table and quarantine."""
    folder = new_scratch_path(spark, "readings")
    readings = READINGS.read_path(spark, READINGS.location(data_dir), verify=True)
    load_readings(readings, folder, load="initial")
    valid_df = spark.read.schema(_TABLE_SCHEMA).parquet(f"{folder}/table")
    rejected_df = spark.read.schema("seq bigint, reason string").parquet(
        f"{folder}/quarantine"
    )
    return union_all(
        valid_df.selectExpr("seq", "'ok' AS status", "sensor_id", "ts", "temperature"),
        rejected_df.selectExpr("seq", "reason AS status"),
    )


def sensor_keyed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all readings in eight shards and read them back."""
    folder = new_scratch_path(spark, "archive")
    archive_readings(READINGS.read(spark, data_dir), folder)
    return read_archive(spark, folder).select("seq", "sensor_id", "event_ms", "shard")


def export_printed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings as text and return the formatted lines.

    The files are not read back, because an ID containing a line break would produce two rows.
    """
    readings = READINGS.read(spark, data_dir)
    export_readings(readings, new_scratch_path(spark, "printed"))
    return _format_as_lines(readings)
