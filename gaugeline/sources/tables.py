"""Input table schemas, readers and row validation filters."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugeline.files import SharedPath
from gaugeline.functions.columns import is_finite


def stream_files(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Stream a single file, or the existing and newly arriving files in a directory."""
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so wrap the file name in glob braces.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.option("recursiveFileLookup", "true").load(path)


@dataclass(frozen=True)
class Table:
    """A Parquet input with a declared schema, stored as `<name>.parquet` in a data directory."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir`."""
        return self.read_path(spark, self.location(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table from `data_dir`, treating existing files as a single backlog."""
        return self.stream_path(spark, self.location(data_dir))

    def read_path(
        self, spark: SparkSession, path: str, *, verify: bool = False
    ) -> DataFrame:
        """Read the files at `path`. Missing columns raise with `verify`, otherwise read as null."""
        if verify:
            self._verify(spark.read.parquet(path), path)
        return spark.read.schema(self.schema).parquet(path)

    def stream_path(self, spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Stream the files at `path`, passing `options` to Spark's file source.

        One existing file, if any, is checked for missing columns, which would read as null.
        """
        if sample_file := SharedPath(spark, path).any_visible_file():
            self._verify(spark.read.parquet(sample_file), path)
        reader = (
            spark.readStream.format("parquet").schema(self.schema).options(**options)
        )
        return stream_files(spark, reader, path)

    def _verify(self, df: DataFrame, path: str) -> None:
        if missing := set(StructType.fromDDL(self.schema).names) - set(df.columns):
            raise ValueError(
                f"{path} lacks the columns {sorted(missing)} of {self.name}"
            )


READINGS = Table(
    "sensor_readings",
    "seq bigint, sensor_id string, event_ms bigint, temperature double, arrival_ms bigint",
)
THRESHOLDS = Table(
    "threshold_feed",
    "seq bigint, sensor_id string, event_ms bigint, threshold double, arrival_ms bigint",
)
RULE_UPDATES = Table(
    "rule_updates", "seq bigint, sensor_id string, threshold double, issued_ms bigint"
)
INSPECTIONS = Table(
    "sensor_inspections",
    "inspection_id bigint, sensor_id string, inspected_at timestamp, faulty boolean",
)
CODE_LINES = Table("code_lines", "seq bigint, raw_line string")
TOPIC_RECORDS = Table(
    "topic_records",
    "topic_offset bigint, topic_partition bigint, broker_time timestamp, payload string",
)
RATES = Table(
    "rate_history", "seq bigint, r_currency string, r_rate bigint, r_proctime timestamp"
)
ORDERS = Table(
    "customer_orders",
    "order_id bigint, c_id bigint, c_name string, c_country string, revenue decimal(18,4), "
    "currency string, ordered_at timestamp",
)
ORDER_LINES = Table("order_csv_lines", "seq bigint, file_name string, raw_line string")

# Key and sort orders for the sensor tables. `seq` is a row's position within its own log, so
# rows from different logs are ordered by arrival time.
SENSOR_KEY = ("sensor_id",)
EVENT_ORDER = ("event_ms", "seq")
ARRIVAL_ORDER = ("seq",)
RECEIPT_ORDER = ("arrival_ms", "seq")


def is_valid_measurement(value_col: str = "temperature") -> Column:
    """Return true for rows with an event time and a finite value; false or null otherwise."""
    return col("event_ms").isNotNull() & is_finite(value_col)


def usable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a sensor ID, event time and finite temperature. Does not deduplicate."""
    return readings.where(col("sensor_id").isNotNull() & is_valid_measurement())


def usable_settings(settings: DataFrame) -> DataFrame:
    """Keep threshold or rule updates with a sensor ID and a finite threshold."""
    return settings.where(col("sensor_id").isNotNull() & is_finite("threshold"))


def timestamped_thresholds(thresholds: DataFrame) -> DataFrame:
    """Keep valid threshold updates with a non-null event time."""
    return usable_settings(thresholds).where("event_ms IS NOT NULL")
