"""Storage layout, run modes and retry handling for streaming jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gaugeline.files import SharedPath
from gaugeline.session import (
    SMALL_SCAN_LIMITS,
    applied_settings,
    get_capped_size_settings,
    is_local,
    new_scratch_path,
    tuned,
)
from gaugeline.sinks.folders import staged
from gaugeline.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

# Defaults applied to each query at startup, unless the session overrides them.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Also merge session windows before the shuffle, so a hot key shuffles only a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# In local mode, Hadoop spawns subprocesses for each checkpoint file that it renames or creates.
# These settings avoid most of them; the local file system has its own checksums.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Let a task write to this many output partitions concurrently to avoid sorting all its rows first.
PARTITIONED_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


class Mode(Enum):
    """How long a job runs."""

    LIVE = "live"
    """Run until stopped, polling for new input at a fixed interval."""

    CATCH_UP = "catch-up"
    """Process the available input, keeping open windows and buffered rows for the next run."""

    DRAIN = "drain"
    """Process the available input as final, closing all windows and flushing buffered rows."""


class DrainedError(RuntimeError):
    """Input came for a job that has been drained, where all of it would count as late."""

    def __init__(self, run: Run) -> None:
        super().__init__(f"{run.folder} has been drained and cannot take more input")


@dataclass(frozen=True)
class Run:
    """One run of a streaming job.

    `folder` holds the job's checkpoint, its state and one subfolder per output. Rerunning the job
    on the same folder resumes it without losing or duplicating rows. A failed query is restarted
    up to `retries` times. `console` enables a dry run that prints the first rows of each
    micro-batch's outputs instead of storing them. Dry runs keep a separate checkpoint and state in
    the `console` subfolder, so they do not consume the job's input.
    """

    folder: str
    mode: Mode = Mode.CATCH_UP
    interval_s: float = 5.0
    retries: int = 0
    retry_pause_s: float = 20.0
    console: bool = False

    @classmethod
    def in_scratch(cls, spark: SparkSession, purpose: str, *, retries: int = 0) -> Run:
        """Create a one-off run in drain mode, in a new folder under the shared checkpoint folder."""
        return cls(new_scratch_path(spark, purpose), Mode.DRAIN, retries=retries)

    def path(self, name: str) -> str:
        """Return the path of an output or another entry in the job's folder."""
        return f"{self.folder.rstrip('/')}/{'console/' if self.console else ''}{name}"

    def read(
        self, spark: SparkSession, output: str, schema: str | None = None
    ) -> DataFrame:
        """Read an output. `schema` is required if the output may have no files yet."""
        output_path = self.path(output)
        if schema is None:
            return spark.read.parquet(output_path).drop("delivery")
        parsed_schema = StructType.fromDDL(schema)
        paths = [output_path] if SharedPath(spark, output_path).exists() else []
        return (
            spark.read.schema(parsed_schema)
            .parquet(*paths)
            .select(*parsed_schema.names)
        )

    def table(self, spark: SparkSession, name: str) -> VersionedTable:
        """Return a versioned table maintained by the job."""
        return VersionedTable(spark, self.path(name))

    def end_of_input(self, spark: SparkSession) -> DataFrame:
        """Return a zero-column stream that emits one row once a draining job has read all input."""
        marker_dir = self._end_marker(spark).parent
        marker_dir.make_folder()
        return spark.readStream.text(str(marker_dir)).select()

    def is_drained(self, spark: SparkSession) -> bool:
        """Return whether the job has consumed its final input."""
        return self._end_marker(spark).exists()

    def append(
        self, stream: DataFrame, output: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `stream` to an output with exactly-once semantics."""
        if self.console:
            writer = stream.writeStream.format("console").option("truncate", "false")
        else:
            writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
            writer = writer.option("path", self.path(output))
        # The file sink reads settings from the caller's session on every batch, not the query's copy.
        with tuned(
            stream.sparkSession, {}, PARTITIONED_SETTINGS if partition_by else None
        ):
            self.execute(stream.sparkSession, writer)

    def execute(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        *,
        empty_batches: bool = True,
    ) -> None:
        """Start the query from the job's checkpoint and wait for it, restarting it if it fails.

        `empty_batches` enables no-data micro-batches, which emit results finalized by the watermark.
        """
        if self.mode is not Mode.DRAIN and self.is_drained(spark):
            raise DrainedError(self)
        if self.mode is Mode.LIVE:
            writer = writer.trigger(processingTime=f"{self.interval_s} seconds")
        elif self.mode is Mode.CATCH_UP:
            writer = writer.trigger(availableNow=True)
        settings = {_EMPTY_BATCHES_SETTING: str(empty_batches).lower()}

        # A backlog runs as one batch, in which each task may cache, sort or group its entire input.
        # Like the file sink, the file source reads settings from the caller's session on every batch.
        with tuned(spark, get_capped_size_settings(spark, SMALL_SCAN_LIMITS)):
            self._run_with_retries(spark, writer, settings)

    def _run_with_retries(
        self, spark: SparkSession, writer: DataStreamWriter, settings: dict[str, str]
    ) -> None:
        for retries_left in range(self.retries, -1, -1):
            with applied_settings(spark, settings, _preferred_settings(spark)):
                query = writer.start(checkpointLocation=self.path("checkpoint"))
            try:
                self._wait_for(spark, query)
                return
            except StreamingQueryException:
                if not retries_left:
                    raise
                log.exception("%s failed; %d retries left", self.folder, retries_left)
                time.sleep(self.retry_pause_s)
            finally:
                query.stop()

    def _wait_for(self, spark: SparkSession, query: StreamingQuery) -> None:
        if self.mode is not Mode.DRAIN:
            query.awaitTermination()
            return
        query.processAllAvailable()
        if not query.isActive:
            raise RuntimeError(
                f"{self.folder} was stopped before it had read all input"
            )
        if not self.is_drained(spark):
            with staged(self._end_marker(spark)) as staging_path:
                staging_path.write_text("end\n")
            query.processAllAvailable()

    def _end_marker(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, self.path("end_of_input/marker"))


def _preferred_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings, with one shuffle partition per core in local mode.

    The shuffle partition count permanently fixes the number of state stores, and Spark's default
    of 200 would overload a single machine.
    """
    if not is_local(spark):
        return STREAM_SETTINGS
    cores = spark.sparkContext.defaultParallelism
    return (
        STREAM_SETTINGS | LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": str(cores)}
    )
