"""A long-lived table of streamed readings, with small-file compaction and retention by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, xxhash64

from gaugeline.functions.columns import MIN_LONG
from gaugeline.functions.time import DAY, epoch_ms, window_end
from gaugeline.operators.frames import literal_table
from gaugeline.sinks.versioned import RETAINED_VERSIONS, VersionedTable
from gaugeline.sources.replay import replay_in_deliveries
from gaugeline.sources.tables import READINGS, usable_readings
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.run import Run

ROWS_PER_FILE = 100_000


class ReadingStore:
    """Readings partitioned by UTC event day. Each append and each maintenance pass is atomic.

    Obsolete files are deleted only if this instance wrote them. Files from earlier runs are
    dropped from the table and listed as `superseded`, but remain on disk.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.table = VersionedTable(spark, folder, col("day_end_ms"))

    def read(self) -> DataFrame:
        """Return the stored readings, including the `day_end_ms` and `stored_file` columns."""
        return self.table.read().withColumn("stored_file", col("_metadata.file_path"))

    def ingest(
        self,
        readings: DataFrame,
        run: Run,
        *,
        every: int,
        cutoff_ms: int,
        rows_per_file: int,
    ) -> None:
        """Append each micro-batch of a stream, running `upkeep` once per `every` batches."""

        def process_batch(batch: Delivery) -> None:
            self.table.append(batch["readings"], delivery=batch.number)
            if (batch.number + 1) % every == 0:
                self.upkeep(cutoff_ms, rows_per_file)

        valid_df = usable_readings(readings).drop("arrival_ms")
        dated_df = valid_df.withColumn("day_end_ms", window_end("event_ms", DAY))
        for_each_delivery(
            {"readings": dated_df}, run, process_batch, cache_inputs=False
        )

    def upkeep(self, cutoff_ms: int, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Drop day partitions that end by `cutoff_ms` and compact those with too many files."""
        expired_days = [day for day in self.table.days() if int(day) <= cutoff_ms]
        file_stats = self.read().where(col("day_end_ms") > cutoff_ms)
        file_stats = file_stats.groupBy("day_end_ms", "stored_file").count()
        target_files = ceil(F.sum("count") / rows_per_file)
        day_stats = file_stats.groupBy("day_end_ms").agg(
            target_files.alias("needed"), count("*").alias("files")
        )
        fragmented = day_stats.where("files > needed").drop("files").collect()
        if not expired_days and not fragmented:
            return
        days_to_compact = [str(day) for day, _ in fragmented]
        targets = literal_table(
            self._spark, fragmented, "day_end_ms bigint, needed bigint"
        )
        df = self.table.read(days=days_to_compact)
        bucket = pmod(xxhash64("seq"), col("needed"))
        compacted_df = df.join(broadcast(targets), "day_end_ms").repartition(
            "day_end_ms", bucket
        )
        self.table.replace(
            compacted_df.select(df.columns), days=expired_days + days_to_compact
        )


def maintain_reading_store(
    readings: DataFrame,
    run: Run,
    *,
    every: int = 100,
    cutoff_ms: int = MIN_LONG,
    rows_per_file: int = ROWS_PER_FILE,
    retained_versions: int = RETAINED_VERSIONS,
) -> None:
    """Append readings to the `readings` table, compacting files once per `every` micro-batches.

    The same pass drops day partitions that end at or before `cutoff_ms`. When the run ends, files
    from the last `retained_versions` versions are kept for long-running readers.
    """
    store = ReadingStore(readings.sparkSession, run.path("readings"))
    store.ingest(
        readings, run, every=every, cutoff_ms=cutoff_ms, rows_per_file=rows_per_file
    )
    store.table.remove_superseded(retained_versions)


def superseded_folders(spark: SparkSession, table: str) -> DataFrame:
    """List the folders of a job's state or table that no recent version references.

    A run deletes only its own files, so each restart orphans a few folders. They are safe to delete.
    """
    folders = [
        (f"{table}/{name}",) for name in VersionedTable(spark, table).superseded()
    ]
    return literal_table(spark, folders, "folder string")


def reading_store_upkeep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest four batches, compacting after every two, and return readings from 5 March 2024 on."""
    run = Run.in_scratch(spark, "reading-store")
    store = ReadingStore(spark, run.path("readings"))
    cutoff_ms = epoch_ms("2024-03-05T00:00:00Z")
    for readings, current_run in replay_in_deliveries(
        spark, READINGS, data_dir, run, deliveries=4
    ):
        store.ingest(
            readings,
            current_run,
            every=2,
            cutoff_ms=cutoff_ms,
            rows_per_file=ROWS_PER_FILE,
        )
    store.upkeep(cutoff_ms)
    store.table.remove_superseded(retained=1)
    return store.read()
