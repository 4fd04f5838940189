"""Streaming jobs that process each micro-batch (a `Delivery`) with batch operators.

A stateful streaming operator sends all of a key's rows to one task, unsorted. Jobs that need
ordered rows use `foreachBatch` instead, and persist their state in small state tables.

Micro-batch N reads the state written by micro-batch N-1 and writes each output once, under its own
batch ID. When Spark retries a micro-batch after a failure, it recomputes the same rows and writes
only what is missing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gaugeline.operators.frames import union_all
from gaugeline.operators.versions import latest_per_key
from gaugeline.session import applied_settings, run_concurrently
from gaugeline.sinks.folders import write_once
from gaugeline.sinks.versioned import VersionedTable
from gaugeline.streaming.run import DrainedError, Run

log = logging.getLogger(__name__)

# True for rows from the current micro-batch, false for rows from state, so state rows sort first.
IS_NEW_COLUMN = "_fresh"

_INPUT = "_input"
_CACHE_SETTINGS = {
    # Without this, a small cached result uses one task and one output file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # For rows cached for a single micro-batch, compression costs more than the cache saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass
class Delivery:
    """One micro-batch: its named inputs, the job's state tables and its pending writes.

    The final micro-batch (`is_last`) has no rows. It signals a drained job to flush its buffers.
    """

    number: int
    is_last: bool
    _inputs: Mapping[str, DataFrame]
    _run: Run
    _state_table: Callable[[str], VersionedTable]
    _writes: list[Callable[[], None]] = field(default_factory=list)
    _cached: list[DataFrame] = field(default_factory=list)

    def __getitem__(self, name: str) -> DataFrame:
        """Return this micro-batch's rows from the named input."""
        return self._inputs[name]

    def consume(self, name: str) -> DataFrame:
        """Force full evaluation of an input and return its rows.

        Required for streams with stateful operators, which commit their state only when evaluated.
        This also applies to a retried micro-batch that has nothing left to write.
        """
        self[name].write.format("noop").mode("append").save()
        return self[name]

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the end of this micro-batch."""
        self._cached.append(df)
        with applied_settings(df.sparkSession, _CACHE_SETTINGS):
            return df.persist()

    def carry(self, name: str, df: DataFrame) -> None:
        """Queue an overwrite of a state table with `df`, for the next micro-batch to read."""
        table = self._state_table(name)
        self._writes.append(
            partial(table.replace, df.drop(IS_NEW_COLUMN), version=self.number)
        )

    def update(self, name: str, changes: DataFrame, key: Sequence[str] = ()) -> None:
        """Queue an upsert of `changes` into a state table; see `VersionedTable.upsert`."""
        upsert = partial(self._state_table(name).upsert, version=self.number)
        self._writes.append(partial(upsert, changes.drop(IS_NEW_COLUMN), key))

    def keep_latest(
        self, name: str, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Save the latest row per key of `df` (from `resume`) as state, skipping unchanged keys."""
        latest_df = latest_per_key(df, key, order_by)
        if key:
            self.update(
                name, latest_df.where(col(IS_NEW_COLUMN) | (self.number == 0)), key
            )
        else:
            self.carry(name, latest_df)

    def carried(self, name: str, like: DataFrame) -> DataFrame:
        """Read the previous micro-batch's state; initially empty, with the schema of `like`."""
        return self._state_table(name).read(before=self.number, like=like)

    def resume(
        self, name: str, df: DataFrame, *, start: DataFrame | None = None
    ) -> DataFrame:
        """Union a state table with the new rows in `df`, flagged by `IS_NEW_COLUMN`.

        `start` is the initial state for the job's first micro-batch.
        """
        state_df = (
            start if start is not None and self.number == 0 else self.carried(name, df)
        )
        new_df = df.withColumn(IS_NEW_COLUMN, lit(True))
        return new_df.unionByName(state_df.withColumn(IS_NEW_COLUMN, lit(False)))

    def append(
        self, output: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Queue an append of `df` to an output directory, or the console if the run enables it."""
        if self._run.console:
            self._writes.append(partial(df.show, truncate=False))
        else:
            output_dir = self._run.path(f"{output}/delivery={self.number}")
            self._writes.append(partial(write_once, df, output_dir, partition_by))

    def handle(self, process_batch: Callable[[Delivery], None]) -> None:
        """Call `process_batch`, then run the writes it queued concurrently."""
        try:
            process_batch(self)
            run_concurrently(self._writes)
        finally:
            for df in reversed(self._cached):
                df.unpersist()
        log.info(
            "%s: saved the outputs and state of delivery %d",
            self._run.folder,
            self.number,
        )


def for_each_delivery(
    inputs: Mapping[str, DataFrame],
    run: Run,
    process_batch: Callable[[Delivery], None],
    *,
    holds_rows: bool = False,
    cache_inputs: bool = True,
    output_mode: str = "append",
) -> None:
    """Run `process_batch` on each micro-batch of the input streams. Idle inputs do not block it.

    Set `holds_rows` if the job buffers rows until event time passes them; it then gets a final
    micro-batch when drained. Disable `cache_inputs` if each input is used only once. Columns
    shared between inputs must have the same type.
    """
    stream = union_all(
        *(df.withColumn(_INPUT, lit(name)) for name, df in inputs.items())
    )
    spark = stream.sparkSession
    if holds_rows:
        stream = union_all(stream, run.end_of_input(spark))
    get_state_table = cache(partial(run.table, spark))

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_last = run.is_drained(spark)
        if is_last and not batch_df.where(col(_INPUT).isNotNull()).isEmpty():
            raise DrainedError(run)
        batch_inputs = {
            name: batch_df.where(col(_INPUT) == name).select(*df.columns)
            for name, df in inputs.items()
        }
        delivery = Delivery(batch_id, is_last, batch_inputs, run, get_state_table)
        if cache_inputs and not is_last:
            for df in batch_inputs.values():
                delivery.cache(df)
        delivery.handle(process_batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    run.execute(spark, writer, empty_batches=False)
