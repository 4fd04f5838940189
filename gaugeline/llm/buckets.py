"""Co-locate rows by `bucket` hash without shuffling an oversized bucket into one partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from gaugeline.llm.arrays import bounded_slices, run_offsets
from gaugeline.operators.batches import arrow_schema
from gaugeline.operators.frames import broadcast_if_small
from gaugeline.operators.sampling import key_hash, find_skewed_keys
from gaugeline.scratch import Store

BLOCK_BYTES = 1_500_000


def drop_singleton_buckets(df: DataFrame) -> DataFrame:
    """Drop single-row buckets in one shuffle.

    Skewed buckets found by sampling are known to have multiple rows, so they can be safely salted.
    """
    is_skewed = key_hash(["bucket"]).isin(
        [key.hash for key in find_skewed_keys(df, ["bucket"])]
    )
    salted = df.withColumn("salt", when(is_skewed, F.hash(*df.columns)))
    with_counts = salted.withColumn(
        "rows", count("*").over(Window.partitionBy("bucket", "salt"))
    )
    return with_counts.where("rows > 1 OR salt IS NOT NULL").select(*df.columns)


def split_oversized_buckets(
    members: DataFrame,
    is_oversized: Column,
    store: Store,
    *,
    judged_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and oversized buckets. The latter is None if none are oversized.

    The `is_oversized` aggregate is evaluated per bucket on `judged_by`, defaulting to `members`.
    """
    reference_df = members if judged_by is None else judged_by
    bucket_flags = reference_df.groupBy("bucket").agg(is_oversized.alias("is_crowded"))
    oversized = store(bucket_flags.where("is_crowded").select("bucket"))
    if oversized.isEmpty():
        return members, None
    oversized = broadcast_if_small(oversized)
    return members.join(oversized, "bucket", "anti"), members.join(
        oversized, "bucket", "semi"
    )


def map_buckets(
    members: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray]],
    schema: str,
    *,
    order: Sequence[str],
) -> DataFrame:
    """Apply `compute` to blocks of complete buckets, producing the columns in `schema`.

    Each block is at most `BLOCK_BYTES`, unless it is a single larger bucket. `order` must break all
    ties within a bucket so that blocks are deterministic across task retries.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield pa.record_batch(list(compute(block)), schema=output_schema)

    partitioned = members.repartition("bucket").sortWithinPartitions("bucket", *order)
    return partitioned.mapInArrow(process_partition, schema)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(rows["bucket"].to_numpy())
        spans = bounded_slices(
            np.add.reduceat(_row_bytes(rows), offsets[:-1]), BLOCK_BYTES
        )
        blocks = [rows[offsets[span.start] : offsets[span.stop]] for span in spans]
        # Buffer the last block, since its final bucket may continue in the next batch.
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    varlen_columns = (
        column for column in batch.columns if column.type in (pa.string(), pa.binary())
    )
    fixed_bytes = np.full(len(batch), 8 * batch.num_columns)
    return sum(
        (pc.binary_length(column).to_numpy() for column in varlen_columns), fixed_bytes
    )
