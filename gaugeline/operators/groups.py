"""Apply Python functions to whole groups, and detect groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gaugeline.operators.batches import arrow_schema, rows_to_batches, iter_key_groups
from gaugeline.operators.frames import broadcast_if_small
from gaugeline.operators.sampling import key_hash
from gaugeline.session import materialize

# Approximate maximum number of rows per group that a single task can hold in memory.
MAX_GROUP_ROWS_SETTING = "spark.gaugeline.maxGroupRows"
MAX_GROUP_ROWS = 100_000

_SAMPLES_AT_LIMIT = 32

GroupFunction = Callable[[tuple, dict[str, list]], Iterable[tuple]]


def apply_to_groups(
    df: DataFrame,
    key: Sequence[str],
    function: GroupFunction,
    schema: str,
    *,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call `function(key, columns)` per group and prepend the key to each `schema` row it yields.

    `columns` maps each non-key column name to a list of the group's values, sorted by `order`. Many
    groups share one Arrow batch, which makes small groups far cheaper than with `applyInPandas`.
    Each group is loaded into a single task's memory, so group size must be bounded.
    """
    value_cols = [name for name in df.columns if name not in key]
    output_schema = StructType([*df.select(*key).schema, *StructType.fromDDL(schema)])
    output_fields = arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_key_groups(batch, key, value_cols)
        )
        for group_key, group_chunks in groupby(chunks, itemgetter(0)):
            by_column = zip(*(columns for _, columns in group_chunks))
            group_data = {
                name: list(chain(*parts)) for name, parts in zip(value_cols, by_column)
            }
            yield from ((*group_key, *row) for row in function(group_key, group_data))

    sorted_df = df.repartition(*key).sortWithinPartitions(*key, *order)
    return sorted_df.mapInArrow(
        lambda batches: rows_to_batches(process_batches(batches), output_fields),
        output_schema,
    )


def split_oversized(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups (None if there are none).

    Sizes are estimated from a sample, so a group near the limit may end up in either result.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLES_AT_LIMIT / max_rows)
    counts_df = (
        df.sample(fraction, seed=1).groupBy(key_hash(key).alias("_group")).count()
    )
    oversized_keys = materialize(
        counts_df.where(col("count") > max_rows * fraction).select("_group")
    )
    if oversized_keys.isEmpty():
        return df, None
    oversized_keys = broadcast_if_small(oversized_keys)
    condition = key_hash(key) == col("_group")
    return df.join(oversized_keys, condition, "left_anti"), df.join(
        oversized_keys, condition, "left_semi"
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side aggregation. Deduplicating locally first avoids
    shuffling every copy of a heavily duplicated row to the same task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
