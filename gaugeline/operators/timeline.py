"""Ordered per-key processing that stays parallel under data skew.

A window partitioned by key sorts each key in a single task. A `Timeline` first range-partitions
skewed keys into slices, using boundaries from a small sample, and evaluates the window per slice.
State carried between slices (a last value, a running sum) comes from one summary row per slice.
The sample only affects load balancing; the result is the same for any slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, lit, struct
from pyspark.sql.types import IntegralType, StringType

from gaugeline.functions.columns import optimization_barrier
from gaugeline.operators.frames import literal_table
from gaugeline.operators.running import RunningAggregate
from gaugeline.operators.sampling import (
    SkewedKey,
    key_hash,
    estimate_skew_and_task_count,
)
from gaugeline.session import materialize, get_shuffle_partitions

SLICE = "_slice"

_PLAIN_TYPES = (IntegralType, StringType)


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with a partition key, a sort order and a slice ID in the `SLICE` column.

    Each key's slices are numbered from 0 in sort order; only skewed keys have more than one.
    `is_split` matches the rows of skewed keys, or is None if there are none. `tasks` is the number
    of tasks needed to sort all rows. `is_scanned` marks the rows as the output of a `scan`.
    """

    sliced: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_split: Column | None
    tasks: int = 1
    is_scanned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        *,
        like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline that orders `df` within each `key`, ascending with nulls first.

        An empty key orders all rows globally. `order` should be unique within a key. The input is
        sampled eagerly; pass `like` to sample a cheaper DataFrame with the same keys and order.
        """
        pushdown_cols = [
            name for name in key if isinstance(df.schema[name].dataType, _PLAIN_TYPES)
        ]
        skewed_keys, num_tasks = estimate_skew_and_task_count(
            df if like is None else like, key, [*order, *pushdown_cols]
        )
        if not skewed_keys:
            return cls(
                df.withColumn(SLICE, lit(0)), tuple(key), tuple(order), None, num_tasks
            )

        boundaries = {
            k.hash: _compute_slice_boundaries(k, len(order)) for k in skewed_keys
        }
        is_split = key_hash(key).isin(list(boundaries))
        # Filtering on key values is redundant with the hash, but enables Parquet predicate pushdown.
        for index, name in enumerate(pushdown_cols, len(order)):
            values = {k.sample[0][index] for k in skewed_keys}
            in_values = col(name).isin(values - {None})
            is_split &= in_values | col(name).isNull() if None in values else in_values
        return cls(
            _assign_slice_ids(df, key, order, boundaries),
            tuple(key),
            tuple(order),
            is_split,
            num_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows without the slice ID column."""
        return self.sliced.drop(SLICE)

    def where(self, condition: Column | str) -> Timeline:
        """Filter the rows, preserving their slice assignments."""
        return replace(self, sliced=self.sliced.where(condition))

    def over(self, materialized_df: DataFrame) -> Timeline:
        """Return this timeline backed by a materialized copy of its sliced rows."""
        return replace(self, sliced=materialized_df, is_scanned=False)

    def settled(self) -> Timeline:
        """Prepare the timeline to be read multiple times, as skewed keys require.

        Scan output is materialized; otherwise each chained scan would double the query plan.
        """
        if self.is_scanned and self.is_split is not None:
            return self.over(materialize(self.sliced))
        return self

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the timeline's key and slice ID so that each slice is in one task.

        Spark coalesces partitions by compressed size, down to one per core, which can leave each
        task millions of rows to sort. It only picks the partition count if that many tasks suffice.
        """
        # Spark drops a constant slice ID from a window spec, which would cause a second shuffle.
        partition_cols = (
            self.key if self.key and self.is_split is None else (*self.key, SLICE)
        )
        if self._needs_more_tasks:
            return df.repartition(self.tasks, *partition_cols)
        return df.repartition(*partition_cols)

    @property
    def _needs_more_tasks(self) -> bool:
        spark = self.sliced.sparkSession
        return self.tasks > min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )

    def scan(self, **columns: RunningAggregate) -> Timeline:
        """Add running aggregates, such as `before=previous("temperature")`, with one shuffle."""
        partition_cols = (*self.key, SLICE)
        value_exprs = {f"_value_{name}": spec.value for name, spec in columns.items()}
        slice_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        local_exprs = {
            name: spec.within(f"_value_{name}", slice_window)
            for name, spec in columns.items()
        }
        df = self.settled().sliced.withColumns(value_exprs)
        local_df = (self.spread(df) if self._needs_more_tasks else df).withColumns(
            local_exprs
        )
        if self.is_split is None:
            return replace(self, sliced=local_df.drop(*value_exprs))

        # Most summaries ignore the window's result. The optimizer then prunes the window from this
        # branch, leaving a scan with a map-side aggregation.
        summary_exprs = [
            spec.summarize(f"_value_{name}", name, struct(*self.order)).alias(name)
            for name, spec in columns.items()
        ]
        summary_window = Window.partitionBy(*self.key).orderBy(SLICE)
        carried_df = (
            df.withColumns(local_exprs)
            .where(self.is_split)
            .groupBy(*partition_cols)
            .agg(*summary_exprs)
            .withColumns(
                {
                    name: spec.across(name, summary_window)
                    for name, spec in columns.items()
                }
            )
            .toDF(*(f"_carried_{name}" for name in (*partition_cols, *columns)))
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_carried_{name}")) for name in partition_cols
        ]
        merged_exprs = {
            name: spec.merge(col(name), col(f"_carried_{name}"))
            for name, spec in columns.items()
        }
        # There is one carried row per slice, so the partition count bounds the broadcast size.
        joined_df = local_df.join(broadcast(carried_df), join_condition, "left")
        result_df = joined_df.withColumns(merged_exprs).drop(
            *value_exprs, *carried_df.columns
        )
        return replace(self, sliced=result_df, is_scanned=True)


def scan(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each key's ordered rows; see `Timeline`."""
    return Timeline.of(df, key, order).scan(**columns).rows


def _compute_slice_boundaries(key: SkewedKey, num_order_cols: int) -> list[tuple]:
    """Return a skewed key's sorted slice boundaries, taken from quantiles of its sample."""
    sampled = (row[:num_order_cols] for row in key.sample)
    positions = sorted(
        sampled, key=lambda row: [(value is not None, value) for value in row]
    )
    return [positions[len(positions) * i // key.pieces] for i in range(1, key.pieces)]


def _assign_slice_ids(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    boundaries: Mapping[int, list[tuple]],
) -> DataFrame:
    """Set each row's `SLICE` to the count of its key's preceding `boundaries`, by binary search.

    A broadcast join attaches the key's boundaries to each row, as one array per order column. Each
    bit of the slice ID is computed in a separate projection. These compile to a few simple
    comparisons per row, whereas a loop over an array would be interpreted.
    """
    order_schema = df.select(*order).schema
    arrays_ddl = ", ".join(
        f"`_cuts_{f.name}` array<{f.dataType.simpleString()}>" for f in order_schema
    )
    boundary_rows = [
        (hash_value, *zip(*positions)) for hash_value, positions in boundaries.items()
    ]
    boundaries_df = literal_table(
        df.sparkSession, boundary_rows, f"_cuts_of bigint, {arrays_ddl}"
    )
    has_nulls = any(
        None in position for positions in boundaries.values() for position in positions
    )

    # With an empty key the hash is constant, which would turn the hash join into a nested loop join.
    hashed_df = df.withColumn(
        "_cuts_of", key_hash(key) if key else optimization_barrier(key_hash(key))
    )
    sliced_df = hashed_df.join(broadcast(boundaries_df), "_cuts_of", "left").withColumn(
        SLICE, lit(0)
    )
    for bit in reversed(range(max(map(len, boundaries.values())).bit_length())):
        precedes_row = _boundary_precedes_row_sql(
            f"({SLICE} | {(1 << bit) - 1})", order, has_nulls
        )
        slice_id = expr(f"{SLICE} | if({precedes_row}, {1 << bit}, 0)")
        sliced_df = sliced_df.withColumn(
            SLICE, slice_id if bit else optimization_barrier(slice_id)
        )
    return sliced_df.drop(*boundaries_df.columns)


def _boundary_precedes_row_sql(
    index: str, order: Sequence[str], has_nulls: bool
) -> str:
    """Build a SQL predicate for whether the boundary at `index` lexicographically precedes the row.

    The predicate is false or null if there is no such boundary.
    """
    comparison = "false"
    for name in reversed(order):
        boundary = f"get(`_cuts_{name}`, {index})"
        value = f"`{name}`"
        if has_nulls:
            is_less = f"coalesce({boundary} < {value}, {value} IS NOT NULL)"
            exists = f"{index} < array_size(`_cuts_{name}`)"
            comparison = (
                f"{exists} AND ({is_less} OR {boundary} <=> {value} AND {comparison})"
            )
        else:
            comparison = (
                f"({boundary} < {value} OR {boundary} = {value} AND {comparison})"
            )
    return comparison
