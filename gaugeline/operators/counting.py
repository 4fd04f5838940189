"""Running sums at multiple grouping levels, such as per sensor and per bucket of sensors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeline.operators.frames import union_all
from gaugeline.operators.timeline import SLICE, Timeline

# Maps each running sum to its grouping columns in addition to the timeline's key. Levels must be
# ordered from finest to coarsest, so a level with no extra columns comes last.
Levels = Mapping[str, Sequence[str]]


def slice_totals(
    timeline: Timeline, weight: str, levels: Levels, *extra_aggs: Column
) -> DataFrame:
    """Compute the sum of `weight` and any `extra_aggs` per slice and finest-level group."""
    finest_cols = next(iter(levels.values()))
    grouped = timeline.sliced.groupBy(*timeline.key, *finest_cols, SLICE)
    return grouped.agg(F.sum(weight).alias(weight), *extra_aggs)


def nested_running_sums(
    timeline: Timeline, weight: str, levels: Levels, *, totals: DataFrame | None = None
) -> DataFrame:
    """Add the running sum of `weight` at each of the `levels`, shuffling the rows only once.

    Each slice computes all sums, seeded by offset rows holding the totals of the preceding slices.
    There are too many offset rows to broadcast, so they are shuffled with the data; their order
    columns are null, so they sort first. Pass `totals` to reuse precomputed `slice_totals`.
    """
    keys = {name: (*timeline.key, *columns) for name, columns in levels.items()}
    dfs = [timeline.sliced.withColumns(dict.fromkeys(keys, col(weight)))]
    if timeline.is_split is not None:
        if totals is None:
            totals = slice_totals(timeline.where(timeline.is_split), weight, levels)
        for name, key in keys.items():
            totals = totals.groupBy(*key, SLICE).agg(F.sum(weight).alias(weight))
            offset = F.sum(weight).over(Window.partitionBy(*key).orderBy(SLICE)) - col(
                weight
            )
            dfs.append(
                totals.select(*key, SLICE, offset.alias(name)).where(col(name) != 0)
            )

    def slice_window(key: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(SLICE, *key).orderBy(*timeline.order, weight)
        return window.rowsBetween(Window.unboundedPreceding, 0)

    return (
        timeline.spread(union_all(*dfs))
        .withColumns(
            {name: F.sum(name).over(slice_window(key)) for name, key in keys.items()}
        )
        .dropna(subset=weight)
        .drop(SLICE)
    )
