"""Batch time-window operators: tumbling windows, early results, resampling and range statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from gaugeline.functions.columns import ColumnLike, saturating_add
from gaugeline.functions.time import floor_div, window_end
from gaugeline.operators.frames import broadcast_if_small, union_all
from gaugeline.operators.running import following, max_before, running_sum
from gaugeline.operators.sampling import key_hash
from gaugeline.operators.timeline import Timeline, scan
from gaugeline.session import materialize


def group_by_tumbling_window(
    df: DataFrame, key: Sequence[str], time_col: ColumnLike, size_ms: int
) -> GroupedData:
    """Group by key and epoch-aligned window, identified by its exclusive end, `window_end_ms`."""
    return df.groupBy(*key, window_end(time_col, size_ms).alias("window_end_ms"))


def partial_stats_aggs(value_col: ColumnLike) -> list[Column]:
    """Return the mergeable partial aggregates `n`, `least`, `greatest` and `total`."""
    return [
        count(value_col).alias("n"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
        F.sum(value_col).alias("total"),
    ]


_STATS_MERGE_FUNCTIONS = {"n": F.sum, "least": F.min, "greatest": F.max, "total": F.sum}


def merge_stats_aggs() -> list[Column]:
    """Return the aggregates that merge partial results from `partial_stats_aggs`."""
    return [
        merge_func(name).alias(name)
        for name, merge_func in _STATS_MERGE_FUNCTIONS.items()
    ]


def merge_sessions(
    intervals: DataFrame,
    key: Sequence[str],
    max_gap_ms: int,
    merge_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's intervals (`start_ms` to `last_ms`) that are at most `max_gap_ms` apart.

    `merge_funcs` maps each additional column to its aggregate function. Intervals that start in the
    same gap-sized block always share a session, so they are pre-aggregated to reduce the shuffle
    for hot keys.
    """
    merge_funcs = {"start_ms": F.min, "last_ms": F.max, **merge_funcs}
    agg_exprs = [
        merge_func(name).alias(name) for name, merge_func in merge_funcs.items()
    ]
    blocks = intervals.groupBy(
        *key, floor_div("start_ms", max_gap_ms + 1).alias("_block")
    ).agg(*agg_exprs)
    is_session_start = col("start_ms") > saturating_add("_reached_ms", max_gap_ms)
    sessionized = (
        Timeline.of(materialize(blocks), key, ["start_ms"])
        .scan(_reached_ms=max_before("last_ms"))
        .scan(_session=running_sum(is_session_start.cast("int")))
    )
    return sessionized.rows.groupBy(*key, "_session").agg(*agg_exprs).drop("_session")


def early_counts(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    weight: ColumnLike,
    size_ms: int,
    step_ms: int,
) -> DataFrame:
    """Return each window's running count at every tick (`eval_ms`) from its first row to its end.

    Each tick sums `weight` over the rows strictly before it, so the last tick has the window's full
    count. Rows are pre-aggregated, so the window functions process at most one row per tick.
    """
    if size_ms % step_ms:
        raise ValueError(f"ticks of {step_ms} ms do not divide windows of {size_ms} ms")
    tick_counts = df.groupBy(
        *key,
        window_end(time_col, size_ms).alias("window_end_ms"),
        window_end(time_col, step_ms).alias("_tick"),
    ).agg(F.sum(weight).alias("_added"))
    tick_window = Window.partitionBy(*key, "window_end_ms").orderBy("_tick")
    running_counts = tick_counts.withColumns(
        {
            "n": F.sum("_added").over(tick_window),
            "_until": coalesce(
                lead("_tick").over(tick_window) - step_ms, "window_end_ms"
            ),
        }
    )
    return running_counts.select(
        *key,
        (col("window_end_ms") - size_ms).alias("window_start_ms"),
        "window_end_ms",
        explode(sequence("_tick", "_until", lit(step_ms))).alias("eval_ms"),
        "n",
    )


def resample(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    step_ms: int,
    max_age_ms: int,
) -> DataFrame:
    """Forward-fill each key's latest row onto a regular `tick_ms` grid until the row expires.

    The first column of `order` is the timestamp. `age_ms` is always strictly below `max_age_ms`.
    """
    time_col = col(order[0])
    first_tick = window_end(time_col - 1, step_ms)
    last_valid_ms = least("_next_ms", time_col + max_age_ms) - 1
    return (
        scan(df, key, order, _next_ms=following(time_col))
        .where(first_tick <= last_valid_ms)
        .withColumn(
            "tick_ms", explode(sequence(first_tick, last_valid_ms, lit(step_ms)))
        )
        .withColumn("age_ms", col("tick_ms") - time_col)
        .drop("_next_ms")
    )


def add_range_statistics(
    anchors: DataFrame,
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    reach_ms: int,
) -> DataFrame:
    """Add to each anchor row the `partial_stats_aggs` of its key's rows within +/- `reach_ms`.

    A range join would pair every anchor with every nearby row, which is quadratic for a hot key.
    Instead, time is split into blocks the size of one range. Each range is then a suffix of one
    block plus a prefix of the next, and both are running aggregates over per-millisecond statistics.
    """
    block_size_ms = 2 * reach_ms + 1
    block_key = [*key, "_block"]
    # A suffix (`_is_tail`) spans `_at` to the block end; a prefix spans the block start to `_at`.
    range_bounds = array(
        struct((col(time_col) - reach_ms).alias("_at"), lit(True).alias("_is_tail")),
        struct(
            (col(time_col) + reach_ms + 1).alias("_at"), lit(False).alias("_is_tail")
        ),
    )
    probes = anchors.select(*key, time_col, inline(range_bounds))
    probes = probes.withColumn("_block", floor_div("_at", block_size_ms))
    probed_blocks = broadcast_if_small(
        probes.select(key_hash(block_key).alias("_probed")).distinct()
    )
    stats_per_ms = (
        df.groupBy(
            *key,
            floor_div(time_col, block_size_ms).alias("_block"),
            col(time_col).alias("_at"),
        )
        .agg(*partial_stats_aggs(value_col))
        .join(probed_blocks, key_hash(block_key) == col("_probed"), "left_semi")
    )

    # Probes have a null `n`, so in ascending order they precede the statistics of their millisecond.
    prefix_window = Window.partitionBy(*block_key).orderBy("_at", "n")
    suffix_window = Window.partitionBy(*block_key).orderBy(desc("_at"), desc("n"))
    running_aggs = {
        name: when(col("_is_tail"), merge_func(name).over(suffix_window)).otherwise(
            merge_func(name).over(prefix_window)
        )
        for name, merge_func in _STATS_MERGE_FUNCTIONS.items()
    }
    range_stats = (
        union_all(stats_per_ms, probes.distinct())
        .withColumns(running_aggs)
        .where("_is_tail IS NOT NULL")
        .groupBy(*key, time_col)
        .agg(*merge_stats_aggs())
    )
    return anchors.join(range_stats, [*key, time_col])
