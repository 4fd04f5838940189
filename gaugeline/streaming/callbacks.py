"""User-defined streaming reduce, window and join functions; see `operators.callbacks` for batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from gaugeline.functions.columns import ColumnLike, as_column
from gaugeline.functions.time import window_end
from gaugeline.operators.callbacks import (
    FoldSummarizer,
    WindowFunction,
    rolling_reduce,
    window_transform,
)
from gaugeline.operators.frames import union_all
from gaugeline.operators.joins import combine_pairs, window_join
from gaugeline.operators.timeline import Timeline
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery, for_each_delivery
from gaugeline.streaming.reorder import buffer_on_time_rows
from gaugeline.streaming.run import Run


class KeyedStream(NamedTuple):
    """A stream with its key and event time expressions. Set `distinct` to deduplicate rows."""

    stream: DataFrame
    key: Sequence[ColumnLike]
    time_ms: ColumnLike
    distinct: bool = False


def reduce_stream(
    stream: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    func: Callable[[Any, Any], Any],
    run: Run,
    *,
    shortcut: FoldSummarizer | None = None,
) -> None:
    """Append each row to `results`, with `value_col` replaced by `func(previous_result, value)`.

    Rows are processed in micro-batch order, then by `order_by`. The state holds each key's latest
    result, which sorts first in the next micro-batch and so becomes the initial accumulator.
    """
    sort_columns = (IS_NEW_COLUMN, *order_by)
    options = {
        "output": value_col,
        "keep": [IS_NEW_COLUMN, *stream.drop(value_col).columns],
        "shortcut": shortcut,
    }

    def process_batch(delivery: Delivery) -> None:
        timeline = Timeline.of(
            delivery.resume("last_results", delivery["rows"]), key, sort_columns
        )
        results = delivery.cache(rolling_reduce(timeline, value_col, func, **options))
        delivery.append("results", results.where(IS_NEW_COLUMN).select(*stream.columns))
        delivery.keep_latest("last_results", results, key, sort_columns)

    for_each_delivery({"rows": stream}, run, process_batch)


def transform_closed_windows(
    streams: Sequence[DataFrame],
    key: Sequence[str],
    time_col: str,
    size_ms: int,
    func: WindowFunction,
    schema: str,
    run: Run,
    *,
    delay_ms: int,
) -> None:
    """Buffer rows until their window closes, then append `window_transform` output to `results`.

    With two streams this is a cogroup: `func` is called once per key and window with all rows from
    both sides, even if one side is empty.
    """

    def emit(delivery: Delivery, side_dfs: list[DataFrame], is_closed: Column) -> None:
        closed_dfs = [df.where(is_closed).select("row.*") for df in side_dfs]
        delivery.append(
            "results",
            window_transform(closed_dfs, key, time_col, size_ms, func, schema),
        )

    _buffer_windows(
        [KeyedStream(stream, (), time_col) for stream in streams],
        size_ms,
        emit,
        run,
        delay_ms,
    )


def join_streams(
    left: KeyedStream,
    right: KeyedStream,
    size_ms: int,
    func: Callable[[Column, Column], Mapping[str, Column]],
    run: Run,
    *,
    delay_ms: int,
) -> None:
    """Join two streams on key and window, appending `func(left, right)` to `pairs` for each match.

    A match is emitted with its `window_end_ms` as soon as both rows have arrived. Null keys never
    match. Unlike a stateful join, this distributes a skewed key and window across many tasks.
    """
    join_keys = [f"key_{i}" for i in range(len(left.key))]

    def emit(delivery: Delivery, side_dfs: list[DataFrame], _is_closed: Column) -> None:
        left_df, right_df = side_dfs
        pairs = window_join(
            left_df.where(IS_NEW_COLUMN), right_df, join_keys, "time_ms", size_ms
        )
        if delivery.number:
            buffered_df = left_df.where(~col(IS_NEW_COLUMN))
            pairs = pairs.union(
                window_join(
                    buffered_df,
                    right_df.where(IS_NEW_COLUMN),
                    join_keys,
                    "time_ms",
                    size_ms,
                )
            )
        result_df = combine_pairs(
            pairs.drop(*join_keys), lambda lhs, rhs: func(lhs.row, rhs.row)
        )
        delivery.append("pairs", result_df)

    _buffer_windows([left, right], size_ms, emit, run, delay_ms)


def _buffer_windows(
    sides: Sequence[KeyedStream],
    size_ms: int,
    emit: Callable[[Delivery, list[DataFrame], Column], None],
    run: Run,
    delay_ms: int,
) -> None:
    """Buffer rows until the slowest side is `delay_ms` past their window; late rows go to `late`.

    `emit` receives each side's buffered and new rows as `time_ms`, `key_<i>` and a `row` struct.
    """
    side_names = [f"side_{i}" for i in range(len(sides))]
    event_times = [when(col(name).isNotNull(), col("time_ms")) for name in side_names]
    window_max_ms = window_end("time_ms", size_ms) - 1

    def pack_side(side: KeyedStream, name: str) -> DataFrame:
        key_columns = (
            as_column(expr).alias(f"key_{i}") for i, expr in enumerate(side.key)
        )
        side_struct = struct(
            *key_columns, struct(*side.stream.columns).alias("row")
        ).alias(name)
        return side.stream.select(as_column(side.time_ms).alias("time_ms"), side_struct)

    def unpack_side(df: DataFrame, side: KeyedStream, name: str) -> DataFrame:
        side_df = df.dropna(subset=name).select("time_ms", f"{name}.*", IS_NEW_COLUMN)
        if side.distinct:
            return side_df.groupBy(side_df.drop(IS_NEW_COLUMN).columns).agg(
                F.min(IS_NEW_COLUMN).alias(IS_NEW_COLUMN)
            )
        return side_df

    def process_batch(delivery: Delivery) -> None:
        df, watermark = buffer_on_time_rows(
            delivery, delivery["rows"], window_max_ms, delay_ms, clocks_ms=event_times
        )
        side_dfs = [
            unpack_side(df, side, name) for side, name in zip(sides, side_names)
        ]
        emit(delivery, side_dfs, watermark.is_due(window_max_ms))
        delivery.carry("waiting", df.where(watermark.is_open(window_max_ms)))

    stream = union_all(*map(pack_side, sides, side_names)).dropna(subset="time_ms")
    # Re-read the source instead of caching: cached nested rows are many times the source's size.
    for_each_delivery(
        {"rows": stream}, run, process_batch, holds_rows=True, cache_inputs=False
    )
