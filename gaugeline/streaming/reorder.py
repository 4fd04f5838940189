"""Watermarks and buffering for processing an out-of-order stream in event-time order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from gaugeline.functions.columns import MAX_LONG, MIN_LONG, ColumnLike, as_column
from gaugeline.streaming.deliveries import Delivery


@dataclass(frozen=True)
class Watermark:
    """The previous and current watermark of a micro-batch.

    Earlier micro-batches finalized event times below `before`; this one finalizes the remaining
    times below `now`. At the end of the input, `is_final` is set and all event times are finalized.
    """

    before: int
    now: int
    is_final: bool = False

    def is_late(self, time_ms: ColumnLike) -> Column:
        """True for an event time whose results have already been emitted."""
        return (
            lit(False) if self.before == MIN_LONG else as_column(time_ms) < self.before
        )

    def is_due(self, time_ms: ColumnLike) -> Column:
        """True for an event time whose results this micro-batch must emit."""
        return ~self.is_late(time_ms) & ~self.is_open(time_ms)

    def is_open(self, time_ms: ColumnLike) -> Column:
        """True for an event time that may still receive more rows."""
        return lit(False) if self.is_final else as_column(time_ms) >= self.now


def advance_clocks(
    delivery: Delivery, df: DataFrame, clocks_ms: Sequence[ColumnLike]
) -> tuple[list[int], list[int]]:
    """Update each clock's running maximum from `df` and return the previous and current values.

    Clocks start at `MIN_LONG`.
    """
    names = [f"clock_{i}_ms" for i in range(len(clocks_ms))]
    incoming_df = df.select(*clocks_ms).toDF(*names)
    stored_df = delivery.carried("clocks", incoming_df).toDF(
        *(f"stored_{name}" for name in names)
    )
    max_row = (
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy()
        .max()
        .first()
    )
    values = [MIN_LONG if value is None else value for value in max_row]
    previous = values[: len(names)]
    current = list(map(max, values, values[len(names) :]))
    columns = (
        lit(value).cast("bigint").alias(name) for name, value in zip(names, current)
    )
    delivery.carry("clocks", df.sparkSession.range(1, numPartitions=1).select(*columns))
    return previous, current


def advance_watermark(
    delivery: Delivery, df: DataFrame, clocks_ms: Sequence[ColumnLike], delay_ms: int
) -> Watermark:
    """Advance the job's watermark to `delay_ms` behind its slowest clock.

    Spark's built-in watermark takes effect one micro-batch later, so an entire backlog would first
    be buffered in state. This one takes effect immediately, so only the backlog's tail is buffered.
    """
    clocks = advance_clocks(delivery, df, clocks_ms)
    previous, current = (max(MIN_LONG, min(values) - delay_ms) for values in clocks)
    return (
        Watermark(previous, MAX_LONG, True)
        if delivery.is_last
        else Watermark(previous, current)
    )


def route_late_rows(
    delivery: Delivery,
    df: DataFrame,
    time_ms: ColumnLike,
    delay_ms: int,
    *,
    clocks_ms: Sequence[ColumnLike] = (),
) -> tuple[DataFrame, Watermark]:
    """Write late rows to the `late` output and return the on-time rows and the updated watermark.

    The watermark advances based on `clocks_ms`, or on `time_ms` if no clocks are given. A row is
    late if its event time was finalized before it arrived.
    """
    watermark = advance_watermark(delivery, df, clocks_ms or [time_ms], delay_ms)
    delivery.append("late", df.where(watermark.is_late(time_ms)))
    return df.where(~watermark.is_late(time_ms)), watermark


def buffer_on_time_rows(
    delivery: Delivery,
    df: DataFrame,
    time_ms: ColumnLike,
    delay_ms: int,
    *,
    clocks_ms: Sequence[ColumnLike] = (),
) -> tuple[DataFrame, Watermark]:
    """Apply `route_late_rows` and add the on-time rows to those already buffered.

    The caller must save, in the `waiting` state, every row whose event time is still open and any
    earlier rows that it needs for lookback.
    """
    on_time_df, watermark = route_late_rows(
        delivery, df, time_ms, delay_ms, clocks_ms=clocks_ms
    )
    return delivery.resume("waiting", on_time_df), watermark
