"""Event-time watermarks and windowing for streams.

Windows are keyed by the original event time. The watermark column only controls when they close.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    lit,
    shiftright,
    timestamp_millis,
    unix_millis,
)

from gaugeline.functions.columns import ColumnLike, as_column, clamp
from gaugeline.functions.time import window_end
from gaugeline.operators.frames import union_all
from gaugeline.streaming.run import Run

WATERMARK_COLUMN = "_clock"

# Spark's watermark spans 292,000 years from the epoch, which cannot cover all 64-bit timestamps.
# Watermark times are therefore offset, and compressed beyond 63,000 years from 1970. Windows in the
# compressed range (e.g. from a device that reports nanoseconds) just close later.
_UNSCALED_RANGE_MS = 2 * 10**15
_TIME_COMPRESSION_BITS = 12
_CLOCK_OFFSET_MS = 44 * 10**14
_END_OF_INPUT_MS = 9 * 10**15


def with_event_time(
    stream: DataFrame, time_ms: ColumnLike, delay_ms: int, run: Run | None = None
) -> DataFrame:
    """Add `WATERMARK_COLUMN` with a watermark that allows rows to be up to `delay_ms` late.

    Spark has no end-of-stream signal, so the last windows would never close. If `run` is given, its
    end-of-input sentinel is unioned in: one row with a far-future timestamp and nulls elsewhere. It
    closes every window but belongs to none, so it never appears in an append-mode aggregation.
    """
    timestamped_df = stream.withColumn(
        WATERMARK_COLUMN, timestamp_millis(_to_clock_ms(time_ms))
    )
    if run is not None:
        end_ts = timestamp_millis(lit(_END_OF_INPUT_MS))
        timestamped_df = union_all(
            timestamped_df,
            run.end_of_input(stream.sparkSession).withColumn(WATERMARK_COLUMN, end_ts),
        )
    return timestamped_df.withWatermark(WATERMARK_COLUMN, f"{delay_ms} milliseconds")


def with_processing_time(
    stream: DataFrame, output_col: str = "processed_ms"
) -> DataFrame:
    """Add the micro-batch start time to each row. A retried micro-batch keeps its original time."""
    return stream.withColumn(output_col, unix_millis(current_timestamp()))


def with_wall_clock(stream: DataFrame, output_col: str = "processed_ms") -> DataFrame:
    """Use processing time as event time, so that windows close even while the input is idle.

    Each micro-batch includes one heartbeat row, which is null except for its time columns.
    """
    heartbeats = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = heartbeats.options(rowsPerBatch=1, numPartitions=1).load().select()
    return with_event_time(
        with_processing_time(union_all(stream, heartbeats), output_col), output_col, 0
    )


def assign_windows(
    stream: DataFrame, time_ms: ColumnLike, size_ms: int, slide_ms: int | None = None
) -> DataFrame:
    """Assign rows to epoch-aligned tumbling or sliding windows, identified by `window_end_ms`.

    `WATERMARK_COLUMN` is set to the window's close time. It keeps its watermark metadata, so Spark
    can evict any state whose key includes it.
    """
    end_ms = window_end(time_ms, size_ms)
    if slide_ms is not None:
        last_end_ms = window_end(time_ms, slide_ms) - slide_ms + size_ms
        end_ms = explode(
            array(*(last_end_ms - offset for offset in range(0, size_ms, slide_ms)))
        )
    windowed_df = stream.withColumn("window_end_ms", end_ms)
    if slide_ms is not None and size_ms % slide_ms:
        windowed_df = windowed_df.where(col("window_end_ms") > as_column(time_ms))
    close_ts = timestamp_millis(_to_clock_ms(col("window_end_ms") - 1) + 1)
    watermark_col = close_ts.alias(
        WATERMARK_COLUMN, metadata=stream.schema[WATERMARK_COLUMN].metadata
    )
    return windowed_df.select(
        *windowed_df.drop(WATERMARK_COLUMN).columns, watermark_col
    )


def aggregate_windows(
    windowed_df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate the output of `assign_windows` to one row per key and window.

    The result keeps `WATERMARK_COLUMN`, so window aggregations can be chained.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return windowed_df.groupBy(*key, "window_end_ms", WATERMARK_COLUMN).agg(*agg_exprs)


def _to_clock_ms(time_ms: ColumnLike) -> Column:
    clamped_ms = clamp(time_ms, -_UNSCALED_RANGE_MS, _UNSCALED_RANGE_MS)
    return (
        clamped_ms
        + shiftright(as_column(time_ms) - clamped_ms, _TIME_COMPRESSION_BITS)
        + _CLOCK_OFFSET_MS
    )
