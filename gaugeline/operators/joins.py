"""Tumbling window joins and interval joins.

Both add a time bucket to the join key, which spreads a hot key across buckets and only compares
rows that are close in time. They return each side's columns as the structs `left` and `right`.
Inputs must be two batch DataFrames, or two streams prepared with `with_event_time`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from gaugeline.functions.columns import clamp, saturating_add
from gaugeline.functions.time import floor_div, window_end
from gaugeline.operators.frames import broadcast_if_small, union_all
from gaugeline.session import materialize, get_shuffle_partitions
from gaugeline.streaming.event_time import WATERMARK_COLUMN

# A bucket with more rows than this on either side is treated as skewed and split across tasks.
TILE_ROWS_SETTING = "spark.gaugeline.tileRows"
TILE_ROWS = 2_000

_SAMPLES_PER_TILE = 16


def window_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], time: str, size_ms: int
) -> DataFrame:
    """Join rows on key and tumbling window, adding the window's end as `window_end_ms`."""
    left_df, right_df = _windowed_sides(left, right, key, time, size_ms)
    return _join_buckets(left_df, right_df, [*key, "window_end_ms"], -size_ms, size_ms)


def window_cogroup(
    left: DataFrame, right: DataFrame, key: Sequence[str], time: str, size_ms: int
) -> GroupedData:
    """Cogroup two tables by key and window, including groups where one side is empty.

    Each row sets either `left` or `right`, so `count("left.id")` aggregates the left side only.
    """
    sides = _windowed_sides(left, right, key, time, size_ms)
    return union_all(*sides).groupBy(*key, "window_end_ms")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time: str,
    lower_ms: int,
    upper_ms: int,
) -> DataFrame:
    """Join rows on key where their times satisfy `left + lower_ms <= right <= left + upper_ms`.

    The bucket size equals the interval length, so each left row explodes into at most two buckets.
    """
    if lower_ms > upper_ms:
        raise ValueError(f"the interval from {lower_ms} to {upper_ms} is empty")
    bucket_ms = upper_ms - lower_ms + 1
    earliest, latest = (
        saturating_add(col("left")[time], ms) for ms in (lower_ms, upper_ms)
    )
    buckets = sequence(floor_div(earliest, bucket_ms), floor_div(latest, bucket_ms))
    right_time = col("right")[time]
    left_df = _pack_side(left, key, time, "left").withColumn(
        "_bucket", explode(buckets)
    )
    right_df = _pack_side(right, key, time, "right").withColumn(
        "_bucket", floor_div(right_time, bucket_ms)
    )
    joined_df = _join_buckets(left_df, right_df, [*key, "_bucket"], lower_ms, upper_ms)
    return joined_df.where(right_time.between(earliest, latest)).drop("_bucket")


def combine_pairs(
    joined_df: DataFrame, function: Callable[[Column, Column], Mapping[str, Column]]
) -> DataFrame:
    """Replace `left` and `right` with the named columns returned by `function(left, right)`."""
    return joined_df.withColumns(dict(function(col("left"), col("right")))).drop(
        "left", "right"
    )


def _pack_side(df: DataFrame, key: Sequence[str], time: str, side: str) -> DataFrame:
    watermark_cols = [WATERMARK_COLUMN] if df.isStreaming else []
    row_struct = struct(*df.drop(WATERMARK_COLUMN).columns).alias(side)
    return df.dropna(subset=time).select(*key, *watermark_cols, row_struct)


def _windowed_sides(
    left: DataFrame, right: DataFrame, key: Sequence[str], time: str, size_ms: int
) -> list[DataFrame]:
    packed = {
        "left": _pack_side(left, key, time, "left"),
        "right": _pack_side(right, key, time, "right"),
    }
    return [
        df.withColumn("window_end_ms", window_end(col(side)[time], size_ms))
        for side, df in packed.items()
    ]


def _join_buckets(
    left: DataFrame, right: DataFrame, on: list[str], lower_ms: int, upper_ms: int
) -> DataFrame:
    """Join on key and bucket. The time bounds let a stream-stream join evict old state."""
    if not left.isStreaming:
        return _tiled_join(left, right, on)
    time_condition = expr(
        f"r.{WATERMARK_COLUMN} >= l.{WATERMARK_COLUMN} + INTERVAL {min(lower_ms, 0)} MILLISECONDS "
        f"AND r.{WATERMARK_COLUMN} <= l.{WATERMARK_COLUMN} + INTERVAL {max(upper_ms, 0)} MILLISECONDS"
    )
    key_conditions = [col(f"l.{name}") == col(f"r.{name}") for name in on]
    joined_df = left.alias("l").join(
        right.alias("r"), [*key_conditions, time_condition]
    )
    return joined_df.select(*(f"l.{name}" for name in on), "left", "right")


def _tiled_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run an inner equi-join that splits each skewed bucket into a grid of tiles.

    Each side's rows are hashed into bands and replicated once per band of the other side, so every
    pair is produced by exactly one tile. Adaptive query execution cannot handle this case: it
    detects skew from a task's input size, whereas here the skew is in the output.
    """
    grid_df = materialize(_plan_skewed_bucket_grids(left, right, on))
    if grid_df.isEmpty():
        return left.join(right, on)
    spark, grid_df = left.sparkSession, broadcast_if_small(grid_df)
    num_bands = {side: coalesce(f"_{side}_bands", lit(1)) for side in ("left", "right")}
    # Assign a bucket's tiles to partitions round-robin; hashing so few would spread them unevenly.
    num_partitions = get_shuffle_partitions(spark)
    partition_id = pmod(
        pmod(F.hash(*on), num_partitions) + col("_tile"), num_partitions
    )
    join_keys = [*on, "_tile", "_task"]

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(grid_df, xxhash64(*on) == col("_hash"), "left")
            .withColumn(f"_{side}_band", pmod(F.hash(side), num_bands[side]))
            .withColumn(
                f"_{other_side}_band",
                explode(sequence(lit(0), num_bands[other_side] - 1)),
            )
            .withColumn(
                "_tile", col("_left_band") * num_bands["right"] + col("_right_band")
            )
            .withColumn("_task", partition_id)
            .select(*join_keys, side)
            .repartitionById(num_partitions, "_task")
        )

    joined_df = replicate_to_tiles(left, "left", "right").join(
        replicate_to_tiles(right, "right", "left"), join_keys
    )
    return joined_df.select(*on, "left", "right")


def _plan_skewed_bucket_grids(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    """Detect skewed buckets from a sample and return each one's hash and band count per side.

    Grids with more tiles than the cluster can use are scaled down, preserving their aspect ratio
    where possible.
    """
    spark = left.sparkSession
    tile_rows = int(spark.conf.get(TILE_ROWS_SETTING, str(TILE_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_TILE / tile_rows)
    max_tiles = 4 * get_shuffle_partitions(spark)
    bucket_hash = xxhash64(*on).alias("_hash")
    combined_df = left.select(bucket_hash, lit("left").alias("side")).union(
        right.select(bucket_hash, lit("right"))
    )
    target_bands = {
        s: count_if(col("side") == s) / (fraction * tile_rows)
        for s in ("left", "right")
    }
    shrink_factor = sqrt(
        greatest(target_bands["left"] * target_bands["right"] / max_tiles, lit(1))
    )
    band_counts = (
        clamp(ceil(count / shrink_factor), 1, max_tiles)
        .cast("int")
        .alias(f"_{side}_bands")
        for side, count in target_bands.items()
    )
    grid_df = combined_df.sample(fraction, seed=1).groupBy("_hash").agg(*band_counts)
    return grid_df.where("_left_bands > 1 OR _right_bands > 1")
