"""Detect skewed keys from a bounded-size sample."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, min_by, rand, struct, xxhash64

from gaugeline.session import get_shuffle_partitions

# A key is skewed if it has more rows than an average shuffle partition. It is then divided into
# splits of about an eighth of a partition, with at least this many rows each.
MIN_PIECE_ROWS_SETTING = "spark.gaugeline.minPieceRows"
MIN_PIECE_ROWS = 25_000
PIECES_PER_PARTITION = 8
# Beyond this many splits, the split size grows instead, up to half a partition. This bounds the
# collected sample and all per-split state independently of the input size.
MANY_PIECES = 16_384
SAMPLES_PER_PIECE = 32
# Target number of rows per sort task, even if the session has few shuffle partitions.
TASK_ROWS_SETTING = "spark.gaugeline.taskRows"
TASK_ROWS = 500_000


class SkewedKey(NamedTuple):
    """A skewed key's `key_hash`, target number of splits and sampled rows."""

    hash: int
    pieces: int
    sample: list[tuple]


def key_hash(key: Sequence[str]) -> Column:
    """Hash a key, which may be null or composite. An empty key gives all rows the same hash."""
    return xxhash64(*key) if key else lit(0)


def find_skewed_keys(
    df: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> list[SkewedKey]:
    """Return the keys that need splitting, each with sampled values of `columns`."""
    return estimate_skew_and_task_count(df, key, columns)[0]


def estimate_skew_and_task_count(
    df: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> tuple[list[SkewedKey], int]:
    """Return the skewed keys (see `find_skewed_keys`) and the task count needed to sort `df`."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_PIECE_ROWS_SETTING, str(MIN_PIECE_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    max_splits = min(
        max(MANY_PIECES, 2 * num_partitions), PIECES_PER_PARTITION * num_partitions
    )
    projected_df = df.select(key_hash(key), *columns)
    fraction = min(1.0, 2 * SAMPLES_PER_PIECE / min_rows)
    sample, total_rows = _bounded_sample(
        projected_df, fraction, SAMPLES_PER_PIECE * max_splits
    )

    num_tasks = math.ceil(
        total_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    if max_splits < min(MANY_PIECES, 2 * num_tasks):
        # Too few shuffle partitions to allow two splits per task, so raise the limit and resample.
        max_splits = min(MANY_PIECES, PIECES_PER_PARTITION * num_tasks)
        sample, total_rows = _bounded_sample(
            projected_df, fraction, SAMPLES_PER_PIECE * max_splits
        )
    samples_by_key = defaultdict(list)
    for row in sample:
        samples_by_key[row[0]].append(row[1:])

    skewed_keys = []
    for hash_value, rows in samples_by_key.items():
        key_share = len(rows) / len(sample)
        num_splits = round(key_share * min(max_splits, total_rows / min_rows))
        if num_splits > 1 and key_share >= 1 / max(num_partitions, num_tasks):
            skewed_keys.append(SkewedKey(hash_value, num_splits, rows))
    return skewed_keys, num_tasks


def _bounded_sample(
    df: DataFrame, fraction: float, size: int
) -> tuple[list[Row], float]:
    """Uniformly sample at most `size` rows and estimate the total row count in one pass.

    Rows sampled at `fraction` are randomly assigned to `size` buckets, each of which keeps one row.
    """
    sampled_df = df.sample(fraction, seed=1).select(
        struct("*").alias("row"), rand(2**32).alias("lot")
    )
    buckets_df = sampled_df.groupBy(floor(col("lot") * size)).agg(
        min_by("row", "lot"), F.count("*")
    )
    buckets = buckets_df.collect()
    return [row for _, row, _ in buckets], sum(
        count for _, _, count in buckets
    ) / fraction
