"""Versioned tables: the latest row per key, snapshots and as-of joins.

Each sort order is a time column followed by a tiebreaker, such as `("event_ms", "seq")`. A version
is valid from its timestamp onward; a null timestamp means it is valid from the beginning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    to_json,
    try_divide,
)

from gaugeline.functions.columns import clamp
from gaugeline.operators.running import RunningAggregate, latest
from gaugeline.operators.timeline import Timeline

# Maximum size of a history table that can be broadcast, measured as serialized JSON.
MAX_BROADCAST_BYTES = 8 * 2**20


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Map-side aggregation keeps skewed keys cheap."""
    value_cols = [name for name in df.columns if name not in key]
    latest_df = df.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_last")
    )
    return (
        latest_df.where("_last IS NOT NULL").select(*key, "_last.*").select(*df.columns)
    )


def temporal_snapshot(
    history: DataFrame, key: Sequence[str], order: Sequence[str], as_of: object
) -> DataFrame:
    """Return the version of each key that is valid at time `as_of`."""
    time = col(order[0])
    return latest_per_key(history.where(time.isNull() | (time <= as_of)), key, order)


def versions_valid_from(
    history: DataFrame, key: Sequence[str], order: Sequence[str], as_of: object
) -> DataFrame:
    """Return the versions valid at or after `as_of`, dropping those already superseded."""
    future_df = history.where(col(order[0]) > as_of)
    return temporal_snapshot(history, key, order, as_of).unionByName(future_df)


def asof_join(
    facts_df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    fact_order: tuple[str, str],
    version_order: tuple[str, str],
    values: Sequence[str],
    **extra_aggregates: RunningAggregate,
) -> Timeline:
    """Join each fact to the `values` of its key's version valid at that time, or nulls if none.

    Facts and versions are sorted into one timeline, so the join costs one shuffle regardless of the
    number of versions per key. `extra_aggregates` are computed in the same pass; their input
    includes the version rows, in which all fact columns except the key and order are null.
    """
    time, tiebreaker = fact_order
    versions_df = history.select(
        *key,
        *(
            col(version_col).alias(fact_col)
            for fact_col, version_col in zip(fact_order, version_order)
        ),
        struct(*values).alias("_version"),
        lit(False).alias("_is_fact"),
    )
    combined_df = facts_df.withColumn("_is_fact", lit(True)).unionByName(
        versions_df, allowMissingColumns=True
    )
    timeline = Timeline.of(combined_df, key, (time, "_is_fact", tiebreaker))
    fact_timeline = timeline.scan(
        _version=latest("_version"), **extra_aggregates
    ).where("_is_fact")
    joined_df = fact_timeline.sliced.select("*", "_version.*").drop(
        "_version", "_is_fact"
    )
    return replace(fact_timeline, sliced=joined_df, order=fact_order)


def temporal_join(
    facts_df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    fact_order: tuple[str, str],
    version_order: tuple[str, str],
    values: Sequence[str],
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """As-of join facts to a typically small lookup table. Time columns must be integers.

    The size of `history` is measured first. A small table is broadcast to avoid shuffling the
    facts; a large one falls back to `asof_join`. Versions with a null key or time are ignored.
    """
    time = version_order[0]
    history = history.dropna(subset=[*key, time])
    stats = history.agg(
        F.sum(octet_length(to_json(struct(*key, time, *values)))).alias("bytes"),
        try_divide(count("*"), approx_count_distinct(struct(*key))).alias("per_key"),
        F.min(time).alias("first"),
        F.max(time).alias("last"),
    ).first()
    if stats.bytes is None:
        fields = history.select(*values).schema
        return facts_df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in fields}
        )
    if stats.bytes > max_broadcast_bytes:
        return asof_join(facts_df, history, key, fact_order, version_order, values).rows

    # Use as many time buckets as the average number of versions per key. This roughly doubles the
    # broadcast rows and leaves about two candidate versions per fact.
    num_buckets = max(1, round(stats.per_key))
    bucket_size = (stats.last - stats.first + 1) / num_buckets

    def to_bucket(column: str) -> Column:
        return floor(
            clamp((col(column) - float(stats.first)) / bucket_size, 0, num_buckets - 1)
        )

    intervals_df = history.select(
        *(col(name).alias(f"_v{name}") for name in key),
        col(time).alias("_from"),
        lead(time)
        .over(Window.partitionBy(*key).orderBy(*version_order))
        .alias("_until"),
        *values,
    )
    buckets = sequence(
        to_bucket("_from"), coalesce(to_bucket("_until"), lit(num_buckets - 1))
    )
    fact_time = col(fact_order[0])
    join_condition = [
        *(col(name) == col(f"_v{name}") for name in key),
        to_bucket(fact_order[0]) == col("_era"),
        fact_time >= col("_from"),
        col("_until").isNull() | (fact_time < col("_until")),
    ]
    lookup_df = broadcast(intervals_df.withColumn("_era", explode(buckets)))
    return facts_df.join(lookup_df, join_condition, "left").select(
        *facts_df.columns, *values
    )
