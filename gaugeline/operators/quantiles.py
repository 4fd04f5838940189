"""Exact order statistics per key, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gaugeline.operators.running import key_total, running_sum
from gaugeline.operators.timeline import scan
from gaugeline.session import materialize_in_small_tasks


def contains_rank(rank: Column, count: str = "n", so_far: str = "n_so_far") -> Column:
    """Return true for the cumulative histogram row that contains the `rank`-th smallest value."""
    return (col(so_far) - col(count) < rank) & (rank <= col(so_far))


def medians(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` and each column's exact median per key. Medians ignore nulls.

    Spark's built-in `median` holds all of a key's distinct values in one task's memory. This builds
    a histogram instead and locates the middle values with a cumulative sum over a `Timeline`.
    """
    unpivoted_df = df.unpivot(list(key), list(columns), "_column", "_value")
    counts_df = unpivoted_df.groupBy(*key, "_column", "_value").agg(
        F.count("*").alias("n")
    )
    histogram_df = materialize_in_small_tasks(counts_df)
    cumulative_df = scan(
        histogram_df.withColumn(
            "known", when(col("_value").isNull(), 0).otherwise(col("n"))
        ),
        (*key, "_column"),
        ("_value",),
        known_so_far=running_sum("known"),
        known_total=key_total("known"),
    )

    def get_middle_value(column: str, offset: int) -> Column:
        is_middle = contains_rank(
            expr(f"(known_total + {offset}) div 2"), "known", "known_so_far"
        )
        return F.max(when((col("_column") == column) & is_middle, col("_value")))

    return cumulative_df.groupBy(*key).agg(
        expr(f"sum(n) div {len(columns)}").alias("n"),
        *(
            ((get_middle_value(column, 1) + get_middle_value(column, 2)) / 2).alias(
                column
            )
            for column in columns
        ),
    )
