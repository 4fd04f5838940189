"""General-purpose column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    shiftright,
    sort_array,
    try_add,
    when,
)

ColumnLike = Column | str

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_finite(column: ColumnLike) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice. Both can be pushed down to Parquet.
    """
    value = as_column(column)
    return (value > float("-inf")) & (value < float("inf"))


def clamp(column: ColumnLike, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`], preserving nulls."""
    value = as_column(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def saturating_add(column: ColumnLike, amount: int) -> Column:
    """Add `amount` to a non-null 64-bit integer, clamping to the type's bounds on overflow."""
    limit = MAX_LONG if amount > 0 else MIN_LONG
    return coalesce(try_add(column, lit(amount)), lit(limit))


def array_median(column: ColumnLike) -> Column:
    """Return the median of a small numeric array, or null if it is empty."""
    sorted_values = sort_array(column)
    size = F.size(column)
    lower, upper = (
        get(sorted_values, shiftright(index, 1)) for index in (size - 1, size)
    )
    return lower / 2 + upper / 2


def optimization_barrier(column: Column) -> Column:
    """Return the same value, but prevent the optimizer from inlining the expression downstream.

    Catalyst rewrites filters and join keys in terms of a projection's inputs, which re-evaluates
    expensive expressions. A generator blocks this rewrite, and this one yields exactly one row.
    """
    return explode(array(column))
