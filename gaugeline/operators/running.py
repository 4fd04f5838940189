"""Running aggregates that `Timeline.scan` computes over each key's ordered rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    reverse,
    when,
)

from gaugeline.functions.columns import ColumnLike, as_column

WindowFunction = Callable[[str, WindowSpec], Column]
Summary = Callable[[str, str, Column], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A window function over `value`, decomposed so that it can be computed per slice.

    `within` evaluates the function within one slice. `summarize` reduces a slice to a partial
    aggregate from each row's value, result and sort position. `across` derives from those summaries
    the value carried into each slice, and `merge` combines the results of `within` and `across`.
    """

    value: Column
    within: WindowFunction
    summarize: Summary
    across: WindowFunction
    merge: Callable[[Column, Column], Column]


def previous(value: ColumnLike) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(
        as_column(value),
        _over_preceding(_last),
        _last_by,
        _over_preceding(_last),
        coalesce,
    )


def latest(value: ColumnLike) -> RunningAggregate:
    """Return the last non-null value at or before the current row (forward fill)."""
    return RunningAggregate(
        as_column(value), _cumulative(_last), _last_by, _over_preceding(_last), coalesce
    )


def following(value: ColumnLike) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(
        as_column(value), _next_non_null, _first_by, _next_non_null, coalesce
    )


def max_before(value: ColumnLike) -> RunningAggregate:
    """Return the maximum value over all preceding rows."""
    return RunningAggregate(
        as_column(value),
        _over_preceding(F.max),
        _unordered_summary(F.max),
        _over_preceding(F.max),
        greatest,
    )


def running_sum(value: ColumnLike) -> RunningAggregate:
    """Return the cumulative sum, including the current row. `value` must not contain nulls."""
    return RunningAggregate(
        as_column(value),
        _cumulative(F.sum),
        _unordered_summary(F.sum),
        _over_preceding(F.sum),
        _add_carried,
    )


def key_total(value: ColumnLike) -> RunningAggregate:
    """Return the sum over all rows with the same key."""
    return RunningAggregate(
        as_column(value),
        _partition_sum,
        _unordered_summary(F.sum),
        _partition_sum,
        _prefer_carried,
    )


def recent(value: ColumnLike, count: int) -> RunningAggregate:
    """Return up to `count` preceding values, newest first. `value` must not contain nulls."""

    def within(name: str, rows: WindowSpec) -> Column:
        return reverse(collect_list(name).over(rows.rowsBetween(-count, -1)))

    def summarize(name: str, result: str, position: Column) -> Column:
        return max_by(array_prepend(result, col(name)), position)

    def across(name: str, summary_window: WindowSpec) -> Column:
        return flatten(within(name, summary_window))

    def merge(local: Column, carried: Column) -> Column:
        return coalesce(F.slice(concat(local, carried), 1, count), local)

    return RunningAggregate(as_column(value), within, summarize, across, merge)


def _over_preceding(aggregate: Callable[[str], Column]) -> WindowFunction:
    return lambda name, rows: aggregate(name).over(
        rows.rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative(aggregate: Callable[[str], Column]) -> WindowFunction:
    return lambda name, rows: aggregate(name).over(
        rows.rowsBetween(Window.unboundedPreceding, 0)
    )


def _partition_sum(name: str, rows: WindowSpec) -> Column:
    return F.sum(name).over(
        rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _next_non_null(name: str, rows: WindowSpec) -> Column:
    return expr(f"lead({name}) IGNORE NULLS").over(rows)


def _last(name: str) -> Column:
    return last(name, ignorenulls=True)


def _unordered_summary(aggregate: Callable[[str], Column]) -> Summary:
    return lambda name, _result, _position: aggregate(name)


def _first_by(name: str, _result: str, position: Column) -> Column:
    return min_by(name, when(col(name).isNotNull(), position))


def _last_by(name: str, _result: str, position: Column) -> Column:
    return max_by(name, when(col(name).isNotNull(), position))


def _add_carried(local: Column, carried: Column) -> Column:
    return local + coalesce(carried, lit(0))


def _prefer_carried(local: Column, carried: Column) -> Column:
    return coalesce(carried, local)
