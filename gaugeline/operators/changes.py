"""Detection of value changes and time gaps between consecutive rows of a key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from gaugeline.functions.sensors import abs_change
from gaugeline.operators.running import RunningAggregate, following, previous
from gaugeline.operators.timeline import Timeline


def with_change(
    timeline: Timeline, value_col: str, *, initial: float | None = None
) -> DataFrame:
    """Add `diff`, the absolute change from the key's previous value.

    A key's first row is compared with `initial`; if that is None, its `diff` is null.
    """
    df = timeline.scan(diff=previous(value_col)).rows
    return df.withColumn("diff", abs_change(value_col, coalesce("diff", lit(initial))))


def filter_large_changes(
    timeline: Timeline,
    value_col: str,
    threshold: float,
    *,
    initial: float | None = None,
) -> DataFrame:
    """Return the rows whose absolute change, `diff`, is strictly greater than `threshold`."""
    changes = with_change(timeline, value_col, initial=initial)
    return changes.where((col("diff") > threshold) & ~isnan("diff"))


@dataclass(frozen=True)
class LastRowState:
    """Per-key state holding the last row, which expires after more than `ttl_ms` of inactivity.

    Scan a timeline with `neighbours()` first; the other methods return expressions over the result.
    Rows with a null value, such as the version rows in an as-of join, are skipped.
    """

    ttl_ms: int
    time: str = "event_ms"
    value: str = "temperature"

    def neighbours(self) -> dict[str, RunningAggregate]:
        """Return the running aggregates required by `change` and `lapses`."""
        event_time = when(col(self.value).isNotNull(), col(self.time))
        return {
            "_last_value": previous(self.value),
            "_last_ms": previous(event_time),
            "_next_ms": following(event_time),
        }

    def change(self) -> Column:
        """Return the absolute change from the previous value, or null if that value has expired."""
        within_ttl = col(self.time) - col("_last_ms") <= self.ttl_ms
        return when(within_ttl, abs_change(self.value, "_last_value"))

    def deadline(self) -> Column:
        """Return the last timestamp at which the row's state is still valid."""
        return col(self.time) + self.ttl_ms

    def lapses(self) -> Column:
        """Return whether the state expires, i.e. the key has no further row by the deadline."""
        return col("_next_ms").isNull() | (col("_next_ms") > self.deadline())
