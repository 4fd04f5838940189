"""Operators that apply user-defined Python functions to rows, ordered keys and windows.

Prefer native column expressions, which are faster. Use these for logic they cannot express.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gaugeline.functions.time import window_end
from gaugeline.operators.batches import arrow_schema, rows_to_batches, to_list
from gaugeline.operators.folds import Fold, Step, SummableFold, run_fold
from gaugeline.operators.groups import GroupFunction, apply_to_groups
from gaugeline.operators.timeline import Timeline

WindowFunction = Callable[..., DataFrame]


def flat_map(
    df: DataFrame, function: Callable[[Any], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `function` to each row as a named tuple and flatten the results into rows of `schema`.

    Supports batch and streaming DataFrames and requires no shuffle.
    """
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_type = namedtuple("Row", batch.schema.names, rename=True)
            rows = map(row_type, *map(to_list, batch.columns))
            yield from rows_to_batches(
                chain.from_iterable(map(function, rows)), output_schema
            )

    return df.mapInArrow(map_batches, schema)


class FoldSummarizer(NamedTuple):
    """Callbacks that compute a fold's result from a partial aggregate instead of row by row.

    `summarize(summary, values)` updates a small summary, initially None, with a list of values.
    `skip(result, summary)` applies the summary to the previous result, None at the start of a key.
    """

    summarize: Callable[[Any, list], Any]
    skip: Callable[[Any, Any], Any]


def rolling_reduce(
    timeline: Timeline,
    value: str,
    function: Callable[[Any, Any], Any],
    *,
    output: str,
    keep: Sequence[str],
    shortcut: FoldSummarizer | None = None,
) -> DataFrame:
    """Reduce each key in order with `function(acc, value)`, emitting every result as `output`.

    A key's first value is emitted unchanged. The function must be deterministic but need not be
    associative. To reduce several columns at once, make `value` a struct; it is passed as a dict.

    A fold whose result never repeats, such as a sum, needs a `shortcut` to process the slices of a
    hot key in parallel. Without one they run sequentially.
    """
    output_schema = f"{output} {timeline.sliced.schema[value].dataType.simpleString()}"
    fold = _ReduceFold(function, value, output_schema)
    return run_fold(
        timeline, _SummableReduceFold(fold, shortcut) if shortcut else fold, keep
    )


def window_transform(
    inputs: Sequence[DataFrame],
    key_cols: Sequence[str],
    time_col: str,
    size_ms: int,
    function: WindowFunction,
    schema: str,
) -> DataFrame:
    """Apply a DataFrame transformation to the tumbling windows of one or more inputs.

    `function(window_cols, *dfs)` receives the key column names plus `window_end_ms`, and each full
    input with those columns. It must return those columns and the ones in `schema`, using DataFrame
    operations. Windows are never collected, so the same function works for windows of any size.
    """
    window_cols = (*key_cols, "window_end_ms")
    result = function(
        window_cols, *(_assign_windows(df, time_col, size_ms) for df in inputs)
    )
    fields = StructType.fromDDL(schema)
    return result.select(
        *window_cols, *(col(field.name).cast(field.dataType) for field in fields)
    )


def window_apply(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    size_ms: int,
    function: GroupFunction,
    schema: str,
) -> DataFrame:
    """Call the Python `function((*key, window_end_ms), columns)` per key and tumbling window.

    The first column of `order` is the time column. As in `apply_to_groups`, each window must fit in
    memory; `window_transform` has no such limit.
    """
    windowed = _assign_windows(df, order[0], size_ms)
    return apply_to_groups(
        windowed, (*key_cols, "window_end_ms"), function, schema, order=order
    )


def _assign_windows(df: DataFrame, time_col: str, size_ms: int) -> DataFrame:
    return df.dropna(subset=time_col).withColumn(
        "window_end_ms", window_end(time_col, size_ms)
    )


class _ReduceFold(Fold):
    """A running reduce. The state wraps the last result in a list to tell null from no state."""

    def __init__(
        self, function: Callable[[Any, Any], Any], value: str, output_schema: str
    ) -> None:
        self.reads = (value,)
        self.adds = output_schema
        self._function = function

    def advance(self, state: list | None, values: list) -> Step:
        results = list(accumulate(chain(state or (), values), self._function))
        return results[-1:], (results[-len(values) :],)


class _SummableReduceFold(SummableFold):
    def __init__(self, fold: _ReduceFold, shortcut: FoldSummarizer) -> None:
        self.reads, self.adds = fold.reads, fold.adds
        self._fold, self._shortcut = fold, shortcut

    def advance(self, state: list | None, values: list) -> Step:
        return self._fold.advance(state, values)

    def summarize(self, summary: Any, values: list) -> Any:
        return self._shortcut.summarize(summary, values)

    def skip(self, state: list | None, summary: Any) -> list:
        return [self._shortcut.skip(state[0] if state else None, summary)]
