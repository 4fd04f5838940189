"""User-defined keyed processing with state and event-time timers, on one or more streams."""

from __future__ import annotations

import json
from collections import namedtuple
from collections.abc import Callable, Iterable, Sequence
from itertools import compress
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    greatest,
    inline,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import StructType

from gaugeline.functions.columns import MAX_LONG, MIN_LONG, saturating_add
from gaugeline.operators.folds import Fold, Step, run_fold
from gaugeline.operators.frames import union_all
from gaugeline.operators.running import max_before
from gaugeline.operators.timeline import Timeline, scan
from gaugeline.streaming.deliveries import IS_NEW_COLUMN, Delivery, for_each_delivery
from gaugeline.streaming.reorder import buffer_on_time_rows, advance_clocks
from gaugeline.streaming.run import Run

# A row's kind is the index of its input, or one of the two sentinel values below.
_KIND = "_kind"
_RESTORE, _SAVE = -1, 2**31 - 1
# Timers set earlier than this timestamp fire before the row is processed.
_NOW = "_now_ms"
_STATE = "_state"
_EMPTY_STATE_JSON = json.dumps([{}, []])


class Context:
    """Gives a handler access to the state, timers and output of the current key.

    `state` is a per-key dict of JSON values, initially empty. A key with empty state and no timers
    uses no storage. Handlers must be deterministic and have no side effects outside the context,
    because a row may be processed more than once.
    """

    def __init__(self, key: tuple, state: dict, timers: Iterable[int]) -> None:
        self.key = key
        self.state = state
        self.timers = set(timers)
        self.emitted: list[tuple] = []

    def emit(self, *values: Any) -> None:
        """Add a row to the output."""
        self.emitted.append(values)

    def set_timer(self, time_ms: int) -> None:
        """Schedule `on_timer` to run once all rows up to and including `time_ms` are processed.

        Draining a job fires all timers, so it never terminates if a timer always sets another.
        """
        self.timers.add(time_ms)

    def cancel_timer(self, time_ms: int) -> None:
        """Cancel a timer, if it is set."""
        self.timers.discard(time_ms)


RowHandler = Callable[[Any, Context], None]
TimerHandler = Callable[[int, Context], None]


class Input(NamedTuple):
    """An input stream and the handler that receives its rows as named tuples.

    The watermark follows the slowest input with `keeps_time` enabled. Disable it for an input that
    may be idle for long periods, because that input would stall all the others.
    """

    stream: DataFrame
    on_row: RowHandler
    keeps_time: bool = True


def keyed_process(
    inputs: Sequence[Input],
    key: Sequence[str],
    order_by: tuple[str, str],
    schema: str,
    run: Run,
    *,
    delay_ms: int,
    on_timer: TimerHandler = lambda _time_ms, _context: None,
) -> None:
    """Run the handlers on each key's rows in event-time order and append their output to `results`.

    Rows are ordered by event time, then by the index of their input in `inputs`, then by
    tie-breaker; `order_by` names the event-time and tie-breaker columns. Rows are buffered for
    `delay_ms` to allow for out-of-order data, and any that arrive later go to the `late` output.
    Columns shared between inputs must have the same type.
    """
    time_col = order_by[0]
    fold = _HandlerFold(inputs, key, schema, on_timer)
    clocks = _input_clock_columns(inputs, time_col)

    def process_batch(delivery: Delivery) -> None:
        buffered_df, watermark = buffer_on_time_rows(
            delivery, delivery["rows"], time_col, delay_ms, clocks_ms=clocks
        )
        due_df = (
            buffered_df.where(watermark.is_due(time_col))
            .drop(IS_NEW_COLUMN)
            .withColumn(_NOW, col(time_col))
        )
        _run_handlers(delivery, fold, due_df, due_df, order_by, watermark.now)
        delivery.carry("waiting", buffered_df.where(watermark.is_open(time_col)))

    for_each_delivery(
        {"rows": _merged(inputs, time_col)}, run, process_batch, holds_rows=True
    )


def process_on_arrival(
    inputs: Sequence[Input],
    key: Sequence[str],
    order_by: tuple[str, str],
    schema: str,
    run: Run,
    *,
    time: str,
    delay_ms: int,
    on_timer: TimerHandler = lambda _time_ms, _context: None,
) -> None:
    """Like `keyed_process`, but process rows immediately, in the arrival order given by `order_by`.

    No row is treated as late, and only timers use the event-time column `time`. A timer fires after
    the row, of any key, that advances the slowest input `delay_ms` past it. Results are therefore
    independent of micro-batch boundaries.
    """
    fold = _HandlerFold(inputs, key, schema, on_timer)
    clocks = _input_clock_columns(inputs, time)
    frontiers = {f"_frontier_{i}": max_before(clock) for i, clock in enumerate(clocks)}

    def process_batch(delivery: Delivery) -> None:
        batch_df = delivery["rows"]
        previous_clocks, current_clocks = advance_clocks(delivery, batch_df, clocks)
        row_clocks = array(
            *(greatest(name, lit(ms)) for name, ms in zip(frontiers, previous_clocks))
        )
        df = scan(batch_df, (), (order_by[0], _KIND, order_by[1]), **frontiers)
        df = df.withColumn(_NOW, saturating_add(array_min(row_clocks), 1 - delay_ms))
        now_ms = (
            MAX_LONG
            if delivery.is_last
            else max(MIN_LONG, min(current_clocks) + 1 - delay_ms)
        )
        _run_handlers(
            delivery,
            fold,
            delivery.cache(df.drop(*frontiers)),
            batch_df,
            order_by,
            now_ms,
        )

    for_each_delivery(
        {"rows": _merged(inputs, time)}, run, process_batch, holds_rows=True
    )


def _merged(inputs: Sequence[Input], time: str) -> DataFrame:
    tagged_streams = (
        source.stream.withColumn(_KIND, lit(kind)) for kind, source in enumerate(inputs)
    )
    return union_all(*tagged_streams).dropna(subset=time)


def _input_clock_columns(inputs: Sequence[Input], time: str) -> list[Column]:
    kinds = [kind for kind, source in enumerate(inputs) if source.keeps_time]
    return [when(col(_KIND) == kind, col(time)) for kind in kinds]


def _run_handlers(
    delivery: Delivery,
    fold: _HandlerFold,
    df: DataFrame,
    reference_df: DataFrame,
    order_by: tuple[str, str],
    now_ms: int,
) -> None:
    """Run the handlers on `df`, then fire the timers set earlier than `now_ms`.

    Each key gets two control rows: a leading one that restores its state, and a trailing one that
    saves the state if it changed.
    """
    key, (order_col, tie_breaker_col) = fold.key, order_by
    state_df = delivery.carried(
        "state", reference_df.select(*key, lit("").alias(_STATE))
    )
    restore_df = state_df.withColumn(_KIND, lit(_RESTORE))
    keys_df = (
        union_all(reference_df, state_df).groupBy(*key).agg(F.max(_STATE).alias(_STATE))
    )
    save_df = keys_df.withColumns(
        {order_col: lit(MAX_LONG), _KIND: lit(_SAVE), _NOW: lit(now_ms)}
    )
    timeline = Timeline.of(
        union_all(df, restore_df, save_df),
        key,
        (order_col, _KIND, tie_breaker_col),
        like=reference_df,
    )
    processed_df = run_fold(timeline, fold, keep=key).dropna(
        "all", subset=["emitted", _STATE]
    )
    processed_df = delivery.cache(processed_df)

    delivery.append("results", processed_df.select(inline("emitted")))
    changed_df = processed_df.dropna(subset=_STATE)
    delivery.update(
        "state",
        changed_df.select(*key, nullif(_STATE, lit(_EMPTY_STATE_JSON)).alias(_STATE)),
        key,
    )


class _HandlerFold(Fold):
    """A fold that calls the handlers. Its state holds the user state and the sorted timers."""

    kind = _KIND

    def __init__(
        self,
        inputs: Sequence[Input],
        key: Sequence[str],
        schema: str,
        on_timer: TimerHandler,
    ) -> None:
        self.key = key
        self._names = [source.stream.columns for source in inputs]
        self._row_types = [
            namedtuple("Row", names, rename=True) for names in self._names
        ]
        self._on_row = [source.on_row for source in inputs]
        self._on_timer = on_timer
        self.reads = sorted({_KIND, _NOW, _STATE}.union(*self._names))
        self.adds = f"emitted array<{StructType.fromDDL(schema).simpleString()}>, {_STATE} string"

    def advance(self, state: tuple[dict, list[int]] | None, *columns: list) -> Step:
        columns_by_name = dict(zip(self.reads, columns))
        kinds = columns_by_name[_KIND]
        key = tuple(columns_by_name[name][0] for name in self.key)
        row_iterators = [
            self._rows_of(kind, columns_by_name) for kind in range(len(self._names))
        ]
        context = Context(key, *(state or ({}, [])))
        emitted = [None] * len(kinds)
        state_updates = [None] * len(kinds)

        for i, (kind, time_ms) in enumerate(zip(kinds, columns_by_name[_NOW])):
            if kind == _RESTORE:
                context = Context(key, *json.loads(columns_by_name[_STATE][i]))
                continue
            if context.timers:
                self._fire_timers_before(time_ms, context)
            if kind != _SAVE:
                self._on_row[kind](next(row_iterators[kind]), context)
            else:
                state_json = json.dumps([context.state, sorted(context.timers)])
                state_updates[i] = (
                    None
                    if state_json == (columns_by_name[_STATE][i] or _EMPTY_STATE_JSON)
                    else state_json
                )
            if context.emitted:
                emitted[i], context.emitted = context.emitted, []
        return (context.state, sorted(context.timers)), (emitted, state_updates)

    def _rows_of(self, kind: int, columns_by_name: dict[str, list]) -> Iterable[tuple]:
        """Return the rows of one input, projected to that input's columns."""
        all_rows = zip(*(columns_by_name[name] for name in self._names[kind]))
        input_rows = compress(
            all_rows, (row_kind == kind for row_kind in columns_by_name[_KIND])
        )
        return map(self._row_types[kind]._make, input_rows)

    def _fire_timers_before(self, time_ms: int, context: Context) -> None:
        while context.timers and (timer := min(context.timers)) < time_ms:
            context.timers.remove(timer)
            self._on_timer(timer, context)
