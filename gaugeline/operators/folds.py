"""Ordered folds that window functions cannot express, as each step needs the previous result.

Spark shuffles and sorts the rows, and each task processes them one Arrow batch at a time, so a key
never has to fit in memory. The slices of a hot key are folded in parallel once their start states
are known. The serialized states of each slice are limited to `MAX_STATE_BYTES`.
"""

from __future__ import annotations

import copy
import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count, islice, pairwise
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gaugeline.operators.batches import arrow_schema, key_runs, iter_key_groups, to_list
from gaugeline.operators.timeline import SLICE, Timeline
from gaugeline.operators.versions import latest_per_key
from gaugeline.scratch import scratch_tables

log = logging.getLogger(__name__)

MAX_STATE_BYTES = 2**20
# Speculation backs off after this many consecutive passes that resolve only one slice of a key.
_MAX_STALLED_PASSES = 4
_MAX_CACHED_OUTCOMES = 6

# State by slice id, which is the key values followed by the slice number.
States = dict[tuple, Any]
# The state after a run of rows, and the output columns for those rows.
Step = tuple[Any, Sequence[Sequence]]


class Fold(ABC):
    """A deterministic, stateful computation that derives new columns from the preceding rows."""

    reads: Sequence[str]
    """The input columns passed to `advance`."""

    adds: str
    """The DDL schema of the columns returned by `advance`."""

    kind: str | None = None
    """A low-cardinality column whose latest row per value largely determines the state."""

    @abstractmethod
    def advance(self, state: Any, *columns: list) -> Step:
        """Process consecutive rows of a key and return the new state and the output columns.

        The state is None before a key's first row.
        """

    def advance_batch(
        self, states: list, spans: Sequence[slice], *arrays: pa.Array
    ) -> Step:
        """`advance` each span from its own state; return the last state and the combined output."""
        columns = list(map(to_list, arrays))
        steps = [
            self.advance(state, *(column[span] for column in columns))
            for state, span in zip(states, spans)
        ]
        return steps[-1][0], [
            list(chain(*parts)) for parts in zip(*(added for _, added in steps))
        ]


class SummableFold(Fold):
    """A fold whose effect on a slice can be summarized without knowing its start state."""

    @abstractmethod
    def summarize(self, summary: Any, *columns: list) -> Any:
        """Update a slice's summary, initially None, with more rows."""

    @abstractmethod
    def skip(self, state: Any, summary: Any) -> Any:
        """Return a slice's end state given its start state and summary."""


def run_fold(timeline: Timeline, fold: Fold, keep: Sequence[str]) -> DataFrame:
    """Fold each key's rows in order; return the `keep` columns and the fold's output columns."""
    timeline, starts = timeline.settled(), {}
    if timeline.is_split is not None:
        resolve = (
            _resolve_starts_from_summaries
            if isinstance(fold, SummableFold)
            else _resolve_starts_speculatively
        )
        starts = resolve(timeline, fold)

    group_cols = (*timeline.key, SLICE)
    added_schema = StructType.fromDDL(fold.adds)
    added_fields = arrow_schema(added_schema)

    def fold_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id = state = None
        for batch in filter(len, batches):
            slice_ids, spans = zip(*key_runs(batch, group_cols))
            states = [
                state if s == current_id else copy.deepcopy(starts.get(s))
                for s in slice_ids
            ]
            state, outputs = fold.advance_batch(
                states, spans, *(batch[c] for c in fold.reads)
            )
            current_id, result = slice_ids[-1], batch.select(keep)
            for field, output in zip(added_fields, outputs, strict=True):
                result = result.append_column(field, pa.array(output, field.type))
            yield result

    schema = StructType([*timeline.sliced.select(*keep).schema, *added_schema])
    return _sorted(timeline, [*keep, *fold.reads]).mapInArrow(fold_batches, schema)


def _resolve_starts_from_summaries(timeline: Timeline, fold: SummableFold) -> States:
    """Summarize all slices in one parallel pass, then apply the summaries in order."""
    summaries = _compute_end_states(
        timeline.where(timeline.is_split),
        fold.reads,
        fold.summarize,
        lambda _slice_id: [None],
    )
    starts = {}
    for slice_ids in _group_slices_by_key(summaries):
        for prev_id, next_id in pairwise(slice_ids):
            starts[next_id] = fold.skip(starts.get(prev_id), *summaries[prev_id])
    return starts


def _resolve_starts_speculatively(timeline: Timeline, fold: Fold) -> States:
    """Fold slices from speculative start states until each matches the previous slice's end state.

    Most folds become independent of their start state early in a slice and converge in two passes.
    A fold whose state never repeats is inherently sequential, so its slices run one task at a time.
    """

    def step(state: Any, *columns: list) -> Any:
        return fold.advance(state, *columns)[0]

    skewed = timeline.where(timeline.is_split)
    estimates = _estimate_start_states(skewed, fold) if fold.kind else {}
    ends = _compute_end_states(
        skewed, fold.reads, step, lambda slice_id: [estimates.get(slice_id)]
    )
    outcomes = {
        slice_id: [(estimates.get(slice_id), end)] for slice_id, (end,) in ends.items()
    }
    chains = [
        _SliceChain(slice_ids, outcomes) for slice_ids in _group_slices_by_key(outcomes)
    ]
    with scratch_tables(skewed.sliced.sparkSession) as store:
        for pass_num in count(2):
            candidates = {
                s: states for c in chains for s, states in c.guesses(pass_num) if states
            }
            if not candidates:
                return {
                    slice_id: start
                    for c in chains
                    for slice_id, start in c.starts.items()
                }
            if pass_num == _MAX_STALLED_PASSES:
                # Write sorted files so that later passes read only the slices they fold.
                columns = dict.fromkeys(
                    [SLICE, *skewed.key, *skewed.order, *fold.reads]
                )
                skewed = skewed.over(
                    store(skewed.sliced.select(*columns).sort(SLICE, *skewed.key))
                )
            pending = skewed.where(
                col(SLICE).isin({slice_id[-1] for slice_id in candidates})
            )
            for slice_id, ends in _compute_end_states(
                pending, fold.reads, step, candidates.get
            ).items():
                outcomes[slice_id] = [
                    *zip(candidates[slice_id], ends),
                    *outcomes[slice_id],
                ][:_MAX_CACHED_OUTCOMES]


class _SliceChain:
    """Tracks one key's slices and the start states (`starts`) resolved so far from `outcomes`.

    A slice's outcomes are its cached (start state, end state) pairs, most recent first.
    """

    def __init__(
        self, slice_ids: list[tuple], outcomes: dict[tuple, list[tuple]]
    ) -> None:
        self._names, self._outcomes = slice_ids, outcomes
        self._stalls = 0
        self.starts: States = {slice_ids[0]: None}

    def guesses(self, pass_num: int) -> Iterator[tuple[tuple, list]]:
        """Yield each slice's candidate start states for the next pass.

        The candidates are the previous slice's predicted end state and the latest resolved states.
        The latter suit state that rarely changes, such as a running maximum, or has few values.
        Speculation backs off exponentially while it makes no progress.
        """
        self._stalls = self._stalls + 1 if self._extend() <= 1 else 0
        pending = self._names[len(self.starts) - 1 : -1]
        if self._stalls > _MAX_STALLED_PASSES and self._stalls.bit_count() > 1:
            if self._stalls == _MAX_STALLED_PASSES + 1 and pending:
                log.warning(
                    "a fold does not forget; %d slices follow one another", len(pending)
                )
            pending = pending[:1]
        recent_starts = list(islice(reversed(self.starts.values()), 2))
        predicted = recent_starts[0]
        for index, slice_id in enumerate(pending):
            candidates = (
                [predicted, *recent_starts] if index and pass_num > 2 else [predicted]
            )
            untried = [start for start in candidates if not self._ends(slice_id, start)]
            yield slice_id, [
                start for i, start in enumerate(untried) if start not in untried[:i]
            ]
            predicted = [
                *self._ends(slice_id, predicted),
                self._outcomes[slice_id][0][1],
            ][0]

    def _extend(self) -> int:
        """Resolve further start states from cached outcomes and return how many were added."""
        num_resolved = len(self.starts)
        for prev_id, next_id in pairwise(self._names[num_resolved - 1 :]):
            if not (ends := self._ends(prev_id, self.starts[prev_id])):
                break
            self.starts[next_id] = ends[0]
        return len(self.starts) - num_resolved

    def _ends(self, name: tuple, start: Any) -> list:
        return [
            end
            for cached, end in self._outcomes[name]
            if cached is start or cached == start
        ]


def _estimate_start_states(skewed: Timeline, fold: Fold) -> States:
    """Estimate each slice's start state by folding only the latest preceding row of each kind."""
    group_cols = (*skewed.key, SLICE)
    latest_df = latest_per_key(skewed.sliced, (*group_cols, fold.kind), skewed.order)
    rows_by_slice = defaultdict(list)
    for batch in latest_df.sort(*group_cols, *skewed.order).toArrow().to_batches():
        for slice_id, columns in iter_key_groups(
            batch, group_cols, [fold.kind, *fold.reads]
        ):
            rows_by_slice[slice_id] += zip(*columns)
    starts = {}
    for slice_ids in _group_slices_by_key(rows_by_slice):
        latest_by_kind = {}
        for prev_id, next_id in pairwise(slice_ids):
            for kind, *row in rows_by_slice[prev_id]:
                latest_by_kind.pop(kind, None)
                latest_by_kind[kind] = row
            starts[next_id] = fold.advance(
                None, *map(list, zip(*latest_by_kind.values()))
            )[0]
    return starts


def _compute_end_states(
    skewed: Timeline,
    input_cols: Sequence[str],
    step: Callable,
    get_starts: Callable[[tuple], list | None],
) -> dict[tuple, list]:
    """Fold each slice from each of its start states, if any, and return only the end states."""
    group_cols = (*skewed.key, SLICE)

    def fold_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = {}
        for slice_id, columns in (
            run
            for batch in batches
            for run in iter_key_groups(batch, group_cols, input_cols)
        ):
            if states := ends.get(slice_id) or list(
                map(copy.deepcopy, get_starts(slice_id) or ())
            ):
                ends[slice_id] = [step(state, *columns) for state in states]
        serialized = list(map(cloudpickle.dumps, ends.items()))
        if max(map(len, serialized), default=0) > MAX_STATE_BYTES:
            raise ValueError(
                f"the state of a large key exceeds {MAX_STATE_BYTES} bytes"
            )
        yield pa.record_batch({"end": pa.array(serialized, pa.binary())})

    rows = (
        _sorted(skewed, input_cols).mapInArrow(fold_partition, "end binary").collect()
    )
    return dict(cloudpickle.loads(payload) for (payload,) in rows)


def _group_slices_by_key(slice_ids: Iterable[tuple]) -> Iterable[list[tuple]]:
    """Group slice ids by key, ordered by slice number."""
    slices_by_key = defaultdict(list)
    for name in sorted(slice_ids, key=lambda name: name[-1]):
        slices_by_key[name[:-1]].append(name)
    return slices_by_key.values()


def _sorted(timeline: Timeline, columns: Sequence[str]) -> DataFrame:
    group_cols = (*timeline.key, SLICE)
    sorted_df = timeline.spread(timeline.sliced).sortWithinPartitions(
        *group_cols, *timeline.order
    )
    return sorted_df.select(*dict.fromkeys([*group_cols, *columns]))
