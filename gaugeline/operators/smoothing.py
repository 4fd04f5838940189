"""Exponential smoothing (EWMA) over each key's full history."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.functions.columns import MIN_LONG
from gaugeline.operators.folds import Step, SummableFold, run_fold
from gaugeline.operators.timeline import Timeline

# After this many halvings, any two 64-bit timestamps converge to within one millisecond.
_LOOKBACK_ROWS = 64

_SmoothingState = tuple[int, float]


def rolling_smooth(
    timeline: Timeline, *, time: str, value: str, keep: Sequence[str]
) -> DataFrame:
    """Average each row's `time` and `value` with the previous result for its key.

    Returns the columns in `keep`, `smooth_ms` (truncated toward zero) and `smooth_<value>`. Each
    key's first row is unchanged. This is an EWMA with smoothing factor 0.5, not a running mean.
    """
    return run_fold(timeline, EwmaFold(time, value), keep)


def smooth_values(timeline: Timeline, *, value: str, keep: Sequence[str]) -> DataFrame:
    """Apply the same smoothing as `rolling_smooth` to the value column only."""
    return run_fold(timeline, _ValueEwmaFold(value), keep)


def compute_smoothing_errors(
    timeline: Timeline, value: str, weights: Sequence[float]
) -> DataFrame:
    """Compute the absolute one-step-ahead forecast error of `value` per row and smoothing weight.

    Returns the key and `error_<i>` for the i-th weight. Errors are zero for each key's first row.
    """
    return run_fold(timeline, _ForecastErrorFold(value, weights), timeline.key)


def _ewma_values(initial: float | None, values: np.ndarray) -> np.ndarray:
    """Compute the EWMA as a cumulative sum by scaling the n-th term by `2**n`.

    Power-of-two scaling is exact, so the results match those of a sequential loop.
    """
    results = values.copy()
    max_abs = max(np.abs(values).max(), abs(initial or 0.0))
    chunk_size = max(1, min(900, 1020 - np.frexp(max_abs)[1]))
    for offset in range(initial is None, len(values), chunk_size):
        exponents = np.arange(min(chunk_size, len(values) - offset), dtype=np.int32)
        terms = np.ldexp(values[offset : offset + chunk_size], exponents)
        terms[0] += results[offset - 1] if offset else initial
        results[offset : offset + chunk_size] = np.ldexp(terms.cumsum(), -1 - exponents)
    return results


def _ewma_times(times: np.ndarray, reset_indices: np.ndarray | list[int]) -> np.ndarray:
    """Average each timestamp with the previous result, restarting at each of `reset_indices`.

    Iterating from a lower bound converges to within one millisecond of every result. The remaining
    millisecond is resolved like a carry bit: each row sets, clears or propagates it.
    """
    min_time = int(times.min())
    max_time = int(times.max())
    indices = np.arange(len(times))

    def refine(estimates: np.ndarray) -> np.ndarray:
        previous = np.roll(estimates, 1)
        midpoints = (previous & times) + ((previous ^ times) >> 1)
        if min_time < 0:
            midpoints += (midpoints < 0) & (previous ^ times)
        midpoints[reset_indices] = times[reset_indices]
        return midpoints

    lower = np.full(len(times), min_time)
    for _ in range((max_time - min_time).bit_length() + 1):
        lower = refine(lower)
    without_carry = refine(lower) - lower
    with_carry = refine(lower + (lower < max_time)) - lower
    carry_indices = np.maximum.accumulate(
        indices * ((without_carry == with_carry) | (without_carry == 1))
    )
    return lower + without_carry[carry_indices]


def _last_ewma_time(initial: int, times: list[int]) -> int:
    return int(_ewma_times(np.array([initial, *times]), [0])[-1])


class _ValueEwmaFold(SummableFold):
    """EWMA fold whose state is the smoothed value. A summary holds a slice's trailing values, its
    first value, and the decay and offset that advance the initial state up to the trailing values.
    """

    def __init__(self, value: str) -> None:
        self.reads = (value,)
        self.adds = f"smooth_{value} double"

    def advance(self, state: float | None, values: Sequence[float]) -> Step:
        results = _ewma_values(state, np.asarray(values, float))
        return float(results[-1]), (results,)

    def advance_batch(
        self, states: list, spans: Sequence[slice], values: pa.Array
    ) -> Step:
        value_array = np.asarray(values, float)
        results = np.concatenate(
            [_ewma_values(s, value_array[span]) for s, span in zip(states, spans)]
        )
        return float(results[-1]), (results,)

    def summarize(self, summary: tuple | None, values: list[float]) -> tuple:
        tail, first, decay, offset = summary or ([], values[0], 1.0, 0.0)
        tail = tail + values
        if older := tail[:-_LOOKBACK_ROWS]:
            decay = decay * 0.5 ** len(older)
            offset = self.advance(offset, older)[0]
        return tail[-_LOOKBACK_ROWS:], first, decay, offset

    def skip(self, state: float | None, summary: tuple) -> float:
        tail, first, decay, offset = summary
        return self.advance(decay * (first if state is None else state) + offset, tail)[
            0
        ]


class _EwmaSummary(NamedTuple):
    """Slice summary for `EwmaFold`.

    Smoothing the slice's leading `times` yields one of two adjacent timestamps, regardless of the
    initial state. `ends` maps each to the smoothed timestamp at the end of the slice.
    """

    times: list[int]
    ends: dict[int, int]
    values: tuple


class EwmaFold(SummableFold):
    """Fold that implements `rolling_smooth`. Its state is the smoothed time and value."""

    def __init__(self, time: str, value: str) -> None:
        self._values = _ValueEwmaFold(value)
        self.reads = (time, value)
        self.adds = f"smooth_ms bigint, {self._values.adds}"

    def advance(
        self, state: _SmoothingState | None, times: list[int], values: list[float]
    ) -> Step:
        return self.advance_batch(
            [state], [slice(0, len(times))], pa.array(times), pa.array(values)
        )

    def advance_batch(
        self, states: list, spans: Sequence[slice], times: pa.Array, values: pa.Array
    ) -> Step:
        timestamps = np.array(times, np.int64)
        start_indices = np.array([span.start for span in spans])
        for state, start in zip(states, start_indices):
            if state:
                timestamps[start] = _last_ewma_time(state[0], [timestamps[start]])
        timestamps = _ewma_times(timestamps, start_indices)
        value, smoothed = self._values.advance_batch(
            [s and s[1] for s in states], spans, values
        )
        return (int(timestamps[-1]), value), (timestamps, *smoothed)

    def summarize(
        self, summary: _EwmaSummary | None, times: list[int], values: list[float]
    ) -> _EwmaSummary:
        head, ends, value_summary = summary or ([], {}, None)
        head, rest = (
            head + times[: _LOOKBACK_ROWS - len(head)],
            times[_LOOKBACK_ROWS - len(head) :],
        )
        if rest and not ends:
            lower_bound = _last_ewma_time(MIN_LONG, head)
            ends = {lower_bound: lower_bound, lower_bound + 1: lower_bound + 1}
        ends = {start: _last_ewma_time(end, rest) for start, end in ends.items()}
        return _EwmaSummary(head, ends, self._values.summarize(value_summary, values))

    def skip(
        self, state: _SmoothingState | None, summary: _EwmaSummary
    ) -> _SmoothingState:
        time, value = state or (summary.times[0], None)
        time = _last_ewma_time(time, summary.times)
        time = summary.ends[time] if summary.ends else time
        return time, self._values.skip(value, summary.values)


class _ForecastErrorFold(SummableFold):
    """Fold that computes absolute forecast errors for several smoothing weights.

    The state is one level per weight; a summary is `(first value, decays, offsets)`.
    """

    def __init__(self, value: str, weights: Sequence[float]) -> None:
        self.reads = (value,)
        self.adds = ", ".join(f"error_{i} double" for i in range(len(weights)))
        self._weights = np.array(weights)

    def advance(self, state: np.ndarray | None, values: list[float]) -> Step:
        levels = self._levels(values[0] if state is None else state, values)
        errors = np.abs(levels[:-1].T - values)
        return levels[-1], errors.tolist()

    def summarize(self, summary: tuple | None, values: list[float]) -> tuple:
        first, decays, offsets = summary or (values[0], 1.0, 0.0)
        decays = decays * (1 - self._weights) ** len(values)
        return first, decays, self._levels(offsets, values)[-1].copy()

    def skip(self, state: np.ndarray | None, summary: tuple) -> np.ndarray:
        first, decays, offsets = summary
        return decays * (first if state is None else state) + offsets

    def _levels(self, initial: float | np.ndarray, values: list[float]) -> np.ndarray:
        """Compute the levels before each value and after the last, using recursive doubling."""
        levels = np.outer([0.0, *values], self._weights)
        levels[0] = initial
        lag, decays = 1, 1 - self._weights
        while lag < len(levels):
            levels[lag:] += decays * levels[:-lag]
            lag, decays = 2 * lag, decays * decays
        return levels
