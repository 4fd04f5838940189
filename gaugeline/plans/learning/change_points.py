"""Change point detection: sustained shifts in a sensor's level, as opposed to transient spikes.

A rolling median preserves the exact position of a step and filters out any excursion shorter than
half its window. A change point is a reading at which that median makes its largest step in the
neighbourhood, provided that the medians of the windows before and after it are far enough apart.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, first

from gaugeline.functions.sensors import abs_change
from gaugeline.functions.sketches import quantile_estimates
from gaugeline.operators.folds import Step, SummableFold, run_fold
from gaugeline.operators.running import previous
from gaugeline.operators.timeline import Timeline
from gaugeline.operators.versions import asof_join
from gaugeline.plans.alerts.jumps import JUMP_LIMIT
from gaugeline.session import materialize
from gaugeline.sources.tables import EVENT_ORDER, READINGS, SENSOR_KEY, usable_readings

_Columns = Sequence[list]


def find_change_points(
    readings: DataFrame, *, min_shift: float = JUMP_LIMIT, max_spike_length: int = 7
) -> DataFrame:
    """Return the readings that start a sustained level shift of more than `min_shift`.

    Detection requires `2 * max_spike_length + 1` readings on each side, so a shift at the very
    start or end of a sensor's history is not reported.
    """
    timeline = Timeline.of(usable_readings(readings), SENSOR_KEY, EVENT_ORDER)
    changes = run_fold(
        timeline, _ChangePointFold(min_shift, max_spike_length), keep=SENSOR_KEY
    )
    return changes.where("change IS NOT NULL").select(*SENSOR_KEY, "change.*")


def level_segments(
    readings: DataFrame, *, min_shift: float = JUMP_LIMIT, max_spike_length: int = 7
) -> DataFrame:
    """Split each sensor's history at its change points; every reading belongs to one segment.

    `level` is the segment's approximate median, `shift` is the signed change that started it (null
    for the first segment), and `n_passing_jumps` counts the transient jumps within it.
    """
    change_points = find_change_points(
        readings, min_shift=min_shift, max_spike_length=max_spike_length
    )
    segmented_df = asof_join(
        usable_readings(readings),
        materialize(change_points).withColumn("segment_ms", col("event_ms")),
        SENSOR_KEY,
        EVENT_ORDER,
        EVENT_ORDER,
        ["segment_ms", "shift"],
        before=previous("temperature"),
    ).rows
    not_at_boundary = expr("event_ms IS DISTINCT FROM segment_ms")
    is_jump = abs_change("temperature", "before") > min_shift
    segments = segmented_df.groupBy(*SENSOR_KEY, "segment_ms").agg(
        F.min("event_ms").alias("start_ms"),
        F.max("event_ms").alias("end_ms"),
        count("*").alias("n"),
        *quantile_estimates("temperature", {"level": 0.5}, rank_error=0.001),
        first("shift").alias("shift"),
        count_if(not_at_boundary & is_jump).alias("n_passing_jumps"),
    )
    return segments.drop("segment_ms")


class _ChangePointFold(SummableFold):
    """Emits each change point on the reading that confirms it; state buffers recent readings."""

    reads = (*EVENT_ORDER, "temperature")
    adds = "change struct<event_ms: bigint, seq: bigint, shift: double>"

    def __init__(self, min_shift: float, half_width: int) -> None:
        self._min_shift = min_shift
        self._reach = half_width
        self._width = 2 * half_width + 1

    def advance(self, state: _Columns | None, *columns: list) -> Step:
        times, seqs, values = self._extended(state, columns)
        changes = [None] * len(values)
        if len(values) >= 2 * self._width:
            for index, shift in self._shifts(np.array(values)):
                changes[index + self._width - 1] = (times[index], seqs[index], shift)
        return self.skip(state, columns), (changes[-len(columns[0]) :],)

    def summarize(self, summary: _Columns | None, *columns: list) -> _Columns:
        return self.skip(summary, columns)

    def skip(self, state: _Columns | None, summary: _Columns) -> _Columns:
        return [
            column[1 - 2 * self._width :] for column in self._extended(state, summary)
        ]

    @staticmethod
    def _extended(state: _Columns | None, columns: _Columns) -> _Columns:
        return [old + new for old, new in zip(state, columns)] if state else columns

    def _shifts(self, values: np.ndarray) -> list[tuple[int, float]]:
        """Return the index and signed size of each shift that has a full window on both sides."""
        width = self._width
        medians = np.sort(sliding_window_view(values, width))[:, self._reach]
        shifts = medians[width:] - medians[:-width]
        (candidates,) = np.nonzero(np.abs(shifts) > self._min_shift)
        steps = sliding_window_view(np.diff(medians), width)[candidates] * np.sign(
            shifts[candidates, None]
        )
        peaks = candidates[steps.argmax(axis=1) == self._reach]
        return list(zip((peaks + width).tolist(), shifts[peaks].tolist()))


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's history at sustained level shifts of more than 5 degrees."""
    return level_segments(READINGS.read(spark, data_dir))
