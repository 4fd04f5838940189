"""Jump alert triage: context statistics, repeat suppression and grouping of correlated sensors.

In this module, a jump is a change of more than `limit` from the sensor's previous reading in event
time. A sensor's first reading is never a jump.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from gaugeline.functions.columns import MAX_LONG
from gaugeline.functions.time import HOUR, SECOND, window_end
from gaugeline.operators.components import connected_components
from gaugeline.operators.folds import Step, SummableFold, run_fold
from gaugeline.operators.lookups import lookup_join
from gaugeline.operators.timeline import Timeline
from gaugeline.operators.windows import add_range_statistics
from gaugeline.plans.alerts.jumps import JUMP_LIMIT, jumps_per_sensor
from gaugeline.session import materialize
from gaugeline.sources.tables import EVENT_ORDER, READINGS, SENSOR_KEY, usable_readings


def jumps_in_context(
    readings: DataFrame, *, limit: float = JUMP_LIMIT, reach_ms: int = 5 * SECOND
) -> DataFrame:
    """Enrich each jump with statistics for its sensor's readings within +/- `reach_ms`."""
    jumps = materialize(_detect_jumps(readings, limit))
    valid_readings = usable_readings(readings)
    return add_range_statistics(
        jumps, valid_readings, SENSOR_KEY, "event_ms", "temperature", reach_ms
    ).selectExpr(
        *jumps.columns,
        "n AS n_context",
        "least AS min_temperature",
        "greatest AS max_temperature",
        "total / n AS avg_temperature",
    )


def notifications(
    readings: DataFrame, *, limit: float = JUMP_LIMIT, quiet_ms: int = 30 * SECOND
) -> DataFrame:
    """Throttle notifications with a per-sensor cooldown of `quiet_ms`, counting suppressed jumps."""
    jumps_by_time = _detect_jumps(readings, limit).groupBy(*SENSOR_KEY, "event_ms")
    jump_counts = materialize(
        jumps_by_time.agg(F.min("seq").alias("seq"), count("*").alias("n"))
    )
    timeline = Timeline.of(jump_counts, SENSOR_KEY, ["event_ms"])
    assigned_jumps = run_fold(
        timeline, _AlertThrottleFold(quiet_ms), keep=[*SENSOR_KEY, "n"]
    )
    return assigned_jumps.groupBy("seq", *SENSOR_KEY, "event_ms").agg(
        (F.sum("n") - 1).alias("n_suppressed")
    )


def rank_alerting_sensors(
    readings: DataFrame, *, limit: float = JUMP_LIMIT, top: int = 10
) -> DataFrame:
    """Rank the `top` sensors in each hour by jump count, breaking ties by ascending sensor ID."""
    hour_end = window_end("event_ms", HOUR).alias("hour_end_ms")
    jump_counts = (
        _detect_jumps(readings, limit)
        .groupBy(hour_end, *SENSOR_KEY)
        .agg(count("*").alias("n_jumps"))
    )
    # Spark applies the rank limit within each task first, so it never shuffles a full hour to one task.
    rank_window = Window.partitionBy("hour_end_ms").orderBy(
        desc("n_jumps"), *SENSOR_KEY
    )
    rank = row_number().over(rank_window).alias("rank_no")
    return jump_counts.select("hour_end_ms", rank, *SENSOR_KEY, "n_jumps").where(
        col("rank_no") <= top
    )


def group_by_shared_jumps(
    readings: DataFrame, *, limit: float = JUMP_LIMIT, size_ms: int = SECOND
) -> DataFrame:
    """Group sensors into connected components, linking those that jump in the same window.

    Each sensor is linked only to the smallest sensor ID in its window. This yields the same
    components as linking all pairs, with one edge per jump.
    """
    window_end_col = window_end("event_ms", size_ms).alias("window_end_ms")
    sensor_windows = materialize(
        _detect_jumps(readings, limit).select(*SENSOR_KEY, window_end_col).distinct()
    )
    hubs = sensor_windows.groupBy("window_end_ms").agg(F.min("sensor_id").alias("hub"))
    edges = lookup_join(sensor_windows, hubs, ["window_end_ms"]).select(
        *SENSOR_KEY, "hub"
    )
    members = connected_components(edges).toDF(*SENSOR_KEY, "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_id"]).select(
        *SENSOR_KEY, "group_id", "group_size"
    )


def _detect_jumps(readings: DataFrame, limit: float) -> DataFrame:
    return jumps_per_sensor(readings, limit=limit, initial=None).select(
        "seq", *SENSOR_KEY, "event_ms"
    )


class _AlertThrottleFold(SummableFold):
    """Fold that replaces each jump's `(event_ms, seq)` with that of the notification it belongs to.

    Depending on the incoming state, a slice's first notification can be any jump up to and
    including the first one at least `quiet_ms` after the slice starts. The summary stores the
    timestamps of these candidates and the last notification that each would lead to.
    """

    reads = EVENT_ORDER
    adds = "event_ms bigint, seq bigint"

    def __init__(self, quiet_ms: int) -> None:
        self._quiet_ms = quiet_ms

    def advance(
        self, state: tuple[int, int] | None, times: list[int], seqs: list[int]
    ) -> Step:
        last_notification, assignments = state, []
        for jump in zip(times, seqs):
            if (
                last_notification is None
                or jump[0] >= last_notification[0] + self._quiet_ms
            ):
                last_notification = jump
            assignments.append(last_notification)
        return last_notification, tuple(zip(*assignments))

    def summarize(
        self, summary: tuple | None, times: list[int], seqs: list[int]
    ) -> tuple:
        jumps = np.column_stack([times, seqs])
        candidate_times, end_states = summary or (jumps[:0, 0], jumps[:0])
        last_idx = self._next_after(jumps[:, 0], jumps[:, 0])
        last_idx = np.where(last_idx < len(jumps), last_idx, np.arange(len(jumps)))
        for _ in range(len(jumps).bit_length()):
            last_idx = last_idx[last_idx]

        next_idx = self._next_after(jumps[:, 0], end_states[:, 0])
        end_states[next_idx < len(jumps)] = jumps[
            last_idx[next_idx[next_idx < len(jumps)]]
        ]
        candidate_times = np.append(candidate_times, times)
        end_states = np.concatenate([end_states, jumps[last_idx]])
        max_candidates = self._next_after(candidate_times, candidate_times[0]) + 1
        return (
            candidate_times[:max_candidates].copy(),
            end_states[:max_candidates].copy(),
        )

    def skip(self, state: tuple[int, int] | None, summary: tuple) -> tuple[int, int]:
        candidate_times, end_states = summary
        candidate_idx = (
            0 if state is None else self._next_after(candidate_times, state[0])
        )
        return (
            tuple(end_states[candidate_idx].tolist())
            if candidate_idx < len(candidate_times)
            else state
        )

    def _next_after(
        self, times: np.ndarray, notification_ms: np.ndarray | int
    ) -> np.ndarray:
        """Return the index of the first timestamp in `times` after each notification's cooldown."""
        last_suppressed_ms = np.minimum(
            notification_ms, MAX_LONG - self._quiet_ms
        ) + max(self._quiet_ms - 1, 0)
        return np.searchsorted(times, last_suppressed_ms, "right")


def jump_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each jump with statistics for its sensor's readings within five seconds of it."""
    return jumps_in_context(READINGS.read(spark, data_dir))


def suppress_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one notification per sensor in any 30 seconds, with the suppressed count."""
    return notifications(READINGS.read(spark, data_dir))


def top_alerting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the most jumps in each hour."""
    return rank_alerting_sensors(READINGS.read(spark, data_dir))


def co_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of sensors linked by jumps in the same second, suggesting a common cause."""
    return group_by_shared_jumps(READINGS.read(spark, data_dir))
