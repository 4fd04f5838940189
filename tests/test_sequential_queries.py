"""Tests for fold-based and iterative queries against plain Python loops on edge-case data."""

import statistics
from itertools import pairwise

import pytest

from gaugeline.operators.groups import MAX_GROUP_ROWS_SETTING
from gaugeline.plans.custom.functions import (
    custom_reduce_slew_limit,
    stream_reduce_slew_limit,
)
from gaugeline.plans.defaults import HISTORY_END_MS
from gaugeline.plans.learning.baselines import clipped_sensor_baselines
from gaugeline.plans.learning.clusters import build_sensor_profiles
from gaugeline.plans.learning.tuning import tune_smoothing_weight
from gaugeline.plans.rolling.smoothing import (
    history_smoothed_readings,
    rolling_smoother_job,
    stream_warm_start_smoother,
)
from gaugeline.sources.tables import ARRIVAL_ORDER, EVENT_ORDER, READINGS
from tests.brute_force import readings_by_sensor, followed, smoothed
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "order", "fold"),
    [
        (history_smoothed_readings, EVENT_ORDER, smoothed),
        (rolling_smoother_job, ARRIVAL_ORDER, smoothed),
        (custom_reduce_slew_limit, EVENT_ORDER, followed),
        (stream_reduce_slew_limit, ARRIVAL_ORDER, followed),
    ],
)
def test_fold_matches_sequential_reference(spark, awkward_dir, query, order, fold):
    expected = [
        row
        for rows in readings_by_sensor(awkward_dir, order).values()
        for row in fold(rows)
    ]
    assert_same_rows(query(spark, awkward_dir), expected)


def test_warm_start_continues_from_history(spark, awkward_dir):
    expected = []
    for rows in readings_by_sensor(awkward_dir, ARRIVAL_ORDER).values():
        history = [row for row in rows if row.arrival_ms < HISTORY_END_MS]
        streamed = [row for row in rows if row.arrival_ms >= HISTORY_END_MS]
        expected += list(smoothed(history + streamed))[len(history) :]
    assert_same_rows(stream_warm_start_smoother(spark, awkward_dir), expected)


def test_tuned_smoothing_weights_minimize_mae(spark, awkward_dir):
    def compute_mae(values, weight):
        level, errors = values[0], []
        for value in values[1:]:
            errors.append(abs(value - level))
            level = weight * value + (1 - weight) * level
        return statistics.fmean(errors)

    expected = []
    for sensor_id, rows in readings_by_sensor(awkward_dir).items():
        if len(rows) >= 10:
            values = [row.temperature for row in rows]
            errors = {
                step / 10: compute_mae(values, step / 10) for step in range(1, 11)
            }
            best_weight = min(
                w for w, error in errors.items() if error - min(errors.values()) <= 1e-9
            )
            expected.append(
                (sensor_id, len(rows), best_weight, errors[best_weight], errors[0.5])
            )
    assert_same_rows(tune_smoothing_weight(spark, awkward_dir), expected)


@pytest.mark.parametrize("max_group_rows", [500, 10**6])
def test_sigma_clipped_baselines(spark, configure, awkward_dir, max_group_rows):
    configure(MAX_GROUP_ROWS_SETTING, max_group_rows)
    expected = []
    for sensor_id, rows in readings_by_sensor(awkward_dir).items():
        values, iterations = [row.temperature for row in rows], 0
        while True:
            mean, stddev = statistics.fmean(values), statistics.pstdev(values)
            inliers = [
                value for value in values if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if inliers == values:
                break
            values, iterations = inliers, iterations + 1
        expected.append((sensor_id, len(rows), len(values), iterations, mean, stddev))
    assert_same_rows(clipped_sensor_baselines(spark, awkward_dir), expected)


def test_profiles_are_exact_medians(spark, awkward_dir):
    expected = [
        (
            sensor_id,
            statistics.median(row.temperature for row in rows),
            statistics.median(
                abs(b.temperature - a.temperature) for a, b in pairwise(rows)
            ),
        )
        for sensor_id, rows in readings_by_sensor(awkward_dir).items()
        if len(rows) >= 10
    ]
    assert_same_rows(build_sensor_profiles(READINGS.read(spark, awkward_dir)), expected)
