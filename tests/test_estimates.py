"""Tests that sketch-based approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from gaugeline.functions.time import DAY, HOUR
from gaugeline.plans.quality.estimates import (
    approx_active_sensors,
    approx_arrival_delay,
    approx_chatty_sensors,
    approx_temperature_quantiles,
)
from gaugeline.sources.tables import READINGS, TOPIC_RECORDS
from tests import made_up
from tests.brute_force import all_readings, readings_by_sensor, end_of_window, readings


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case rows plus one hour whose cardinality forces sketches to approximate."""
    now = made_up.BASELINE_START_MS
    ids = [f"sensor_{n}" for n in range(30_000)] + ["sensor_1"] * 20_000
    ids += ["just_chatty"] * 1_200 + ["almost_chatty"] * 520
    rows = [
        (sensor_id, now - i * 7919 % 60_000, i % 997 / 10, now)
        for i, sensor_id in enumerate(ids)
    ]
    tables = {READINGS: made_up.add_row_numbers(rows)}
    return made_up.write_tables(
        tmp_path_factory.mktemp("crowded"), tables, made_up.edge_case_rows()
    )


def assert_near_quantile(estimate, values, quantile, rank_error):
    values = sorted(values)
    below = bisect_left(values, estimate)
    at_or_below = bisect_right(values, estimate)
    assert below < at_or_below
    assert (
        below / len(values) <= quantile + rank_error
        and at_or_below / len(values) >= quantile - rank_error
    )


def assert_near_count(estimate, exact):
    assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_temperature_quantiles(spark, crowded_dir):
    sensors = readings_by_sensor(crowded_dir)
    result = approx_temperature_quantiles(spark, crowded_dir).collect()
    assert {row.sensor_id: row.n for row in result} == {
        s: len(r) for s, r in sensors.items()
    }
    for row in result:
        values = [reading.temperature for reading in sensors[row.sensor_id]]
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_near_quantile(estimate, values, quantile, 0.01)


def test_arrival_delay(spark, crowded_dir):
    delays = defaultdict(list)
    for row in all_readings(crowded_dir):
        if row.event_ms is not None:
            delays[end_of_window(row.arrival_ms, HOUR)].append(
                row.arrival_ms - row.event_ms
            )
    result = approx_arrival_delay(spark, crowded_dir).collect()
    assert {row[:3] for row in result} == {
        (end, len(d), max(d)) for end, d in delays.items()
    }
    for row in result:
        for estimate, quantile in [
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ]:
            assert_near_quantile(estimate, delays[row.hour_end_ms], quantile, 0.001)


def test_active_sensors(spark, crowded_dir):
    windows = defaultdict(list)
    for row in readings(crowded_dir):
        for size in (HOUR, DAY):
            windows[size, end_of_window(row.event_ms, size)].append(row.sensor_id)
    result = approx_active_sensors(spark, crowded_dir).collect()
    assert {row[:3] for row in result} == {
        (*window, len(ids)) for window, ids in windows.items()
    }
    for row in result:
        assert_near_count(row.n_sensors, len(set(windows[row[:2]])))


def test_chatty_sensors(spark, crowded_dir):
    rows = [row for row in all_readings(crowded_dir) if row.sensor_id is not None]
    totals = Counter(end_of_window(row.arrival_ms, HOUR) for row in rows)
    counts = Counter(
        (end_of_window(row.arrival_ms, HOUR), row.sensor_id) for row in rows
    )
    heavy_hitters = {
        row[:2]: row for row in approx_chatty_sensors(spark, crowded_dir).collect()
    }
    assert {
        key for key, n in counts.items() if n >= 0.02 * totals[key[0]]
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert row.n_total == totals[row.hour_end_ms]
        assert counts[key] >= 0.01 * row.n_total >= abs(row.n_estimate - counts[key])
    assert "just_chatty" in {sensor_id for _, sensor_id in heavy_hitters}
