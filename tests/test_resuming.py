"""Tests that streaming results after restarts and a crash match an uninterrupted run."""

from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest

from gaugeline.functions.columns import MAX_LONG, MIN_LONG
from gaugeline.plans.custom import functions
from gaugeline.plans.ingest import upkeep
from gaugeline.plans.orders import revenue
from gaugeline.plans.rolling import smoothing
from gaugeline.plans.settings import rules
from gaugeline.plans.windows import counts
from gaugeline.sources.tables import (
    ARRIVAL_ORDER,
    CODE_LINES,
    ORDERS,
    RATES,
    READINGS,
    RULE_UPDATES,
    THRESHOLDS,
    TOPIC_RECORDS,
)
from gaugeline.streaming.run import Mode, Run
from tests import brute_force
from tests.compare import assert_same_rows
from tests.feeds import Inbox, delete_last_commit
from tests.made_up import BASELINE_START_MS, baseline_rows

DELIVERY_BOUNDARIES_MS = [
    MIN_LONG,
    BASELINE_START_MS + 61_230,
    BASELINE_START_MS + 124_560,
    MAX_LONG,
]


def three_deliveries(table):
    """Split a table's baseline rows into three batches.

    Sensor feeds share the same time boundaries. Rate batches arrive in reverse order to force
    orders to be repriced.
    """
    rows = baseline_rows()[table]
    if table in (READINGS, THRESHOLDS, RULE_UPDATES):
        return [
            [r for r in rows if low <= (r[-1] or 0) < high]
            for low, high in pairwise(DELIVERY_BOUNDARIES_MS)
        ]
    batches = [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]
    return batches[::-1] if table is RATES else batches


def run_with_restarts(spark, tmp_path, job, *tables):
    """Run the job once per batch, replaying the second batch to simulate crash recovery."""
    run = Run(str(tmp_path / "job"))
    inboxes = [Inbox(spark, table, tmp_path) for table in tables]
    for batch_index, batches in enumerate(zip(*map(three_deliveries, tables))):
        streams = [inbox.deliver(rows) for inbox, rows in zip(inboxes, batches)]
        job(*streams, replace(run, mode=Mode.DRAIN) if batch_index == 2 else run)
        if batch_index == 1:
            delete_last_commit(run)
    return run


TABLE_MAINTENANCE_JOBS = {
    "rule_table_sync": (rules.maintain_rule_table, "rules", RULE_UPDATES),
    "latest_reading_upsert": (upkeep.maintain_latest_readings, "latest", READINGS),
    "stream_converted_revenue": (
        revenue.maintain_country_revenue,
        "totals",
        ORDERS,
        RATES,
    ),
}


@pytest.mark.parametrize(
    ("job", "output", "fold"),
    [
        (smoothing.publish_smoothed, "smoothed", brute_force.smoothed),
        (functions.publish_followers, "results", brute_force.followed),
    ],
)
def test_fold_resumes(spark, tmp_path, busy_dir, job, output, fold):
    run = run_with_restarts(spark, tmp_path, job, READINGS)
    histories = brute_force.readings_by_sensor(busy_dir, ARRIVAL_ORDER).values()
    assert_same_rows(
        run.read(spark, output), [row for history in histories for row in fold(history)]
    )


def test_window_counts_resume(spark, tmp_path, busy_dir):
    run = run_with_restarts(spark, tmp_path, counts.maintain_window_counts, READINGS)
    expected = Counter(
        get_window_key(reading) for reading in brute_force.readings(busy_dir)
    )
    assert_same_rows(
        run.table(spark, "counts").read(), [(*key, n) for key, n in expected.items()]
    )


def test_window_counts_drop_only_late_readings(spark, awkward_dir):
    total_counts = Counter()
    on_time_counts = Counter()
    max_event_ms = MIN_LONG
    for reading in brute_force.readings(awkward_dir):
        window = get_window_key(reading)
        total_counts[window] += 1
        on_time_counts[window] += window[1] + 5000 > max_event_ms
        max_event_ms = max(max_event_ms, reading.event_ms)
    rows = counts.stream_window_counts(spark, awkward_dir).collect()
    actual_counts = Counter({row[:2]: row.n for row in rows})
    assert len(actual_counts) == len(rows)
    assert on_time_counts <= actual_counts <= total_counts


def test_live_firings_resume(spark, tmp_path, busy_dir):
    run = run_with_restarts(spark, tmp_path, counts.publish_live_firings, READINGS)
    assert_same_rows(run.read(spark, "firings"), firings(busy_dir))


def test_live_firings_follow_the_watermark(spark, awkward_dir):
    assert_same_rows(
        counts.live_early_firings(spark, awkward_dir), firings(awkward_dir)
    )


def get_window_key(reading):
    return reading.sensor_id, brute_force.end_of_window(reading.event_ms, 30_000)


def firings(data_dir):
    """Yield the expected window firings by processing readings sequentially.

    All open windows fire whenever the watermark crosses a one-second boundary.
    """
    open_windows, watermark = Counter(), MIN_LONG
    for reading in brute_force.readings(data_dir):
        if get_window_key(reading)[1] > watermark:
            open_windows[get_window_key(reading)] += 1
        previous_watermark = watermark
        watermark = max(watermark, reading.event_ms - 5000)
        if watermark // 1000 > previous_watermark // 1000:
            for (sensor_id, end), n in list(open_windows.items()):
                yield sensor_id, end, watermark, n, end <= watermark
                if end <= watermark:
                    del open_windows[sensor_id, end]
    for (sensor_id, end), n in open_windows.items():
        yield sensor_id, end, end, n, True
