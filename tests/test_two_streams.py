"""Tests for two-stream jobs: overlapping batches, lagging inputs and arrival-order processing."""

import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from gaugeline.functions.time import HOUR
from gaugeline.plans.alerts.danger import danger_alert_job, publish_danger_alerts
from gaugeline.plans.alerts.rules import publish_rule_jumps, rule_jump_alert_job
from gaugeline.plans.custom.processes import (
    publish_danger_changes,
    publish_silence_alarms,
    silent_danger_alarm_job,
)
from gaugeline.plans.index import load_equivalent_sql
from gaugeline.plans.orders.rates import publish_order_quotes
from gaugeline.sources.tables import ORDERS, RATES, READINGS, RULE_UPDATES, THRESHOLDS
from gaugeline.streaming.run import Mode, Run
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.feeds import Inbox
from tests.made_up import BASELINE_START_MS, baseline_rows, to_utc_datetime
from tests.test_resuming import run_with_restarts


def deliver(spark, tmp_path, job, tables, batches, *, drain=False, **options):
    run = Run(str(tmp_path / "job"))
    inboxes = [Inbox(spark, table, tmp_path) for table in tables]
    for batch in batches:
        batch_run = (
            replace(run, mode=Mode.DRAIN) if drain and batch is batches[-1] else run
        )
        job(
            *(inbox.deliver(rows) for inbox, rows in zip(inboxes, batch)),
            batch_run,
            **options,
        )
    return run


def silence_alarms(data_dir):
    """Yield expected alarms by replaying both tables and checking all timers after each row."""
    threshold_rows = (
        pq.read_table(THRESHOLDS.location(data_dir)).drop_null().to_pylist()
    )
    rows = [
        (r.arrival_ms, 1, r.seq, r.sensor_id, r.event_ms, r.celsius)
        for r in brute_force.readings(data_dir)
    ]
    rows += [
        (r["arrival_ms"], 0, r["seq"], r["sensor_id"], r["event_ms"], r["threshold"])
        for r in threshold_rows
    ]
    thresholds = {}
    timers = {}
    max_event_times = [-math.inf, -math.inf]
    valid_rows = sorted(row for row in rows if math.isfinite(row[-1]))
    for _, is_reading, seq, sensor_id, event_ms, value in valid_rows:
        if is_reading:
            cancelled_timer = timers.pop(sensor_id, None)
            if value > thresholds.get(sensor_id, math.inf):
                timers[sensor_id] = seq, "silent", sensor_id, event_ms + 1000
                yield from [(seq, "raised", sensor_id, event_ms)] * (
                    not cancelled_timer
                )
        else:
            thresholds[sensor_id] = value
        max_event_times[is_reading] = max(max_event_times[is_reading], event_ms)
        yield from [
            timers.pop(s)
            for s, t in list(timers.items())
            if min(max_event_times) >= t[3] + 5000
        ]
    yield from timers.values()


def test_handlers_process_rows_in_arrival_order(spark, awkward_dir):
    assert_same_rows(
        silent_danger_alarm_job(spark, awkward_dir), silence_alarms(awkward_dir)
    )


def test_arrival_order_handlers_resume_after_restart(spark, tmp_path, busy_dir):
    run = run_with_restarts(
        spark, tmp_path, publish_silence_alarms, READINGS, THRESHOLDS
    )
    assert_same_rows(run.read(spark, "results"), silence_alarms(busy_dir))


@pytest.mark.parametrize(
    ("job", "query", "settings"),
    [
        (publish_danger_alerts, danger_alert_job, THRESHOLDS),
        (publish_rule_jumps, rule_jump_alert_job, RULE_UPDATES),
    ],
)
def test_batches_with_overlapping_arrival_times(
    spark, tmp_path, busy_dir, job, query, settings
):
    def is_early(reading):
        return reading[-1] < BASELINE_START_MS + (
            30_000 if reading[1] == "sensor_1" else 150_000
        )

    rows = baseline_rows()
    early_rows, remaining_rows = (
        [r for r in rows[READINGS] if is_early(r) == flag] for flag in (True, False)
    )
    run = deliver(
        spark,
        tmp_path,
        job,
        [READINGS, settings],
        [(early_rows, rows[settings]), (remaining_rows, [])],
    )
    assert_same_rows(
        run.read(spark, "alerts"), run_sql(load_equivalent_sql(query), busy_dir)
    )


def test_reading_older_than_retained_thresholds_is_still_evaluated(spark, tmp_path):
    first_batch = [(1, "b", 0, 50.0, 2_000)], [
        (1, "a", 0, 25.0, 0),
        (2, "a", 0, 25.0, 1_500),
    ]
    batches = [first_batch, ([(2, "a", 0, 200.0, 1_000)], [])]
    tables = [READINGS, THRESHOLDS]
    run = deliver(spark, tmp_path, publish_danger_alerts, tables, batches)
    assert_same_rows(run.read(spark, "alerts").select("seq"), [(2,)])


def test_readings_delayed_by_hours_use_point_in_time_thresholds(spark, tmp_path):
    thresholds = [
        (1, "a", 0, 25.0, 0),
        (2, "a", 0, 500.0, HOUR),
        (3, "a", 0, 60.0, 2 * HOUR),
    ]
    delayed_rows = [(2, "a", 0, 100.0, 1), (3, "a", 0, 200.0, HOUR + 1)]
    batches = [([(1, "b", 0, 50.0, 9 * HOUR)], thresholds), (delayed_rows, [])]
    run = deliver(
        spark, tmp_path, publish_danger_alerts, [READINGS, THRESHOLDS], batches
    )
    assert_same_rows(run.read(spark, "alerts").select("seq"), [(2,)])


def test_readings_delayed_by_hours_use_point_in_time_rules(spark, tmp_path):
    rules = [(1, "a", 1.0, 0), (2, "a", 500.0, HOUR), (3, "a", 60.0, 2 * HOUR)]
    delayed_rows = [(3, "a", 0, 100.0, 1), (4, "a", 0, 200.0, HOUR + 1)]
    batches = [
        ([(1, "a", 0, 50.0, 0), (2, "b", 0, 50.0, 9 * HOUR)], rules),
        (delayed_rows, []),
    ]
    run = deliver(
        spark, tmp_path, publish_rule_jumps, [READINGS, RULE_UPDATES], batches
    )
    assert_same_rows(run.read(spark, "alerts"), [(3, "a", 100.0, 50.0)])


def test_out_of_order_reading_is_compared_with_latest_reading_in_state(spark, tmp_path):
    first_batch = [(1, "a", 0, 50.0, 0), (2, "a", 0, 50.0, 2_000)], [
        (1, "a", 1.0, None)
    ]
    batches = [first_batch, ([(3, "a", 0, 200.0, 1_999)], [])]
    run = deliver(
        spark, tmp_path, publish_rule_jumps, [READINGS, RULE_UPDATES], batches
    )
    assert_same_rows(run.read(spark, "alerts"), [(3, "a", 200.0, 150.0)])


def test_thresholds_ahead_in_event_time_do_not_make_readings_late(spark, tmp_path):
    first_batch = [], [(1, "a", 0, 25.0, 0), (2, "b", HOUR, 25.0, 0)]
    batches = [first_batch, ([(1, "a", 1, 200.0, 1)], [])]
    tables = [READINGS, THRESHOLDS]
    run = deliver(spark, tmp_path, publish_danger_changes, tables, batches, drain=True)
    assert_same_rows(run.read(spark, "results"), [("reading", 1, "a", 1, True)])


def test_join_waits_for_lagging_stream_then_evicts_state(spark, tmp_path):
    def make_order(order_id, time_ms):
        return order_id, None, None, None, None, "x", to_utc_datetime(time_ms)

    quote = 1, "x", 7, to_utc_datetime(5)
    batches = [
        ([make_order(1, 0), make_order(2, 2 * HOUR)], [quote]),
        ([make_order(3, 1)], [quote, (2, "x", 8, to_utc_datetime(HOUR + 10_000))]),
        ([make_order(4, 2)], []),
    ]
    run = deliver(spark, tmp_path, publish_order_quotes, [ORDERS, RATES], batches)
    assert_same_rows(
        run.read(spark, "pairs").select("order_id", "rate_seq"), [(1, 1), (3, 1)]
    )
    assert_same_rows(run.read(spark, "late").select("time_ms"), [(2,)])
    assert run.table(spark, "waiting").read().count() == 2
