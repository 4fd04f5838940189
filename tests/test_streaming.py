"""Tests for streaming across micro-batches: buffering, state eviction, side outputs, failures."""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import groupby
from operator import attrgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, lit

from gaugeline.operators.joins import interval_join, window_join
from gaugeline.plans.alerts.danger import publish_danger_alerts
from gaugeline.plans.alerts.expiry import publish_expiring_jumps
from gaugeline.plans.alerts.jumps import publish_reordered_jumps
from gaugeline.plans.alerts.rules import publish_rule_jumps
from gaugeline.plans.codes.pairs import publish_code_pairs
from gaugeline.plans.custom.processes import publish_heat_alarms
from gaugeline.plans.rolling.counts import publish_bucket_counts
from gaugeline.plans.windows.averages import publish_averages
from gaugeline.plans.windows.batches import (
    publish_wall_clock_bundles,
    wall_clock_batches,
    wall_clock_bundle_job,
)
from gaugeline.plans.windows.counts import publish_early_counts, publish_live_firings
from gaugeline.plans.windows.sessions import publish_sessions
from gaugeline.sources.tables import (
    CODE_LINES,
    READINGS,
    RULE_UPDATES,
    SENSOR_KEY,
    THRESHOLDS,
)
from gaugeline.streaming.deliveries import for_each_delivery
from gaugeline.streaming.event_time import with_event_time
from gaugeline.streaming.run import DrainedError, Mode, Run
from tests import brute_force
from tests.compare import assert_same_rows
from tests.feeds import Inbox


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "job"))


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, READINGS, tmp_path)


def reading(seq, sensor_id, event_ms, temperature=50.0, arrival_ms=None):
    return (
        seq,
        sensor_id,
        event_ms,
        temperature,
        event_ms if arrival_ms is None else arrival_ms,
    )


def test_window_waits_for_watermark_and_is_published_once(spark, run, inbox):
    publish_averages(inbox.deliver([reading(1, "a", 100), reading(2, "a", 5_999)]), run)
    publish_averages(
        inbox.deliver([reading(3, "a", 999, 68.0), reading(4, "b", 6_000)]), run
    )
    assert_same_rows(run.read(spark, "averages"), [("a", 1_000, 15.0)])

    publish_averages(
        inbox.deliver([reading(5, "a", 500, 999.0)]), replace(run, mode=Mode.DRAIN)
    )
    expected = [("a", 1_000, 15.0), ("a", 6_000, 10.0), ("b", 7_000, 10.0)]
    assert_same_rows(run.read(spark, "averages"), expected)


@pytest.mark.parametrize(
    ("job", "output"), [(publish_averages, "averages"), (publish_sessions, "sessions")]
)
def test_windows_close_at_extreme_event_times(spark, run, inbox, job, output):
    event_times = [-(10**14), 17 * 10**17, 17 * 10**17 + 3_600 * 10**9]
    job(
        inbox.deliver([reading(seq, "a", ms) for seq, ms in enumerate(event_times)]),
        run,
    )
    assert run.read(spark, output).count() == 2


@pytest.mark.parametrize("job", [publish_early_counts, publish_live_firings])
def test_readings_for_closed_window_go_to_late_output(spark, run, inbox, job):
    job(inbox.deliver([reading(1, "a", 36_000)]), run)
    job(inbox.deliver([reading(2, "a", 29_999), reading(3, "a", 30_000)]), run)
    assert_same_rows(run.read(spark, "late").select("seq"), [(2,)])


def test_draining_rate_limited_source_processes_all_rows(spark, run, inbox):
    inbox.deliver([reading(1, "a", 0)])
    stream = inbox.deliver([reading(2, "a", 1, 68.0)], maxFilesPerTrigger="1")
    publish_averages(stream, replace(run, mode=Mode.DRAIN))
    assert_same_rows(run.read(spark, "averages"), [("a", 1_000, 15.0)])


def test_window_emits_early_counts_and_evicts_state_on_close(spark, run, inbox):
    publish_early_counts(
        inbox.deliver([reading(1, "a", 0), reading(2, "a", 7_000)]), run
    )
    assert_same_rows(
        run.read(spark, "counts").select("eval_ms", "n"), [(1_000, 1), (2_000, 1)]
    )

    publish_early_counts(
        inbox.deliver([reading(3, "a", 10), reading(4, "b", 35_000)]), run
    )
    expected = [(1_000 * s, 1 if s <= 2 else 2 if s <= 7 else 3) for s in range(1, 31)]
    assert_same_rows(run.read(spark, "counts").select("eval_ms", "n"), expected)
    assert_same_rows(run.table(spark, "open").read(), [("b", 35_000, 1)])


def test_expired_sensor_is_logged_and_evicted_and_late_row_goes_to_late_output(
    spark, run, inbox
):
    publish_expiring_jumps(
        inbox.deliver([reading(1, "a", 0), reading(2, "b", 2_001)]), run
    )
    assert_same_rows(run.read(spark, "expiries"), [("a", 1_000)])
    assert_same_rows(run.table(spark, "waiting").read().select("sensor_id"), [("b",)])

    drain_run = replace(run, mode=Mode.DRAIN)
    rows = [reading(3, "a", 1_000, 99.0), reading(4, "b", 1_001, 60.0)]
    publish_expiring_jumps(inbox.deliver(rows), drain_run)
    assert_same_rows(run.read(spark, "late").select("seq"), [(3,)])
    assert_same_rows(run.read(spark, "alerts").select("seq", "diff"), [(2, 10.0)])

    with pytest.raises(StreamingQueryException, match="has been drained"):
        publish_expiring_jumps(inbox.deliver([reading(5, "a", 9_000)]), drain_run)
    with pytest.raises(DrainedError):
        publish_expiring_jumps(inbox.deliver([]), run)


def test_idle_sensor_buffer_is_flushed_when_other_sensors_advance_watermark(
    spark, run, inbox
):
    publish_reordered_jumps(inbox.deliver([reading(1, "quiet", 0)]), run)
    assert run.read(spark, "alerts").isEmpty()
    rows = [reading(2, "other", 5_001, 0.0), reading(3, "slow", 0, arrival_ms=5_001)]
    publish_reordered_jumps(inbox.deliver(rows), run)
    assert_same_rows(run.read(spark, "alerts").select("seq"), [(1,)])
    assert_same_rows(run.read(spark, "late").select("seq"), [(3,)])


def test_timer_fires_without_new_rows_for_its_key(spark, run, inbox):
    publish_heat_alarms(
        inbox.deliver([reading(1, "a", 0, 51.0), reading(2, "b", 15_000)]), run
    )
    assert run.read(spark, "results").isEmpty()
    publish_heat_alarms(inbox.deliver([reading(3, "b", 15_001)]), run)
    assert_same_rows(run.read(spark, "results"), [(1, "a", 0, 10_000)])


def test_rules_apply_from_effective_time_and_persist_while_stream_is_idle(
    spark, tmp_path, run, inbox
):
    rule_inbox = Inbox(spark, RULE_UPDATES, tmp_path)
    updates = [(1, "a", 1.0, None), (2, "a", 0.0, 3_000)]
    publish_rule_jumps(inbox.deliver([]), rule_inbox.deliver(updates), run)
    publish_rule_jumps(
        inbox.deliver([reading(1, "a", 1_000, 60.0)]), rule_inbox.deliver([]), run
    )
    rows = [reading(2, "a", 2_000, 62.0), reading(3, "a", 3_000, 64.0)]
    publish_rule_jumps(inbox.deliver(rows), rule_inbox.deliver([]), run)
    assert_same_rows(run.read(spark, "alerts"), [(2, "a", 62.0, 2.0)])


def test_danger_job_passes_through_all_readings(spark, tmp_path, run, inbox):
    rows = [reading(1, "a", 0, 86.0), (2, None, None, None, 1)]
    threshold_stream = Inbox(spark, THRESHOLDS, tmp_path).deliver(
        [(1, "a", None, 25.0, 0)]
    )
    publish_danger_alerts(inbox.deliver(rows), threshold_stream, run)
    assert_same_rows(run.read(spark, "alerts"), [(1, "a", 0, 30.0, "danger")])
    assert_same_rows(run.read(spark, "readings"), rows)


def test_code_join_evicts_lines_that_can_no_longer_match(spark, tmp_path, run):
    rows = [(1, "a|0"), (2, "a|1"), (3, "b|3610001"), (4, "no time")]
    publish_code_pairs(Inbox(spark, CODE_LINES, tmp_path).deliver(rows), run)
    assert_same_rows(run.table(spark, "waiting").read().select("seq"), [(2,), (3,)])
    assert_same_rows(run.read(spark, "quarantine"), [(4, "no time")])


def test_counts_survive_rescaling_and_each_commit_is_logged(
    spark, configure, caplog, run, inbox
):
    caplog.set_level(logging.INFO, "gaugeline")
    publish_bucket_counts(inbox.deliver([reading(1, "sensor_1", 0, 51.0)]), run)
    configure("spark.sql.shuffle.partitions", 7)
    publish_bucket_counts(inbox.deliver([reading(2, "sensor_9", 0, 51.0)]), run)
    assert_same_rows(run.read(spark, "counts"), [(1, 1, 1), (2, 1, 2)])
    assert (
        sum("saved the outputs and state" in message for message in caplog.messages)
        == 2
    )


@pytest.mark.parametrize("failures", [3, 4])
def test_partially_written_batch_is_retried_three_times(spark, run, inbox, failures):
    attempts = []

    def process_batch(batch):
        attempts.append(batch.number)
        df = batch["readings"].select("seq")
        batch.append("copies", df)
        assertion_col = assert_true((col("seq") < 0) | lit(len(attempts) > failures))
        batch.carry("seen", batch.resume("seen", df).where(assertion_col.isNull()))

    inputs = {"readings": inbox.deliver([reading(1, "a", 0)])}
    retrying_run = replace(run, retries=3, retry_pause_s=0.01)
    if failures > retrying_run.retries:
        with pytest.raises(StreamingQueryException):
            for_each_delivery(inputs, retrying_run, process_batch)
        assert run.table(spark, "seen").latest_version() is None
    else:
        for_each_delivery(inputs, retrying_run, process_batch)
        assert_same_rows(run.table(spark, "seen").read(), [(1,)])
    assert attempts == [0] * 4
    assert_same_rows(run.read(spark, "copies"), [(1,)])


def test_live_job_processes_new_files_until_stopped(spark, run, inbox):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 60
        while not Path(run.path(f"checkpoint/commits/{batch_id}")).exists():
            assert time.monotonic() < deadline
            time.sleep(0.05)

    live_run = replace(run, mode=Mode.LIVE, interval_s=0.1)
    stream = inbox.deliver([reading(1, "sensor_1", 0, 51.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(publish_bucket_counts, stream, live_run)
        try:
            wait_for_commit(0)
            inbox.deliver([reading(2, "sensor_1", 1, 51.0)])
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert_same_rows(run.read(spark, "counts"), [(1, 1, 1), (2, 1, 2)])


@pytest.mark.parametrize(
    ("join", "bounds", "expected"),
    [
        (interval_join, (0, 1_000), [(1, 1), (1, 2), (1, 3), (2, 2), (3, 2), (3, 3)]),
        (window_join, (1_000,), [(1, 1), (1, 3), (2, 2), (3, 1), (3, 3)]),
    ],
)
def test_stream_stream_joins_match_rows_across_batches(
    spark, run, inbox, join, bounds, expected
):
    for rows in ([reading(1, "a", 0), reading(2, "a", 1_000)], [reading(3, "a", 999)]):
        watermarked_stream = with_event_time(inbox.deliver(rows), "event_ms", 5_000)
        joined_df = join(
            watermarked_stream, watermarked_stream, SENSOR_KEY, "event_ms", *bounds
        )
        run.append(
            joined_df.selectExpr("left.seq AS earlier", "right.seq AS later"), "pairs"
        )
    assert_same_rows(run.read(spark, "pairs"), expected)


def test_wall_clock_batches(spark, awkward_dir):
    started_ms = time.time_ns() // 10**6
    result_df = wall_clock_batches(spark, awkward_dir)
    expected = [
        (r.seq, r.sensor_id, r.celsius) for r in brute_force.readings(awkward_dir)
    ]
    assert_same_rows(result_df.select("seq", "sensor_id", "celsius"), expected)
    for processed_ms, end_ms in (
        result_df.select("processed_ms", "window_end_ms").distinct().collect()
    ):
        assert started_ms <= processed_ms <= time.time_ns() // 10**6
        assert end_ms == brute_force.end_of_window(processed_ms, 5_000)


def test_wall_clock_bundles(spark, busy_dir):
    started_ms = time.time_ns() // 10**6
    result_df = wall_clock_bundle_job(spark, busy_dir)
    expected = [(*r[:3], r.celsius) for r in brute_force.readings(busy_dir)]
    assert_same_rows(result_df.select(result_df.columns[:4]), expected)
    rows = result_df.sort("sensor_id", "seq").collect()
    assert rows == sorted(rows, key=attrgetter("sensor_id", "window_end_ms"))
    for _, group in groupby(rows, attrgetter("sensor_id", "window_end_ms")):
        first, *_ = bundle = list(group)
        assert (
            started_ms
            <= first.window_end_ms
            <= first.emitted_ms
            <= time.time_ns() // 10**6
        )
        expected_metadata = [
            (len(bundle), i + 1, first.emitted_ms) for i in range(len(bundle))
        ]
        assert [row[-3:] for row in bundle] == expected_metadata


def test_live_bundle_is_published_while_input_is_idle(spark, run, inbox):
    live_run = replace(run, mode=Mode.LIVE, interval_s=0.1)
    deadline = time.monotonic() + 60
    stream = inbox.deliver([reading(1, "sensor_4", 0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(publish_wall_clock_bundles, stream, live_run, size_ms=500)
        try:
            while run.read(spark, "bundles", "sensor_no int").collect() != [(4,)]:
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_console_runs_persist_nothing_and_leave_session_unchanged(
    spark, tmp_path, inbox, capsys
):
    original_conf = spark.conf.getAll
    stream = inbox.deliver([reading(1, "a", 0, 51.0)])
    for job in (publish_averages, publish_bucket_counts):
        job(stream, Run(str(tmp_path / job.__name__), Mode.DRAIN, console=True))
    assert "|seq|bucket|bucket_count|" in capsys.readouterr().out
    assert not [*tmp_path.rglob("averages"), *tmp_path.rglob("counts")]
    assert spark.conf.getAll == original_conf and not spark.streams.active

    persistent_run = Run(str(tmp_path / publish_bucket_counts.__name__))
    publish_bucket_counts(stream, persistent_run)
    assert persistent_run.read(spark, "counts").count() == 1
