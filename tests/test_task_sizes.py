"""Tests that per-task input size and memory use stay bounded as the input grows."""

import pytest
from pyspark.sql.functions import count, median

from gaugeline import session
from gaugeline.operators import quantiles, sampling
from gaugeline.plans.custom import functions
from gaugeline.plans.index import load_equivalent_sql
from gaugeline.plans.ingest.routing import COLD_TAGS, HOT_TAGS, route_readings_by_tag
from gaugeline.plans.rolling.counts import running_counts
from gaugeline.plans.rolling.smoothing import smooth_readings
from gaugeline.sources.tables import READINGS
from gaugeline.streaming.run import Run
from tests.compare import assert_same_rows, run_sql
from tests.test_hot_keys import max_rows_per_task

NUM_ROWS = 8_000


@pytest.fixture
def readings(spark):
    """Return skewed readings with unique temperatures, a third of them from one sensor."""
    return spark.range(NUM_ROWS).selectExpr(
        "id AS seq",
        "concat('sensor_', if(id % 3 = 0, 1, id % 401)) AS sensor_id",
        "id * 37 % 5000 AS event_ms",
        "30 + id / 100D AS temperature",
        "id AS arrival_ms",
    )


@pytest.fixture
def tiny_sorts(monkeypatch):
    monkeypatch.setattr(sampling, "TASK_ROWS", 100)


@pytest.fixture
def tiny_shuffles(monkeypatch, configure):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    for conf_key in session.SMALL_SHUFFLE_LIMITS:
        monkeypatch.setitem(session.SMALL_SHUFFLE_LIMITS, conf_key, 10_000)


def assert_matches_sql(query, spark, data_dir):
    assert_same_rows(
        query(spark, data_dir), run_sql(load_equivalent_sql(query), data_dir)
    )


def test_routing_allows_one_concurrent_writer_per_tag(spark, busy_dir, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_wait_for = Run._wait_for

    def wait_for_spy(*args):
        original_wait_for(*args)
        writer_limits.append(int(spark.conf.get(conf_key)))

    monkeypatch.setattr(Run, "_wait_for", wait_for_spy)
    assert_matches_sql(route_readings_by_tag, spark, busy_dir)
    assert min(writer_limits) > len(COLD_TAGS + HOT_TAGS)
    assert spark.conf.get(conf_key, None) is None


def test_window_cogroup_inputs_are_not_cached(spark, busy_dir, monkeypatch, capsys):
    original_flagged_by_each = functions.flagged_by_each

    def flagged_by_each_spy(window, *input_dfs):
        for df in input_dfs:
            df.explain()
        return original_flagged_by_each(window, *input_dfs)

    monkeypatch.setattr(functions, "flagged_by_each", flagged_by_each_spy)
    assert_matches_sql(functions.threshold_backtest_cogroup_job, spark, busy_dir)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "InMemoryRelation" not in plans


@pytest.mark.parametrize(
    ("size", "expected"), [("1g", "4096"), ("64MB", "4096"), ("2k", "2k")]
)
def test_size_settings_are_capped_then_restored(spark, configure, size, expected):
    conf_key = "spark.sql.files.maxPartitionBytes"
    configure(conf_key, size)
    with session.tuned(
        spark, session.get_capped_size_settings(spark, {conf_key: 4096})
    ):
        assert spark.conf.get(conf_key) == expected
    assert spark.conf.get(conf_key) == size


def test_high_cardinality_groupby_uses_more_tasks_than_session_default(
    readings, tiny_shuffles
):
    counts_df = session.materialize_in_small_tasks(
        readings.groupBy("temperature").count()
    )
    assert (
        counts_df.count() == NUM_ROWS and max_rows_per_task(counts_df) < NUM_ROWS / 10
    )


def test_running_counts_are_sorted_in_small_tasks(readings, tiny_sorts):
    counts_df = running_counts(readings)
    assert max_rows_per_task(counts_df) < NUM_ROWS / 8
    expected_df = readings.selectExpr(
        "seq",
        "row_number() OVER (PARTITION BY sensor_id ORDER BY event_ms, seq)",
        "row_number() OVER (PARTITION BY int(substr(sensor_id, 8)) % 4 ORDER BY event_ms, seq)",
    )
    assert_same_rows(
        counts_df.select("seq", "key_count", "bucket_count"), expected_df.collect()
    )


def test_smoothing_is_sorted_in_small_tasks(readings, monkeypatch):
    expected = smooth_readings(readings).collect()
    monkeypatch.setattr(sampling, "TASK_ROWS", 100)
    smoothed_df = smooth_readings(readings)
    assert max_rows_per_task(smoothed_df) < NUM_ROWS / 8
    assert_same_rows(smoothed_df, expected)


def test_medians_are_counted_and_ranked_in_small_tasks(
    readings, tiny_shuffles, tiny_sorts, monkeypatch
):
    task_sizes, original_scan = [], quantiles.scan

    def scan_spy(histogram_df, *args, **kwargs):
        ranked_df = original_scan(histogram_df, *args, **kwargs)
        task_sizes.extend(
            [
                max_rows_per_task(histogram_df),
                max_rows_per_task(ranked_df.where("known_so_far > 0")),
            ]
        )
        return ranked_df

    monkeypatch.setattr(quantiles, "scan", scan_spy)
    expected_df = readings.groupBy("sensor_id").agg(count("*"), median("temperature"))
    result_df = quantiles.medians(readings, ["sensor_id"], ["temperature"])
    assert_same_rows(result_df, expected_df.collect())
    assert max(task_sizes) < NUM_ROWS / 8
