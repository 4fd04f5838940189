"""Test that each named query with a SQL equivalent returns the same rows on edge-case input."""

import pytest

from gaugeline.plans.index import load_equivalent_sql, named_queries
from gaugeline.sources.tables import CODE_LINES, READINGS
from tests.compare import assert_same_rows, run_sql
from tests.made_up import BASELINE_START_MS, add_row_numbers, write_tables

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if load_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, awkward_dir, name):
    query = QUERIES_WITH_SQL[name]
    expected = run_sql(load_equivalent_sql(query), awkward_dir)
    assert expected.num_rows
    assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "average_temperature_job",
        "combined_alert_feed",
        "csv_order_load_job",
        "incremental_minute_rollup",
        "merge_order_files",
        "orders_at_historic_rates",
        "watermark_delay_tradeoff",
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name):
    query = QUERIES_WITH_SQL[name]
    empty_dir = write_tables(tmp_path)
    assert_same_rows(
        query(spark, empty_dir), run_sql(load_equivalent_sql(query), empty_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "arrival_batches_job",
        "average_temperature_job",
        "stream_fleet_summary",
        "stream_sensor_sessions",
        "stream_sliding_average",
    ],
)
def test_streaming_queries_distinguish_extreme_timestamps(spark, tmp_path, name):
    times_ns = [(BASELINE_START_MS + ms) * 10**6 for ms in (0, 3_600_000)]
    times = [-(2**62), -(10**14), BASELINE_START_MS, 2 * 10**15 - 1, *times_ns]
    rows = [
        ("a", ms + step, 0.1 * step, ms + step)
        for ms in times
        for step in (0, 2, 20_000, 50_001)
    ]
    query = QUERIES_WITH_SQL[name]
    data_dir = write_tables(tmp_path, {READINGS: add_row_numbers(rows)})
    assert_same_rows(
        query(spark, data_dir), run_sql(load_equivalent_sql(query), data_dir)
    )


def test_file_replay_preserves_leading_byte_order_mark(spark, tmp_path):
    data_dir = write_tables(tmp_path, {CODE_LINES: [(1, "\ufeffa|1")]})
    assert_same_rows(
        QUERIES_WITH_SQL["code_line_ingest_job"](spark, data_dir),
        [("\ufeffa", 1, "EFBBBF61")],
    )
