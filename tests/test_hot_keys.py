"""Tests that skewed data (a hot sensor, duplicate lines, a large group) is spread across tasks."""

import random
from itertools import accumulate, groupby
from operator import add, xor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from gaugeline.operators import folds
from gaugeline.operators.callbacks import FoldSummarizer, rolling_reduce
from gaugeline.operators.frames import from_rows
from gaugeline.operators.sampling import MIN_PIECE_ROWS_SETTING
from gaugeline.operators.timeline import SLICE, Timeline
from gaugeline.plans.alerts.triage import group_by_shared_jumps, notifications
from gaugeline.plans.codes.pairs import publish_code_pairs
from gaugeline.plans.custom.functions import custom_reduce_slew_limit
from gaugeline.plans.custom.processes import custom_co_process_danger_changes
from gaugeline.plans.index import load_equivalent_sql
from gaugeline.sources.lines import stream_lines
from gaugeline.sources.tables import READINGS, THRESHOLDS
from gaugeline.streaming.run import Run
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.feeds import delete_last_commit
from tests.made_up import add_row_numbers, write_tables

NUM_ROWS = 2_000


def max_rows_per_task(df):
    counts = df.groupBy(spark_partition_id()).count().collect()
    return max((count for _, count in counts), default=0)


@pytest.fixture(autouse=True)
def many_small_tasks(configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1024)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)


@pytest.fixture
def passes(monkeypatch):
    """Record the row count of the largest partition in each fold pass."""
    max_partition_sizes, original = [], folds._sorted

    def sorted_spy(timeline, columns):
        max_partition_sizes.append(max_rows_per_task(original(timeline, columns)))
        return original(timeline, columns)

    monkeypatch.setattr(folds, "_sorted", sorted_spy)
    return max_partition_sizes


@pytest.fixture(scope="module")
def flapping_dir(tmp_path_factory):
    """Write one sensor that alternates between two temperatures and has a single threshold."""
    rng = random.Random(5)
    times = sorted(rng.sample(range(2_000_000), NUM_ROWS))
    readings = [
        ("a", ms, 60 + 10 * (n % 2) + rng.random(), ms) for n, ms in enumerate(times)
    ]
    tables = {READINGS: add_row_numbers(readings), THRESHOLDS: [(1, "a", 0, 18.0, 0)]}
    return write_tables(tmp_path_factory.mktemp("flapping"), tables)


def test_co_process_with_single_threshold_update(spark, flapping_dir, passes):
    query = custom_co_process_danger_changes
    assert_same_rows(
        query(spark, flapping_dir), run_sql(load_equivalent_sql(query), flapping_dir)
    )
    assert len(passes) == 3 and max(passes) < NUM_ROWS / 3


@pytest.mark.parametrize("quiet_ms", [0, 30_000, 250_000])
def test_notifications_throttle_frequent_jumps(spark, flapping_dir, passes, quiet_ms):
    expected = []
    for jump in brute_force.readings(flapping_dir)[1:]:
        if expected and jump.event_ms < expected[-1][2] + quiet_ms:
            expected[-1][3] += 1
        else:
            expected.append([jump.seq, "a", jump.event_ms, 0])
    assert_same_rows(
        notifications(READINGS.read(spark, flapping_dir), quiet_ms=quiet_ms), expected
    )
    assert len(passes) == 2 and max(passes) < NUM_ROWS / 3


def test_slew_limiter_with_non_converging_state(spark, flapping_dir, passes):
    expected = brute_force.followed(brute_force.readings(flapping_dir))
    assert_same_rows(custom_reduce_slew_limit(spark, flapping_dir), expected)
    assert max(passes) < NUM_ROWS / 3


@pytest.mark.parametrize("function", [max, xor])
def test_fold_with_recurring_state_converges_in_few_passes(
    spark, configure, passes, function
):
    configure(MIN_PIECE_ROWS_SETTING, 16)
    values = [3, *random.Random(9).choices([0, 1], k=NUM_ROWS)]
    timeline = Timeline.of(from_rows(spark, zip(values), "n bigint"), (), ["seq"])
    assert timeline.sliced.select(SLICE).distinct().count() > 100
    result = rolling_reduce(timeline, "n", function, output="result", keep=["seq"])
    assert_same_rows(result, enumerate(accumulate(values, function)))
    assert len(passes) < 8


def test_summarizer_computes_running_sum_in_two_passes(spark, passes):
    df = from_rows(
        spark, [("ab"[n % 2], n % 7) for n in range(NUM_ROWS)], "key string, n bigint"
    )
    timeline = Timeline.of(df, ["key"], ["seq"])
    assert timeline.sliced.select("key", SLICE).distinct().count() >= 16
    summarizer = FoldSummarizer(
        lambda acc, xs: (acc or 0) + sum(xs), lambda a, b: (a or 0) + b
    )
    sums_df = rolling_reduce(
        timeline, "n", add, output="sum", keep=["seq"], shortcut=summarizer
    )
    expected = []
    for _, group in groupby(df.sort("key", "seq").collect(), lambda row: row.key):
        seqs, _, values = zip(*group)
        expected += zip(seqs, accumulate(values))
    assert_same_rows(sums_df, expected)
    assert len(passes) == 2


def test_large_sensor_group_is_distributed_across_tasks(spark):
    readings_df = spark.range(2 * NUM_ROWS).selectExpr(
        "id AS seq",
        "string(id div 2) AS sensor_id",
        "id % 2 AS event_ms",
        "id % 2 * 9D AS temperature",
    )
    groups_df = group_by_shared_jumps(readings_df)
    assert_same_rows(
        groups_df.select("group_id", "group_size").distinct(), [("0", NUM_ROWS)]
    )
    assert max_rows_per_task(groups_df) < NUM_ROWS / 3


def test_duplicate_lines_get_unique_seqs_and_span_tasks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 100)
    run = Run(str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text in {"1.txt": "a|5\n" * 200 + "b|5\n", "2.txt": "b|6\n"}.items():
        (input_dir / name).write_text(text)
        publish_code_pairs(stream_lines(spark, str(input_dir)), run)
        delete_last_commit(run)
    pairs_df = (
        run.read(spark, "pairs")
        .where("join_kind = 'window'")
        .select("left_seq", "right_seq")
    )
    groups = range(1, 201), range(201, 203)
    assert_same_rows(
        pairs_df, [(a, b) for group in groups for a in group for b in group]
    )
    assert (
        pairs_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 200**2 / 4
    )
