"""Tests that sliced timelines and folds match a single sequential pass per key."""

import random
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, first, lag, last, struct

from gaugeline.functions.columns import MAX_LONG, MIN_LONG
from gaugeline.operators import running, smoothing
from gaugeline.operators.callbacks import rolling_reduce
from gaugeline.operators.changes import filter_large_changes
from gaugeline.operators.counting import nested_running_sums
from gaugeline.operators.frames import from_rows
from gaugeline.operators.sampling import MIN_PIECE_ROWS_SETTING
from gaugeline.operators.timeline import SLICE, Timeline
from gaugeline.operators.versions import (
    latest_per_key,
    temporal_join,
    temporal_snapshot,
    versions_valid_from,
)
from tests.compare import assert_same_rows

ORDER = ("time", "seq")
SCHEMA = "key string, time bigint, value double"


@pytest.fixture(scope="module")
def series(spark):
    """Return data with two hot keys (one null), tied and null times, and long null-value runs."""
    rng = random.Random(1)
    keys = ["large"] * 6 + [None] * 4 + ["a", "b"]
    times = [rng.choice([None, 7, 7, rng.randrange(-500, 500)]) for _ in range(1500)]
    values = (None if time == 7 else rng.choice([None, rng.random()]) for time in times)
    return from_rows(
        spark, [(rng.choice(keys), *row) for row in zip(times, values)], SCHEMA
    )


@pytest.fixture
def tiny_slices(configure):
    configure(MIN_PIECE_ROWS_SETTING, 2)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.mark.parametrize("key", [("key",), ()])
def test_running_aggregates_match_window_functions(series, tiny_slices, key):
    timeline = Timeline.of(series, key, ORDER)
    assert timeline.sliced.select(SLICE).distinct().count() > 100
    result = timeline.scan(
        previous=running.previous("value"),
        latest=running.latest("value"),
        following=running.following("value"),
        max_before=running.max_before("value"),
        so_far=running.running_sum("seq"),
        total=running.key_total("seq"),
        recent=running.recent("seq", 6),
    )
    window = Window.partitionBy(*key).orderBy(*ORDER)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    expected = {
        "previous": last("value", True).over(window.rowsBetween(start, -1)),
        "latest": last("value", True).over(window),
        "following": first("value", True).over(window.rowsBetween(1, end)),
        "max_before": F.max("value").over(window.rowsBetween(start, -1)),
        "so_far": F.sum("seq").over(window),
        "total": F.sum("seq").over(window.rowsBetween(start, end)),
        "recent": array_compact(
            array(*(lag("seq", n).over(window) for n in range(1, 7)))
        ),
    }
    assert_same_rows(result.rows, series.withColumns(expected))


def test_nested_running_sums_match_window_functions(series, tiny_slices):
    df = series.withColumn("member", expr("nullif(seq % 5, 0)"))
    timeline = Timeline.of(df, ["key"], ORDER)
    result = nested_running_sums(timeline, "seq", {"own": ["member"], "all": []})
    levels = {"own": ["key", "member"], "all": ["key"]}
    sums = {
        n: F.sum("seq").over(Window.partitionBy(k).orderBy(*ORDER))
        for n, k in levels.items()
    }
    assert_same_rows(result, df.withColumns(sums))


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    df = spark.range(60_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id) AS key", "0 AS time"
    )
    slice_sizes_df = (
        Timeline.of(df, ["key"], ORDER).sliced.groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 10


@pytest.mark.parametrize(
    ("function", "forgets"),
    [
        (lambda acc, value: value if value > 0.2 else acc, True),
        (lambda acc, value: value - acc, False),
    ],
)
def test_fold_is_always_exact_and_runs_in_parallel_when_state_converges(
    series, configure, caplog, function, forgets
):
    configure(MIN_PIECE_ROWS_SETTING, 40)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = series.withColumn("value", expr("seq * 37 % 100 / 100"))
    timeline = Timeline.of(df, ["key"], ORDER)
    result = rolling_reduce(timeline, "value", function, output="result", keep=["seq"])

    expected = []
    for _, group in groupby(df.sort("key", *ORDER).collect(), lambda row: row.key):
        seqs, values = zip(*((row.seq, row.value) for row in group))
        expected += zip(seqs, accumulate(values, function))
    assert_same_rows(result, expected)
    assert ("does not forget" not in caplog.text) == forgets


def test_fold_over_structs(spark):
    def min_by_value(acc, row):
        return min(acc, row, key=lambda x: x["value"])

    df = from_rows(spark, [("a", 1, 5.0), ("a", 2, 3.0), ("a", 3, 4.0)], SCHEMA)
    timeline = Timeline.of(
        df.withColumn("row", struct("time", "value")), ["key"], ORDER
    )
    result = rolling_reduce(
        timeline, "row", min_by_value, output="lowest", keep=["seq"]
    )
    assert_same_rows(result.select("seq", "lowest.time"), [(0, 1), (1, 2), (2, 2)])


def test_smoothing_is_independent_of_slicing(series, configure, tiny_slices):
    df = series.fillna({"time": -(2**62), "value": -999.0})
    sliced = Timeline.of(df, ["key"], ["seq"])
    configure(MIN_PIECE_ROWS_SETTING, 10**6)
    unsliced = Timeline.of(df, ["key"], ["seq"])
    assert sliced.is_split is not None and unsliced.is_split is None

    def smooth(timeline):
        return smoothing.rolling_smooth(
            timeline, time="time", value="value", keep=["seq"]
        )

    def sum_errors(timeline):
        return (
            smoothing.compute_smoothing_errors(timeline, "value", [0.1, 1.0])
            .groupBy("key")
            .sum()
        )

    assert_same_rows(smooth(sliced), smooth(unsliced))
    assert_same_rows(sum_errors(sliced), sum_errors(unsliced))


TIMES = (
    st.integers(MIN_LONG, MAX_LONG)
    | st.integers(-3, 3)
    | st.sampled_from([MIN_LONG, MAX_LONG])
)


@given(
    start=st.none() | st.tuples(TIMES, st.floats(-100, 100)),
    pattern=st.lists(TIMES, min_size=1, max_size=4),
    length=st.integers(2, 150),
    cut=st.floats(0, 1),
)
def test_slice_summary_reproduces_exact_smoothed_timestamp(start, pattern, length, cut):
    times = (pattern * length)[:length]
    values = [float(n % 7) for n in range(length)]
    split = 1 + int(cut * (length - 2))
    fold = smoothing.EwmaFold("time", "value")
    summary = fold.summarize(
        fold.summarize(None, times[:split], values[:split]),
        times[split:],
        values[split:],
    )
    (time, value), _ = fold.advance(start, times, values)
    assert fold.skip(start, summary) == (time, pytest.approx(value))


@given(
    times=st.lists(TIMES, min_size=1, max_size=5),
    values=st.lists(
        st.floats(-1e300, 1e300).filter(lambda x: abs(x) > 1e-9), min_size=1
    ),
    length=st.integers(1, 2000),
)
def test_vectorized_smoothing_exactly_matches_sequential_loop(times, values, length):
    times = (times * length)[:length]
    values = (values * length)[:length]
    _, results = smoothing.EwmaFold("time", "value").advance(None, times, values)
    assert results[0].tolist() == list(
        accumulate(times, lambda a, b: int(Fraction(a + b, 2)))
    )
    assert results[1].tolist() == list(accumulate(values, lambda a, b: (a + b) / 2))


def test_filter_large_changes_uses_exclusive_threshold_and_ignores_nan(spark):
    values = [5.0, 10.0, 15.1, float("nan")]
    timeline = Timeline.of(
        from_rows(spark, [("a", 0, v) for v in values], SCHEMA), ["key"], ORDER
    )
    assert_same_rows(filter_large_changes(timeline, "value", 5.0).select("seq"), [(2,)])
    assert_same_rows(
        filter_large_changes(timeline, "value", 5.0, initial=-1.0).select("seq"),
        [(0,), (2,)],
    )


def test_temporal_snapshots_and_version_pruning(spark):
    rows = [
        ("a", None, 1.0),
        ("a", 5, 2.0),
        ("a", 5, 3.0),
        ("a", 6, 4.0),
        ("b", 6, 5.0),
    ]
    history_df = from_rows(spark, rows, SCHEMA)
    assert_same_rows(
        temporal_snapshot(history_df, ["key"], ORDER, 4).select("value"), [(1.0,)]
    )
    assert_same_rows(
        temporal_snapshot(history_df, ["key"], ORDER, 5).select("value"), [(3.0,)]
    )
    assert_same_rows(
        versions_valid_from(history_df, ["key"], ORDER, 5), history_df.where("seq >= 2")
    )
    assert latest_per_key(history_df.limit(0), (), ORDER).isEmpty()


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_temporal_join_with_and_without_broadcast(series, max_broadcast_bytes):
    facts_df = series.drop("value")
    history_df = series.where("seq % 10 = 0")
    result = temporal_join(
        facts_df,
        history_df,
        ["key"],
        ORDER,
        ORDER,
        ["value"],
        max_broadcast_bytes=max_broadcast_bytes,
    )
    versions = (
        history_df.dropna(subset=["key", "time"])
        .sort(*ORDER, ascending=False)
        .collect()
    )

    def get_value_as_of(fact):
        candidates = (
            v for v in versions if v.key == fact.key and fact.time is not None
        )
        return next(
            (version.value for version in candidates if version.time <= fact.time), None
        )

    assert_same_rows(
        result, [(*fact, get_value_as_of(fact)) for fact in facts_df.collect()]
    )
