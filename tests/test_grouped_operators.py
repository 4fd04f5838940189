"""Tests for join, group, quantile, graph and routing operators against reference results."""

import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, count, expr, lit, median, spark_partition_id

from gaugeline.operators.callbacks import flat_map, window_apply
from gaugeline.operators.components import connected_components
from gaugeline.operators.frames import from_rows
from gaugeline.operators.groups import split_oversized
from gaugeline.operators.joins import interval_join, window_cogroup, window_join
from gaugeline.operators.lookups import lookup_join
from gaugeline.operators.quantiles import medians
from gaugeline.operators.routing import select_tags, split_tags
from gaugeline.operators.windows import early_counts, add_range_statistics
from tests.compare import assert_same_rows

SCHEMA = "key string, time bigint, value double"


@pytest.fixture(scope="module")
def events(spark):
    """Return events with a hot key, a sparse key, nulls, and positive and negative timestamps."""
    rng = random.Random(2)
    keys = ["crowded"] * 10 + ["sparse", None]
    rows = [
        (rng.choice(keys), rng.randrange(-40, 40), rng.randrange(9) / 2)
        for _ in range(900)
    ]
    return from_rows(spark, [*rows, ("crowded", None, 1.0)], SCHEMA)


def reference_join_pairs(events, condition):
    rows = events.dropna().collect()
    return [
        (a.seq, b.seq) for a in rows for b in rows if a.key == b.key and condition(a, b)
    ]


def select_seq_pairs(joined_df):
    return joined_df.selectExpr("left.seq AS first", "right.seq AS second")


@pytest.mark.parametrize(("lower", "upper"), [(-5, 5), (0, 0), (3, 12)])
def test_interval_join(events, lower, upper):
    joined_df = interval_join(events, events, ["key"], "time", lower, upper)
    expected = reference_join_pairs(
        events, lambda a, b: lower <= b.time - a.time <= upper
    )
    assert_same_rows(select_seq_pairs(joined_df), expected)


def test_window_join(events):
    joined_df = window_join(events, events, ["key"], "time", 25)
    expected = reference_join_pairs(events, lambda a, b: a.time // 25 == b.time // 25)
    assert_same_rows(select_seq_pairs(joined_df), expected)


def test_window_join_distributes_skewed_window_across_partitions(events):
    skewed_df = events.where("key = 'crowded'").withColumn("time", lit(0))
    counts_df = (
        window_join(skewed_df, skewed_df, ["key"], "time", 25)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


def test_cogroup_keeps_windows_with_an_empty_side(spark):
    left = from_rows(spark, [("a", 0, 1.0), ("a", 10, 1.0)], SCHEMA)
    right = from_rows(spark, [("a", 19, 1.0), ("a", 20, 1.0)], SCHEMA)
    counts_df = window_cogroup(left, right, ["key"], "time", 10).agg(
        count("left"), count("right")
    )
    assert_same_rows(counts_df, [("a", 10, 1, 0), ("a", 20, 1, 1), ("a", 30, 0, 1)])


def test_invalid_parameters_are_rejected(events):
    with pytest.raises(ValueError, match="is empty"):
        interval_join(events, events, ["key"], "time", 1, 0)
    with pytest.raises(ValueError, match="do not divide"):
        early_counts(events, ["key"], "time", lit(1), 30, 7)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, events, how):
    lookup_df = from_rows(
        spark, [("crowded", "x"), ("unused", "y")], "key string, label string"
    )
    lookup_df = lookup_df.drop("seq")
    assert_same_rows(
        lookup_join(events, lookup_df, ["key"], how), events.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("reach", [0, 6])
def test_add_range_statistics(events, reach):
    non_null_df = events.dropna()
    rows = non_null_df.collect()
    anchors_df = non_null_df.where("seq % 9 = 0").select("key", "time", "seq")
    expected = []
    for anchor in anchors_df.collect():
        values = [
            r.value
            for r in rows
            if r.key == anchor.key and abs(r.time - anchor.time) <= reach
        ]
        expected.append((*anchor, len(values), min(values), max(values), sum(values)))
    assert_same_rows(
        add_range_statistics(anchors_df, non_null_df, ["key"], "time", "value", reach),
        expected,
    )


def test_medians_ignore_nulls(events):
    df = events.selectExpr("key", "value", "CAST(time AS double)")
    expected = df.groupBy("key").agg(count("*"), median("value"), median("time"))
    assert_same_rows(medians(df, ["key"], ["value", "time"]), expected.collect())


def test_split_oversized_isolates_hot_keys(events):
    regular_df, oversized_df = split_oversized(events, ["key"])
    assert_same_rows(oversized_df, events.where("key = 'crowded'"))
    assert_same_rows(regular_df, events.where("key IS DISTINCT FROM 'crowded'"))


def test_window_apply_passes_complete_sorted_windows(events, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def compute_mean(window, columns):
        assert (
            columns["time"] == sorted(columns["time"])
            and columns["time"][-1] < window[-1]
        )
        yield (statistics.fmean(columns["value"]),)

    result = window_apply(
        events, ["key"], ("time", "seq"), 25, compute_mean, "mean double"
    )
    windows = events.dropna(subset="time").groupBy(
        "key", expr("floor(time / 25) * 25 + 25")
    )
    assert_same_rows(result, windows.avg("value").collect())


def test_flat_map_preserves_nulls_and_large_integers(spark):
    df = from_rows(
        spark, [("a", 1, 0.0), (None, 2**62 + 1, 2.0), ("c", None, 1.0)], SCHEMA
    )
    result = flat_map(
        df, lambda r: [(r.key, r.time)] * int(r.value), "key string, time bigint"
    )
    assert_same_rows(result, [(None, 2**62 + 1), (None, 2**62 + 1), ("c", None)])


@pytest.mark.parametrize("max_nodes_per_task", [2, 10**6])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, max_nodes_per_task
):
    chain = random.Random(4).sample(range(100), 100)
    edges = [*pairwise(chain), *((leaf, 250) for leaf in range(200, 250)), (300, 300)]
    labels_df = connected_components(
        from_rows(spark, edges, "a bigint, b bigint").drop("seq"),
        max_nodes_per_task=max_nodes_per_task,
    )
    nodes = [*range(100), *range(200, 251), 300]
    assert_same_rows(labels_df, [(node, node // 100 * 100) for node in nodes])


def test_routing_tags_by_first_match_and_selects_by_any_tag(spark):
    df = from_rows(spark, [("a", 0, 1.0), ("a", 0, 5.0), ("a", 0, None)], SCHEMA)
    value = col("value")
    tagged_df = split_tags(
        df, [(value < 2, ["tiny", "small"]), (value < 9, ["small"])], ["other"]
    )
    assert_same_rows(
        select_tags(tagged_df, "tiny", "small").select("seq"), [(0,), (1,)]
    )
    assert_same_rows(
        select_tags(tagged_df, "tiny", "other").select("seq"), [(0,), (2,)]
    )
    assert select_tags(tagged_df).isEmpty()
