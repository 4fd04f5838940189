"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from gaugeline.operators.sampling import MIN_PIECE_ROWS_SETTING
from gaugeline.operators.timeline import SLICE, Timeline
from gaugeline.plans.alerts.danger import episodes_of_danger
from gaugeline.plans.index import named_queries
from gaugeline.plans.settings.thresholds import validity_periods
from gaugeline.sources.tables import READINGS, THRESHOLDS


@pytest.fixture
def plan_of(spark, awkward_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(name):
        named_queries()[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "sensor_jump_alerts",
        "history_fleet_jump_alerts",
        "history_rule_jump_alerts",
        "history_running_counts",
        "danger_episodes",
        "late_readings",
    ],
)
def test_ordered_queries_avoid_python_udfs_and_partition_windows_by_slice(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    ("job", "tables"),
    [(validity_periods, [THRESHOLDS]), (episodes_of_danger, [READINGS, THRESHOLDS])],
)
def test_chained_scans_do_not_duplicate_subplans(
    spark, busy_dir, configure, capsys, job, tables
):
    configure(MIN_PIECE_ROWS_SETTING, 10)
    job(*(table.read(spark, busy_dir) for table in tables)).explain()
    plan = capsys.readouterr().out
    assert "FileScan" not in plan and plan.count("Scan ExistingRDD") == 2


def test_hot_key_summary_pushes_down_key_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*(EqualTo|In)\(sensor_id", plan_of("sensor_jump_alerts")
    )


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("history_average_temperature")
    assert re.search(r"PushedFilters: .*GreaterThan\(temperature,-Infinity\)", plan)
    assert (
        "ReadSchema: struct<sensor_id:string,event_ms:bigint,temperature:double>"
        in plan
    )
    assert plan.count("Exchange") == 1 and "partial_avg" in plan
    assert "EqualTo(c_country,FRANCE)" in plan_of("country_revenue_job")


def test_small_rate_history_is_broadcast_without_shuffling_orders(plan_of):
    plan = plan_of("orders_at_historic_rates")
    assert "Exchange" not in plan[: plan.index("BroadcastExchange")]


def test_ranking_is_limited_before_the_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_alerting_sensors"))


def test_optimizer_does_not_inline_slice_lookup(spark, configure, capsys):
    configure("spark.sql.shuffle.partitions", 256)
    timeline = Timeline.of(spark.range(200_000), (), ["id"])
    timeline.sliced.where(f"{SLICE} = 1").explain()
    assert capsys.readouterr().out.count("if (") < 20
