"""Tests that evaluate the ML models on held-out data and known synthetic patterns."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, count, unix_millis, when

from gaugeline.plans.alerts.rules import rule_jumps
from gaugeline.plans.defaults import HISTORY_END_MS
from gaugeline.plans.learning.change_points import (
    level_segments,
    temperature_change_points,
)
from gaugeline.plans.learning.clusters import assign_clusters, cluster_sensors
from gaugeline.plans.learning.faults import predict_faulty_sensors, score_fleet
from gaugeline.plans.learning.forecast import (
    forecast,
    compute_forecast_errors,
    forecast_next_reading,
    train_forecaster,
)
from gaugeline.plans.learning.tuning import to_rule_updates, learn_limits
from gaugeline.sources.tables import INSPECTIONS, READINGS, RULE_UPDATES
from tests.brute_force import all_readings, readings_by_sensor, readings
from tests.compare import assert_same_rows
from tests.made_up import to_arrow_table, to_utc_datetime, add_row_numbers


def make_readings_df(spark, **temperatures):
    """Build a DataFrame with one reading per second for each sensor, starting at the epoch."""
    rows = [
        (sensor_id, 1000 * i, value, 1000 * i)
        for sensor_id, values in temperatures.items()
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(to_arrow_table(READINGS, add_row_numbers(rows)))


def test_forecast_beats_last_value_baseline_on_held_out_readings(spark, sample_dir):
    errors = compute_forecast_errors(forecast_next_reading(spark, sample_dir("sf0.01")))
    assert errors["model_mae"] < 0.95 * errors["last_value_mae"]


def test_forecast_covers_test_period_without_data_leakage(spark, awkward_dir, tmp_path):
    def train_and_predict(df, model_name):
        train_forecaster(df, str(tmp_path / model_name))
        return forecast(df, str(tmp_path / model_name))

    readings_df = READINGS.read(spark, awkward_dir)
    histories = readings_by_sensor(awkward_dir).values()
    original_df = train_and_predict(readings_df, "honest")
    expected = [
        (current.seq, current.sensor_id, current.temperature, previous.temperature)
        for history in histories
        for previous, current in zip(history, history[1:])
        if current.event_ms >= HISTORY_END_MS
    ]
    assert_same_rows(original_df.drop("predicted"), expected)
    assert all(math.isfinite(row.predicted) for row in original_df.collect())

    last_seqs = [
        history[-1].seq
        for history in histories
        if history[-1].event_ms >= HISTORY_END_MS
    ]
    perturbed = when(col("seq").isin(last_seqs), 1234.0).otherwise(col("temperature"))
    rerun_df = train_and_predict(
        readings_df.withColumn("temperature", perturbed).repartition(7), "altered"
    )
    assert_same_rows(rerun_df.drop("temperature"), original_df.drop("temperature"))


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, sample_dir, tmp_path
):
    result = cluster_sensors(READINGS.read(spark, sample_dir("sf0.01")), str(tmp_path))
    pdf = result.toPandas()
    points = pdf[["level", "unrest"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.cluster_id) == {0, 1, 2, 3}
    centroids = np.array([points[pdf.cluster_id == k].mean(axis=0) for k in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.98
    assert distances[np.arange(len(pdf)), pdf.cluster_id].sum() <= (points**2).sum() / 2

    model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(assign_clusters(result.drop("cluster_id"), model), result)


def test_fault_scores_rank_held_out_sensors_without_label_leakage(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir("sf0.1")
    readings_df = READINGS.read(spark, data_dir)
    inspections_df = INSPECTIONS.read(spark, data_dir)
    scored_df = score_fleet(readings_df, inspections_df, str(tmp_path / "first"))
    test_pdf = scored_df.where("data_split = 'test'").toPandas()
    scores = test_pdf.score.to_numpy()
    margins = np.subtract.outer(scores[test_pdf.faulty], scores[~test_pdf.faulty])
    auc = (margins > 0).mean() + (margins == 0).mean() / 2
    assert auc >= 0.7
    metrics = json.loads((tmp_path / "first" / "metrics.json").read_text())
    assert metrics["test_auc"] == pytest.approx(auc)

    is_test_period = unix_millis("inspected_at") >= HISTORY_END_MS
    flipped_labels_df = inspections_df.withColumn(
        "faulty", col("faulty") != is_test_period
    )
    rescored_df = score_fleet(readings_df, flipped_labels_df, str(tmp_path / "second"))
    assert_same_rows(rescored_df.drop("faulty"), scored_df.drop("faulty"))


def test_every_sensor_gets_a_fault_score(spark, awkward_dir):
    result = predict_faulty_sensors(spark, awkward_dir).collect()
    ids = {row.sensor_id for row in all_readings(awkward_dir)} - {None}
    assert sorted(row.sensor_id for row in result) == sorted(ids)
    assert all(0 <= row.score <= 1 for row in result)
    assert all(
        (row.faulty is None) == (row.data_split == "unlabelled") for row in result
    )


@pytest.mark.parametrize("verdicts", [[], [False], [True, True]])
def test_fault_scoring_handles_empty_or_single_class_labels(spark, tmp_path, verdicts):
    readings_df = make_readings_df(spark, a=[1.0, 2.0], b=[1.0, 9.0], c=[None])
    inspection_rows = add_row_numbers(
        [
            (sensor_id, to_utc_datetime(0), label)
            for sensor_id, label in zip("ab", verdicts)
        ]
    )
    inspections_df = spark.createDataFrame(to_arrow_table(INSPECTIONS, inspection_rows))
    scores = [
        row.score
        for row in score_fleet(readings_df, inspections_df, str(tmp_path)).collect()
    ]
    assert len(scores) == 3 and all(0 <= score <= 1 for score in scores)


def test_change_points_detect_level_shifts_and_ignore_spikes(spark):
    rng = random.Random(3)
    levels = [60.0] * 400 + [72.0] * 250 + [55.0] * 350
    shifting = [level + rng.gauss(0, 0.4) for level in levels]
    shifting[100] += 30
    shifting[200:205] = [-999.0] * 5
    shifting[500], shifting[501] = None, math.nan
    readings_df = make_readings_df(
        spark, shifting=shifting, steady=[60.0] * 50, brief=[1.0, 99.0]
    )

    segments = level_segments(readings_df).sort("sensor_id", "start_ms").collect()
    assert [
        (s.sensor_id, s.start_ms, s.end_ms, s.n, s.n_passing_jumps) for s in segments
    ] == [
        ("brief", 0, 1_000, 2, 1),
        ("shifting", 0, 399_000, 400, 4),
        ("shifting", 400_000, 649_000, 248, 0),
        ("shifting", 650_000, 999_000, 350, 0),
        ("steady", 0, 49_000, 50, 0),
    ]
    assert [s.level for s in segments[1:4]] == pytest.approx([60, 72, 55], abs=0.2)
    assert [s.shift for s in segments[1:4]] == pytest.approx([None, 12, -17], abs=0.6)


def test_segments_count_each_reading_exactly_once(spark, awkward_dir):
    counts_df = (
        temperature_change_points(spark, awkward_dir).groupBy("sensor_id").sum("n")
    )
    assert_same_rows(
        counts_df,
        [
            (sensor_id, len(rows))
            for sensor_id, rows in readings_by_sensor(awkward_dir).items()
        ],
    )


def test_learned_limits_work_as_rule_updates(spark, busy_dir):
    readings_df = READINGS.read(spark, busy_dir)
    limits_df = learn_limits(readings_df)
    updates_df = to_rule_updates(limits_df, issued_ms=HISTORY_END_MS)
    assert updates_df.dtypes == RULE_UPDATES.read(spark, busy_dir).dtypes
    alert_counts_df = (
        rule_jumps(readings_df, updates_df)
        .groupBy("sensor_id")
        .agg(count("*").alias("n_test_alerts"))
    )
    assert_same_rows(
        alert_counts_df,
        limits_df.select(*alert_counts_df.columns).where("n_test_alerts > 0"),
    )
