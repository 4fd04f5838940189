"""Tune each sensor's jump limit and smoothing weight on its historical readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    try_divide,
)

from gaugeline.operators.changes import with_change
from gaugeline.operators.quantiles import contains_rank
from gaugeline.operators.running import key_total, running_sum
from gaugeline.operators.smoothing import compute_smoothing_errors
from gaugeline.operators.timeline import Timeline, scan
from gaugeline.plans.defaults import HISTORY_END_MS
from gaugeline.session import materialize, new_scratch_path
from gaugeline.sinks.folders import write_parquet_table
from gaugeline.sources.tables import EVENT_ORDER, READINGS, SENSOR_KEY, usable_readings

WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))
DEFAULT_WEIGHT = 0.5
# Mean errors within this tolerance are treated as equal; ties go to the smaller weight.
ERROR_TOLERANCE = 1e-9


def learn_limits(
    readings: DataFrame,
    *,
    until_ms: int = HISTORY_END_MS,
    percent: int = 99,
    min_changes: int = 30,
) -> DataFrame:
    """Set each sensor's limit to the exact `percent`-th percentile of its changes before `until_ms`.

    Changes from `until_ms` on form a test set for counting the alerts the limit would trigger.
    Sensors whose limit would be zero are omitted, because a zero limit deletes a rule.
    """
    timeline = Timeline.of(usable_readings(readings), SENSOR_KEY, EVENT_ORDER)
    changes = with_change(timeline, "temperature").where("diff IS NOT NULL")
    is_train = col("event_ms") < until_ms
    histogram = changes.groupBy(*SENSOR_KEY, "diff").agg(
        count_if(is_train).alias("train"), count_if(~is_train).alias("test")
    )
    ranked = scan(
        materialize(histogram),
        SENSOR_KEY,
        ["diff"],
        train_so_far=running_sum("train"),
        test_so_far=running_sum("test"),
        n_train=key_total("train"),
        n_test=key_total("test"),
    )
    rank = expr(f"(n_train * {percent:d} + 99) div 100")
    is_limit = contains_rank(rank, "train", "train_so_far") & (col("diff") > 0)
    return ranked.where(is_limit & (col("n_train") >= min_changes)).selectExpr(
        *SENSOR_KEY,
        "n_train",
        "diff AS threshold",
        "n_test",
        "n_test - test_so_far AS n_test_alerts",
    )


def to_rule_updates(
    limits: DataFrame, *, issued_ms: int, first_seq: int = 1
) -> DataFrame:
    """Convert learned limits to a rule changelog, with sequence numbers in sensor key order."""
    numbered = scan(limits, (), SENSOR_KEY, position=running_sum(lit(1)))
    seq = (col("position") + (first_seq - 1)).alias("seq")
    issued_col = lit(issued_ms).cast("bigint").alias("issued_ms")
    return numbered.select(seq, *SENSOR_KEY, "threshold", issued_col)


def tune_weights(
    readings: DataFrame, *, weights: Sequence[float] = WEIGHTS, min_readings: int = 10
) -> DataFrame:
    """Find the smoothing weight that best predicts each sensor's next reading, in one pass.

    The grid search covers `weights` and `DEFAULT_WEIGHT`.
    """
    weight_grid = sorted({*weights, DEFAULT_WEIGHT})
    timeline = Timeline.of(usable_readings(readings), SENSOR_KEY, EVENT_ORDER)
    errors = compute_smoothing_errors(timeline, "temperature", weight_grid)
    mean_errors = (
        try_divide(F.sum(f"error_{i}"), count("*") - 1) for i in range(len(weight_grid))
    )
    scored = errors.groupBy(*SENSOR_KEY).agg(
        count("*").alias("n"), array(*mean_errors).alias("error")
    )

    candidates = arrays_zip(lit(weight_grid).alias("weight"), "error")
    min_error = array_min("error")
    best = get(
        F.filter(candidates, lambda x: x["error"] - min_error <= ERROR_TOLERANCE), 0
    )
    return scored.where(col("n") >= min_readings).select(
        *SENSOR_KEY,
        "n",
        best["weight"].alias("best_weight"),
        best["error"].alias("best_error"),
        get("error", weight_grid.index(DEFAULT_WEIGHT)).alias("default_error"),
    )


def learn_jump_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn jump limits, write them as rule updates and return them with test alert counts."""
    folder = new_scratch_path(spark, "learned-rules")
    limits = write_parquet_table(
        learn_limits(READINGS.read(spark, data_dir)), f"{folder}/limits"
    )
    to_rule_updates(limits, issued_ms=HISTORY_END_MS).write.parquet(
        f"{folder}/rule_updates"
    )
    return limits


def tune_smoothing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's best smoothing weight, its error and the default weight's error."""
    return tune_weights(READINGS.read(spark, data_dir))
