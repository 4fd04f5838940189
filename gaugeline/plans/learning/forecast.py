"""A fleet-wide model that forecasts each sensor's next temperature.

A last-value forecast fails after a spike, and a rolling median lags behind real change. The model
predicts a weighted average of the two and learns the median's weight for each feature bucket.
Buckets are defined by the order of magnitude of the last change and of the distance from the median.

All candidate weights are scored on absolute error, the evaluation metric, in a single
aggregation. The sums are integers, so training is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    log2,
    struct,
)

from gaugeline.functions.columns import array_median, clamp
from gaugeline.functions.sensors import abs_change
from gaugeline.operators.running import recent
from gaugeline.operators.timeline import scan
from gaugeline.plans.defaults import HISTORY_END_MS
from gaugeline.session import new_scratch_path
from gaugeline.sinks.folders import report_metrics, write_parquet_table
from gaugeline.sources.tables import EVENT_ORDER, READINGS, SENSOR_KEY, usable_readings

HISTORY_LENGTH = 5
BLEND_WEIGHTS = tuple(tenths / 10 for tenths in range(11))

_FEATURE_BUCKET_COLUMNS = ["distance_class", "step_class"]
# Magnitudes are bucketed by powers of two between these bounds, so a model has at most 81 rows.
_SMALLEST, _LARGEST = 0.25, 64.0
# Cap on a single reading's contribution to the training loss, in thousandths of a degree.
_MAX_REGRET = 1e6


def train_forecaster(
    readings: DataFrame, folder: str, *, until_ms: int = HISTORY_END_MS
) -> None:
    """Fit the best blend weight per feature bucket on readings before `until_ms`; save the model."""
    examples = _build_examples(readings.where(col("event_ms") < until_ms))
    naive_error = abs_change("temperature", "previous_temperature")

    def score_weight(weight: float) -> Column:
        regret = 1000 * (abs_change("temperature", _predict(lit(weight))) - naive_error)
        total_regret = F.sum(clamp(regret, -_MAX_REGRET, _MAX_REGRET).cast("bigint"))
        return struct(total_regret.alias("regret"), lit(weight).alias("blend"))

    best_weight = least(*map(score_weight, BLEND_WEIGHTS))["blend"]
    examples.groupBy(*_FEATURE_BUCKET_COLUMNS).agg(
        best_weight.alias("blend")
    ).write.parquet(f"{folder}/model")


def forecast(
    readings: DataFrame, folder: str, *, from_ms: int = HISTORY_END_MS
) -> DataFrame:
    """Predict each reading from `from_ms` on with the saved model, using only earlier readings."""
    model = readings.sparkSession.read.parquet(f"{folder}/model")
    examples = _build_examples(readings).where(col("event_ms") >= from_ms)
    predicted = _predict(coalesce("blend", lit(0.0))).alias("predicted")
    return examples.join(broadcast(model), _FEATURE_BUCKET_COLUMNS, "left").select(
        "seq", *SENSOR_KEY, "temperature", "previous_temperature", predicted
    )


def compute_forecast_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error (MAE) of the model and of the last-value baseline."""
    errors = predictions.agg(
        avg(abs_change("temperature", "predicted")).alias("model_mae"),
        avg(abs_change("temperature", "previous_temperature")).alias("last_value_mae"),
    )
    return errors.first().asDict()


def _build_examples(readings: DataFrame) -> DataFrame:
    """Add lag features to usable readings, dropping those without a previous reading."""
    history = recent("temperature", HISTORY_LENGTH)
    rows = scan(usable_readings(readings), SENSOR_KEY, EVENT_ORDER, history=history)
    last_value = get("history", 0)
    examples = rows.where(last_value.isNotNull()).withColumns(
        {"previous_temperature": last_value, "median": array_median("history")}
    )
    last_change = abs_change(last_value, coalesce(get("history", 1), last_value))
    return examples.withColumns(
        {
            "distance_class": _magnitude_bucket(abs_change(last_value, "median")),
            "step_class": _magnitude_bucket(last_change),
        }
    )


def _magnitude_bucket(magnitude: Column) -> Column:
    return floor(log2(clamp(magnitude, _SMALLEST, _LARGEST)))


def _predict(weight: Column) -> Column:
    return (1 - weight) * col("previous_temperature") + weight * col("median")


def forecast_next_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical readings, predict later ones and report the model and baseline MAE."""
    readings = READINGS.read(spark, data_dir)
    folder = new_scratch_path(spark, "forecast")
    train_forecaster(readings, folder)
    predictions = write_parquet_table(
        forecast(readings, folder), f"{folder}/predictions"
    )
    report_metrics(spark, folder, compute_forecast_errors(predictions))
    return predictions
