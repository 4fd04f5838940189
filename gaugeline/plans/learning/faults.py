"""Train a faulty-sensor classifier on reading patterns, using inspection results as labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_millis,
    when,
)

from gaugeline.functions.columns import clamp
from gaugeline.operators.changes import with_change
from gaugeline.operators.timeline import Timeline
from gaugeline.plans.alerts.jumps import JUMP_LIMIT
from gaugeline.plans.defaults import HISTORY_END_MS
from gaugeline.session import materialize, new_scratch_path
from gaugeline.sinks.folders import report_metrics
from gaugeline.sources.tables import (
    EVENT_ORDER,
    INSPECTIONS,
    READINGS,
    SENSOR_KEY,
    is_valid_measurement,
)

# A change above this many degrees indicates an error value rather than a real temperature.
_EXTREME_CHANGE_LIMIT = 100.0


def build_fault_features(readings: DataFrame) -> DataFrame:
    """Build per-sensor features: noise level and rates of jumps, stuck values and invalid readings.

    All features come from integer sums, so they don't depend on how the rows are partitioned.
    """
    rows = readings.where("sensor_id IS NOT NULL")
    rows = rows.withColumn("measured", when(is_valid_measurement(), col("temperature")))
    changes = with_change(Timeline.of(rows, SENSOR_KEY, EVENT_ORDER), "measured")
    change = col("diff")

    def sqrt_fraction(condition: Column) -> Column:
        return sqrt(count_if(condition) / count("*"))

    noise_sum = F.sum((1000 * clamp(change, 0.0, JUMP_LIMIT)).cast("bigint"))
    features = array(
        sqrt(coalesce(try_divide(noise_sum, count_if(change > 0)), lit(0.0))),
        sqrt_fraction(change > JUMP_LIMIT),
        sqrt_fraction(change > _EXTREME_CHANGE_LIMIT),
        sqrt_fraction(change == 0),
        sqrt_fraction(col("measured").isNull()),
    )
    return changes.groupBy(*SENSOR_KEY).agg(array_to_vector(features).alias("features"))


def with_inspection_labels(
    sensors: DataFrame, inspections: DataFrame, *, until_ms: int = HISTORY_END_MS
) -> DataFrame:
    """Add each sensor's first inspection result as `faulty`, and a time-based `data_split`."""
    first_inspection = F.min(struct("inspected_at", "inspection_id", "faulty")).alias(
        "first"
    )
    labels = (
        inspections.where("faulty IS NOT NULL")
        .groupBy(*SENSOR_KEY)
        .agg(first_inspection)
    )
    is_train = unix_millis("first.inspected_at") < until_ms
    split = when(is_train, "train").when(~is_train, "test").otherwise("unlabelled")
    labelled = sensors.join(labels, list(SENSOR_KEY), "left")
    return labelled.select(*sensors.columns, split.alias("data_split"), "first.faulty")


def train_fault_model(train_df: DataFrame, folder: str) -> None:
    """Fit a logistic regression on labelled sensor features and save the model."""
    labelled = train_df.withColumn("label", col("faulty").cast("double"))
    LogisticRegression(regParam=0.01, maxIter=50).fit(labelled).save(f"{folder}/model")


def score_sensors(sensors: DataFrame, folder: str) -> DataFrame:
    """Replace `features` with `score`, the fault probability predicted by the saved model."""
    scored = LogisticRegressionModel.load(f"{folder}/model").transform(sensors)
    # Round because the last digits depend on the order in which the solver sums its gradients.
    score = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select(*sensors.drop("features").columns, score.alias("score"))


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC of `score` against the `faulty` label; 0.5 is chance level."""
    labelled = scored.withColumn("label", col("faulty").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )


def score_fleet(
    readings: DataFrame,
    inspections: DataFrame,
    folder: str,
    *,
    until_ms: int = HISTORY_END_MS,
) -> DataFrame:
    """Train on labels before `until_ms`, score all sensors and report the AUC on the test split.

    If the training split is empty, no model is trained and every sensor scores 0.5.
    """
    sensors = materialize(
        with_inspection_labels(
            build_fault_features(readings), inspections, until_ms=until_ms
        )
    )
    train_df = sensors.where("data_split = 'train'")
    if train_df.isEmpty():
        return sensors.drop("features").withColumn("score", lit(0.5))

    train_fault_model(train_df, folder)
    scored = score_sensors(sensors, folder)
    test_auc = area_under_roc(scored.where("data_split = 'test'"))
    report_metrics(readings.sparkSession, folder, {"test_auc": test_auc})
    return scored


def predict_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's inspection label, if any, and its predicted fault probability."""
    readings = READINGS.read(spark, data_dir)
    inspections = INSPECTIONS.read(spark, data_dir)
    return score_fleet(readings, inspections, new_scratch_path(spark, "faults"))
