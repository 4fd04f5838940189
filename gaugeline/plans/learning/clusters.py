"""Clustering of sensors with similar behaviour, so that they can share thresholds and rules."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeline.operators.changes import with_change
from gaugeline.operators.quantiles import medians
from gaugeline.operators.timeline import Timeline
from gaugeline.session import materialize, new_scratch_path
from gaugeline.sources.tables import EVENT_ORDER, READINGS, SENSOR_KEY, usable_readings

FEATURES = ["level", "unrest"]


def build_sensor_profiles(readings: DataFrame, *, min_readings: int = 10) -> DataFrame:
    """Compute per-sensor features: median temperature (`level`) and median change (`unrest`)."""
    timeline = Timeline.of(usable_readings(readings), SENSOR_KEY, EVENT_ORDER)
    changes = with_change(timeline, "temperature")
    features = changes.selectExpr(*SENSOR_KEY, "temperature AS level", "diff AS unrest")
    return (
        medians(features, SENSOR_KEY, FEATURES)
        .where(col("n") >= min_readings)
        .drop("n")
    )


def fit_clusters(profiles: DataFrame, *, clusters: int = 4) -> PipelineModel:
    """Standardize the profiles and fit k-means. The model includes the scaler and centroids."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(k=clusters, predictionCol="cluster_id", maxIter=100, tol=1e-3, seed=1),
    ]
    return Pipeline(stages=stages).fit(profiles)


def assign_clusters(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each profile, including unseen ones, the `cluster_id` of the nearest centroid."""
    return model.transform(profiles).select(*SENSOR_KEY, *FEATURES, "cluster_id")


def cluster_sensors(
    readings: DataFrame, folder: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster the sensors by profile and save the model in `folder` for scoring new sensors."""
    profiles = materialize(build_sensor_profiles(readings))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    model = fit_clusters(profiles, clusters=clusters)
    model.save(f"{folder}/model")
    return assign_clusters(profiles, model)


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sensors into four clusters by median temperature and volatility."""
    return cluster_sensors(
        READINGS.read(spark, data_dir), new_scratch_path(spark, "clusters")
    )
