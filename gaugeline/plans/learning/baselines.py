"""Per-sensor temperature baselines and drift, in Fahrenheit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    first,
    greatest,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
)

from gaugeline.functions.sensors import abs_change
from gaugeline.functions.time import DAY, HOUR
from gaugeline.operators.frames import union_all
from gaugeline.operators.groups import apply_to_groups, split_oversized
from gaugeline.operators.lookups import lookup_join
from gaugeline.session import materialize
from gaugeline.sources.tables import READINGS, SENSOR_KEY, usable_readings

# Outlier cutoff in standard deviations from the mean, plus a tolerance for floating-point error.
CLIP_DEVIATIONS = 3.0
CLIP_TOLERANCE = 1e-6

_BASELINE_SCHEMA = (
    "n_readings bigint, n_kept bigint, rounds int, baseline double, spread double"
)


def clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean and standard deviation, sigma clipping until no outliers remain.

    A normal-sized group is clipped within one task. An oversized group is first aggregated into a
    temperature histogram. Only if that is still too large does each iteration run as a Spark job.
    """

    def clip_histograms(df: DataFrame) -> DataFrame:
        histograms = materialize(
            df.groupBy(*SENSOR_KEY, "temperature").agg(F.sum("n").alias("n"))
        )
        return _sigma_clip_with_fallback(histograms, otherwise=_sigma_clip_distributed)

    weighted_df = usable_readings(readings).selectExpr(
        *SENSOR_KEY, "temperature", "1L AS n"
    )
    return _sigma_clip_with_fallback(weighted_df, otherwise=clip_histograms)


def _sigma_clip_with_fallback(
    df: DataFrame, otherwise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    regular_df, oversized_df = split_oversized(df, SENSOR_KEY)
    baselines = apply_to_groups(
        regular_df, SENSOR_KEY, _sigma_clip_group, _BASELINE_SCHEMA
    )
    return (
        baselines
        if oversized_df is None
        else baselines.unionByName(otherwise(oversized_df))
    )


def _sigma_clip_group(_sensor: tuple, columns: dict[str, list]) -> Iterator[tuple]:
    values = np.array(columns["temperature"])
    weights = np.array(columns["n"])
    n_readings = int(weights.sum())
    for iteration in count():
        n_kept = int(weights.sum())
        mean = (values * weights).sum() / n_kept
        deviations = np.abs(values - mean)
        stddev = np.sqrt((deviations**2 * weights).sum() / n_kept)
        is_outlier = deviations > CLIP_DEVIATIONS * stddev + CLIP_TOLERANCE
        if not is_outlier.any():
            yield n_readings, n_kept, iteration, mean, stddev
            return
        values = values[~is_outlier]
        weights = weights[~is_outlier]


def _sigma_clip_distributed(kept: DataFrame) -> DataFrame:
    """Run the `_sigma_clip_group` algorithm with one pass of Spark aggregations per iteration.

    Sensors that have converged are excluded from later iterations.
    """
    weight = col("n")
    deviation = abs_change("temperature", "baseline")
    clip_limit = CLIP_DEVIATIONS * col("spread") + CLIP_TOLERANCE
    iteration_stats = []
    while True:
        means = kept.groupBy(*SENSOR_KEY).agg(
            (F.sum(weight * col("temperature")) / F.sum(weight)).alias("baseline")
        )
        stats = (
            lookup_join(kept, means, SENSOR_KEY)
            .groupBy(*SENSOR_KEY)
            .agg(
                first("baseline").alias("baseline"),
                F.sum(weight).alias("n_kept"),
                sqrt(F.sum(weight * deviation * deviation) / F.sum(weight)).alias(
                    "spread"
                ),
                F.max(deviation).alias("farthest"),
            )
        )
        iteration_stats.append(materialize(stats))
        unconverged_df = iteration_stats[-1].where(col("farthest") > clip_limit)
        if unconverged_df.isEmpty():
            break
        inliers = lookup_join(kept, unconverged_df, SENSOR_KEY).where(
            deviation <= clip_limit
        )
        kept = materialize(inliers.select(*kept.columns))
    return (
        union_all(*iteration_stats)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.max("n_kept").alias("n_readings"),
            F.min("n_kept").alias("n_kept"),
            (F.count("*") - 1).cast("int").alias("rounds"),
            *(min_by(name, "n_kept").alias(name) for name in ("baseline", "spread")),
        )
    )


def fit_drift(
    readings: DataFrame, *, min_span_ms: int = HOUR, max_skew_ms: int = DAY
) -> DataFrame:
    """Fit a least-squares line over event time for each sensor spanning at least `min_span_ms`.

    Readings timestamped more than `max_skew_ms` from their arrival indicate an unset clock and are
    excluded. A second pass fits the residuals of the first slope, because single-pass sums would
    lose the small residuals of a close fit to floating-point error.
    """
    arrival = col("arrival_ms")
    within_max_skew = col("event_ms").between(
        arrival - max_skew_ms, arrival + max_skew_ms
    )
    valid_df = usable_readings(readings).where(within_max_skew).drop("arrival_ms")
    slopes = valid_df.groupBy(*SENSOR_KEY).agg(
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        regr_slope("temperature", "event_ms").alias("slope"),
    )
    slopes = slopes.where(col("last_ms") - col("first_ms") >= min_span_ms)
    elapsed = col("event_ms") - col("first_ms")
    detrended = col("temperature") - col("slope") * elapsed
    slope_correction = regr_slope(detrended, elapsed)
    residual_variance = var_pop(detrended) - slope_correction * covar_pop(
        detrended, elapsed
    )
    return (
        lookup_join(valid_df, slopes, SENSOR_KEY)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.count("*").alias("n"),
            ((first("slope") + slope_correction) * DAY).alias("slope_per_day"),
            regr_intercept(detrended, elapsed).alias("start_temperature"),
            sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
        )
    )


def clipped_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline temperature and standard deviation, excluding outliers."""
    return clipped_baselines(READINGS.read(spark, data_dir))


def sensor_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's drift in degrees per day."""
    return fit_drift(READINGS.read(spark, data_dir))
