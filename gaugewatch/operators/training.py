"""Train anomaly detectors on sensor readings and summarise the fitted models."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import aggregate_sensors, create_small_df
from gaugewatch.functions.sql import double
from gaugewatch.model import Detector, Scaler
from gaugewatch.operators.clustering import (
    TOLERANCE,
    KMeansFit,
    kmeans_fit,
    kmeans_fit_each,
    evaluate_layouts,
    refine,
    compute_silhouette_scores,
)
from gaugewatch.operators.prepare import prepare_finite_readings
from gaugewatch.operators.scaling import scaled_names, scaler_fit, scaler_transform
from gaugewatch.operators.scoring import with_centroid_distance
from gaugewatch.schema import (
    DEFAULT_NUM_CLUSTERS,
    DEFAULT_SEED,
    SENSORS,
    ANOMALY_THRESHOLD,
    to_ddl,
)

# Comparing values of k needs less precise centroids than a production model does.
_COMPARISON_TOLERANCE = 0.04


def _standardise(
    readings: DataFrame, features: Sequence[str]
) -> tuple[Scaler, DataFrame]:
    finite_df = prepare_finite_readings(readings, features)
    scaler = scaler_fit(finite_df, features)
    return scaler, scaler_transform(finite_df, scaler)


def fit_detector(
    readings: DataFrame,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = SENSORS,
) -> tuple[Detector, KMeansFit]:
    """Standardise raw readings and fit ``k`` centroids. The returned fit includes the cluster sizes."""
    scaler, points = _standardise(readings, features)
    fit = kmeans_fit(points, scaled_names(features), k, seed)
    return Detector(scaler, fit.centres), fit


def refit_centroids(
    readings: DataFrame,
    model: Detector,
    radius: float = math.inf,
    tolerance: float = TOLERANCE,
    max_iterations: int = 20,
) -> KMeansFit:
    """Refit a model's centroids on raw readings, preserving its scaler and cluster IDs.

    Readings at least ``radius`` from every centroid are trimmed, so centroids cannot converge on faults.
    Each iteration re-evaluates all readings. This is an update rather than a full fit, so it stops after
    ``max_iterations`` even without converging; the result's ``drift`` is how far the centroids would still move.
    """
    points = scaler_transform(
        prepare_finite_readings(readings, model.features), model.scaler
    )
    columns = scaled_names(model.features)
    (last_fit,) = refine(
        points,
        columns,
        evaluate_layouts(points, columns, [model.centres], radius),
        tolerance,
        max_iterations,
        radius,
    )
    return (
        evaluate_layouts(points, columns, [last_fit.means], radius)[0]
        if last_fit.drift
        else last_fit
    )


def compare_cluster_counts(
    readings: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = SENSORS,
) -> DataFrame:
    """Return the centroids, cost and silhouette score for each k; ``chosen`` marks the best silhouette."""
    k_values = sorted(k_values)
    _, points = _standardise(readings, features)
    columns = scaled_names(features)
    fits = kmeans_fit_each(points, columns, k_values, seed, _COMPARISON_TOLERANCE)
    scores = dict(zip(k_values, compute_silhouette_scores(points, columns, fits)))
    best_k = max(k_values, key=lambda k: -math.inf if scores[k] is None else scores[k])
    return create_small_df(
        readings.sparkSession,
        (
            (
                k,
                cluster_id,
                *cluster.centre,
                cluster.n_kept,
                fit.cost,
                scores[k],
                k == best_k,
            )
            for k, fit in zip(k_values, fits)
            for cluster_id, cluster in enumerate(fit.clusters)
        ),
        f"k int, cluster int, {to_ddl(dict.fromkeys(features, 'double'))}, "
        "n_readings bigint, cost double, silhouette double, chosen boolean",
    )


def cluster_centers(spark: SparkSession, model: Detector) -> DataFrame:
    """Return scaler statistics and the centroid in standardised and physical units, per cluster and sensor."""
    scaler = model.scaler
    return create_small_df(
        spark,
        (
            (cluster_id, *values)
            for cluster_id, centroid in enumerate(model.centres)
            for values in zip(
                model.features,
                scaler.mean,
                scaler.std,
                centroid,
                scaler.physical(centroid),
            )
        ),
        "cluster int, sensor string, mean double, std double, centre double, centre_raw double",
    )


def describe_fit(spark: SparkSession, model: Detector, fit: KMeansFit) -> DataFrame:
    """Compare the model's centroids (``old_centre``) with the fit's, with one row per cluster and sensor."""
    scaler = model.scaler
    return create_small_df(
        spark,
        (
            (cluster_id, *values, cluster.n_kept, cluster.n_trimmed)
            for cluster_id, (old_centroid, cluster) in enumerate(
                zip(model.centres, fit.clusters, strict=True)
            )
            for values in zip(
                model.features, scaler.mean, scaler.std, old_centroid, cluster.centre
            )
        ),
        "cluster int, sensor string, mean double, std double, old_centre double, centre double, "
        "n_kept bigint, n_trimmed bigint",
    )


def profile_clusters(
    readings: DataFrame, model: Detector, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each centroid in physical units, with summary statistics for the raw readings assigned to it."""
    stats_df = aggregate_sensors(
        with_centroid_distance(
            prepare_finite_readings(readings, model.features), model
        ),
        ["cluster"],
        model.features,
        lambda x: {
            "n_readings": "count(*)",
            "n_anomalies": f"count_if(distance >= {double(threshold)})",
            "observed_mean": f"avg({x})",
            "observed_min": f"double(min({x}))",
            "observed_max": f"double(max({x}))",
        },
    )
    centroids_df = cluster_centers(readings.sparkSession, model).drop("mean", "std")
    return centroids_df.join(stats_df, ["cluster", "sensor"], "left").na.fill(
        0, ["n_readings", "n_anomalies"]
    )
