"""Prepare the training readings and fit scalers, centroids and PCA projections."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.jobs import prepare, train
from gaugewatch.operators import projection, scaling, training
from gaugewatch.operators.device_models import describe_device_models
from gaugewatch.operators.prepare import prepare_finite_readings
from gaugewatch.plans.tables import load_stored_model, table
from gaugewatch.schema import (
    DEFAULT_NUM_CLUSTERS,
    DEFAULT_SEED,
    SENSORS,
    ANOMALY_THRESHOLD,
)
from gaugewatch.session import new_scratch_path
from gaugewatch.sources.models import save_model


def clean_training_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleaned training readings.

    Deduplicate by device and timestamp, keeping the first reading, and impute missing
    sensor values from the same device's other readings.
    """
    return prepare.clean(
        table(spark, folder, "train_readings"), new_scratch_path(spark, "clean")
    )["readings"]


def standardise_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each sensor in the training readings to mean 0 and standard deviation 1."""
    readings_df = prepare_finite_readings(table(spark, folder, "train_readings"))
    scaled_df = scaling.scaler_transform(readings_df, scaling.scaler_fit(readings_df))
    return scaled_df.select("reading_id", *scaling.scaled_names(SENSORS)).toDF(
        "reading_id", *SENSORS
    )


def train_detector(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save an anomaly detector, and return its scaler statistics and centroids."""
    model, fit = train.train(
        table(spark, folder, "train_readings"),
        new_scratch_path(spark, "model"),
        k,
        seed,
    )
    summary_df = training.describe_fit(spark, model, fit)
    return summary_df.selectExpr(
        "cluster",
        "sensor",
        "mean",
        "std",
        "old_centre AS centre",
        "n_kept AS n_readings",
    )


def refine_stored_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the live model's centroids on the training readings."""
    model = load_stored_model(spark, folder)
    fit = training.refit_centroids(table(spark, folder, "train_readings"), model)
    summary_df = training.describe_fit(spark, model, fit)
    return summary_df.selectExpr(
        "cluster", "sensor", "old_centre", "centre", "n_kept AS n_readings"
    )


def train_trimmed_detector(
    spark: SparkSession, folder: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Refit the live model on the drill readings, excluding anomalies from the centroid updates."""
    model = load_stored_model(spark, folder)
    fit = training.refit_centroids(
        table(spark, folder, "drill_readings"), model, radius=threshold
    )
    return training.describe_fit(spark, model, fit).select(
        "cluster", "sensor", "centre", "n_kept", "n_trimmed"
    )


def fit_clipped_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a sigma-clipped scaler on the drill readings so faults do not inflate its statistics."""
    return scaling.fit_sigma_clipped_scaler(table(spark, folder, "drill_readings"))


def choose_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compare detectors with two to eight clusters and identify the one with the best separation."""
    return training.compare_cluster_counts(table(spark, folder, "train_readings"))


def train_per_device_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a scaler and two centroids for each device."""
    models = train.train_devices(
        table(spark, folder, "train_readings"), new_scratch_path(spark, "device-models")
    )
    return describe_device_models(models)


def retrain_and_promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a retrained detector against the live one on the labelled drill readings and save the better model."""
    path = new_scratch_path(spark, "model")
    save_model(spark, load_stored_model(spark, folder), path)
    train_df = table(spark, folder, "train_readings")
    drill_df = table(spark, folder, "drill_readings")
    return train.retrain_and_promote(train_df, drill_df, path)


def profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each live cluster's centroid in physical units and the range of its readings."""
    return training.profile_clusters(
        table(spark, folder, "train_readings"), load_stored_model(spark, folder)
    )


def project_principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Project the drill readings onto the training data's first two principal components and compute residuals."""
    pca_model = projection.fit_projection(table(spark, folder, "train_readings"))
    projected_df = projection.project(table(spark, folder, "drill_readings"), pca_model)
    return projected_df.select(
        "reading_id", "scenario", "pc1", "pc2", "residual", "explained_share"
    )
