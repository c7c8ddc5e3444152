"""Train detectors and save them for the scorer to load."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import cached, create_small_df
from gaugewatch.model import Detector, ModelError
from gaugewatch.operators.clustering import KMeansFit
from gaugewatch.operators.device_models import DEVICE_MODEL_SCHEMA, fit_device_models
from gaugewatch.operators.evaluation import compute_f1_scores
from gaugewatch.operators.prepare import cast_features, rename_device_column
from gaugewatch.operators.training import fit_detector
from gaugewatch.schema import (
    DEFAULT_NUM_CLUSTERS,
    LIVE_MODEL,
    DEFAULT_SEED,
    SENSORS,
    ANOMALY_THRESHOLD,
)
from gaugewatch.sources.csv_files import csv_scan_inferred
from gaugewatch.sources.models import load_model, save_model
from gaugewatch.sources.snapshots import Snapshots

log = logging.getLogger(__name__)

RETRAINED = "retrained"


def train(
    readings: DataFrame,
    model_path: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> tuple[Detector, KMeansFit]:
    """Fit and save a detector, overwriting any existing one. Returns the reloaded model and the k-means fit."""
    model, fit = fit_detector(readings, k, seed)
    save_model(readings.sparkSession, model, model_path)
    log.info(
        "stored %d centres, with %s readings",
        len(model.centres),
        [cluster.n_kept for cluster in fit.clusters],
    )
    return load_model(readings.sparkSession, model_path), fit


def train_from_csv(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> tuple[Detector, KMeansFit]:
    """Run ``train`` on a CSV export with a header. Sensor columns are cached, as fitting scans them several times."""
    with cached(
        cast_features(csv_scan_inferred(spark, input_path)).select(*SENSORS)
    ) as readings:
        return train(readings, model_path, k, seed)


def retrain_and_promote(
    readings: DataFrame,
    labelled_df: DataFrame,
    model_path: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Fit a new detector, and replace the stored one only if the new F1 score on ``labelled_df`` is higher.

    Returns both models' evaluation metrics, with ``in_service`` marking the one that is stored afterwards.
    """
    spark = readings.sparkSession
    models = {
        LIVE_MODEL: load_model(spark, model_path),
        RETRAINED: fit_detector(readings, k, seed)[0],
    }
    metrics_df = compute_f1_scores(labelled_df, models, threshold)
    results = {row.model_name: row for row in metrics_df.collect()}
    best_model_name = (
        RETRAINED if results[RETRAINED].f1 > results[LIVE_MODEL].f1 else LIVE_MODEL
    )
    if best_model_name == RETRAINED:
        save_model(spark, models[RETRAINED], model_path)
    log.info("in service: %s", best_model_name)
    rows = ((*row, name == best_model_name) for name, row in results.items())
    return create_small_df(
        spark, rows, f"{metrics_df.schema.toDDL()}, in_service boolean"
    )


def train_devices(readings: DataFrame, path: str) -> DataFrame:
    """Fit a model per device and save them as one table, overwriting any existing one. Returns that table."""
    Snapshots(readings.sparkSession, path).write(
        fit_device_models(rename_device_column(readings)).hint("rebalance")
    )
    return read_device_models(readings.sparkSession, path)


def read_device_models(spark: SparkSession, path: str) -> DataFrame:
    table = Snapshots(spark, path)
    if table.latest() is None:
        raise ModelError(f"no device models have been stored at {path}")
    return table.read(DEVICE_MODEL_SCHEMA)
