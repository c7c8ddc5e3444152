"""Detector persistence. Each model is stored as one row, so its scaler and centres are always replaced together."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, Row, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.model import Detector, ModelError, Scaler
from gaugewatch.schema import LIVE_MODEL, SENSORS
from gaugewatch.sources.snapshots import Snapshots

MODEL_SCHEMA = "model_name string, features array<string>, mean array<double>, std array<double>, centres array<array<double>>"

# Models are collected to the driver, so reject a path that holds an unexpectedly large table.
_MAX_MODELS = 100


def models_to_dataframe(
    spark: SparkSession, models: Mapping[str, Detector]
) -> DataFrame:
    rows = (
        (name, m.features, m.scaler.mean, m.scaler.std, m.centres)
        for name, m in models.items()
    )
    return create_small_df(spark, rows, MODEL_SCHEMA)


def _detector_from_row(row: Row) -> Detector:
    """Build a detector from a row, defaulting to the seven sensors if it has no feature names."""
    return Detector(Scaler(row.features or SENSORS, row.mean, row.std), row.centres)


def save_model(
    spark: SparkSession, model: Detector, path: str, name: str = LIVE_MODEL
) -> None:
    """Save ``model`` as the latest version at ``path``. Earlier versions are retained."""
    Snapshots(spark, path).write(models_to_dataframe(spark, {name: model}))


def _rows(spark: SparkSession, path: str, name: str | None) -> list[Row]:
    try:
        models_df = spark.read.schema(MODEL_SCHEMA).parquet(
            Snapshots(spark, path).latest() or path
        )
    except AnalysisException as error:
        raise ModelError(f"cannot read models from {path}") from error
    rows = (
        models_df if name is None else models_df.filter(models_df.model_name == name)
    ).take(_MAX_MODELS + 1)
    if len(rows) > _MAX_MODELS:
        raise ModelError(f"{path} holds more than {_MAX_MODELS} models")
    return rows


def load_models(spark: SparkSession, path: str) -> dict[str, Detector]:
    """Load all models, keyed by name, from ``save_model`` output or a plain Parquet table."""
    rows = sorted(_rows(spark, path, None), key=lambda row: row.model_name)
    return {row.model_name: _detector_from_row(row) for row in rows}


def load_model(spark: SparkSession, path: str, name: str = LIVE_MODEL) -> Detector:
    """Load one model by name. Raises ``ModelError`` if it is missing or incomplete, so that jobs fail fast."""
    rows = _rows(spark, path, name)
    if len(rows) != 1:
        raise ModelError(
            f"expected one model named {name!r} in {path}, found {len(rows)}"
        )
    return _detector_from_row(rows[0])


def load_mllib_model(
    scaler_path: str, kmeans_path: str, features: Sequence[str] = SENSORS
) -> Detector:
    """Build a detector from a saved ``StandardScalerModel`` and a ``KMeansModel`` fitted on its output."""
    scaler = StandardScalerModel.load(scaler_path)
    mean = scaler.mean.tolist() if scaler.getWithMean() else [0.0] * len(features)
    std = scaler.std.tolist() if scaler.getWithStd() else [1.0] * len(features)
    centres = [
        centre.tolist() for centre in KMeansModel.load(kmeans_path).clusterCenters()
    ]
    return Detector(Scaler(tuple(features), mean, std), centres)
