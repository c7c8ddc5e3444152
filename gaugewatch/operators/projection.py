"""Principal component analysis (PCA): project readings onto the directions of greatest variance in normal data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gaugewatch.functions.geometry import dot, squared_distance
from gaugewatch.functions.sql import (
    with_columns_no_pushdown,
    double,
    ident,
    with_columns,
)
from gaugewatch.model import Point, Scaler
from gaugewatch.operators.prepare import prepare_finite_readings
from gaugewatch.operators.scaling import scaled_names, scaler_fit, scaler_transform
from gaugewatch.schema import SENSORS

# Magnitudes within this tolerance count as tied, so rounding error does not determine an eigenvector's sign.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: orthonormal ``directions`` in scaled units, and all component variances in descending order."""

    scaler: Scaler
    directions: tuple[Point, ...]
    variances: Point

    @property
    def explained_share(self) -> float | None:
        """The explained variance ratio of the retained components, or None if the training variance is zero."""
        total_variance = sum(self.variances)
        return (
            sum(self.variances[: len(self.directions)]) / total_variance
            if total_variance
            else None
        )


def _normalise_sign(direction: np.ndarray) -> Point:
    max_abs_index = np.argmax(
        np.abs(direction) >= np.abs(direction).max() - _TIE_TOLERANCE
    )
    return tuple((direction * np.sign(direction[max_abs_index])).tolist())


def fit_projection(
    readings_df: DataFrame, n_components: int = 2, features: Sequence[str] = SENSORS
) -> Projection:
    """Fit PCA on standardised readings, making each covariance eigenvector's largest-magnitude entry positive.

    One scan fits the scaler and another sums the feature products, so only the small covariance matrix is collected.
    """
    if not 1 <= n_components <= len(features):
        raise ValueError(f"there can be from 1 to {len(features)} components")
    finite_df = prepare_finite_readings(readings_df, features)
    scaler = scaler_fit(finite_df, features)
    z = list(map(ident, scaled_names(features)))
    lower_indices = np.tril_indices(len(features))
    covariance_exprs = (
        f"coalesce(try_divide(sum({z[i]} * {z[j]}), count(*) - 1), 0D)"
        for i, j in zip(*lower_indices)
    )
    covariance = np.zeros((len(features), len(features)))
    covariance[lower_indices] = (
        scaler_transform(finite_df, scaler).selectExpr(*covariance_exprs).first()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
    directions = tuple(map(_normalise_sign, eigenvectors.T[::-1][:n_components]))
    return Projection(
        scaler, directions, tuple(np.maximum(eigenvalues[::-1], 0).tolist())
    )


def project(readings_df: DataFrame, projection: Projection) -> DataFrame:
    """Add ``pc1``, ``pc2`` and so on to raw readings, along with the reconstruction error as ``residual``.

    A fault unlike any normal variation can look normal in the components but still shows in the residual. Missing
    sensor values are treated as 0, and readings with an infinite value are dropped.
    """
    features = projection.scaler.features
    z = list(map(ident, scaled_names(features)))
    scaled_df = scaler_transform(
        prepare_finite_readings(readings_df, features), projection.scaler
    )
    pc_exprs = {
        f"pc{i}": dot(z, direction)
        for i, direction in enumerate(projection.directions, 1)
    }
    reconstructed = [
        dot(list(pc_exprs), weights) for weights in zip(*projection.directions)
    ]
    metrics = {
        "residual": f"sqrt({squared_distance(z, reconstructed)})",
        "explained_share": double(projection.explained_share),
    }
    return with_columns(
        with_columns_no_pushdown(scaled_df.drop(*pc_exprs), pc_exprs), metrics
    ).drop(*scaled_names(features))
