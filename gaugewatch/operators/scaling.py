"""Standardise sensor features of very different magnitudes to a common scale."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugewatch.frames import aggregate_sensors, cached, create_small_df
from gaugewatch.functions.geometry import standardise
from gaugewatch.functions.numbers import is_finite, sample_std
from gaugewatch.functions.sql import array, doubles, ident, named_columns, with_columns
from gaugewatch.model import Scaler
from gaugewatch.operators.prepare import cast_features
from gaugewatch.schema import SENSORS


def scaled_names(features: Sequence[str]) -> list[str]:
    """Return the names of the standardised feature columns."""
    return [f"z_{name}" for name in features]


def assemble_features(
    df: DataFrame, features: Sequence[str] = SENSORS, output: str = "features"
) -> DataFrame:
    """Assemble features into an MLlib vector column, in the given order. Values must not be missing."""
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(df)


def scaler_fit(readings_df: DataFrame, features: Sequence[str] = SENSORS) -> Scaler:
    """Compute each feature's mean and sample standard deviation in one pass. Readings must be finite."""
    stats_df = aggregate_sensors(
        readings_df,
        [],
        features,
        lambda x: {
            "mean": f"coalesce(avg({x}), 0D)",
            "std": f"coalesce({sample_std(x)}, 0D)",
        },
    )
    stats = {row.sensor: row for row in stats_df.collect()}
    return Scaler(
        tuple(features),
        [stats[name].mean for name in features],
        [stats[name].std for name in features],
    )


def scaler_transform(readings_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add each feature's z-score as ``z_<feature>``, null where the feature is missing."""
    scaling_params = zip(
        scaled_names(scaler.features), scaler.features, scaler.mean, scaler.std
    )
    return with_columns(
        readings_df,
        {
            z: standardise(ident(name), mean, std)
            for z, name, mean, std in scaling_params
        },
    )


@dataclass(frozen=True)
class _ClippedStats:
    """Summary statistics of one sensor's values that remain after sigma clipping."""

    count: int = 0
    mean: float | None = None
    std: float | None = None
    low: float = -math.inf
    high: float = math.inf


def _summarise_within_bounds(
    frequencies_df: DataFrame, bounds: Sequence[tuple[float, float]]
) -> list[_ClippedStats]:
    """Compute summary statistics for each sensor over the values within its bounds."""
    lower_bounds, upper_bounds = (doubles(endpoints) for endpoints in zip(*bounds))
    moments = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(F.array("value")), col("n")
    )
    rows = (
        frequencies_df.filter(
            f"value BETWEEN get({lower_bounds}, sensor) AND get({upper_bounds}, sensor)"
        )
        .groupBy("sensor")
        .agg(
            moments.alias("moments"),
            *named_columns(
                n="sum(n)",
                squares="sum(pow(n, 2))",
                low="min(value)",
                high="max(value)",
            ),
        )
        .collect()
    )
    stats = [_ClippedStats()] * len(bounds)
    for row in rows:
        # Summarizer assumes reliability weights, so correct the variance for frequency weights.
        sum_squared_deviations = float(row.moments.variance[0]) * (
            row.n - row.squares / row.n
        )
        std = math.sqrt(sum_squared_deviations / (row.n - 1)) if row.n > 1 else None
        mean = float(row.moments.mean[0]) if row.low < row.high else row.low
        stats[row.sensor] = _ClippedStats(row.n, mean, std, row.low, row.high)
    return stats


def fit_sigma_clipped_scaler(
    readings_df: DataFrame,
    features: Sequence[str] = SENSORS,
    n_sigma: float = 3.0,
    max_iterations: int = 20,
) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iteratively removing outliers beyond ``n_sigma``.

    Faults inflate a standard scaler's variance, which masks them as normal. Missing values are excluded
    rather than imputed. The readings are scanned once to count each distinct 32-bit value, and
    every clipping iteration runs on those counts.
    """
    sensor_array = array(f"double({ident(name)})" for name in features)
    values_df = cast_features(readings_df, features).selectExpr(
        f"posexplode({sensor_array}) AS (sensor, value)"
    )
    counts_df = (
        values_df.filter(is_finite("value"))
        .groupBy("sensor", "value")
        .agg(*named_columns(n="count(*)"))
    )
    with cached(counts_df) as frequencies_df:
        initial_stats = clipped_stats = _summarise_within_bounds(
            frequencies_df, [(-math.inf, math.inf)] * len(features)
        )
        iterations = [0] * len(features)
        for _ in range(max_iterations):
            bounds = [_clipped_bounds(stats, n_sigma) for stats in clipped_stats]
            bounds_changed = [
                bound != (stats.low, stats.high)
                for bound, stats in zip(bounds, clipped_stats)
            ]
            if not any(bounds_changed):
                break
            iterations = [
                count + changed for count, changed in zip(iterations, bounds_changed)
            ]
            clipped_stats = _summarise_within_bounds(frequencies_df, bounds)
    return create_small_df(
        readings_df.sparkSession,
        (
            (name, initial.count, final.count, final.mean, final.std, n)
            for name, initial, final, n in zip(
                features, initial_stats, clipped_stats, iterations
            )
        ),
        "sensor string, n_values bigint, n_kept bigint, mean double, std double, rounds int",
    )


def _clipped_bounds(stats: _ClippedStats, n_sigma: float) -> tuple[float, float]:
    if not stats.std:
        return stats.low, stats.high
    return max(stats.low, stats.mean - n_sigma * stats.std), min(
        stats.high, stats.mean + n_sigma * stats.std
    )
