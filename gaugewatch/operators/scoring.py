"""Score readings by nearest centroid, distance to that centroid, and root-cause sensor.

Model parameters are inlined as literals in row-wise expressions. Scoring therefore needs no shuffle,
broadcast or Python worker, and the same functions work on batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from itertools import batched, chain

from pyspark.sql import DataFrame

from gaugewatch.functions.geometry import (
    greatest,
    first_matching_label,
    least,
    squared_distance,
)
from gaugewatch.functions.numbers import round_hundredths
from gaugewatch.functions.sql import (
    array,
    with_columns_no_pushdown,
    double,
    doubles,
    ident,
    struct,
    text,
    with_columns,
)
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.model import Detector
from gaugewatch.operators.prepare import prepare_finite_readings, prepare_readings
from gaugewatch.operators.scaling import scaled_names, scaler_transform
from gaugewatch.schema import (
    ANOMALY,
    ERROR,
    ERROR_CAUSE,
    NO_CAUSE,
    NORMAL,
    ANOMALY_THRESHOLD,
)

VERDICT_COLUMNS = ("cluster", "status", "score", "cause")

# Coordinates compared per generated method, which must stay below the JVM's size limit for compilation.
_TERM_BATCH_SIZE = 28


def offset_names(features: Sequence[str]) -> list[str]:
    """Return the column names for a reading's signed offsets from its centroid, in standardised units."""
    return [f"offset_{name}" for name in features]


def with_nearest_centre(
    df: DataFrame, point: Sequence[str], centroids: Sequence[Sequence[str]]
) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid (lowest on ties), and the ``distance`` to it.

    Coordinates are SQL expressions, and a centroid with a null coordinate is never selected. Centroids are
    compared in batches to keep the generated code small regardless of their number.
    """
    df = df.drop("cluster", "distance")
    current_best: dict[str, str] = {}
    for step, batch in enumerate(
        batched(enumerate(centroids), max(1, _TERM_BATCH_SIZE // len(point)))
    ):
        squared_distances = {
            f"_square_{index}": squared_distance(point, centroid)
            for index, centroid in batch
        }
        # Map each squared distance column to its cluster. The current best comes first so that it wins ties.
        candidates = current_best | {
            f"_square_{index}": str(index) for index, _ in batch
        }
        min_expr = least(list(candidates))
        min_col = f"_least_{step}"
        cluster_col = f"_nearest_{step}"
        best_exprs = {
            min_col: min_expr,
            cluster_col: first_matching_label(
                min_expr, list(candidates), list(candidates.values())
            ),
        }
        df = with_columns_no_pushdown(
            with_columns(df, squared_distances),
            best_exprs,
            drop=[*candidates, *current_best.values()],
        )
        current_best = {min_col: cluster_col}
    return df.selectExpr(
        f"* EXCEPT ({min_col}, {cluster_col})",
        f"{cluster_col} AS cluster",
        f"sqrt({min_col}) AS distance",
    )


def kmeans_assign(scaled_df: DataFrame, model: Detector) -> DataFrame:
    """Add ``cluster`` and ``distance`` to readings already standardised with the model's scaler."""
    point = [ident(name) for name in scaled_names(model.features)]
    return with_nearest_centre(
        scaled_df,
        point,
        [[double(value) for value in centroid] for centroid in model.centres],
    )


def with_centroid_distance(readings: DataFrame, model: Detector) -> DataFrame:
    """Standardise readings and add ``cluster`` and ``distance``; both are null if a sensor is missing."""
    return kmeans_assign(scaler_transform(readings, model.scaler), model)


def with_offsets(assigned_df: DataFrame, model: Detector) -> DataFrame:
    """Add ``offset_<feature>`` to the output of ``with_centroid_distance``."""
    axes = zip(
        offset_names(model.features), scaled_names(model.features), zip(*model.centres)
    )
    return with_columns(
        assigned_df,
        {
            name: f"{ident(z)} - get({doubles(coords)}, cluster)"
            for name, z, coords in axes
        },
    )


def classify_status(df: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Add ``status`` and ``score``. A distance at or above the threshold is an anomaly; null is an error.

    The status uses the unrounded distance, so a normal reading can score 3.00.
    """
    status = (
        f"CASE WHEN distance IS NULL THEN '{ERROR}' "
        f"WHEN distance < {double(threshold)} THEN '{NORMAL}' ELSE '{ANOMALY}' END"
    )
    return with_columns(
        df, {"status": status, "score": f"coalesce({round_hundredths('distance')}, 0D)"}
    )


def with_cause_from_offsets(
    classified_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``cause``: for an anomaly, the feature with the largest absolute offset (first on ties)."""
    abs_offsets = [f"abs({ident(name)})" for name in offset_names(features)]
    top_feature = first_matching_label(
        greatest(abs_offsets), abs_offsets, [text(name) for name in features]
    )
    cause = f"CASE status WHEN '{NORMAL}' THEN '{NO_CAUSE}' WHEN '{ERROR}' THEN '{ERROR_CAUSE}' ELSE {top_feature} END"
    return with_columns(classified_df, {"cause": cause})


def with_root_cause(classified_df: DataFrame, model: Detector) -> DataFrame:
    """Add the centroid offsets and ``cause``, the root-cause sensor, to classified readings."""
    return with_cause_from_offsets(with_offsets(classified_df, model), model.features)


def _with_verdict(readings: DataFrame, model: Detector, threshold: float) -> DataFrame:
    return with_root_cause(
        classify_status(with_centroid_distance(readings, model), threshold), model
    )


def score_readings(
    readings: DataFrame, model: Detector, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``cluster``, ``distance``, ``status``, ``score`` and ``cause`` to each reading.

    A reading with a missing sensor gets the error status. The stream scorer avoids that by calling
    ``prepare_readings`` first.
    """
    return _with_verdict(readings, model, threshold).drop(
        *scaled_names(model.features), *offset_names(model.features)
    )


def rescore(
    serving_df: DataFrame, model: Detector, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Recompute the stored verdict columns, preserving all other columns and adding ``old_status``."""
    snapshot_df = with_columns(serving_df, {"_stored": "struct(*)"})
    scored_df = score_readings(
        prepare_readings(snapshot_df, model.features), model, threshold
    )
    columns = (
        name if name in VERDICT_COLUMNS else f"_stored.{ident(name)}"
        for name in serving_df.columns
    )
    return scored_df.selectExpr(*columns, "_stored.status AS old_status")


def score_with_selected_model(
    readings: DataFrame,
    models: Mapping[str, Detector],
    model_name_expr: str,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each reading with the model named by ``model_name_expr``, recorded in ``model_name``.

    Every model scores every row, because the arithmetic is cheaper than rescanning the input.
    """
    fields = ("distance", *VERDICT_COLUMNS)
    for index, model in enumerate(models.values()):
        scored_df = score_readings(readings, model, threshold)
        readings = with_columns_no_pushdown(
            scored_df, {f"_{field}_{index}": field for field in fields}, drop=fields
        )
    model_cols = {
        field: [f"_{field}_{index}" for index in range(len(models))] for field in fields
    }
    selected_exprs = {
        field: first_matching_label(
            "model_name", list(map(text, models)), model_cols[field]
        )
        for field in fields
    }
    selected_df = with_columns(
        with_columns(readings, {"model_name": model_name_expr}), selected_exprs
    )
    return selected_df.drop(*chain.from_iterable(model_cols.values()))


def anomalies_with_offsets(
    readings: DataFrame, model: Detector, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the anomalies among finite raw readings, with their verdict columns and ``offset_<feature>``."""
    return _with_verdict(
        prepare_finite_readings(readings, model.features), model, threshold
    ).filter(IS_ANOMALY)


def explain_anomalies(
    readings: DataFrame,
    model: Detector,
    key_cols: Sequence[str],
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return the expected value, deviation and share of the squared distance for each anomaly and sensor.

    ``place`` ranks an anomaly's sensors by descending absolute deviation, so rank 1 is its cause.
    """
    expected = zip(*(model.scaler.physical(centroid) for centroid in model.centres))
    sensor_structs = (
        struct(
            closeness=f"-abs({ident(offset)})",
            position=str(position),
            sensor=text(name),
            value=f"double({ident(name)})",
            expected=f"get({doubles(coords)}, cluster)",
            deviation=ident(offset),
        )
        for position, (name, offset, coords) in enumerate(
            zip(model.features, offset_names(model.features), expected)
        )
    )
    key_exprs = [ident(name) for name in key_cols]
    ranked_df = anomalies_with_offsets(readings, model, threshold).selectExpr(
        *key_exprs,
        "distance",
        f"posexplode(sort_array({array(sensor_structs)})) AS (index, part)",
    )
    return ranked_df.selectExpr(
        *key_exprs,
        "part.sensor",
        "part.value",
        "part.expected",
        "part.deviation",
        "pow(try_divide(part.deviation, distance), 2) AS share",
        "index + 1 AS place",
    )
