"""A scaler and two centres for every device, so that each is measured against its own behaviour.

All devices are fitted together by scans that sum their readings map-side. No device's readings are ever gathered
in one place, and neither its size nor the cluster's changes its model.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gaugewatch.frames import materialise
from gaugewatch.functions.geometry import squared_distance
from gaugewatch.functions.numbers import sample_std
from gaugewatch.functions.sql import (
    array,
    with_columns_no_pushdown,
    double,
    doubles,
    ident,
    named_columns,
    struct,
    text,
    with_columns,
)
from gaugewatch.model import Detector, ConvergenceError
from gaugewatch.operators.clustering import MAX_STEPS
from gaugewatch.operators.joins import salted_join
from gaugewatch.operators.monitor import drop_missing_device
from gaugewatch.operators.prepare import prepare_finite_readings, prepare_readings
from gaugewatch.operators.scaling import scaled_names
from gaugewatch.operators.scoring import (
    VERDICT_COLUMNS,
    with_cause_from_offsets,
    classify_status,
    offset_names,
    with_nearest_centre,
)
from gaugewatch.schema import SENSORS, ANOMALY_THRESHOLD

DEVICE_MODEL_SCHEMA = (
    "device_id string, n_readings bigint, mean array<double>, std array<double>, "
    "centres array<array<double>>, sizes array<bigint>"
)

# A model takes a few hundred bytes, so this many fit in some tens of megabytes.
MAX_BROADCAST_DEVICES = 100_000

TOLERANCE = 0.04

# Above rounding error, so that the order of a sum cannot put a reading at the mean on either side of it.
_SPLIT_EPSILON = 1e-9


def join_models(
    readings: DataFrame,
    models: DataFrame,
    n_models: int,
    limit: int = MAX_BROADCAST_DEVICES,
) -> DataFrame:
    """Put each device's model, if it has one, beside its readings, broadcasting no more than ``limit`` models.

    With more, every device's readings are divided over the tasks, whether its id is busy, unknown or null.
    """
    if n_models <= limit:
        return readings.join(broadcast(models), "device_id", "left")
    return salted_join(
        readings, models, "device_id", ", ".join(map(ident, readings.columns))
    )


def _standardise(joined: DataFrame, features: Sequence[str]) -> DataFrame:
    units = {
        z: f"coalesce(try_divide({ident(name)} - get(mean, {axis}), get(std, {axis})), 0D)"
        for axis, (z, name) in enumerate(zip(scaled_names(features), features))
    }
    return with_columns_no_pushdown(joined, units)


def _centre_exprs(column: str, cluster: int | str, size: int) -> list[str]:
    """The coordinates of one centre in an array column; null if there is no such centre."""
    return [f"get(get({column}, {cluster}), {axis})" for axis in range(size)]


def _cluster_means_expr(n: str, total: str) -> str:
    """Both clusters' means from the size and sum of the second: a device's readings sum to zero in its own units."""
    return array(
        f"transform({total}, x -> try_divide(x, {size}))"
        for size in (f"{n} - n_readings", n)
    )


def _cluster_totals_expr(is_second: str, point: Sequence[str]) -> str:
    """Aggregate: the number ``n`` and the ``total`` of the points for which a condition holds."""
    return struct(
        n=f"count_if({is_second})",
        total=array(f"sum(if({is_second}, {z}, 0D))" for z in point),
    )


def _initialise_centres(
    scalers: DataFrame, points: DataFrame, point: Sequence[str]
) -> DataFrame:
    """Add the ``centres`` of the best split at a sensor's mean. The fit ends no worse than any on-off split."""
    splits = points.groupBy("device_id").agg(
        *named_columns(
            splits=array(
                _cluster_totals_expr(f"{z} > {double(_SPLIT_EPSILON)}", point)
                for z in point
            )
        )
    )
    gain = "round(try_divide(aggregate(s.total, 0D, (a, x) -> a + x * x), double(s.n) * (n_readings - s.n)), 9)"
    best = f"array_max(transform(splits, (s, axis) -> {struct(gain=gain, earlier='-axis', side='s')}))"
    centres = f"if(best.gain IS NULL, array({doubles([0] * len(point))}), {_cluster_means_expr('best.side.n', 'best.side.total')})"
    chosen = with_columns(scalers.join(splits, "device_id"), {"best": best})
    return chosen.select(
        *scalers.columns, *named_columns(centres=centres, sizes="array(n_readings)")
    )


def _compute_cluster_stats(
    models: DataFrame, points: DataFrame, point: Sequence[str]
) -> DataFrame:
    """Set ``sizes`` for each device's centres, and add their readings' ``means`` and the ``drift`` to those."""
    size = len(point)
    to_first, to_second = (
        squared_distance(point, _centre_exprs("centres", cluster, size))
        for cluster in (0, 1)
    )
    sides = with_columns(points, {"is_second": f"{to_second} < {to_first}"}).groupBy(
        "device_id"
    )
    second = sides.agg(*named_columns(second=_cluster_totals_expr("is_second", point)))
    found = {
        "sizes": "slice(array(n_readings - second.n, second.n), 1, size(centres))",
        "means": _cluster_means_expr("second.n", "second.total"),
    }
    moves = (
        squared_distance(
            _centre_exprs("means", cluster, size),
            _centre_exprs("centres", cluster, size),
        )
        for cluster in (0, 1)
    )
    drift = f"if(second.n IN (0, n_readings), 0D, sqrt(greatest({', '.join(moves)})))"
    return with_columns(
        with_columns(models.join(second, "device_id"), found), {"drift": drift}
    )


def fit_device_models(
    readings: DataFrame,
    features: Sequence[str] = SENSORS,
    broadcast_limit: int = MAX_BROADCAST_DEVICES,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """One model per device, as ``DEVICE_MODEL_SCHEMA``; a device whose readings are all equal has one centre.

    Centres move to the means of their readings until they are within ``tolerance`` of them; it is an error if
    ``max_steps`` do not suffice. Settled devices leave the loop, and their readings leave the scans.
    """
    sensors = [ident(name) for name in features]
    point = [ident(name) for name in scaled_names(features)]
    used = prepare_finite_readings(drop_missing_device(readings), features)
    # The row number lets even equal readings be divided over tasks.
    rows = materialise(
        used.select(
            "device_id", *sensors, *named_columns(_row="monotonically_increasing_id()")
        )
    )
    statistics = named_columns(
        n_readings="count(*)",
        mean=array(f"avg({x})" for x in sensors),
        std=array(f"coalesce({sample_std(x)}, 0D)" for x in sensors),
    )
    sizes = named_columns(devices="count(*)", readings="coalesce(sum(n_readings), 0)")
    models = materialise(rows.groupBy("device_id").agg(*statistics))
    n_moving, n_rows = models.agg(*sizes).first()

    def joined() -> DataFrame:
        return join_models(rows, models, n_moving, broadcast_limit).filter(
            "mean IS NOT NULL"
        )

    models, settled = (
        materialise(
            _initialise_centres(models, _standardise(joined(), features), point)
        ),
        [],
    )
    for _ in range(max_steps):
        measured = materialise(
            _compute_cluster_stats(models, _standardise(joined(), features), point)
        )
        settled.append(
            measured.filter(f"drift <= {double(tolerance)}").select(*models.columns)
        )
        moving = measured.filter(f"drift > {double(tolerance)}")
        models = with_columns(moving, {"centres": "means"}).select(*models.columns)
        n_moving, n_needed = models.agg(*sizes).first()
        if not n_moving:
            return reduce(DataFrame.unionByName, settled)
        if n_needed < n_rows / 4:
            rows, n_rows = (
                materialise(joined().select(*map(ident, rows.columns))),
                n_needed,
            )
    raise ConvergenceError(
        f"the centres of {n_moving} devices still move after {max_steps} steps"
    )


def describe_device_models(
    models: DataFrame, features: Sequence[str] = SENSORS
) -> DataFrame:
    """One row per device, cluster and sensor."""
    clusters = models.selectExpr("*", "posexplode(centres) AS (cluster, point)")
    return clusters.selectExpr(
        "*", f"posexplode({array(map(text, features))}) AS (axis, sensor)"
    ).selectExpr(
        "device_id",
        "cluster",
        "sensor",
        "mean[axis] AS mean",
        "std[axis] AS std",
        "point[axis] AS centre",
        "sizes[cluster] AS n_readings",
    )


def score_by_device(
    readings: DataFrame,
    models: DataFrame,
    fallback: Detector,
    threshold: float = ANOMALY_THRESHOLD,
    broadcast_limit: int = MAX_BROADCAST_DEVICES,
) -> DataFrame:
    """Score raw readings with their device's model, or with ``fallback`` if it has none.

    ``model_scope`` says which was used: ``device`` or ``fleet``.
    """
    features = fallback.features
    size = len(fallback.features)
    joined = join_models(
        prepare_readings(readings, features), models, models.count(), broadcast_limit
    )
    chosen = {
        "model_scope": "if(centres IS NULL, 'fleet', 'device')",
        "mean": f"coalesce(mean, {doubles(fallback.scaler.mean)})",
        "std": f"coalesce(std, {doubles(fallback.scaler.std)})",
        "centres": f"coalesce(centres, {array(map(doubles, fallback.centres))})",
    }
    point = [ident(name) for name in scaled_names(features)]
    centres = [
        _centre_exprs("centres", cluster, size)
        for cluster in range(max(2, len(fallback.centres)))
    ]
    assigned = with_nearest_centre(
        _standardise(with_columns(joined, chosen), features), point, centres
    )
    axes = zip(offset_names(features), point, _centre_exprs("centres", "cluster", size))
    offsets = {name: f"{z} - {centre}" for name, z, centre in axes}
    scored = with_cause_from_offsets(
        classify_status(with_columns_no_pushdown(assigned, offsets), threshold),
        features,
    )
    return scored.select(
        *map(ident, readings.columns), "model_scope", "distance", *VERDICT_COLUMNS
    )
