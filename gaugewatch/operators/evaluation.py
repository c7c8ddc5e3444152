"""Evaluate a detector on labelled readings, on injected faults and across thresholds."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugewatch.frames import fill_missing_groups, coalesce_for_sketches
from gaugewatch.functions.geometry import least
from gaugewatch.functions.numbers import is_missing
from gaugewatch.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    double,
    doubles,
    ident,
    inline,
    named_columns,
    over,
    struct,
    text,
    with_columns,
)
from gaugewatch.functions.times import to_micros, micros_between, seconds_between
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.model import Detector, get_required_features
from gaugewatch.operators.faults import NO_FAULT, SCENARIOS, Scenarios, plant_faults
from gaugewatch.operators.ordering import SLICE, with_slice
from gaugewatch.operators.prepare import (
    cast_features,
    fill_missing,
    prepare_finite_readings,
    prepare_readings,
)
from gaugewatch.operators.scaling import scaled_names, scaler_transform
from gaugewatch.operators.scoring import with_centroid_distance, score_readings
from gaugewatch.schema import FAULT_RATE, DEFAULT_SEED, ANOMALY_THRESHOLD

THRESHOLD_SWEEP = tuple(half / 2 for half in range(2, 21))
ALERT_RATES = (0.05, 0.01, 0.001)
FAULT_GAP = timedelta(minutes=10)

_IS_FAULT = f"(scenario != '{NO_FAULT}')"

# Estimated thresholds have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _filter_labelled(readings: DataFrame) -> DataFrame:
    return readings.filter("scenario IS NOT NULL")


def evaluate_by_scenario(
    readings: DataFrame,
    model: Detector,
    threshold: float = ANOMALY_THRESHOLD,
    scenarios: Scenarios = SCENARIOS,
) -> DataFrame:
    """Count the detections per scenario, and those attributed to a sensor that the fault affects."""
    scored = score_readings(
        prepare_readings(_filter_labelled(readings), model.features), model, threshold
    )
    is_correct_cause = " OR ".join(
        f"(scenario = {text(scenario)} AND cause = {text(sensor)})"
        for scenario, sensors in scenarios.items()
        for sensor in sensors
    )
    return scored.groupBy("scenario").agg(
        *named_columns(
            n_readings="count(*)",
            n_detected=f"count_if({IS_ANOMALY})",
            detection_rate=f"count_if({IS_ANOMALY}) / count(*)",
            n_right_cause=f"count_if({IS_ANOMALY} AND ({is_correct_cause}))",
        )
    )


def evaluate_injected_faults(
    readings: DataFrame,
    model: Detector,
    key: Sequence[str],
    rate: float = FAULT_RATE,
    seed: int = DEFAULT_SEED,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Inject faults into normal readings and count the model's detections for every scenario."""
    injected = plant_faults(prepare_readings(readings, model.features), key, rate, seed)
    detections = evaluate_by_scenario(injected, model, threshold).select(
        "scenario", "n_readings", "n_detected"
    )
    return fill_missing_groups(detections, "scenario", [NO_FAULT, *SCENARIOS])


def sweep_thresholds(
    readings: DataFrame, model: Detector, thresholds: Sequence[float] = THRESHOLD_SWEEP
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each threshold in a single scan.

    Readings are pre-aggregated by the number of thresholds they meet or exceed.
    """
    thresholds = sorted(set(thresholds))
    n_reached_expr = " + ".join(
        f"int(distance >= {double(threshold)})" for threshold in thresholds
    )
    bucket_counts = (
        with_centroid_distance(
            prepare_readings(_filter_labelled(readings), model.features), model
        )
        .groupBy(*named_columns(reached=n_reached_expr))
        .agg(
            *named_columns(
                faults=f"count_if({_IS_FAULT})", others=f"count_if(NOT {_IS_FAULT})"
            )
        )
    )
    confusion = (
        bucket_counts.selectExpr(
            "*", f"posexplode({doubles(thresholds)}) AS (index, threshold)"
        )
        .groupBy("threshold")
        .agg(
            *named_columns(
                true_pos="sum(if(reached > index, faults, 0))",
                false_pos="sum(if(reached > index, others, 0))",
                false_neg="sum(if(reached > index, 0, faults))",
                true_neg="sum(if(reached > index, 0, others))",
            )
        )
    )
    return fill_missing_groups(confusion, "threshold", thresholds).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS precision",
        "try_divide(true_pos, true_pos + false_neg) AS recall",
    )


def _with_distances(
    prepared: DataFrame, models: Mapping[str, Detector]
) -> tuple[DataFrame, dict[str, str]]:
    """Add one distance column per model, and return the result with a mapping of model name to column."""
    distance_cols = {name: f"distance_{index}" for index, name in enumerate(models)}
    for name, model in models.items():
        prepared = with_centroid_distance(prepared, model).withColumnRenamed(
            "distance", distance_cols[name]
        )
    return prepared, distance_cols


def compute_f1_scores(
    readings: DataFrame,
    models: Mapping[str, Detector],
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute each model's confusion counts and F1 score on the finite, labelled readings in a single scan."""
    distances, distance_cols = _with_distances(
        prepare_finite_readings(
            _filter_labelled(readings), get_required_features(models.values())
        ),
        models,
    )

    def build_confusion_struct(name: str) -> str:
        is_alert = f"{distance_cols[name]} >= {double(threshold)}"
        return struct(
            model_name=text(name),
            true_pos=f"count_if({_IS_FAULT} AND {is_alert})",
            false_pos=f"count_if(NOT {_IS_FAULT} AND {is_alert})",
            false_neg=f"count_if({_IS_FAULT} AND NOT {is_alert})",
        )

    counts = distances.agg(expr(inline(map(build_confusion_struct, models))))
    return with_columns(
        counts,
        {
            "f1": "coalesce(try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg), 0D)"
        },
    )


def _merge_ordered_counts(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Sum partial counts per group. ``order_by`` must sort the rows by increasing distance.

    ``pairs`` counts concordant pairs, in which the fault has a greater distance than the non-fault: those
    within a row, plus those between its faults and the non-faults of preceding rows.
    """
    preceding_non_faults = (
        f"coalesce(sum(others) {over(keys, [order_by], PRECEDING_ROWS_FRAME)}, 0)"
    )
    pair_counts = with_columns(
        counts, {"pairs": f"pairs + double(faults) * {preceding_non_faults}"}
    )
    sum_cols = ("faults", "others", "pairs", "true_pos", "false_pos", "n_disagree")
    return pair_counts.groupBy(*keys).agg(
        *named_columns(**{name: f"sum({name})" for name in sum_cols})
    )


def compare_models(
    readings: DataFrame,
    models: Mapping[str, Detector],
    baseline: str,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute each model's confusion counts, exact ROC AUC and number of disagreements with ``baseline``.

    AUC is the fraction of (fault, non-fault) pairs that the distance ranks correctly, with ties counting as
    half. Pairs are never materialised: they are counted per distinct distance, then per slice, then per model.
    """
    distances, distance_cols = _with_distances(
        prepare_readings(
            _filter_labelled(readings), get_required_features(models.values())
        ),
        models,
    )
    is_alert = f"(distance >= {double(threshold)})"
    by_model = distances.selectExpr(
        f"{_IS_FAULT} AS is_fault",
        f"{distance_cols[baseline]} >= {double(threshold)} AS baseline_alerts",
        inline(
            struct(model_name=text(name), distance=column)
            for name, column in distance_cols.items()
        ),
    )
    distance_counts = (
        with_slice(by_model, "distance")
        .groupBy("model_name", SLICE, "distance")
        .agg(
            *named_columns(
                faults="count_if(is_fault)",
                others="count_if(NOT is_fault)",
                pairs="double(count_if(is_fault)) * count_if(NOT is_fault) / 2",
                true_pos=f"if({is_alert}, count_if(is_fault), 0)",
                false_pos=f"if({is_alert}, count_if(NOT is_fault), 0)",
                n_disagree=f"count_if({is_alert} != baseline_alerts)",
            )
        )
    )
    slice_counts = _merge_ordered_counts(
        distance_counts, ["model_name", SLICE], "distance"
    )
    model_metrics = _merge_ordered_counts(
        slice_counts, ["model_name"], SLICE
    ).selectExpr(
        "model_name",
        "true_pos",
        "false_pos",
        "faults - true_pos AS false_neg",
        "try_divide(pairs, double(faults) * others) AS auc",
        "n_disagree",
    )
    return fill_missing_groups(model_metrics, "model_name", models)


def calibrate_thresholds(
    readings: DataFrame, model: Detector, rates: Sequence[float] = ALERT_RATES
) -> DataFrame:
    """Estimate the threshold for each target alert rate on normal readings, per cluster and overall (null cluster)."""
    quantiles_expr = f"percentile_approx(distance, {doubles(1 - rate for rate in rates)}, {_QUANTILE_ACCURACY})"
    cluster_quantiles = (
        coalesce_for_sketches(
            with_centroid_distance(
                prepare_finite_readings(readings, model.features), model
            )
        )
        .rollup("cluster")
        .agg(*named_columns(n_readings="count(*)", thresholds=quantiles_expr))
    )
    return cluster_quantiles.selectExpr(
        "cluster", "n_readings", "posexplode(thresholds) AS (index, threshold)"
    ).selectExpr(
        "cluster",
        f"get({doubles(rates)}, index) AS alert_rate",
        "n_readings",
        "threshold",
    )


def find_zero_fill_anomalies(
    readings: DataFrame, model: Detector, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Count, per device, the anomalies that would not alert if missing sensors were excluded from the distance."""
    scaled_cols = [ident(name) for name in scaled_names(model.features)]
    partial_squared_distances = [
        " + ".join(
            f"coalesce(pow({column} - {double(value)}, 2), 0D)"
            for column, value in zip(scaled_cols, centroid)
        )
        for centroid in model.centres
    ]
    unfilled = with_columns(
        scaler_transform(cast_features(readings, model.features), model.scaler),
        {
            "partial_distance": f"sqrt({least(partial_squared_distances)})",
            "incomplete": " OR ".join(
                is_missing(ident(name)) for name in model.features
            ),
        },
    )
    is_alert = f"distance >= {double(threshold)}"
    return (
        with_centroid_distance(fill_missing(unfilled, columns=model.features), model)
        .groupBy("device_id")
        .agg(
            *named_columns(
                n_readings="count(*)",
                n_incomplete="count_if(incomplete)",
                n_anomalies=f"count_if({is_alert})",
                n_fill_only=f"count_if({is_alert} AND partial_distance < {double(threshold)})",
            )
        )
    )


def _merge_runs(
    partial_runs: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each run flagged ``may_continue`` into the previous run if it has the same label and ended within ``gap``."""
    order_by = ["started_at", "first_reading_id"]
    is_within_gap = f"{micros_between(f'lag(ended_at) {over(keys, order_by)}', 'started_at')} <= {to_micros(gap)}L"
    continues_run = f"may_continue AND scenario = lag(scenario) {over(keys, order_by)} AND {is_within_gap}"
    cumulative_window = over(keys, order_by, CUMULATIVE_FRAME)
    numbered = with_columns(
        with_columns(partial_runs, {"starts": f"if({continues_run}, 0, 1)"}),
        {
            "run": f"sum(starts) {cumulative_window}",
            "n_runs": f"sum(starts) {over(keys)}",
            "before": f"sum(n_readings) {cumulative_window} - n_readings",
        },
    )
    return numbered.groupBy(*keys, "run", "n_runs", "scenario").agg(
        *named_columns(
            first_reading_id="min_by(first_reading_id, before)",
            started_at="min(started_at)",
            ended_at="max(ended_at)",
            n_readings="sum(n_readings)",
            n_missed="coalesce(min(if(alert_at IS NULL, NULL, before + n_missed)) - min(before), sum(n_readings))",
            alert_at="min(alert_at)",
        )
    )


def compute_detection_delays(
    readings: DataFrame,
    model: Detector,
    threshold: float = ANOMALY_THRESHOLD,
    gap: timedelta = FAULT_GAP,
) -> DataFrame:
    """Return each labelled fault with the number of readings and seconds before its first alert.

    A fault is a consecutive run of one label in a device's labelled readings, ordered by ``ts`` and ``reading_id``,
    with readings at most ``gap`` apart. An undetected fault has all its readings missed and a null delay. Runs are
    built per time slice, and only each slice's first and last run are shuffled to the per-device merge task.
    """
    valid_readings = _filter_labelled(readings).filter(
        "device_id IS NOT NULL AND ts IS NOT NULL"
    )
    distances = with_centroid_distance(
        prepare_readings(
            with_slice(valid_readings, "unix_micros(ts)", "reading_id"), model.features
        ),
        model,
    )
    initial_run_cols = named_columns(
        first_reading_id="reading_id",
        started_at="ts",
        ended_at="ts",
        n_readings="1L",
        n_missed="0L",
    )
    alert_cols = named_columns(
        alert_at=f"if(distance < {double(threshold)}, NULL, ts)", may_continue="true"
    )
    slice_runs = _merge_runs(
        distances.select(
            "device_id", SLICE, "scenario", *initial_run_cols, *alert_cols
        ),
        ["device_id", SLICE],
        gap,
    )
    boundary_runs = with_columns(
        slice_runs.filter("run IN (1, n_runs)"), {"may_continue": "run = 1"}
    )
    all_runs = _merge_runs(boundary_runs, ["device_id"], gap).unionByName(
        slice_runs.filter("run NOT IN (1, n_runs)").drop(SLICE)
    )
    fault_cols = (
        "first_reading_id",
        "device_id",
        "scenario",
        "started_at",
        "ended_at",
        "n_readings",
        "n_missed",
    )
    return all_runs.filter(_IS_FAULT).select(
        *fault_cols,
        *named_columns(delay_seconds=seconds_between("started_at", "alert_at")),
    )
