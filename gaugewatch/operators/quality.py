"""Data quality checks on raw readings, for faults that the distance score misses or that would degrade training."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame

from gaugewatch.frames import (
    aggregate_sensors,
    fill_missing_groups,
    coalesce_for_sketches,
)
from gaugewatch.functions.numbers import finite_or_null, sample_std
from gaugewatch.functions.sql import (
    CUMULATIVE_FRAME,
    array,
    double,
    ident,
    inline,
    named_columns,
    over,
    struct,
    text,
    with_columns,
)
from gaugewatch.functions.times import (
    to_micros,
    micros_between,
    period_index,
    seconds_between,
)
from gaugewatch.operators.monitor import drop_missing_device
from gaugewatch.operators.ordering import SLICE, with_slice
from gaugewatch.operators.prepare import cast_features
from gaugewatch.schema import CONTINUOUS_SENSORS, NORMAL, SENSORS

SILENCE_THRESHOLD = timedelta(hours=1)

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def nullify_non_finite(readings_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Cast sensors to double and replace non-finite values with null."""
    return with_columns(
        readings_df,
        {name: finite_or_null(f"double({ident(name)})") for name in sensors},
    )


def profile_quality(
    readings_df: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Count null and non-finite values per device and sensor, before zero-filling, and summarise the finite ones."""

    def build_stat_exprs(column: str) -> dict[str, str]:
        finite_value = finite_or_null(f"double({column})")
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "n_not_finite": f"count({column}) - count({finite_value})",
            "missing_share": f"(count(*) - count({finite_value})) / count(*)",
            "min_value": f"min({finite_value})",
            "mean_value": f"avg({finite_value})",
            "max_value": f"max({finite_value})",
        }

    return aggregate_sensors(readings_df, ["device_id"], sensors, build_stat_exprs)


def estimate_operating_ranges(
    readings_df: DataFrame, sensors: Sequence[str] = CONTINUOUS_SENSORS
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per device and sensor using mergeable sketches."""
    percentiles_df = aggregate_sensors(
        coalesce_for_sketches(
            nullify_non_finite(drop_missing_device(readings_df), sensors)
        ),
        ["device_id"],
        sensors,
        lambda x: {
            "n_values": f"count({x})",
            "found": f"percentile_approx({x}, array(0.01D, 0.5D, 0.99D), {_QUANTILE_ACCURACY})",
        },
    )
    return percentiles_df.filter("n_values > 0").selectExpr(
        "device_id",
        "sensor",
        "n_values",
        "found[0] AS p01",
        "found[1] AS p50",
        "found[2] AS p99",
    )


def compute_correlations(
    readings_df: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute the Pearson correlation for each sensor pair, over the readings in which both are finite.

    Correlated sensors are overweighted in the distance score. ``corr`` fails on a constant sensor
    in ANSI mode, so the coefficient is computed from the covariance and standard deviations.
    """
    pairs = list(combinations(sensors, 2))
    pair_structs = (
        struct(pair=str(index), x=ident(a), y=ident(b))
        for index, (a, b) in enumerate(pairs)
    )
    coefficient = f"try_divide(covar_samp(x, y), {sample_std('x')} * {sample_std('y')})"
    correlations_df = (
        nullify_non_finite(readings_df, sensors)
        .selectExpr(inline(pair_structs))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(*named_columns(n_readings="count(*)", correlation=coefficient))
    )
    sensor_a, sensor_b = (
        f"get({array(map(text, names))}, pair)" for names in zip(*pairs)
    )
    all_pairs_df = fill_missing_groups(correlations_df, "pair", range(len(pairs)))
    return all_pairs_df.select(
        *named_columns(sensor_a=sensor_a, sensor_b=sensor_b),
        "n_readings",
        "correlation",
    )


def compute_sensor_drift(
    baseline_df: DataFrame,
    serving_df: DataFrame,
    sensors: Sequence[str] = SENSORS,
    threshold: float = 1.0,
) -> DataFrame:
    """Measure how far the mean of normal serving rows has drifted from the baseline, per device and sensor.

    ``shift`` is measured in baseline standard deviations. Both sides are aggregated to one row per
    device and sensor before the join.
    """

    def summarise(readings_df: DataFrame) -> DataFrame:
        return aggregate_sensors(
            nullify_non_finite(
                cast_features(drop_missing_device(readings_df), sensors), sensors
            ),
            ["device_id"],
            sensors,
            lambda x: {"n": f"count({x})", "mean": f"avg({x})", "std": sample_std(x)},
        ).filter("n > 0")

    join_keys = ["device_id", "sensor"]
    baseline_stats_df = summarise(baseline_df).withColumnsRenamed(
        {"n": "n_baseline", "mean": "baseline_mean"}
    )
    recent_stats_df = summarise(serving_df.filter(f"status = '{NORMAL}'")).select(
        *join_keys, *named_columns(n_recent="n", recent_mean="mean")
    )
    drift_df = with_columns(
        baseline_stats_df.join(recent_stats_df, join_keys),
        {"shift": "try_divide(recent_mean - baseline_mean, std)"},
    )
    return with_columns(
        drift_df.drop("std"),
        {"drifted": f"(abs(shift) >= {double(threshold)}) IS TRUE"},
    )


def find_reporting_gaps(
    readings_df: DataFrame, gap_threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a device's consecutive readings.

    Such a gap cannot fit inside one time bucket of that length, so only each bucket's first and last
    timestamps are shuffled, regardless of how many readings a device sends.
    """
    periods_df = (
        drop_missing_device(readings_df)
        .filter("ts IS NOT NULL")
        .groupBy("device_id", *named_columns(period=period_index("ts", gap_threshold)))
        .agg(*named_columns(first="min(ts)", last="max(ts)"))
    )
    previous_end = f"lag(last) {over(['device_id'], ['period'])}"
    gaps_df = periods_df.select(
        "device_id", *named_columns(gap_start=previous_end, gap_end="first")
    )
    long_gaps_df = gaps_df.filter(
        f"{micros_between('gap_start', 'gap_end')} > {to_micros(gap_threshold)}L"
    )
    return with_columns(
        long_gaps_df, {"gap_seconds": seconds_between("gap_start", "gap_end")}
    )


def _with_run_bounds(sliced_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add row numbers, a last-row flag and each sensor's run boundaries, per device and slice.

    ``start_<sensor>`` is the first row of the current run, and ``ends_<sensor>`` is true on its last row.
    """
    partition_by = ["device_id", SLICE]
    order_by = ["ts", "reading_id"]
    window = over(partition_by, order_by)
    cumulative_window = over(partition_by, order_by, CUMULATIVE_FRAME)
    window_exprs = {
        "row": f"row_number() {window}",
        "closes_slice": f"lead(ts) {window} IS NULL",
    }
    run_start_exprs = {}
    for name in sensors:
        value = ident(name)
        window_exprs[f"repeats_{name}"] = f"{value} = lag({value}) {window}"
        window_exprs[f"ends_{name}"] = f"({value} = lead({value}) {window}) IS NOT TRUE"
        first_row = f"if({ident(f'repeats_{name}')}, NULL, struct(row, ts, reading_id))"
        run_start_exprs[f"start_{name}"] = (
            f"last({first_row}, true) {cumulative_window}"
        )
    return with_columns(with_columns(sliced_df, window_exprs), run_start_exprs)


def _find_run_fragments(
    readings_df: DataFrame, sensors: Sequence[str], min_length: int
) -> DataFrame:
    """Find the runs per device and slice that reach ``min_length`` or may continue in another slice.

    Most runs are one reading long, so they are filtered out before the sensor columns are unpivoted.
    """
    cleaned_df = with_columns(
        readings_df, {name: f"nanvl({ident(name)}, NULL)" for name in sensors}
    )
    run_bounds_df = _with_run_bounds(
        with_slice(cleaned_df, "unix_micros(ts)", tiebreak="reading_id"), sensors
    )
    conditions, fragment_structs = [], []
    for name in sensors:
        run_start = ident(f"start_{name}")
        is_run_end = ident(f"ends_{name}")
        run_length = f"row - {run_start}.row + 1"
        on_boundary = f"({run_start}.row = 1 OR closes_slice)"
        is_candidate = (
            f"({is_run_end} AND ({run_length} >= {int(min_length)} OR {on_boundary}))"
        )
        conditions.append(is_candidate)
        fragment_structs.append(
            struct(
                sensor=text(name),
                value=ident(name),
                start=run_start,
                n=run_length,
                on_edge=on_boundary,
                wanted=is_candidate,
            )
        )
    run_ends_df = run_bounds_df.filter(" OR ".join(conditions))
    return run_ends_df.selectExpr(
        "device_id", SLICE, "ts AS ended_at", inline(fragment_structs)
    ).filter("wanted")


def find_stuck_runs(
    readings_df: DataFrame,
    sensors: Sequence[str] = CONTINUOUS_SENSORS,
    min_length: int = 10,
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive readings in which a sensor reports the same value.

    A stuck sensor keeps reporting a plausible value, so it never raises an alert. Runs are detected per
    time slice; only those touching a slice boundary are considered for merging.
    """
    fragments_df = _find_run_fragments(
        drop_missing_device(readings_df).filter("ts IS NOT NULL"), sensors, min_length
    )
    # A sensor's boundary fragments share a window partition (null lane) so they can merge. Other runs each get their own.
    keyed_df = with_columns(
        fragments_df, {"lane": "if(on_edge, NULL, start.reading_id)"}
    )
    window_spec = ["device_id", "sensor", "lane"], [SLICE, "start.row"]
    flagged_df = with_columns(
        keyed_df,
        {"continues": f"start.row = 1 AND value = lag(value) {over(*window_spec)}"},
    )
    run_id_expr = f"last(if(continues, NULL, start.reading_id), true) {over(*window_spec, CUMULATIVE_FRAME)}"
    runs_df = (
        with_columns(flagged_df, {"first_reading_id": run_id_expr})
        .groupBy("device_id", "sensor", "lane", "first_reading_id")
        .agg(
            *named_columns(
                value="min(value)",
                started_at="min(start.ts)",
                ended_at="max(ended_at)",
                n_readings="sum(n)",
            )
        )
    )
    return runs_df.filter(
        f"value IS NOT NULL AND n_readings >= {int(min_length)}"
    ).drop("lane")
