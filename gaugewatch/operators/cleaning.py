"""Clean readings for training: parse, deduplicate, quarantine rows with missing keys, and impute missing values."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from gaugewatch.frames import repartition_by_row_count, materialise
from gaugewatch.functions.numbers import is_finite, parse_boolean, parse_decimal
from gaugewatch.functions.sql import (
    PRECEDING_ROWS_FRAME,
    with_columns_no_pushdown,
    double,
    ident,
    named_columns,
    over,
    struct,
    with_columns,
)
from gaugewatch.functions.times import parse_epoch_seconds
from gaugewatch.operators.ordering import (
    SLICE,
    compute_quantile_boundaries,
    get_slice_count,
    with_slice,
)
from gaugewatch.operators.prepare import require_columns
from gaugewatch.schema import CONTINUOUS_SENSORS, SENSORS

UPLOAD_COLUMNS = ("device", "ts", *SENSORS)

_MISSING_KEY_REASON_EXPR = (
    "CASE WHEN device IS NULL THEN 'no_device' WHEN ts IS NULL THEN 'no_time' END"
)
_DIRECTIONS = {"earlier": ("ASC", "max"), "later": ("DESC", "min")}
_EPOCH_MICROS_EXPR = "double(coalesce(unix_micros(try_cast(ts AS timestamp)), 0))"
_DEVICE_SLICE = ["device", SLICE]
_DEVICE_SLICE_PART = [*_DEVICE_SLICE, "_part"]
_MARKER_COLUMNS = (SLICE, "_near")
_TIMESTAMP_SALT_BUCKETS = 1024
_DUPLICATE_BATCH_SIZE = 10_000

# A reading with two neighbours per sensor uses about this many times the memory of a plain reading.
_NEIGHBOUR_WEIGHT = 8

# Tasks receive whole slices of a high-volume device, so allow for this multiple of the average rows per task.
_SLICE_HEADROOM = 2


class CleaningResult(NamedTuple):
    """Valid readings and quarantined rows. Each quarantined row has a ``reason``."""

    readings: DataFrame
    quarantine: DataFrame


def parse_distinct_readings(lines: DataFrame) -> CleaningResult:
    """Parse typed readings from ``file_name``, ``line`` and ``fields``, a string array in ``UPLOAD_COLUMNS`` order.

    ``ts`` is in epoch seconds. Malformed sensor values become null, and lines without a device or timestamp are
    quarantined. Lines with identical values are deduplicated into one reading, with their count as ``n_copies`` and
    their minimum file name. Both outputs come from a single pass over the lines.
    """
    sensor_parsers = (
        parse_decimal if name in CONTINUOUS_SENSORS else parse_boolean
        for name in SENSORS
    )
    parsers = zip(
        UPLOAD_COLUMNS, (str, parse_epoch_seconds, *sensor_parsers), strict=True
    )
    parsed = with_columns_no_pushdown(
        lines,
        {name: parse(f"fields[{i}]") for i, (name, parse) in enumerate(parsers)},
        ["fields"],
    )
    flagged = with_columns(parsed, {"reason": _MISSING_KEY_REASON_EXPR})
    source_columns = named_columns(
        _file="if(reason IS NULL, NULL, file_name)",
        line="if(reason IS NULL, NULL, line)",
    )
    grouped = flagged.groupBy(*UPLOAD_COLUMNS, "reason", *source_columns)
    counted = materialise(
        grouped.agg(*named_columns(n_copies="count(*)", file_name="min(file_name)"))
    )
    quarantine = (
        counted.filter("reason IS NOT NULL")
        .selectExpr(
            "*", f"explode(sequence(1, n_copies, {_DUPLICATE_BATCH_SIZE})) AS _from"
        )
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_DUPLICATE_BATCH_SIZE - 1}, n_copies)))",
        )
    )
    return CleaningResult(
        counted.filter("reason IS NULL").select(
            *UPLOAD_COLUMNS, "n_copies", "file_name"
        ),
        quarantine.select("file_name", "line", "reason"),
    )


def _is_present_exprs(readings: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Map each sensor to a SQL predicate that is true when its value is present."""
    types = dict(require_columns(readings, features).dtypes)
    return {
        name: (
            f"{ident(name)} IS NOT NULL"
            if types[name] == "boolean"
            else f"{is_finite(ident(name))} IS TRUE"
        )
        for name in features
    }


def _has_missing_expr(readings: DataFrame, features: Sequence[str]) -> str:
    return f"NOT ({' AND '.join(_is_present_exprs(readings, features).values())})"


def _mark_gap_neighbours(
    readings: DataFrame, partition_keys: Sequence[str], has_gap: str
) -> DataFrame:
    """Add ``_near``: whether a reading has a gap, is adjacent to one, or is the first or last in its window partition.

    Rows for which ``has_gap`` is null are skipped.
    """
    adjacent_gaps = (
        f"coalesce({func}(_gap) IGNORE NULLS {over(partition_keys, ['ts'])}, true)"
        for func in ("lag", "lead")
    )
    is_near_gap = " OR ".join(["_gap", *adjacent_gaps])
    return with_columns(
        with_columns(readings, {"_gap": has_gap}), {"_near": is_near_gap}
    ).drop("_gap")


def _repartition_by_time(readings: DataFrame) -> tuple[DataFrame, int]:
    """Repartition by device, time ``SLICE`` and the ``_part`` salt, returning the readings and their row count.

    A timestamp too frequent for one slice always falls on a slice boundary, so only readings on a boundary are
    salted. ``_part`` is null for all others.
    """
    observation = Observation()
    observed = readings.observe(observation, *named_columns(n_rows="count(*)"))
    (boundaries,) = compute_quantile_boundaries(
        observed, [_EPOCH_MICROS_EXPR], get_slice_count(readings.sparkSession)
    )
    n_rows = observation.get["n_rows"] if boundaries else 0
    on_boundary = (
        f"{_EPOCH_MICROS_EXPR} IN ({', '.join(map(double, boundaries))})"
        if boundaries
        else "false"
    )
    salt = f"pmod(xxhash64(spark_partition_id(), {', '.join(map(ident, readings.columns))}), {_TIMESTAMP_SALT_BUCKETS})"
    salted = with_columns(
        with_slice(readings, _EPOCH_MICROS_EXPR, cuts=[boundaries]),
        {"_part": f"if({on_boundary}, {salt}, NULL)"},
    )
    return (
        repartition_by_row_count(salted, _DEVICE_SLICE_PART, _SLICE_HEADROOM * n_rows),
        n_rows,
    )


def deduplicate_readings(
    readings: DataFrame, mark_gaps_in: Sequence[str] = ()
) -> CleaningResult:
    """Keep one reading per ``device`` and ``ts``: the lowest ``reading_id``, or without IDs the row that sorts first.

    Duplicates are quarantined unchanged as ``repeat``, and rows with a missing key as ``no_device`` or ``no_time``.
    Hot timestamps are first deduplicated within salt buckets, and only each bucket's first row is shuffled again,
    so a device with a stuck clock does not cause task skew.

    If ``mark_gaps_in`` lists sensors, the retained readings are marked for ``impute_missing`` while already sorted.
    """
    columns = [
        ident(name) for name in require_columns(readings, ["device", "ts"]).columns
    ]
    sort_key = (
        "reading_id"
        if "reading_id" in readings.columns
        else f"struct({', '.join(columns)})"
    )

    def with_quarantine_reason(
        df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        is_first = f"row_number() {over([*partition_keys, 'ts'], [sort_key])} = 1"
        return with_columns(
            df,
            {
                "_reason": f"coalesce({_MISSING_KEY_REASON_EXPR}, if({is_first}, NULL, 'repeat'))"
            },
        )

    partitioned, n_rows = _repartition_by_time(readings)
    first_pass = with_quarantine_reason(partitioned, _DEVICE_SLICE_PART)
    marker_columns = ()
    if mark_gaps_in:
        # Treat salted rows as gaps: the second pass may drop a bucket's first row in favour of one with a gap.
        has_gap = f"if(_reason IS NULL, _part IS NOT NULL OR {_has_missing_expr(readings, mark_gaps_in)}, NULL)"
        first_pass = _mark_gap_neighbours(first_pass, _DEVICE_SLICE_PART, has_gap)
        marker_columns = _MARKER_COLUMNS
    first_pass = materialise(first_pass)
    needs_second_pass = "_reason IS NULL AND _part IS NOT NULL"
    second_pass = materialise(
        with_quarantine_reason(
            repartition_by_row_count(
                first_pass.filter(needs_second_pass), ["device", "ts"], n_rows
            ),
            ["device"],
        )
    )
    flagged = first_pass.filter(f"NOT ({needs_second_pass})").unionByName(second_pass)
    quarantine = with_columns(
        flagged.filter("_reason IS NOT NULL").select(*columns, "_reason"),
        {"reason": "_reason"},
    )
    return CleaningResult(
        flagged.filter("_reason IS NULL").select(*columns, *marker_columns),
        quarantine.drop("_reason"),
    )


def _select_gap_context(readings: DataFrame, has_gap: str, marked: bool) -> DataFrame:
    """Select readings with a gap, those adjacent to one, and each device's first and last in a time ``SLICE``.

    This subset always contains the observed values nearest to each gap.
    """
    if not marked:
        sliced = repartition_by_row_count(
            with_slice(readings, "unix_micros(ts)"), _DEVICE_SLICE, readings.count()
        )
        readings = _mark_gap_neighbours(sliced, _DEVICE_SLICE, has_gap)
    return materialise(readings.filter("_near").drop("_near"))


def _gaps_with_neighbours(
    readings: DataFrame, has_gap: str, observed_exprs: Sequence[str], marked: bool
) -> DataFrame:
    """Return readings with a gap, adding the device's nearest observed values as ``_earlier_<n>`` and ``_later_<n>``.

    Each of ``observed_exprs`` is looked up within the time slice, falling back to the first and last values of other
    slices. This spreads a high-volume device across tasks without limiting the distance to a neighbour.
    """
    gap_context = _select_gap_context(readings, has_gap, marked)
    n_rows = _NEIGHBOUR_WEIGHT * gap_context.count()
    partitioned = repartition_by_row_count(gap_context, _DEVICE_SLICE, n_rows)
    boundary_aggs = {}
    cross_slice_exprs = {}
    in_slice_exprs = {}
    nearest_exprs = {}
    for side, (direction, agg_func) in _DIRECTIONS.items():
        slice_window = over(["device"], [f"{SLICE} {direction}"], PRECEDING_ROWS_FRAME)
        row_window = over(_DEVICE_SLICE, [f"ts {direction}"], PRECEDING_ROWS_FRAME)
        for i, expr in enumerate(observed_exprs):
            name = f"_{side}_{i}"
            boundary_aggs[name] = f"{agg_func}({expr})"
            cross_slice_exprs[name] = f"last({name}, true) {slice_window}"
            in_slice_exprs[f"_own{name}"] = f"last({expr}, true) {row_window}"
            nearest_exprs[name] = f"coalesce(_own{name}, {name})"
    slice_neighbours = with_columns(
        repartition_by_row_count(
            partitioned.groupBy(*_DEVICE_SLICE).agg(*named_columns(**boundary_aggs)),
            ["device"],
            n_rows,
        ),
        cross_slice_exprs,
    )
    gaps = with_columns(partitioned, in_slice_exprs).filter(has_gap)
    return with_columns(gaps.join(slice_neighbours, _DEVICE_SLICE), nearest_exprs)


def impute_missing(
    readings: DataFrame, features: Sequence[str] = SENSORS, marked: bool = False
) -> DataFrame:
    """Impute null, NaN and infinite values from the device's nearest observed ones, counting them in ``n_estimated``.

    Between two observed values, numeric sensors are linearly interpolated in time and booleans are forward-filled.
    With only one neighbour its value is used, and with none the result is null. ``device, ts`` must be unique.

    Set ``marked`` if ``deduplicate_readings`` marked exactly these readings and sensors, so that only the rows
    around a gap are shuffled.
    """
    types = dict(readings.dtypes)
    is_present = _is_present_exprs(readings, features)
    observed_exprs = [
        f"if({is_present[name]}, {struct(at='unix_micros(ts)', value=ident(name))}, NULL)"
        for name in features
    ]
    fill_exprs, imputed_flags = {}, []
    for i, name in enumerate(features):
        a, b = f"_earlier_{i}", f"_later_{i}"
        linear_expr = f"{a}.value + ({b}.value - {a}.value) * ((unix_micros(ts) - {a}.at) / ({b}.at - {a}.at))"
        interpolated = "NULL" if types[name] == "boolean" else linear_expr
        fill_exprs[name] = (
            f"if({is_present[name]}, {ident(name)}, coalesce({interpolated}, {a}.value, {b}.value))"
        )
        imputed_flags.append(
            f"int(NOT ({is_present[name]}) AND coalesce({a}, {b}) IS NOT NULL)"
        )
    valid = readings.filter(f"{_MISSING_KEY_REASON_EXPR} IS NULL")
    has_gap = _has_missing_expr(readings, features)
    gaps = _gaps_with_neighbours(valid, has_gap, observed_exprs, marked)
    imputed = with_columns(
        gaps, fill_exprs | {"n_estimated": " + ".join(imputed_flags)}
    )
    complete = with_columns(valid.filter(f"NOT ({has_gap})"), {"n_estimated": "0"})
    if marked:
        complete = complete.drop(*_MARKER_COLUMNS)
    return complete.unionByName(imputed.select(*map(ident, complete.columns)))


def clean_readings(
    readings: DataFrame, features: Sequence[str] = SENSORS
) -> CleaningResult:
    """Apply ``deduplicate_readings``, then ``impute_missing``. Idempotent with respect to sensor values."""
    deduplicated, quarantine = deduplicate_readings(readings, mark_gaps_in=features)
    return CleaningResult(
        impute_missing(deduplicated, features, marked=True), quarantine
    )
