"""Aggregate anomalies into incidents: episodes, failures, trends and fleet-wide events.

Order-dependent operators sort by a numeric ``seq`` column. Add it to the scorer's serving table with
``with_global_row_number(rows, ARRIVAL_ORDER, "seq")``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from gaugewatch.frames import materialise
from gaugewatch.functions.draws import uniform
from gaugewatch.functions.numbers import finite_or_null, zero_if_missing
from gaugewatch.functions.sql import (
    double,
    inline,
    named_columns,
    over,
    struct,
    with_columns,
)
from gaugewatch.functions.times import (
    to_micros,
    micros_between,
    period_index,
    period_start,
    shift_timestamp,
)
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.operators.monitor import drop_missing_device, filter_anomalies
from gaugewatch.operators.ordering import (
    SLICE,
    top_per_group,
    with_running_total,
    with_slice,
)
from gaugewatch.schema import LOOKBACK, DEFAULT_SEED, SERIES_LENGTH

FAILURE_GAP = timedelta(minutes=10)
INCIDENT_WINDOW = timedelta(minutes=5)

_SCORE_EXPR = zero_if_missing("score")
_CHUNK_ROWS = 1024
_TICK_SLICE = timedelta(minutes=1)


def roll_up_causes(served: DataFrame) -> DataFrame:
    """Count anomalies by device and cause, by device, by cause and overall; ``level`` identifies the grouping.

    A single failing sensor shows up in the per-device rows, and a fleet-wide problem in the per-cause rows.
    """
    device_cause_counts = materialise(
        filter_anomalies(drop_missing_device(served))
        .groupBy("device_id", "cause")
        .agg(*named_columns(n="count(*)", peak=f"max({_SCORE_EXPR})"))
    )
    total = device_cause_counts.agg(*named_columns(total="sum(n)")).scalar()
    level_expr = (
        "get(array('device_cause', 'device', 'cause', 'all'), int(grouping_id()))"
    )
    cubed = device_cause_counts.cube("device_id", "cause").agg(
        *named_columns(level=level_expr, n_anomalies="sum(n)", max_score="max(peak)")
    )
    share = (cubed.n_anomalies / total).alias("share")
    return cubed.select(
        "level", "device_id", "cause", "n_anomalies", share, "max_score"
    )


def find_anomaly_episodes(served: DataFrame) -> DataFrame:
    """Find each device's runs of consecutive anomalies in ``seq`` order.

    Uses gaps-and-islands grouping: the rows of an episode share the same running count of non-anomalous rows.
    An episode is open if that count equals the device's total, meaning no non-anomalous row follows it.
    """
    rows = with_slice(drop_missing_device(served), "seq")
    numbered = with_running_total(
        rows, ["device_id"], "seq", f"if({IS_ANOMALY}, 0, 1)", "breaks"
    )
    episodes = filter_anomalies(numbered).groupBy("device_id", "breaks")
    return episodes.agg(
        *named_columns(
            first_seq="min(seq)",
            last_seq="max(seq)",
            n_rows="count(*)",
            started_at="min(timestamp)",
            ended_at="max(timestamp)",
            peak_score=f"max({_SCORE_EXPR})",
            main_cause="mode(cause, true)",
            is_open="bool_or(breaks = breaks_total)",
        )
    ).drop("breaks")


def compute_device_reliability(
    scored: DataFrame, gap: timedelta = FAILURE_GAP
) -> DataFrame:
    """Compute each device's failure count, total failure duration, mean time between failures and last failure start.

    A failure is a series of anomalies at most ``gap`` apart. Anomalies within one period of that length always
    belong to the same failure, so they are pre-aggregated to the first and last timestamp per period.
    """
    anomaly_times = drop_missing_device(scored).selectExpr(
        "device_id", f"if({IS_ANOMALY}, timestamp, NULL) AS at"
    )
    period_bounds = anomaly_times.groupBy(
        "device_id", *named_columns(period=period_index("at", gap))
    ).agg(*named_columns(first="min(at)", last="max(at)"))
    previous_end = f"lag(last) {over(['device_id'], ['period'])}"
    period_gaps = with_columns(
        period_bounds, {"pause": micros_between(previous_end, "first")}
    )
    is_failure_start = (
        f"first IS NOT NULL AND coalesce(pause > {to_micros(gap)}L, true)"
    )
    failure_micros = (
        f"{micros_between('first', 'last')} + if({is_failure_start}, 0, pause)"
    )
    return period_gaps.groupBy("device_id").agg(
        *named_columns(
            n_failures=f"count_if({is_failure_start})",
            failing_seconds=f"coalesce(sum({failure_micros}), 0) / 1e6",
            mean_seconds_between=f"avg(if({is_failure_start}, pause, NULL)) / 1e6",
            last_failure_at=f"max(if({is_failure_start}, first, NULL))",
        )
    )


def detect_fleet_incidents(
    served: DataFrame,
    window: timedelta = INCIDENT_WINDOW,
    min_devices: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Find the time windows in which many devices fail, which suggests a site problem rather than a sensor fault.

    A device counts as failing in a window if more than half of its rows in that window are anomalies.
    """
    device_counts = (
        drop_missing_device(served)
        .filter("timestamp IS NOT NULL")
        .groupBy(
            *named_columns(window_start=period_start("timestamp", window)), "device_id"
        )
        .agg(*named_columns(n_rows="count(*)", anomalies=f"count_if({IS_ANOMALY})"))
    )
    window_counts = device_counts.groupBy("window_start").agg(
        *named_columns(
            n_reporting="count(*)",
            n_failing="count_if(2 * anomalies > n_rows)",
            n_anomalies="sum(anomalies)",
        )
    )
    return window_counts.filter(
        f"n_failing >= {int(min_devices)} AND n_failing / n_reporting >= {double(min_share)}"
    )


def _with_rolling_mean_score(rows: DataFrame, length: int) -> DataFrame:
    """Add the rolling mean of finite scores over each device's last ``length`` rows, including the current row.

    Each device's rows are numbered and split into overlapping chunks. The last rows of a chunk are duplicated
    at the start of the next, so each chunk can be averaged independently.
    """
    chunk_size = max(_CHUNK_ROWS, 8 * length)
    numbered = with_running_total(
        with_slice(rows, "seq"), ["device_id"], "seq", "1", "position"
    )
    chunk_expr = f"explode(sequence(position DIV {chunk_size}, (position + {length - 1}) DIV {chunk_size})) AS chunk"
    rolling_window = over(
        ["device_id", "chunk"],
        ["position"],
        f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW",
    )
    overlapping = numbered.selectExpr(
        "*", f"{finite_or_null(_SCORE_EXPR)} AS counted", chunk_expr
    )
    return with_columns(
        overlapping, {"mean_score": f"avg(counted) {rolling_window}"}
    ).filter(f"chunk = position DIV {chunk_size}")


def _count_trailing_anomalies(rows: DataFrame, lookback: timedelta) -> DataFrame:
    """Count the anomalies in the trailing ``lookback`` window for each device and timestamp.

    Each anomaly emits +1 at its timestamp and -1 after ``lookback``; the count is the running sum of these deltas.
    """
    delta_expr = f"if({IS_ANOMALY}, 1, 0)"
    arrival = struct(timestamp="timestamp", step=delta_expr, needed="true")
    expiry = struct(
        timestamp=shift_timestamp("timestamp", lookback),
        step=f"-{delta_expr}",
        needed=IS_ANOMALY,
    )
    deltas = (
        rows.filter("timestamp IS NOT NULL")
        .selectExpr("device_id", inline([arrival, expiry]))
        .filter("needed")
        .groupBy("device_id", "timestamp")
        .agg(*named_columns(change="sum(step)"))
    )
    sliced = with_columns(deltas, {SLICE: period_index("timestamp", _TICK_SLICE)})
    running_counts = with_running_total(
        sliced, ["device_id"], "timestamp", "change", "recent_anomalies"
    )
    return running_counts.select("device_id", "timestamp", "recent_anomalies")


def compute_score_trend(
    served: DataFrame, length: int = SERIES_LENGTH, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """For each row, compute its device's ``mean_score`` over the last ``length`` rows and ``recent_anomalies``."""
    rows = drop_missing_device(served).select(
        "seq", "device_id", "timestamp", "status", "score"
    )
    trend = _with_rolling_mean_score(rows, length).join(
        _count_trailing_anomalies(rows, lookback), ["device_id", "timestamp"], "left"
    )
    return trend.select("seq", "device_id", "mean_score", "recent_anomalies")


def sample_alerts(
    served: DataFrame, per_cause: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a reproducible uniform sample of anomalies, stratified by cause so that rare causes get labelled too.

    ``weight`` is the number of anomalies that each sampled row represents.
    """
    candidates = filter_anomalies(drop_missing_device(served)).filter(
        "cause IS NOT NULL"
    )
    randomised = with_columns(candidates, {"lot": uniform(["seq"], seed, "sample")})
    sampled = top_per_group(randomised, ["cause"], ["lot", "seq"], per_cause)
    weights = candidates.groupBy("cause").agg(
        *named_columns(weight=f"count(*) / least(count(*), {int(per_cause)})")
    )
    return sampled.join(weights, "cause").select(
        "seq", "device_id", "cause", "score", "weight"
    )
