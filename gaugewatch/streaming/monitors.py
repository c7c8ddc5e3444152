"""Monitoring aggregates that are updated incrementally with each batch instead of rescanning a table.

Their state is one row per device, one per five minutes or a single global row. They need no watermark, so
late rows are always counted. Each also works on a batch DataFrame. Persist one with
``start_changelog_query`` and read it with ``read_monitor_report``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewatch.frames import aggregate_sensors
from gaugewatch.functions.geometry import first_matching_label
from gaugewatch.functions.numbers import finite_or_null, sample_std, zero_if_missing
from gaugewatch.functions.sql import (
    double,
    ident,
    named_columns,
    struct,
    text,
    with_columns,
)
from gaugewatch.functions.times import (
    to_micros,
    period_start,
    seconds_between,
    shift_timestamp,
)
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.model import Scaler
from gaugewatch.operators.messages import json_decode
from gaugewatch.operators.monitor import (
    BY_SEQ,
    count_by_device,
    drop_missing_device,
    flag_temperature,
)
from gaugewatch.operators.quality import SILENCE_THRESHOLD
from gaugewatch.schema import LOOKBACK
from gaugewatch.sources.changes import ChangeLog

SLIDE = timedelta(minutes=5)


def stream_monitor(scored: DataFrame, order_by: Sequence[str] = BY_SEQ) -> DataFrame:
    """Return each device's counts and, as ``last_<column>``, the values of its latest row by arrival order."""
    latest_exprs = {f"last_{name}": ident(name) for name in order_by} | {
        "last_status": "status",
        "last_score": zero_if_missing("score"),
        "last_temp": zero_if_missing("temp"),
        "last_timestamp": "timestamp",
    }
    devices_df = count_by_device(
        scored, last=f"max({struct(**latest_exprs)})"
    ).selectExpr("* EXCEPT (last)", "last.*")
    return flag_temperature(devices_df, column="last_temp")


def slide_totals(scored: DataFrame, slide: timedelta = SLIDE) -> DataFrame:
    """Return the row count, anomaly count and maximum score per tumbling window of length ``slide``."""
    grouped = (
        drop_missing_device(scored)
        .filter("timestamp IS NOT NULL")
        .groupBy(*named_columns(slide_start=period_start("timestamp", slide)))
    )
    max_score = f"max({zero_if_missing('score')})"
    return grouped.agg(
        *named_columns(
            rows="count(*)", anomalies=f"count_if({IS_ANOMALY})", peak=max_score
        )
    )


def trailing_windows(
    totals: DataFrame, length: timedelta = LOOKBACK, slide: timedelta = SLIDE
) -> DataFrame:
    """Roll up ``slide_totals`` into sliding windows. Only the totals are exploded into windows, not the raw rows."""
    if length % slide:
        raise ValueError("the window's length must be a multiple of its slide")
    offsets_expr = f"explode(sequence(0L, {to_micros(length - slide)}L, {to_micros(slide)}L)) AS age"
    windows_df = (
        totals.selectExpr("*", offsets_expr)
        .groupBy(
            *named_columns(
                window_start="timestamp_micros(unix_micros(slide_start) - age)"
            )
        )
        .agg(
            *named_columns(
                n_rows="sum(rows)", n_anomalies="sum(anomalies)", max_score="max(peak)"
            )
        )
    )
    window_end = named_columns(window_end=shift_timestamp("window_start", length))
    return windows_df.select(
        "window_start", *window_end, "n_rows", "n_anomalies", "max_score"
    )


def last_seen(messages: DataFrame) -> DataFrame:
    """Return each device's message count and latest broker timestamp. Messages without a device form one group."""
    grouped = json_decode(messages, features=()).groupBy("device_id")
    return grouped.agg(
        *named_columns(n_messages="count(*)", last_seen="max(broker_ts)")
    )


def silent_devices(
    seen: DataFrame, silence: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Compute how long each device in ``last_seen`` has been silent, relative to the latest message overall."""
    latest_ts = seen.agg(F.max("last_seen")).scalar()
    devices_df = drop_missing_device(seen).withColumn("present", latest_ts)
    silence_df = devices_df.selectExpr(
        "* EXCEPT (present)",
        f"{seconds_between('last_seen', 'present')} AS silent_seconds",
    )
    return with_columns(
        silence_df, {"is_silent": f"silent_seconds > {double(silence.total_seconds())}"}
    )


def compute_scaler_drift(messages: DataFrame, scaler: Scaler) -> DataFrame:
    """Compare the running mean and standard deviation of each sensor's finite values with a model's scaler."""

    def build_stats_exprs(column: str) -> dict[str, str]:
        value = finite_or_null(f"double({column})")
        return {
            "n_values": f"count({value})",
            "mean": f"avg({value})",
            "std": sample_std(value),
        }

    stats_df = aggregate_sensors(
        json_decode(messages, scaler.features), [], scaler.features, build_stats_exprs
    )
    sensor_literals = [text(name) for name in scaler.features]
    mean, std = (
        first_matching_label("sensor", sensor_literals, list(map(double, values)))
        for values in (scaler.mean, scaler.std)
    )
    drift_cols = named_columns(
        mean_shift=f"try_divide(mean - {mean}, {std})",
        std_ratio=f"try_divide(std, {std})",
    )
    return stats_df.select("*", *drift_cols)


# Monitor type -> (aggregation key, optional function that builds the report from the stored totals).
MONITORS = {
    "devices": ("device_id", None),
    "hours": ("slide_start", trailing_windows),
    "silence": ("device_id", silent_devices),
    "scaler": ("sensor", None),
}


def read_monitor_report(
    spark: SparkSession, path: str, monitor_type: str
) -> DataFrame | None:
    """Read the current report for one of the ``MONITORS``, even while it runs. Returns None before its first batch."""
    key, build_report = MONITORS[monitor_type]
    totals = ChangeLog(spark, path, [key]).read()
    return build_report(totals) if build_report and totals else totals
