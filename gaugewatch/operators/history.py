"""Aggregate the history table and reconcile it with the serving table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gaugewatch.frames import coalesce_for_sketches
from gaugewatch.functions.numbers import finite_or_null, is_missing
from gaugewatch.functions.sql import double, ident, inline, named_columns, struct
from gaugewatch.functions.times import period_start, utc_date, truncate_to_seconds
from gaugewatch.functions.verdicts import IS_ANOMALY, IS_PACKED_ANOMALY
from gaugewatch.operators.monitor import BY_SEQ, drop_missing_device
from gaugewatch.operators.records import to_history_rows, unpack_analysis
from gaugewatch.schema import HOT_TEMP_THRESHOLD

DAILY_SUMMARY_SCHEMA = (
    "day date, device_id string, n_rows bigint, n_anomalies bigint, n_hot bigint, avg_score double, "
    "max_score double, min_temp float, avg_temp double, max_temp float"
)

# 2^14 registers per HyperLogLog sketch give a standard error below 1%.
_SKETCH_BITS = 14

# The two sinks have no common id, so readings are matched on the columns that both store.
_FINGERPRINT_EXPRS = {
    "device_id": "device_id",
    "second": truncate_to_seconds("timestamp"),
    "temp": "temp",
    "humidity": "humidity",
    "smoke": "smoke",
}
FINGERPRINT_FIELDS = ("device_id", "timestamp", "temp", "humidity", "smoke")


def daily_summary(history: DataFrame) -> DataFrame:
    """Aggregate row counts, anomaly counts, and finite scores and temperatures per device and UTC day of ``timestamp``."""
    score = finite_or_null("score")
    temp = finite_or_null("temp")
    by_device_day = unpack_analysis(drop_missing_device(history)).groupBy(
        *named_columns(day=utc_date("timestamp")), "device_id"
    )
    return by_device_day.agg(
        *named_columns(
            n_rows="count(*)",
            n_anomalies=f"count_if({IS_ANOMALY})",
            n_hot=f"count_if(nanvl(temp, NULL) > {double(HOT_TEMP_THRESHOLD)})",
            avg_score=f"avg({score})",
            max_score=f"max({score})",
            min_temp=f"min({temp})",
            avg_temp=f"avg({temp})",
            max_temp=f"max({temp})",
        )
    )


def estimate_active_devices(history: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting and alerting devices per hour and per day.

    Daily HyperLogLog sketches are unions of the hourly ones, so the history is read once and no ids are shuffled.
    """
    device_hash = "xxhash64(device_id)"
    hourly_sketches = (
        coalesce_for_sketches(drop_missing_device(history))
        .groupBy(*named_columns(hour=period_start("timestamp", timedelta(hours=1))))
        .agg(
            *named_columns(
                n="count(*)",
                reporting=f"hll_sketch_agg({device_hash}, {_SKETCH_BITS})",
                alerting=f"hll_sketch_agg(if({IS_PACKED_ANOMALY}, {device_hash}, NULL), {_SKETCH_BITS})",
            )
        )
    )
    periods = [
        struct(period="'hour'", period_start="hour"),
        struct(period="'day'", period_start=period_start("hour", timedelta(days=1))),
    ]
    return (
        hourly_sketches.selectExpr("*", inline(periods))
        .groupBy("period", "period_start")
        .agg(
            *named_columns(
                n_rows="sum(n)",
                reporting_devices="hll_sketch_estimate(hll_union_agg(reporting))",
                alerting_devices="hll_sketch_estimate(hll_union_agg(alerting))",
            )
        )
    )


def reconcile(history: DataFrame, served: DataFrame) -> DataFrame:
    """Count the rows present in both sinks and in only one of them, per day and device.

    Rows are counted per fingerprint on each side rather than joined, so duplicates cannot cause join fan-out.
    """
    combined = history.select(
        *named_columns(**_FINGERPRINT_EXPRS, archived="true")
    ).unionByName(
        served.filter("timestamp IS NOT NULL").select(
            *named_columns(**_FINGERPRINT_EXPRS, archived="false")
        )
    )
    fingerprint_counts = combined.groupBy(*_FINGERPRINT_EXPRS).agg(
        *named_columns(
            in_history="count_if(archived)", in_serving="count_if(NOT archived)"
        )
    )
    return fingerprint_counts.groupBy(
        *named_columns(day=utc_date("second")), "device_id"
    ).agg(
        *named_columns(
            n_matched="sum(least(in_history, in_serving))",
            only_history="sum(greatest(in_history - in_serving, 0))",
            only_serving="sum(greatest(in_serving - in_history, 0))",
        )
    )


def _filter_to_time_range(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter the history to the time range of ``rows`` in whole seconds, using literals for predicate pushdown."""
    start, end = rows.agg(
        *named_columns(
            start="min(unix_seconds(timestamp))", end="max(unix_seconds(timestamp))"
        )
    ).first()
    if start is None:
        return history.limit(0)
    return history.filter(
        f"timestamp >= timestamp_seconds({start}L) AND timestamp < timestamp_seconds({end + 1}L)"
    )


def find_missing_history_rows(
    history: DataFrame, served: DataFrame, order_by: Sequence[str] = BY_SEQ
) -> DataFrame:
    """Return the served readings that have a complete verdict but are missing from the history, as history rows.

    Readings are deduplicated, keeping the first by ``order_by``. The output includes the ``order_by`` columns.
    """
    complete = served.na.drop(
        subset=["device_id", "timestamp", "status", "cause"]
    ).filter(f"NOT {is_missing('score')}")
    rows = to_history_rows(complete, keep=order_by)
    stored_fingerprints = (
        _filter_to_time_range(history, rows)
        .select(*named_columns(**_FINGERPRINT_EXPRS))
        .distinct()
        .alias("stored")
    )
    candidates = rows.select(
        *named_columns(**_FINGERPRINT_EXPRS, row="struct(*)")
    ).alias("served")
    join_condition = expr(
        " AND ".join(f"served.{name} <=> stored.{name}" for name in _FINGERPRINT_EXPRS)
    )
    first_row_expr = (
        f"min_by(row, struct({', '.join(f'row.{ident(name)}' for name in order_by)}))"
    )
    missing = (
        candidates.join(stored_fingerprints, join_condition, "left_anti")
        .groupBy(*_FINGERPRINT_EXPRS)
        .agg(*named_columns(row=first_row_expr))
    )
    return missing.select("row.*")
