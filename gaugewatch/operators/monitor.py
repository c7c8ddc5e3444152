"""Monitoring dashboard queries over scored rows: KPIs, rankings, the score chart and the live feed.

Tables have no row order, so "latest" is defined by ``order_by``, columns that increase with arrival order.
Rows without a device come from undecodable messages and are excluded from every report.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from gaugewatch.functions.geometry import first_matching_label
from gaugewatch.functions.numbers import format_fixed_point, zero_if_missing
from gaugewatch.functions.sql import (
    double,
    ident,
    timestamp_literal,
    named_columns,
    struct,
    text,
    with_columns,
)
from gaugewatch.functions.times import truncate_to_seconds
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.operators.ordering import top_per_group, with_global_row_number
from gaugewatch.operators.prepare import select_available
from gaugewatch.operators.records import coerce_numeric, unpack_analysis
from gaugewatch.schema import (
    FEED_FIELDS,
    FEED_LENGTH,
    HOT_TEMP_THRESHOLD,
    LOOKBACK,
    SENSORS,
    SERIES_LENGTH,
)

BY_SEQ = ("seq",)


def drop_missing_device(df: DataFrame) -> DataFrame:
    return df.filter("device_id IS NOT NULL")


def filter_anomalies(df: DataFrame) -> DataFrame:
    """Return the rows whose status is exactly ``ANOMALY``."""
    return df.filter(IS_ANOMALY)


def _is_recent_expr(as_of: datetime | None, lookback: timedelta) -> str:
    return f"timestamp > {timestamp_literal((as_of or datetime.now(timezone.utc)) - lookback)}"


def filter_trailing(
    df: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return rows strictly newer than ``as_of - lookback``, including future rows. ``as_of`` defaults to now."""
    return df.filter(_is_recent_expr(as_of, lookback))


def flag_temperature(
    df: DataFrame, threshold: float = HOT_TEMP_THRESHOLD, column: str = "temp"
) -> DataFrame:
    """Add ``temp_flag``: HOT above the threshold, otherwise OK, independent of the model's prediction."""
    return with_columns(
        df,
        {
            "temp_flag": f"if({zero_if_missing(ident(column))} > {double(threshold)}, 'HOT', 'OK')"
        },
    )


def format_metrics(df: DataFrame) -> DataFrame:
    """Add ``temp_label`` and ``score_label``, such as ``22.7 °C`` and ``Score: 1.25``."""
    labels = {
        "temp_label": f"concat({format_fixed_point('temp', 1)}, ' °C')",
        "score_label": f"concat('Score: ', {format_fixed_point('score', 2)})",
    }
    return with_columns(df, labels)


def flag_cause(df: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Add ``is_alert`` and, for alerts, ``cause_value``: the value of the ``cause`` sensor, if its column exists."""
    existing_columns = df.columns
    sensors = [name for name in features if name in existing_columns]
    cause_value = (
        first_matching_label(
            "cause", list(map(text, sensors)), list(map(ident, sensors))
        )
        if sensors
        else "float(NULL)"
    )
    return with_columns(
        df,
        {
            "is_alert": f"({IS_ANOMALY}) IS TRUE",
            "cause_value": f"if({IS_ANOMALY}, {cause_value}, NULL)",
        },
    )


def with_display_columns(serving_df: DataFrame) -> DataFrame:
    """Add the flags and labels that the dashboard displays with each reading."""
    return flag_cause(
        format_metrics(
            flag_temperature(coerce_numeric(drop_missing_device(serving_df)))
        )
    )


def count_batch_rows(df: DataFrame, batch_column: str | None = None) -> DataFrame:
    """Count rows as ``n_rows``, in total or grouped by ``batch_column``."""
    return df.groupBy(*([batch_column] if batch_column else [])).agg(
        *named_columns(n_rows="count(*)")
    )


def count_recent_anomalies(
    serving_df: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return one row with ``recent_anomalies``, the anomaly count in the lookback window."""
    recent_df = filter_trailing(
        filter_anomalies(drop_missing_device(serving_df)), as_of, lookback
    )
    return recent_df.agg(*named_columns(recent_anomalies="count(*)"))


def count_recent_anomalies_in_history(
    history_df: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Run ``count_recent_anomalies`` on the history, truncating timestamps to seconds to match the serving table.

    The filter on the exact timestamp is applied first because it can be pushed down to the scan.
    """
    as_of = as_of or datetime.now(timezone.utc)
    recent_df = with_columns(
        filter_trailing(history_df, as_of, lookback),
        {"timestamp": truncate_to_seconds("timestamp")},
    )
    return count_recent_anomalies(unpack_analysis(recent_df), as_of, lookback)


def count_by_device(scored_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute ``n_rows``, ``n_anomalies`` and any extra aggregates per device."""
    agg_columns = named_columns(
        n_rows="count(*)", n_anomalies=f"count_if({IS_ANOMALY})", **extra_aggs
    )
    return drop_missing_device(scored_df).groupBy("device_id").agg(*agg_columns)


def rank_devices(counts_df: DataFrame) -> DataFrame:
    """Add ``place``, ranking devices by ``n_anomalies`` descending, then by id."""
    ranked_df = with_global_row_number(
        counts_df, [desc("n_anomalies"), "device_id"], "place"
    )
    return with_columns(ranked_df, {"place": "int(place)"})


def summarise_device_anomalies(scored_df: DataFrame) -> DataFrame:
    """Return the anomaly count, anomaly rate and rank (``place``) of each device that has anomalies."""
    counts_df = (
        count_by_device(scored_df)
        .filter("n_anomalies > 0")
        .select("device_id", "n_anomalies", "n_rows")
    )
    return rank_devices(
        with_columns(counts_df, {"anomaly_share": "n_anomalies / n_rows"})
    )


def top_failures(
    serving_df: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Rank devices by all-time anomaly count, or return no rows if the lookback window has no anomalies."""
    ranked_df = rank_devices(
        count_by_device(filter_anomalies(serving_df), timestamp="max(timestamp)")
    )
    no_recent_anomalies = filter_trailing(ranked_df, as_of, lookback).isEmpty()
    return (ranked_df.limit(0) if no_recent_anomalies else ranked_df).select(
        "device_id", "n_anomalies", "place"
    )


def build_kpi_snapshot(
    serving_df: DataFrame,
    order_by: Sequence[str] = BY_SEQ,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute the latest reading, its ``temp_flag`` and the recent anomaly count in one scan; empty if no readings."""
    kpi_struct = struct(
        device_id="device_id", temp="temp", status="status", score="score"
    )
    summary_df = coerce_numeric(drop_missing_device(serving_df)).agg(
        *named_columns(
            latest=f"max_by({kpi_struct}, struct({', '.join(map(ident, order_by))}))",
            recent_anomalies=f"count_if({IS_ANOMALY} AND {_is_recent_expr(as_of, lookback)})",
        )
    )
    kpi_df = flag_temperature(
        summary_df.filter("latest IS NOT NULL").select("latest.*", "recent_anomalies")
    )
    return kpi_df.select(
        "device_id", "temp", "temp_flag", "status", "score", "recent_anomalies"
    )


def _get_last_rows(serving_df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows. Each task keeps only its own top ``n``, which avoids a full sort."""
    return coerce_numeric(
        drop_missing_device(serving_df).orderBy(*map(desc, order_by)).limit(n)
    )


def _with_row_number(
    limited_df: DataFrame, order_by: Sequence[str], ascending: bool
) -> DataFrame:
    """Sort the result of ``_get_last_rows`` and add the row number as ``place``."""
    entry = struct(key=f"struct({', '.join(map(ident, order_by))})", row="struct(*)")
    entries_df = limited_df.agg(
        *named_columns(entries=f"sort_array(collect_list({entry}), {ascending})")
    )
    return entries_df.selectExpr("posexplode(entries) AS (index, entry)").selectExpr(
        "index + 1 AS place", "entry.row.*"
    )


def get_latest_reading(
    serving_df: DataFrame, order_by: Sequence[str] = BY_SEQ
) -> DataFrame:
    """Return the last row to arrive across all devices, regardless of its timestamp."""
    return _get_last_rows(serving_df, order_by, 1)


def score_series(
    serving_df: DataFrame, order_by: Sequence[str] = BY_SEQ, n: int = SERIES_LENGTH
) -> DataFrame:
    """Return the last ``n`` scores with their timestamps, oldest first."""
    scores_df = serving_df.select("device_id", *order_by, "timestamp", "score")
    return _with_row_number(
        _get_last_rows(scores_df, order_by, n), order_by, ascending=True
    ).drop("device_id")


def recent_feed(
    serving_df: DataFrame, order_by: Sequence[str] = BY_SEQ, n: int = FEED_LENGTH
) -> DataFrame:
    """Return the last ``n`` rows, newest first, with the feed columns present in the input."""
    feed_df = select_available(serving_df, [*order_by, *FEED_FIELDS])
    return _with_row_number(
        _get_last_rows(feed_df, order_by, n), order_by, ascending=False
    ).drop(*order_by)


def get_top_anomalies(
    serving_df: DataFrame, order_by: Sequence[str] = BY_SEQ, n: int = 3
) -> DataFrame:
    """Return each device's ``n`` highest-scoring anomalies, breaking ties by latest arrival."""
    anomalies_df = coerce_numeric(
        filter_anomalies(drop_missing_device(serving_df)), ["score"]
    )
    top_df = top_per_group(
        anomalies_df,
        ["device_id"],
        [f"{ident(name)} DESC" for name in ["score", *order_by]],
        n,
    )
    return top_df.select("device_id", "place", *order_by, "timestamp", "score", "cause")
