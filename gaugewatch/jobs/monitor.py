"""Refresh the tables that back the operator dashboard."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import cached, materialise, create_small_df
from gaugewatch.functions.sql import epoch_micros, named_columns, with_columns
from gaugewatch.operators import monitor
from gaugewatch.operators.prepare import select_available
from gaugewatch.operators.records import parse_timestamp, cast_serving_fields
from gaugewatch.schema import (
    ARRIVAL_ORDER,
    FEED_FIELDS,
    FEED_LENGTH,
    LOOKBACK,
    SERIES_LENGTH,
    SERVING_FIELDS,
)
from gaugewatch.sources import folders
from gaugewatch.sources.batch_index import BASE_BATCH_ID, BatchIndex
from gaugewatch.sources.csv_files import csv_scan_tolerant
from gaugewatch.sources.serving import (
    is_serving_table,
    read_batches,
    read_serving,
    read_indexed_rows,
    load_serving_index,
)
from gaugewatch.sources.snapshots import Snapshots

REPORTS = ("indicators", "score_series", "top_failures", "feed")

# Incremental state, stored with the reports so that the next refresh only counts new batches.
_TOTALS = "device_anomalies"
_TOTALS_SCHEMA = "device_id string, n_anomalies bigint"
_PROGRESS = "counted_batches"
_PROGRESS_SCHEMA = "table_token string, last_batch bigint"


def load_serving_rows(
    spark: SparkSession, path: str, multiline: bool = False
) -> tuple[DataFrame, Sequence[str]]:
    """Return typed rows and their sort columns from the scorer's serving table or a raw serving file.

    A path that does not exist yet yields no rows. ``multiline`` allows line breaks in a raw file's quoted fields.
    """
    if is_serving_table(spark, path):
        return parse_timestamp(read_serving(spark, path)), ARRIVAL_ORDER
    return (
        cast_serving_fields(csv_scan_tolerant(spark, path, SERVING_FIELDS, multiline)),
        monitor.BY_SEQ,
    )


def _build_reports(
    df: DataFrame, order_by: Sequence[str], kpis: DataFrame, failures: DataFrame
) -> dict[str, DataFrame]:
    """Build the reports, with labelled indicators and a highlighted feed. ``df`` only needs the latest rows."""
    series = monitor.score_series(df, order_by)
    feed = monitor.flag_cause(monitor.recent_feed(df, order_by))
    return dict(
        zip(
            REPORTS, (monitor.format_metrics(kpis), series, failures, feed), strict=True
        )
    )


def refresh(
    serving_df: DataFrame,
    output: Snapshots,
    order_by: Sequence[str] = monitor.BY_SEQ,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Write the four ``REPORTS`` as one snapshot of ``output``, so that the dashboard never mixes two refreshes.

    All rows are parsed once and shared by the reports, which are written together. Returns the written tables by name.
    """
    as_of = as_of or datetime.now(timezone.utc)
    selected_df = select_available(
        monitor.drop_missing_device(serving_df), [*order_by, *FEED_FIELDS, "score"]
    )
    with cached(selected_df) as df:
        kpis = monitor.build_kpi_snapshot(df, order_by, as_of)
        failures = monitor.top_failures(df, as_of)
        return output.write_tables(_build_reports(df, order_by, kpis, failures))


def _count_recent_anomalies(
    spark: SparkSession,
    index: BatchIndex,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> int:
    n_anomalies, boundary_batches = index.anomalies_after(
        epoch_micros(as_of - lookback)
    )
    if boundary_batches:
        df = parse_timestamp(read_batches(spark, index, boundary_batches))
        n_anomalies += (
            monitor.count_recent_anomalies(df, as_of, lookback).first().recent_anomalies
        )
    return n_anomalies


def _update_device_anomaly_counts(
    spark: SparkSession, index: BatchIndex, output: Snapshots
) -> dict[str, DataFrame]:
    """Update the per-device anomaly totals by adding new anomalies to the counts from the last refresh."""
    token = index.marker(BASE_BATCH_ID)["token"]
    last_snapshot = output.latest()
    progress = None
    if last_snapshot and folders.exists(spark, f"{last_snapshot}/{_PROGRESS}"):
        progress = (
            spark.read.schema(_PROGRESS_SCHEMA)
            .parquet(f"{last_snapshot}/{_PROGRESS}")
            .first()
        )
    if progress and progress.table_token == token and progress.last_batch <= index.last:
        previous_totals = spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{last_snapshot}/{_TOTALS}"
        )
        df = read_batches(spark, index, index.with_anomalies_since(progress.last_batch))
    else:
        previous_totals = create_small_df(spark, [], _TOTALS_SCHEMA)
        df = read_indexed_rows(spark, index)
    new_anomalies = monitor.filter_anomalies(
        monitor.drop_missing_device(df)
    ).selectExpr("device_id", "1L")
    return {
        _TOTALS: materialise(
            previous_totals.union(new_anomalies)
            .groupBy("device_id")
            .agg(*named_columns(n_anomalies="sum(n_anomalies)"))
        ),
        _PROGRESS: create_small_df(spark, [(token, index.last)], _PROGRESS_SCHEMA),
    }


def refresh_indexed(
    spark: SparkSession,
    index: BatchIndex,
    output: Snapshots,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Refresh the reports incrementally from the scorer's serving table, at a cost independent of run length.

    Reads the batches that hold the latest rows, span the start of the trailing hour, or have added anomalies since
    the last refresh into ``output``. Only the first refresh of a table does a full scan.
    """
    n_recent_anomalies = _count_recent_anomalies(
        spark, index, as_of or datetime.now(timezone.utc)
    )
    state = _update_device_anomaly_counts(spark, index, output)
    failures = monitor.rank_devices(
        state[_TOTALS] if n_recent_anomalies else state[_TOTALS].limit(0)
    )
    with cached(
        parse_timestamp(
            read_batches(spark, index, index.newest(max(SERIES_LENGTH, FEED_LENGTH)))
        )
    ) as df:
        kpis = with_columns(
            monitor.build_kpi_snapshot(df, ARRIVAL_ORDER),
            {"recent_anomalies": f"{n_recent_anomalies}L"},
        )
        written_tables = output.write_tables(
            _build_reports(df, ARRIVAL_ORDER, kpis, failures) | state
        )
    return {name: written_tables[name] for name in REPORTS}


def refresh_from(
    spark: SparkSession,
    serving_path: str,
    output_path: str,
    as_of: datetime | None = None,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Refresh the reports from the table or file at ``serving_path``, using its batch index if it has one."""
    output = Snapshots(spark, output_path)
    if index := load_serving_index(spark, serving_path):
        return refresh_indexed(spark, index, output, as_of)
    serving_df, order_by = load_serving_rows(spark, serving_path, multiline)
    return refresh(serving_df, output, order_by, as_of)
