"""Table maintenance jobs: compaction, retention, repair and updates.

Each job can be safely interrupted and rerun. Jobs that rewrite rows raise
``ConcurrentWriteError`` if a scorer has appended to the same data in the meantime.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import cached, materialise
from gaugewatch.functions.sql import (
    timestamp_literal,
    named_columns,
    text,
    with_columns,
)
from gaugewatch.functions.times import format_utc_date
from gaugewatch.functions.verdicts import IS_PACKED_ANOMALY
from gaugewatch.model import Detector
from gaugewatch.operators.device_state import DEVICE_STATE_SCHEMA, merge_device_state
from gaugewatch.operators.history import (
    DAILY_SUMMARY_SCHEMA,
    FINGERPRINT_FIELDS,
    daily_summary,
    find_missing_history_rows,
)
from gaugewatch.operators.monitor import BY_SEQ
from gaugewatch.operators.prepare import rename_device_column
from gaugewatch.operators.scoring import rescore
from gaugewatch.schema import HISTORY_FIELDS, ANOMALY_THRESHOLD
from gaugewatch.sources.folders import ConflictCheck
from gaugewatch.sources.history import (
    list_history_dates,
    append_history,
    read_history,
    replace_history_dates,
    create_history_conflict_check,
)
from gaugewatch.sources.partitions import read_partitions, replace_partitions
from gaugewatch.sources.serving import (
    read_serving,
    replace_serving,
    create_serving_conflict_check,
)
from gaugewatch.sources.snapshots import Snapshots

log = logging.getLogger(__name__)


def _read_date_range(
    spark: SparkSession,
    path: str,
    since: str,
    before: str | None,
    columns: Sequence[str] = HISTORY_FIELDS,
) -> tuple[DataFrame, ConflictCheck]:
    """Return the history rows in a date range, and a conflict check that detects later appends to those dates."""
    dates = list_history_dates(spark, path, since, before)
    conflict_check = create_history_conflict_check(spark, path, dates)
    return read_history(spark, path, dates, columns), conflict_check


def write_compacted(
    history: DataFrame, path: str, unchanged: ConflictCheck | None = None
) -> None:
    """Deduplicate the rows and overwrite their date partitions, writing few files per partition.

    An empty device ID is first converted to null, as in the scorer, so rows that differ only in that are duplicates.
    """
    deduplicated_df = with_columns(
        history.select(*HISTORY_FIELDS), {"device_id": "nullif(device_id, '')"}
    ).distinct()
    replace_history_dates(
        deduplicated_df, path, n_rows=history.count(), unchanged=unchanged
    )


def compact_history(
    spark: SparkSession, path: str, before: str | None = None, since: str = ""
) -> None:
    """Compact small files for the dates from ``since`` (inclusive) to ``before`` (exclusive), by default all."""
    history, conflict_check = _read_date_range(spark, path, since, before)
    write_compacted(history, path, conflict_check)


def expire_history(
    spark: SparkSession, path: str, before: str, since: str = ""
) -> dict[str, int]:
    """Delete all rows except anomalies from dates earlier than ``before``. Returns the number removed per date.

    Newer partitions, and any before ``since``, are not listed. A partition with nothing to remove is not rewritten.
    """
    history, conflict_check = _read_date_range(
        spark, path, since, before, ["date", "analysis"]
    )
    daily_counts = history.groupBy("date").agg(
        *named_columns(kept=f"count_if({IS_PACKED_ANOMALY})", total="count(*)")
    )
    expiring_days = daily_counts.filter("kept < total").collect()
    removed_by_date = {day.date: day.total - day.kept for day in expiring_days}
    if removed_by_date:
        # Cache to avoid reading every file twice: the write samples its rows before shuffling them.
        with cached(
            read_history(spark, path, removed_by_date).filter(IS_PACKED_ANOMALY)
        ) as anomalies:
            replace_history_dates(
                anomalies,
                path,
                removed_by_date,
                sum(day.kept for day in expiring_days),
                conflict_check,
            )
    log.info(
        "removed %d rows from %d dates",
        sum(removed_by_date.values()),
        len(removed_by_date),
    )
    return removed_by_date


def repair_history(
    serving_df: DataFrame, path: str, order_by: Sequence[str] = BY_SEQ, since: str = ""
) -> DataFrame:
    """Append the serving rows that are missing from the history, and return them.

    ``since`` limits both tables to that date and later, which avoids listing older partitions of a long history.
    Use it only if history rows are partitioned by the date of their timestamp, as the scorer writes them.
    """
    spark = serving_df.sparkSession
    history = read_history(
        spark, path, list_history_dates(spark, path, since), FINGERPRINT_FIELDS
    )
    recent_df = (
        serving_df.filter(f"{format_utc_date('timestamp')} >= {text(since)}")
        if since
        else serving_df
    )
    missing_df = materialise(find_missing_history_rows(history, recent_df, order_by))
    if count := missing_df.count():
        append_history(missing_df.select(*HISTORY_FIELDS), path, count)
    log.info("added %d rows to the history", count)
    return missing_df


def rescore_serving(
    spark: SparkSession,
    path: str,
    model: Detector,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Rescore and overwrite the serving table. Returns the new rows with ``old_status`` and ``changed``."""
    conflict_check = create_serving_conflict_check(spark, path)
    rescored_df = rescore(read_serving(spark, path), model, threshold)
    replace_serving(rescored_df, path, conflict_check)
    return rescored_df.selectExpr("*", "NOT old_status <=> status AS changed")


def update_daily_summary(
    history: DataFrame, path: str, days: Collection[date] = ()
) -> DataFrame:
    """Overwrite the summary partitions for the given UTC days, by default all in the history. Returns the table."""
    if days:
        day_starts = [datetime.combine(day, time()) for day in days]
        predicates = (
            f"(timestamp >= {timestamp_literal(start)} AND timestamp < {timestamp_literal(start + timedelta(days=1))})"
            for start in day_starts
        )
        history = history.filter(" OR ".join(predicates))
    writer = daily_summary(history).hint("rebalance", "day").write.partitionBy("day")
    replace_partitions(
        history.sparkSession, path, writer.parquet, [day.isoformat() for day in days]
    )
    return read_partitions(history.sparkSession, path, DAILY_SUMMARY_SCHEMA)


def upsert_device_state(readings: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of readings into the device state table. Returns the updated state."""
    table = Snapshots(readings.sparkSession, path)
    table.write(
        merge_device_state(
            table.read(DEVICE_STATE_SCHEMA), rename_device_column(readings)
        )
    )
    return table.read(DEVICE_STATE_SCHEMA)
