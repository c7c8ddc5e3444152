"""Maintenance plans that run on copies of a legacy scorer's history and serving tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.functions.sql import named_columns
from gaugewatch.jobs import upkeep
from gaugewatch.operators.history import reconcile
from gaugewatch.operators.ordering import compute_quantile_boundaries
from gaugewatch.operators.records import to_serving_rows
from gaugewatch.plans.tables import load_stored_model, table
from gaugewatch.schema import ARRIVAL_ORDER, HISTORY_FIELDS
from gaugewatch.session import new_scratch_path
from gaugewatch.sources.history import append_history, read_history
from gaugewatch.sources.serving import append_serving_batch

RETENTION_CUTOFF_DATE = "2025-03-12"


def load_history(spark: SparkSession, folder: str, path: str) -> str:
    """Write ``history_rows`` to a history table at ``path``."""
    append_history(table(spark, folder, "history_rows"), path)
    return path


def write_serving_batch(serving_df: DataFrame, path: str, batch_id: int) -> None:
    """Append rows with the ``serving_rows`` schema to the serving table at ``path``, using ``seq`` as the offset."""
    batch_df = serving_df.select(
        "*",
        *named_columns(batch_id=f"{batch_id}L", partition_id="0L", msg_offset="seq"),
    )
    append_serving_batch(to_serving_rows(batch_df, keep=ARRIVAL_ORDER), path, batch_id)


def load_serving(spark: SparkSession, folder: str, path: str) -> str:
    """Write ``serving_rows`` to a serving table at ``path`` as a single batch."""
    write_serving_batch(table(spark, folder, "serving_rows"), path, 0)
    return path


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the history table without duplicates from batch retries, and count the rows per partition."""
    history_df = table(spark, folder, "history_rows")
    path = new_scratch_path(spark, "history")
    upkeep.write_compacted(history_df, path)
    columns = ("date", "nullif(device_id, '') AS device_id", "timestamp")
    before_df = history_df.selectExpr(*columns, "false AS kept")
    after_df = read_history(spark, path).selectExpr(*columns, "true AS kept")
    return (
        before_df.unionByName(after_df)
        .groupBy("date", "device_id")
        .agg(
            *named_columns(
                rows_before="count_if(NOT kept)",
                rows_after="count_if(kept)",
                first_timestamp="min(if(kept, timestamp, NULL))",
                last_timestamp="max(if(kept, timestamp, NULL))",
            )
        )
    )


def expire_history(
    spark: SparkSession, folder: str, cutoff_date: str = RETENTION_CUTOFF_DATE
) -> DataFrame:
    """Delete non-anomalous readings dated before ``cutoff_date`` and return row counts per date."""
    path = load_history(spark, folder, new_scratch_path(spark, "history"))
    removed_counts_df = create_small_df(
        spark,
        upkeep.expire_history(spark, path, cutoff_date).items(),
        "date string, rows_removed bigint",
    )
    before_counts_df = (
        table(spark, folder, "history_rows")
        .groupBy("date")
        .agg(*named_columns(rows_before="count(*)"))
    )
    after_counts_df = (
        read_history(spark, path, columns=["date"])
        .groupBy("date")
        .agg(*named_columns(rows_after="count(*)"))
    )
    return (
        before_counts_df.join(removed_counts_df, "date", "left")
        .join(after_counts_df, "date", "left")
        .na.fill(0)
    )


def reconcile_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows missing or duplicated in either the history or serving sink, per day and device."""
    return reconcile(
        table(spark, folder, "history_rows"), table(spark, folder, "serving_rows")
    )


def repair_history_from_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Use the serving table to backfill history rows lost in a failed write, and return the added rows."""
    path = load_history(spark, folder, new_scratch_path(spark, "history"))
    return upkeep.repair_history(table(spark, folder, "serving_rows"), path).select(
        "seq", *HISTORY_FIELDS
    )


def rescore_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the serving table with the live model and flag status changes."""
    path = load_serving(spark, folder, new_scratch_path(spark, "serving"))
    rescored_df = upkeep.rescore_serving(spark, path, load_stored_model(spark, folder))
    return rescored_df.selectExpr(
        "msg_offset AS seq",
        "cluster",
        "status",
        "score",
        "cause",
        "old_status",
        "changed",
    )


def daily_device_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a daily summary of each device's row count, anomalies, scores and temperatures."""
    return upkeep.update_daily_summary(
        table(spark, folder, "history_rows"), new_scratch_path(spark, "daily-summary")
    )


def upsert_device_state(
    spark: SparkSession, folder: str, n_batches: int = 3
) -> DataFrame:
    """Upsert the training readings in batches and return each device's latest reading."""
    remaining_df = table(spark, folder, "train_readings")
    path = new_scratch_path(spark, "device-state")
    (boundaries,) = compute_quantile_boundaries(remaining_df, ["reading_id"], n_batches)
    for boundary in boundaries:
        upkeep.upsert_device_state(
            remaining_df.filter(f"reading_id <= {boundary}"), path
        )
        remaining_df = remaining_df.filter(f"reading_id > {boundary}")
    return upkeep.upsert_device_state(remaining_df, path).drop("merged_up_to")
