"""Monitoring plans: operational metrics and reports from stored tables and streams."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.jobs.monitor import refresh, refresh_from
from gaugewatch.operators import history, monitor, records
from gaugewatch.operators.ordering import compute_quantile_boundaries
from gaugewatch.plans.tables import DEFAULT_AS_OF, load_stored_model, stream, table
from gaugewatch.plans.upkeep import write_serving_batch
from gaugewatch.session import new_scratch_path
from gaugewatch.sources.changes import ChangeLog
from gaugewatch.sources.snapshots import Snapshots
from gaugewatch.streaming import monitors
from gaugewatch.streaming.alerts import read_alerts, start_alerts
from gaugewatch.streaming.replay import OrderedReplay
from gaugewatch.streaming.running import AVAILABLE_NOW, start_changelog_query


def load_serving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a corrupt serving file into typed rows, skipping concatenated lines and coercing invalid values."""
    return records.parse_serving_lines(table(spark, folder, "serving_lines"))


def refresh_monitor(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the monitoring reports from the raw serving file and return the indicators."""
    snapshots = Snapshots(spark, new_scratch_path(spark, "monitor"))
    reports = refresh(load_serving_lines(spark, folder), snapshots, as_of=as_of)
    return reports["indicators"].drop("temp_label", "score_label")


def _run_incremental_refresh(
    spark: SparkSession, folder: str, as_of: datetime, n_batches: int
) -> dict[str, DataFrame]:
    """Write serving rows in batches, refresh before and after the last batch, and return the final reports."""
    remaining_df = table(spark, folder, "serving_rows")
    work_dir = new_scratch_path(spark, "monitor")
    (boundaries,) = compute_quantile_boundaries(remaining_df, ["seq"], n_batches)
    for batch_id, boundary in enumerate(boundaries):
        write_serving_batch(
            remaining_df.filter(f"seq <= {boundary}"), f"{work_dir}/serving", batch_id
        )
        remaining_df = remaining_df.filter(f"seq > {boundary}")
    refresh_from(spark, f"{work_dir}/serving", f"{work_dir}/reports", as_of)
    write_serving_batch(remaining_df, f"{work_dir}/serving", len(boundaries))
    return refresh_from(spark, f"{work_dir}/serving", f"{work_dir}/reports", as_of)


def indexed_indicators(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    n_batches: int = 4,
) -> DataFrame:
    """Compute the indicators for a growing serving table, using its index to read only the required batches."""
    return _run_incremental_refresh(spark, folder, as_of, n_batches)["indicators"].drop(
        "temp_label", "score_label"
    )


def indexed_top_failures(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    n_batches: int = 4,
) -> DataFrame:
    """Rank failing devices incrementally from the previous refresh's totals and the new serving batches."""
    return _run_incremental_refresh(spark, folder, as_of, n_batches)["top_failures"]


def top_failures(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank failing devices by anomaly count, or return no rows if the last hour has no anomalies."""
    return monitor.top_failures(table(spark, folder, "serving_rows"), as_of)


def recent_score_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 50 scores for the chart, oldest first."""
    return monitor.score_series(table(spark, folder, "serving_rows"))


def recent_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 10 readings for the live feed, newest first."""
    return monitor.recent_feed(table(spark, folder, "serving_rows"))


def label_serving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each serving row's temperature flag, display labels, alert flag and anomalous sensor value."""
    labelled_df = monitor.with_display_columns(table(spark, folder, "serving_rows"))
    return labelled_df.select(
        "seq",
        "device_id",
        "temp_flag",
        "temp_label",
        "score_label",
        "is_alert",
        "cause_value",
    )


def worst_anomalies_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's three highest-scoring anomalies for triage."""
    return monitor.get_top_anomalies(table(spark, folder, "serving_rows"))


def unpack_history_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Split the history table's ``analysis`` column into status, score and cause."""
    unpacked_df = records.unpack_analysis(table(spark, folder, "history_rows"))
    return unpacked_df.select(
        "device_id", "timestamp", "date", "cluster", "status", "score", "cause"
    )


def count_recent_anomalies(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the trailing hour's anomalies in the history table, which is unaffected by serving table resets."""
    return monitor.count_recent_anomalies_in_history(
        table(spark, folder, "history_rows"), as_of
    )


def rank_devices_by_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank devices by anomaly count over the full history and report each device's anomaly rate."""
    return monitor.summarise_device_anomalies(
        records.unpack_analysis(table(spark, folder, "history_rows"))
    )


def approx_alerting_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reporting and alerting devices per hour and per day."""
    return history.estimate_active_devices(table(spark, folder, "history_rows"))


def run_to_final_state(aggregate_df: DataFrame, key: str = "device_id") -> DataFrame:
    """Run a streaming aggregation over all available data and return its final state."""
    spark = aggregate_df.sparkSession
    path = new_scratch_path(aggregate_df.sparkSession, "stream-state")
    start_changelog_query(
        aggregate_df, [key], path, AVAILABLE_NOW, few_keys=key != "device_id"
    ).awaitTermination()
    return ChangeLog(spark, path, [key]).read() or create_small_df(
        spark, [], aggregate_df.schema.toDDL()
    )


def stream_device_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Track each device's counts and latest state from the stream of serving rows."""
    return run_to_final_state(
        monitors.stream_monitor(stream(spark, folder, "serving_rows"))
    )


def stream_trailing_hour_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count anomalies in the stream of serving rows over one-hour windows that slide every five minutes."""
    totals_df = monitors.slide_totals(stream(spark, folder, "serving_rows"))
    return monitors.trailing_windows(run_to_final_state(totals_df, "slide_start"))


def stream_silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Track each device's last-seen time on the message stream and flag devices that have stopped reporting."""
    return monitors.silent_devices(
        run_to_final_state(monitors.last_seen(stream(spark, folder, "sensor_messages")))
    )


def stream_running_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the message stream's running means and standard deviations with the live model's scaler."""
    scaler = load_stored_model(spark, folder).scaler
    return run_to_final_state(
        monitors.compute_scaler_drift(stream(spark, folder, "sensor_messages"), scaler),
        "sensor",
    )


def stream_alert_cooldown(
    spark: SparkSession, folder: str, n_batches: int = 2
) -> DataFrame:
    """Return the alerts sent under a ten-minute cooldown per device, restarting the query after each replay batch."""
    work_dir = new_scratch_path(spark, "alerts")
    serving_df = table(spark, folder, "serving_rows").select(
        "seq", "device_id", "status", "cause", "timestamp"
    )
    replay = OrderedReplay(serving_df, "seq", n_batches, f"{work_dir}/served")
    while replay.deliver():
        start_alerts(
            replay.stream(), work_dir, trigger=AVAILABLE_NOW
        ).awaitTermination()
    return read_alerts(spark, work_dir)
