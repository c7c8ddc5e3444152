"""Queries that analyse anomaly patterns over time and across the fleet."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.operators import diagnosis, incidents
from gaugewatch.operators.records import unpack_analysis
from gaugewatch.plans.tables import load_stored_model, table


def anomaly_cause_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate anomalies by device and root-cause sensor, with subtotals."""
    return incidents.roll_up_causes(table(spark, folder, "serving_rows"))


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each device's consecutive anomalies into episodes, with their peak score and most frequent cause."""
    return incidents.find_anomaly_episodes(table(spark, folder, "serving_rows"))


def device_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's failure count, total failure duration and mean time between failures."""
    return incidents.compute_device_reliability(
        unpack_analysis(table(spark, folder, "history_rows"))
    )


def fleet_wide_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five-minute windows in which many devices fail together."""
    return incidents.detect_fleet_incidents(table(spark, folder, "serving_rows"))


def rolling_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """For each serving row, compute its device's rolling 50-row mean score and one-hour anomaly count."""
    trend_df = incidents.compute_score_trend(table(spark, folder, "serving_rows"))
    return trend_df.withColumnsRenamed(
        {"mean_score": "mean_score_50", "recent_anomalies": "anomalies_last_hour"}
    )


def sample_alerts_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 50 anomalies per cause for manual labelling."""
    return incidents.sample_alerts(table(spark, folder, "serving_rows"))


def classify_fault_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each drill reading's fault scenario with a classifier trained on the labelled readings."""
    drill_df = table(spark, folder, "drill_readings")
    return (
        diagnosis.fit_fault_classifier(drill_df)
        .predict(drill_df)
        .select("reading_id", "scenario", "predicted")
    )


def group_anomaly_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the drill's anomalies by deviation pattern, without using labels."""
    drill_df = table(spark, folder, "drill_readings")
    return diagnosis.cluster_anomaly_patterns(
        drill_df, load_stored_model(spark, folder), ["reading_id"]
    )
