"""Queries that evaluate the stored models and the anomaly threshold."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.operators import evaluation
from gaugewatch.plans.tables import readings, load_stored_model, stored_models, table
from gaugewatch.schema import LIVE_MODEL


def evaluate_detector_by_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Report the live model's detection rate and correct root-cause count for each drill scenario."""
    return evaluation.evaluate_by_scenario(
        table(spark, folder, "drill_readings"), load_stored_model(spark, folder)
    )


def measure_detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the live model's detection delay for each labelled drill fault, and report missed faults."""
    return evaluation.compute_detection_delays(
        readings(spark, folder, "drill_readings"), load_stored_model(spark, folder)
    )


def run_fault_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the live model on faults injected into the training readings; no labels are required."""
    return evaluation.evaluate_injected_faults(
        table(spark, folder, "train_readings"),
        load_stored_model(spark, folder),
        ["reading_id"],
    )


def sweep_alert_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live model's precision and recall at thresholds from 1 to 10."""
    return evaluation.sweep_thresholds(
        table(spark, folder, "drill_readings"), load_stored_model(spark, folder)
    )


def compare_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stored model's detection metrics on the drill and its disagreements with the live model."""
    return evaluation.compare_models(
        table(spark, folder, "drill_readings"), stored_models(spark, folder), LIVE_MODEL
    )


def calibrate_alert_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the thresholds that give alert rates of 5%, 1% and 0.1% on the training readings."""
    return evaluation.calibrate_thresholds(
        table(spark, folder, "train_readings"), load_stored_model(spark, folder)
    )


def alerts_caused_by_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts per device that are caused solely by zero-filling missing values."""
    return evaluation.find_zero_fill_anomalies(
        readings(spark, folder), load_stored_model(spark, folder)
    )
