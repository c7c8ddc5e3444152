"""Sensor health and data quality plans."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.operators import quality, resampling
from gaugewatch.plans.tables import readings, table


def sensor_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing and extreme values per device and sensor, which zero-filling would mask in training."""
    return quality.profile_quality(readings(spark, folder))


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's typical operating range per sensor using approximate quantiles."""
    return quality.estimate_operating_ranges(readings(spark, folder))


def resample_device_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each device's readings to one-minute intervals for charts, forward-filling up to five minutes."""
    return resampling.resample(readings(spark, folder)).withColumnRenamed(
        "period_start", "minute_start"
    )


def sensor_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise sensor correlations to find signals that are overweighted in the distance metric."""
    return quality.compute_correlations(readings(spark, folder))


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect devices whose normal readings have drifted from their training baseline."""
    return quality.compute_sensor_drift(
        readings(spark, folder), table(spark, folder, "serving_rows")
    )


def silent_device_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each device's reporting gaps longer than an hour, during which no fault could be detected."""
    return quality.find_reporting_gaps(readings(spark, folder))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive readings in which a sensor is stuck at the same value."""
    return quality.find_stuck_runs(readings(spark, folder))
