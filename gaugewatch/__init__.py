"""Batch and streaming anomaly detection for sensor telemetry on Apache Spark."""

from gaugewatch.model import Detector, ModelError, Scaler
from gaugewatch.schema import SENSORS

__all__ = ["SENSORS", "Detector", "ModelError", "Scaler"]
__version__ = "0.1.0"
