"""Readers for the tables in a telemetry folder, each a Parquet file or directory named ``<table>.parquet``."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.model import Detector
from gaugewatch.operators.prepare import rename_device_column
from gaugewatch.schema import (
    HISTORY_SCHEMA,
    LIVE_MODEL,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    SERVING_TYPES,
    UPLOAD_SCHEMA,
    to_ddl,
)
from gaugewatch.sources.models import load_model, load_models
from gaugewatch.sources.topics import read_parquet_stream

# Export time of the monitoring tables, used as the current time when querying them.
DEFAULT_AS_OF = datetime(2025, 3, 15, tzinfo=timezone.utc)

SCHEMAS = {
    "train_readings": READING_SCHEMA,
    "drill_readings": f"{READING_SCHEMA}, scenario string",
    "replay_files": UPLOAD_SCHEMA,
    "sensor_messages": MESSAGE_SCHEMA,
    "serving_rows": f"seq bigint, {to_ddl(SERVING_TYPES)}",
    "serving_lines": "seq bigint, line string",
    "history_rows": HISTORY_SCHEMA,
}


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def readings(
    spark: SparkSession, folder: str, name: str = "train_readings"
) -> DataFrame:
    """Load a readings table and rename its device column to ``device_id``."""
    return rename_device_column(table(spark, folder, name))


def stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, get_table_path(folder, name), SCHEMAS[name])


def load_stored_model(
    spark: SparkSession, folder: str, name: str = LIVE_MODEL
) -> Detector:
    return load_model(spark, get_table_path(folder, "stored_models"), name)


def stored_models(spark: SparkSession, folder: str) -> dict[str, Detector]:
    return load_models(spark, get_table_path(folder, "stored_models"))
