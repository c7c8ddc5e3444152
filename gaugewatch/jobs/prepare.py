"""Prepare the training input tables. Each job writes its valid readings and its rejected data as one snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.functions.sql import named_columns
from gaugewatch.operators.cleaning import (
    UPLOAD_COLUMNS,
    clean_readings,
    parse_distinct_readings,
)
from gaugewatch.sources.csv_files import csv_scan_inferred
from gaugewatch.sources.csv_folders import CsvDirectory
from gaugewatch.sources.snapshots import Snapshots

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = ("device",)
_MAX_REJECTS_SHOWN = 10


def _have_same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).union(b.exceptAll(a)).isEmpty()


def import_uploads(
    spark: SparkSession, uploads_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Ingest a directory of CSV files, each with its own header, into one table of deduplicated, typed readings.

    Returns the stored tables by name: ``readings``, ``quarantine`` (rows missing a device or timestamp), ``rejected``
    (files without a device column) and ``files`` (all input files). If no file has been added, removed or changed
    since the last import, nothing is written.
    """
    uploads = CsvDirectory(spark, uploads_path)
    output = Snapshots(spark, output_path)
    stored_tables = output.read_tables()
    if "files" in stored_tables and _have_same_rows(
        stored_tables["files"], uploads.files
    ):
        log.info("the uploads have not changed since they were imported")
        return stored_tables
    tables = parse_distinct_readings(
        uploads.read(UPLOAD_COLUMNS, _REQUIRED_COLUMNS)
    )._asdict()
    reason = named_columns(reason="if(size(header) = 0, 'empty', 'no_device_column')")
    rejected_df = uploads.lacking(_REQUIRED_COLUMNS).select(
        "file_name", *reason, "header"
    )
    stored_tables = output.write_tables(
        tables | {"rejected": rejected_df, "files": uploads.files}
    )
    for row in stored_tables["rejected"].take(_MAX_REJECTS_SHOWN):
        log.warning("rejected %s: %s", row.file_name, row.reason)
    return stored_tables


def clean(readings: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Write and return the cleaned ``readings`` and ``quarantine`` tables. Every input row is in exactly one."""
    return Snapshots(readings.sparkSession, output_path).write_tables(
        clean_readings(readings)._asdict()
    )


def is_csv(spark: SparkSession, path: str) -> bool:
    return (
        not path.rstrip("/").endswith(".parquet")
        and Snapshots(spark, path).latest() is None
    )


def load_readings(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from CSV files, a path ending in ``.parquet``, or the output of a job in this module."""
    if is_csv(spark, path):
        return csv_scan_inferred(spark, path)
    snapshot_path = Snapshots(spark, path).latest()
    return spark.read.parquet(f"{snapshot_path}/readings" if snapshot_path else path)
