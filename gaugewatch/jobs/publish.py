"""Publish uploaded CSV files as messages, and split a topic's messages into valid and quarantined tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.functions.sql import with_columns
from gaugewatch.operators.faults import plant_faults
from gaugewatch.operators.messages import diagnose_messages, json_decode, json_encode
from gaugewatch.operators.prepare import select_reading_columns
from gaugewatch.operators.uploads import find_rejected_uploads, parse_upload_readings
from gaugewatch.schema import FAULT_RATE, MESSAGE_SCHEMA, DEFAULT_SEED, SENSORS
from gaugewatch.sources.csv_files import csv_scan_validated
from gaugewatch.sources.partitions import read_partitions
from gaugewatch.sources.snapshots import Snapshots
from gaugewatch.sources.topics import Topic, publish_messages, read_messages
from gaugewatch.streaming.running import (
    AVAILABLE_NOW,
    create_run,
    find_run,
    start_query,
)

log = logging.getLogger(__name__)

UPLOAD_KEY = ("file_name", "line_no")

VALID = "sound"
QUARANTINED = "quarantined"

_MAX_REJECTS_SHOWN = 10
_VALIDATED_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, bad_sensors string, payload_bytes int, outcome string"


def uploads_to_messages(
    uploads: DataFrame, rate: float = 0.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build one message per reading in the valid uploads, injecting a fault into a fraction ``rate`` of them.

    In a file-based topic, each publish of an upload gets its own partition, with line numbers as offsets.
    The file name is stored in the envelope; the payload never flags an injected fault.
    """
    readings = parse_upload_readings(uploads)
    if rate:
        readings = plant_faults(readings, UPLOAD_KEY, rate, seed)
    return json_encode(readings).selectExpr(
        "xxhash64(file_name, current_timestamp()) AS partition_id",
        "bigint(line_no) AS msg_offset",
        "current_timestamp() AS broker_ts",
        "payload",
        "file_name",
    )


def publish(
    uploads: DataFrame,
    topic: Topic,
    rate: float = FAULT_RATE,
    seed: int = DEFAULT_SEED,
    rejects_path: str | None = None,
) -> None:
    """Publish every reading, and report the files without a device column in the log and at ``rejects_path``."""
    publish_messages(uploads_to_messages(uploads, rate, seed), topic)
    rejected_df = find_rejected_uploads(uploads)
    if rejects_path:
        report = Snapshots(uploads.sparkSession, rejects_path)
        report.write(rejected_df)
        rejected_df = report.read("file_name string, reason string")
    if count := rejected_df.count():
        examples = ", ".join(
            f"{row.file_name} ({row.reason})"
            for row in rejected_df.take(_MAX_REJECTS_SHOWN)
        )
        log.warning("rejected %d file(s), among them %s", count, examples)


def publish_table(
    spark: SparkSession,
    path: str,
    topic: Topic,
    rate: float = FAULT_RATE,
    seed: int = DEFAULT_SEED,
) -> None:
    """Publish one CSV table of any size. Fails if it has no device column.

    Unlike uploads, which are each read by a single task, these files share one header, so Spark can split them.
    """
    df = with_columns(
        csv_scan_validated(spark, path), {"msg_offset": "monotonically_increasing_id()"}
    )
    readings = plant_faults(
        select_reading_columns(df, keep=["msg_offset"]), ["msg_offset"], rate, seed
    )
    envelope = (
        "unix_micros(current_timestamp()) AS partition_id",
        "msg_offset",
        "current_timestamp() AS broker_ts",
    )
    publish_messages(json_encode(readings).selectExpr(*envelope, "payload"), topic)


def start_backfill(
    uploads: DataFrame,
    topic: Topic,
    checkpoint: str,
    rate: float = 0.0,
    seed: int = DEFAULT_SEED,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish a stream of uploads. By default it stops when none remain; a restart resumes from the checkpoint."""
    run_id = find_run(uploads.sparkSession, checkpoint) or create_run(
        uploads.sparkSession, checkpoint
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_messages(
            uploads_to_messages(batch_df, rate, seed), topic, f"{run_id}-{batch_id}"
        )

    return start_query(
        uploads.writeStream.foreachBatch(publish_batch),
        f"{checkpoint}/{run_id}",
        trigger,
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Return the readings published from uploads to a file-based topic, with their source file and line number."""
    messages = read_messages(spark, path, "file_name string")
    return json_decode(messages, number_type="double").selectExpr(
        "file_name", "int(msg_offset) AS line_no", "device_id", *SENSORS
    )


def quarantine(messages: DataFrame, path: str) -> None:
    """Write the invalid messages, with their rejection reason, and the valid ones to two tables under ``path``.

    Both come from one scan and are published atomically, so each message is in exactly one of them.
    """
    outcome = f"if(reason IS NULL, '{VALID}', '{QUARANTINED}')"
    validated_df = with_columns(diagnose_messages(messages), {"outcome": outcome})
    Snapshots(messages.sparkSession, path).publish(
        validated_df.write.partitionBy("outcome").parquet
    )


def read_messages_by_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """Read the latest ``VALID`` or ``QUARANTINED`` table written by ``quarantine``."""
    snapshot_path = Snapshots(spark, path).latest() or path
    return read_partitions(spark, snapshot_path, _VALIDATED_SCHEMA, [outcome]).drop(
        "outcome"
    )
