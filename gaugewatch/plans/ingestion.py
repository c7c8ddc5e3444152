"""Ingestion plans: publish uploaded files as messages and decode messages into readings."""

import math

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.jobs import publish
from gaugewatch.operators import faults, messages, prepare, uploads
from gaugewatch.plans.tables import stream, table
from gaugewatch.schema import (
    FAULT_RATE,
    MESSAGE_POSITION,
    DEFAULT_SEED,
    SENSORS,
    UPLOAD_SCHEMA,
)
from gaugewatch.session import new_scratch_path
from gaugewatch.sources.topics import FILE_FORMAT, Topic, read_parquet_stream
from gaugewatch.streaming.resends import read_deduplicated_messages, start_resend_log
from gaugewatch.streaming.running import AVAILABLE_NOW


def validate_replay_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each upload can be published, along with its missing sensors and invalid line counts."""
    return uploads.validate_uploads(table(spark, folder, "replay_files"))


def infer_replay_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each upload's column types to find files where invalid values make a sensor column a string."""
    return uploads.infer_upload_types(table(spark, folder, "replay_files"))


def publish_readings(
    spark: SparkSession, folder: str, rate: float = FAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish the uploads with injected faults and return the published readings.

    Messages carry no fault label, so it is recomputed from the seed and each message's source line.
    """
    work_dir = new_scratch_path(spark, "publish")
    topic = Topic(FILE_FORMAT, f"{work_dir}/topic")
    publish.publish(
        table(spark, folder, "replay_files"), topic, rate, seed, f"{work_dir}/rejected"
    )
    return faults.assign_fault_scenarios(
        publish.read_published(spark, topic.location), publish.UPLOAD_KEY, rate, seed
    )


def stream_replay_backfill(
    spark: SparkSession, folder: str, n_batches: int = 3
) -> DataFrame:
    """Publish the uploads unchanged in about ``n_batches`` micro-batches and return the published readings.

    The file source limits batch size by file count, so the uploads are first bundled into Parquet files with
    a fixed number of uploads each. Each batch reads enough bundles to use every core.
    """
    work_dir = new_scratch_path(spark, "backfill")
    uploads_df = table(spark, folder, "replay_files")
    bundles_per_batch = spark.sparkContext.defaultParallelism
    uploads_per_bundle = max(
        1, math.ceil(uploads_df.count() / (n_batches * bundles_per_batch))
    )
    uploads_df.write.option("maxRecordsPerFile", uploads_per_bundle).parquet(
        f"{work_dir}/bundles"
    )
    source_df = read_parquet_stream(
        spark, f"{work_dir}/bundles", UPLOAD_SCHEMA, bundles_per_batch
    )
    publish.start_backfill(
        source_df, Topic(FILE_FORMAT, f"{work_dir}/topic"), f"{work_dir}/checkpoint"
    ).awaitTermination()
    return publish.read_published(spark, f"{work_dir}/topic")


def plant_faults(
    spark: SparkSession, folder: str, rate: float = FAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject reproducible, labelled faults into a fraction of the training readings."""
    readings_df = prepare.select_reading_columns(
        table(spark, folder, "train_readings"), keep=["reading_id"]
    )
    return faults.plant_faults(readings_df, ["reading_id"], rate, seed)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message into a typed reading, keeping nulls so missing values stay distinct from zeros."""
    decoded_df = messages.json_decode(table(spark, folder, "sensor_messages"))
    return decoded_df.select(*MESSAGE_POSITION, "broker_ts", "device_id", *SENSORS)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the invalid messages that the scorer would silently fill or mask."""
    work_dir = new_scratch_path(spark, "quarantine")
    publish.quarantine(table(spark, folder, "sensor_messages"), work_dir)
    quarantined_df = publish.read_messages_by_outcome(
        spark, work_dir, publish.QUARANTINED
    )
    return quarantined_df.select(
        *MESSAGE_POSITION, "reason", "bad_sensors", "payload_bytes"
    )


def profile_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the messages' JSON keys and value types by day to detect schema drift the scorer would ignore."""
    return messages.profile_json_keys(table(spark, folder, "sensor_messages"))


def late_messages_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skipped offset count, late message count and maximum delay for each partition."""
    return messages.compute_topic_lateness(table(spark, folder, "sensor_messages"))


def stream_drop_resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate producer retries and return each remaining message with its number of copies."""
    work_dir = new_scratch_path(spark, "resends")
    start_resend_log(
        stream(spark, folder, "sensor_messages"), work_dir, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return read_deduplicated_messages(spark, work_dir)
