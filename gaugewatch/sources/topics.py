"""Message topics backed by Kafka or by Parquet files with the same envelope.

In both cases a message has ``partition_id``, ``msg_offset``, ``broker_ts`` and ``payload``. Kafka requires the
``spark-sql-kafka-0-10`` package for your Spark version on the classpath.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.schema import MESSAGE_SCHEMA
from gaugewatch.session import parallelism
from gaugewatch.sources import folders

KAFKA_FORMAT = "kafka"
FILE_FORMAT = "parquet"

# The scorer caches each micro-batch, so a backlog must be split into batches of bounded size.
_BATCH_BYTES_PER_TASK = 128 * 2**20
_BATCH_MESSAGES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Topic:
    """A Kafka topic name or a file path, with options for the Spark connector."""

    format: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, uri: str) -> "Topic":
        """Parse ``kafka://host:port[,host:port]/topic[?option=value&...]``. Anything else is treated as a path."""
        parts = urlsplit(uri)
        if parts.scheme != KAFKA_FORMAT:
            return cls(FILE_FORMAT, uri)
        options = {
            "kafka.bootstrap.servers": parts.netloc,
            **dict(parse_qsl(parts.query)),
        }
        return cls(KAFKA_FORMAT, parts.path.strip("/"), options)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the existing Parquet files at ``path``, followed by any that are added later.

    Unless a limit is given, the maximum bytes per micro-batch scale with the session's parallelism.
    """
    options = {
        **({"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}),
        **(options or {}),
    }
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * parallelism(spark)
        )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    if folders.exists(spark, path) and not folders.is_directory(spark, path):
        # Spark can stream a single file only if its path is a glob pattern.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def build_kafka_options(spark: SparkSession, topic: Topic) -> dict[str, object]:
    """Build Kafka source options. The defaults split busy partitions across tasks and cap the micro-batch size."""
    n_tasks = parallelism(spark)
    limits = {
        "minPartitions": n_tasks,
        "maxOffsetsPerTrigger": _BATCH_MESSAGES_PER_TASK * n_tasks,
    }
    return {"subscribe": topic.location, **limits, **topic.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS broker_ts",
        "value AS payload",
    )


def read_message_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the topic as a streaming DataFrame."""
    if topic.format == KAFKA_FORMAT:
        return from_kafka_records(
            spark.readStream.format(KAFKA_FORMAT)
            .options(**build_kafka_options(spark, topic))
            .load()
        )
    return read_parquet_stream(
        spark, topic.location, MESSAGE_SCHEMA, options=topic.options
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records. Kafka assigns their partition, offset and timestamp."""
    return messages.selectExpr("payload AS value")


def publish_messages(
    messages: DataFrame, topic: Topic, delivery_id: str | None = None
) -> None:
    """Publish a DataFrame of messages.

    For a file-backed topic, messages are written atomically to a directory named ``delivery_id``, so retries with
    the same ID are idempotent. Spark's streaming file sink is avoided because its metadata log would hide other
    publishers' files. For Kafka, a retry publishes duplicates.
    """
    if topic.format == KAFKA_FORMAT:
        to_kafka_records(messages).write.format(KAFKA_FORMAT).options(
            topic=topic.location, **topic.options
        ).save()
    else:
        delivery_dir = f"{topic.location.rstrip('/')}/{delivery_id or uuid.uuid4().hex}"
        folders.write_if_absent(
            messages.sparkSession, delivery_dir, messages.write.parquet
        )


def read_messages(spark: SparkSession, path: str, extra_schema: str = "") -> DataFrame:
    """Read the current contents of a file-backed topic. ``extra_schema`` is DDL for additional envelope columns."""
    return spark.read.schema(
        ", ".join(filter(None, [MESSAGE_SCHEMA, extra_schema]))
    ).parquet(path, recursiveFileLookup=True)
