"""Start streaming queries and connect them to their sinks."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugewatch.frames import cached
from gaugewatch.functions.sql import named_columns
from gaugewatch.schema import TRIGGER_INTERVAL
from gaugewatch.session import lent_settings
from gaugewatch.sources import folders
from gaugewatch.sources.changes import ChangeLog

log = logging.getLogger(__name__)

# Trigger that processes all available data, in as many batches as the source's rate limits require, then stops.
AVAILABLE_NOW = "available-now"

# Retain enough versions for a reader that has just listed a table to finish reading it.
RETAINED_VERSIONS = 10

_RUN_PREFIX = "run-"

# Keep state that grows with the device count off-heap, under one memory limit shared by an executor's state stores.
# Each batch checkpoints only its changelog, which is replayed to rebuild state after an executor is lost.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class Batch:
    """A non-empty micro-batch. If ``may_repeat`` is set, an interrupted run may have partially written it."""

    rows: DataFrame
    number: int
    size: int
    may_repeat: bool
    metrics: Mapping[str, object]


Sink = Callable[[Batch], None]


def log_batch(batch: Batch) -> None:
    log.info("batch %d: %d messages", batch.number, batch.size)


def observe_batch(batch_df: DataFrame, metrics: Mapping[str, str]) -> dict[str, object]:
    """Compute a micro-batch's row count (``size``) and ``metrics`` in a single pass without a shuffle."""
    observation = Observation()
    batch_df.observe(
        observation, *named_columns(size="count(*)", **metrics)
    ).write.format("noop").mode("append").save()
    return observation.get


def fan_out_stream(
    stream_df: DataFrame,
    sinks: Sequence[Sink],
    resumed: bool = True,
    metrics: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Compute each micro-batch once and pass it to the sinks in order, skipping empty batches.

    The pass that materializes a batch also computes its row count and the aggregates in ``metrics``. An error in any
    sink stops the query, and Spark retries that batch first after a restart.
    """
    may_repeat = resumed

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_repeat
        with cached(batch):
            batch_metrics = observe_batch(batch, metrics or {})
            if row_count := batch_metrics.pop("size"):
                for sink in sinks:
                    sink(Batch(batch, batch_id, row_count, may_repeat, batch_metrics))
        may_repeat = False

    return stream_df.writeStream.foreachBatch(process_batch)


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query with a processing-time trigger such as ``2 seconds``, or with ``AVAILABLE_NOW``."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(**trigger_options)
        .start()
    )


def find_run(spark: SparkSession, checkpoint_path: str) -> str | None:
    """Return the run ID stored in the checkpoint folder, or None if the folder is unused."""
    return next(
        (
            name
            for name in folders.list_dir(spark, checkpoint_path)
            if name.startswith(_RUN_PREFIX)
        ),
        None,
    )


def create_run(spark: SparkSession, checkpoint_path: str) -> str:
    """Create the checkpoint folder ``<checkpoint_path>/<run_id>`` for a new run and return the run ID.

    Batch IDs restart with every new checkpoint, so output shared between runs is tagged with both run and batch ID.
    """
    run_id = f"{_RUN_PREFIX}{uuid.uuid4().hex}"
    folders.make_dirs(spark, f"{checkpoint_path}/{run_id}")
    return run_id


def get_checkpoint_path(output_path: str) -> str:
    """Return a checkpoint path inside the query's output, so it cannot be lost or reused without that output."""
    return f"{output_path}/_checkpoint"


def start_changelog_query(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    path: str,
    trigger: str = TRIGGER_INTERVAL,
    few_keys: bool = False,
) -> StreamingQuery:
    """Write a streaming aggregate to a ``ChangeLog``. Each batch writes only the groups it updated.

    Spark's state store holds the running totals and each output row is a total, so batch retries are idempotent. The
    state store is RocksDB, unless ``few_keys`` is set or the session or checkpoint specifies another provider.
    """
    changelog = ChangeLog(aggregate_df.sparkSession, path, keys)
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        changelog.append
    )
    with lent_settings(
        aggregate_df.sparkSession, {} if few_keys else _ROCKSDB_STATE_CONF
    ):
        return start_query(writer, get_checkpoint_path(path), trigger)


def start_append_query(
    stream_df: DataFrame, path: str, trigger: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append a stateless stream to a Parquet table with exactly-once semantics."""
    return start_query(
        stream_df.writeStream.format("parquet").option("path", path),
        get_checkpoint_path(path),
        trigger,
    )


def drain(stream_df: DataFrame, path: str) -> DataFrame:
    """Append all available rows of a stateless stream to a Parquet table and return the table."""
    start_append_query(stream_df, path, AVAILABLE_NOW).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)
