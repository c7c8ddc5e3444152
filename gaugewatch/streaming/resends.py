"""Detect duplicate messages caused by producer retries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.operators.messages import (
    RESEND_WINDOW,
    deduplicate_resends,
    aggregate_payload_bursts,
)
from gaugewatch.schema import TRIGGER_INTERVAL
from gaugewatch.sources.batches import append_batch, read_batches
from gaugewatch.streaming.running import get_checkpoint_path, start_query

_BURST_SCHEMA = (
    "digest binary, first struct<broker_ts: timestamp, partition_id: bigint, msg_offset: bigint>, "
    "last_ts timestamp, n_copies bigint"
)


def start_resend_log(
    messages: DataFrame,
    folder: str,
    window: timedelta = RESEND_WINDOW,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that appends the ``aggregate_payload_bursts`` output of each micro-batch to a table.

    A late message can turn an earlier original into a resend, or merge two resend chains, so results are never
    final. Streaming state would have to retain every payload indefinitely; the log keeps them on disk instead.
    """

    def write_bursts(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            aggregate_payload_bursts(batch_df, window).drop("period"),
            f"{folder}/bursts",
            batch_id,
        )

    return start_query(
        messages.writeStream.foreachBatch(write_bursts),
        get_checkpoint_path(folder),
        trigger,
    )


def read_deduplicated_messages(
    spark: SparkSession, folder: str, window: timedelta = RESEND_WINDOW
) -> DataFrame:
    """Return the messages logged so far, excluding resends, with a copy count for each."""
    return deduplicate_resends(
        read_batches(spark, f"{folder}/bursts", _BURST_SCHEMA), window
    )
