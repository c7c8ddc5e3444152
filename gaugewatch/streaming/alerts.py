"""Write alert notifications to a table from a stream of scored rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.operators.cooldown import (
    COOLDOWN,
    WAIT_SCHEMA,
    decide_notifications,
    select_notifications,
    get_cooldown_state,
)
from gaugewatch.operators.monitor import BY_SEQ
from gaugewatch.schema import TRIGGER_INTERVAL, to_ddl
from gaugewatch.sources.batches import append_batch, read_batches
from gaugewatch.sources.snapshots import Snapshots
from gaugewatch.streaming.running import (
    RETAINED_VERSIONS,
    get_checkpoint_path,
    start_query,
)


def start_alerts(
    scored: DataFrame,
    output_dir: str,
    order_by: Sequence[str] = BY_SEQ,
    cooldown: timedelta = COOLDOWN,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append at most one notification per device per ``cooldown`` to ``<output_dir>/alerts``.

    Batches must arrive in order. Cooldown state is a table with one version per batch, because per-key
    streaming state would shuffle all of a device's rows to one task before they can be reduced. A replayed
    batch starts from the same state version and writes no duplicates.
    """
    cooldown_state = Snapshots(
        scored.sparkSession, f"{output_dir}/waits", keep=RETAINED_VERSIONS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = decide_notifications(
            batch_df,
            cooldown_state.read(WAIT_SCHEMA, before=batch_id),
            order_by,
            cooldown,
        )
        append_batch(
            select_notifications(decisions_df), f"{output_dir}/alerts", batch_id
        )
        cooldown_state.write(get_cooldown_state(decisions_df), version=batch_id)

    return start_query(
        scored.writeStream.foreachBatch(process_batch),
        get_checkpoint_path(output_dir),
        trigger,
    )


def read_alerts(
    spark: SparkSession, output_dir: str, order_by: Sequence[str] = BY_SEQ
) -> DataFrame:
    order_by_ddl = to_ddl(dict.fromkeys(order_by, "bigint"))
    schema = f"device_id string, {order_by_ddl}, timestamp timestamp, cause string, n_suppressed_before bigint"
    return read_batches(spark, f"{output_dir}/alerts", schema)
