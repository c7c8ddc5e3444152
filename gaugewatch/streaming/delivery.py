"""Write each scored batch to the history and serving tables exactly once, committing both atomically.

A batch is first staged: as a pending append in the history table, and as a hidden directory in the serving table.
Moving that directory into place commits both, because the history append is conditional on the commit marker inside it.
Without a serving table, the batch's commit log entry is the commit point. An attempt that fails before the commit
leaves nothing visible to readers, and the retry starts from scratch.
"""

import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from gaugewatch.frames import run_concurrently
from gaugewatch.functions.sql import with_columns
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.operators.records import to_history_rows, to_serving_rows
from gaugewatch.schema import ARRIVAL_ORDER
from gaugewatch.sources.appends import CommitCondition
from gaugewatch.sources.history import HistoryAppend, history_append
from gaugewatch.sources.ledger import CommitLog
from gaugewatch.sources.serving import ServingBatch
from gaugewatch.streaming.running import Batch, Sink

# Per-batch metrics that ``fan_out_stream`` must observe for this sink, in addition to the row count.
METRICS = {"n_anomalies": f"count_if({IS_ANOMALY})"}


@dataclass(frozen=True)
class ScoredBatchSink:
    """A sink for scored batches. A table without a path is not written.

    The two tables are written concurrently unless there are ``extra_sinks``. Those run after the history write and
    before the serving write, and an error in any of them prevents the batch from being committed to either table.
    """

    ledger: str
    history: str | None = None
    serving: str | None = None
    extra_sinks: Sequence[Sink] = ()

    def __call__(self, batch: Batch) -> None:
        spark = batch.rows.sparkSession
        token = uuid.uuid4().hex
        commit_log = CommitLog(spark, self.ledger)
        if batch.may_repeat and commit_log.has(batch.number):
            return
        serving_batch = (
            ServingBatch(spark, self.serving, batch.number, token)
            if self.serving
            else None
        )
        record_commit = partial(
            commit_log.record,
            batch.number,
            token,
            batch.size,
            batch.metrics["n_anomalies"],
        )
        if serving_batch and serving_batch.is_committed():
            record_commit()
            return
        commit_condition = (
            serving_batch.decision
            if serving_batch
            else CommitCondition(commit_log.entry_path(batch.number, token), token)
        )
        with (
            history_append(spark, self.history, commit_condition)
            if self.history
            else nullcontext()
        ) as pending_append:
            self._write(batch, pending_append, serving_batch)
            if pending_append:
                pending_append.check_current()
            if serving_batch:
                serving_batch.commit()
            record_commit()

    def _write(
        self,
        batch: Batch,
        pending_append: HistoryAppend | None,
        serving_batch: ServingBatch | None,
    ) -> None:
        def stage_history() -> None:
            if pending_append:
                df = with_columns(
                    to_history_rows(batch.rows), {"device_id": "nullif(device_id, '')"}
                )
                pending_append.write(df, batch.size)

        def stage_serving() -> None:
            if serving_batch:
                df = with_columns(batch.rows, {"batch_id": f"{batch.number}L"})
                serving_batch.write(to_serving_rows(df, keep=ARRIVAL_ORDER))

        if not self.extra_sinks:
            run_concurrently(batch.rows.sparkSession, [stage_history, stage_serving])
            return
        stage_history()
        for sink in self.extra_sinks:
            sink(batch)
        stage_serving()
