"""The streaming scoring job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.frames import create_small_df
from gaugewatch.functions.sql import named_columns
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.model import Detector
from gaugewatch.operators.messages import with_batch_number
from gaugewatch.operators.records import PROCESSING_TIME, unpack_analysis
from gaugewatch.schema import ANOMALY_THRESHOLD, TRIGGER_INTERVAL
from gaugewatch.sources.appends import AppendLog
from gaugewatch.sources.history import read_history
from gaugewatch.sources.ledger import CommitLog
from gaugewatch.sources.serving import read_serving, reset_serving
from gaugewatch.streaming.delivery import METRICS, ScoredBatchSink
from gaugewatch.streaming.replay import OrderedReplay
from gaugewatch.streaming.running import (
    AVAILABLE_NOW,
    Batch,
    Sink,
    create_run,
    find_run,
    log_batch,
    fan_out_stream,
    start_query,
)
from gaugewatch.streaming.scorer import score_stream

# A ``clock`` option that uses each message's broker timestamp, which makes backfills reproducible.
BROKER_TIME = "broker_ts"


@dataclass(frozen=True)
class ScorerPaths:
    """Checkpoint and output paths for a scorer. A sink without a path is not written."""

    checkpoint: str
    history: str | None = None
    serving: str | None = None

    @property
    def ledger(self) -> str:
        """The commit log path. It is under the checkpoint because batch IDs are scoped to a checkpoint."""
        return f"{self.checkpoint}/ledger"

    @classmethod
    def under(
        cls, base_dir: str, history: bool = True, serving: bool = True
    ) -> "ScorerPaths":
        """Return the default paths under ``base_dir``."""
        return cls(
            checkpoint=f"{base_dir}/checkpoint",
            history=f"{base_dir}/history" if history else None,
            serving=f"{base_dir}/serving" if serving else None,
        )


def start_scoring(
    messages: DataFrame,
    model: Detector,
    paths: ScorerPaths,
    threshold: float = ANOMALY_THRESHOLD,
    trigger: str = TRIGGER_INTERVAL,
    clock: str = PROCESSING_TIME,
    extra_sinks: Sequence[Sink] = (),
) -> StreamingQuery:
    """Score a stream of messages into the history and serving tables with exactly-once semantics.

    Each batch is committed to both tables atomically and recorded in the run's commit log. A new checkpoint starts a
    new run, which truncates the serving table and keeps the history. An existing one resumes its run. ``extra_sinks``
    receive each batch after the history write and before the serving write.
    """
    spark = messages.sparkSession
    existing_run_id = find_run(spark, paths.checkpoint)
    if existing_run_id is None and paths.serving:
        reset_serving(spark, paths.serving)
    run_id = existing_run_id or create_run(spark, paths.checkpoint)
    sinks = [
        ScoredBatchSink(paths.ledger, paths.history, paths.serving, extra_sinks),
        log_batch,
    ]
    writer = fan_out_stream(
        score_stream(messages, model, threshold, clock),
        sinks,
        existing_run_id is not None,
        METRICS,
    )
    return start_query(writer, f"{paths.checkpoint}/{run_id}", trigger)


def score_available(
    messages: DataFrame,
    model: Detector,
    paths: ScorerPaths,
    threshold: float = ANOMALY_THRESHOLD,
    extra_sinks: Sequence[Sink] = (),
) -> None:
    """Score all available messages using their broker timestamps, and block until done."""
    start_scoring(
        messages, model, paths, threshold, AVAILABLE_NOW, BROKER_TIME, extra_sinks
    ).awaitTermination()


def score_replay_batches(
    replay: OrderedReplay,
    model: Detector,
    paths: ScorerPaths,
    extra_sinks: Sequence[Sink] = (),
    after_batch: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Score each replayed batch as one micro-batch of a single streaming query. Returns the commit log."""
    messages = replay.stream()
    commit_log = CommitLog(messages.sparkSession, paths.ledger)
    query = start_scoring(
        messages,
        model,
        paths,
        trigger="0 seconds",
        clock=BROKER_TIME,
        extra_sinks=extra_sinks,
    )
    try:
        for batch_id in range(len(replay.deliveries)):
            replay.deliver()
            # A source poll that started before the batch was delivered can make processAllAvailable return early.
            while query.isActive and not commit_log.has(batch_id):
                query.processAllAvailable()
            query.processAllAvailable()
            after_batch()
    finally:
        query.stop()
    return commit_log.read()


def read_sink_rows(spark: SparkSession, paths: ScorerPaths) -> DataFrame:
    """Return ``sink``, ``date``, ``device_id`` and ``status`` for every row in the history and serving tables."""
    history = unpack_analysis(
        read_history(spark, paths.history, columns=["date", "device_id", "analysis"])
    )
    serving = read_serving(spark, paths.serving)
    return history.selectExpr(
        "'history' AS sink", "date", "device_id", "status"
    ).unionByName(
        serving.selectExpr(
            "'serving' AS sink",
            "substring_index(timestamp, ' ', 1) AS date",
            "device_id",
            "status",
        )
    )


class _PlannedStop(Exception):
    """Raised deliberately by the recovery check to simulate a failure."""


def _stop(batch: Batch) -> None:
    raise _PlannedStop(f"stopping in batch {batch.number}, between its two writes")


def run_recovery_check(
    messages: DataFrame, model: Detector, base_dir: str
) -> DataFrame:
    """Check on real storage that the scorer recovers from a failure between its history and serving writes.

    Stored messages are replayed in three batches. The second is written only to the history, the third arrives
    while the scorer is down, and the scorer is restarted twice. Returns per-device row and anomaly counts for
    both sinks, which must match.
    """
    paths = ScorerPaths.under(base_dir)
    replay = OrderedReplay(messages, "unix_micros(broker_ts)", 3, f"{base_dir}/topic")
    replay.deliver()
    score_available(replay.stream(), model, paths)
    replay.deliver()
    try:
        score_available(replay.stream(), model, paths, extra_sinks=[_stop])
    except StreamingQueryException as error:
        if _PlannedStop.__name__ not in str(error):
            raise
    while replay.deliver():
        pass
    score_available(replay.stream(), model, paths)
    score_available(replay.stream(), model, paths)
    by_device = read_sink_rows(messages.sparkSession, paths).groupBy(
        *named_columns(device_id="nullif(device_id, '')")
    )
    return by_device.agg(
        *named_columns(
            history_count="count_if(sink = 'history')",
            serving_count="count_if(sink = 'serving')",
            history_anomalies=f"count_if(sink = 'history' AND {IS_ANOMALY})",
            serving_anomalies=f"count_if(sink = 'serving' AND {IS_ANOMALY})",
        )
    )


class _IncrementalRowCounter:
    """Incrementally counts the rows of a table whose parts are immutable once visible."""

    def __init__(self) -> None:
        self._parts, self._n_rows = set(), 0

    def count(
        self, visible_parts: set, read_excluding: Callable[[set], DataFrame]
    ) -> int:
        """Return the row count, reading only new parts. Recounts everything if a counted part is no longer visible."""
        if not self._parts <= visible_parts:
            self._parts, self._n_rows = set(), 0
        self._n_rows += read_excluding(self._parts).count()
        self._parts = visible_parts
        return self._n_rows


class SinkCounter:
    """Incrementally counts the rows visible to readers in a running scorer's sinks, opening each file only once.

    Every count re-lists the sink's visible data. No batch may be committed during a count, and the history must not
    be rewritten between counts.
    """

    def __init__(self, spark: SparkSession, paths: ScorerPaths) -> None:
        self._spark, self._paths = spark, paths
        self._history = _IncrementalRowCounter()
        self._serving = _IncrementalRowCounter()

    def history(self) -> int:
        spark, path = self._spark, self._paths.history
        appends = AppendLog(spark, path).visible().numbers
        return self._history.count(
            appends,
            lambda seen: read_history(spark, path, columns=["date"], skip_appends=seen),
        )

    def serving(self) -> int:
        df = read_serving(self._spark, self._paths.serving)
        files = {path.rpartition("/")[2] for path in df.inputFiles()}
        return self._serving.count(
            files, lambda seen: df.filter(col("_metadata.file_name").isin(files - seen))
        )


def run_atomic_commit_check(
    messages: DataFrame, model: Detector, base_dir: str, n_batches: int = 4
) -> DataFrame:
    """Check on real storage that each batch is visible to readers in both sinks or in neither.

    Stored messages are batched by offset and scored. Both sinks are counted when a batch has been written to the
    history only, and again once it is committed. Returns the commit log joined with those four counts.
    """
    spark = messages.sparkSession
    paths = ScorerPaths.under(base_dir)
    replay = OrderedReplay(
        with_batch_number(messages, n_batches), "batch_no", None, f"{base_dir}/topic"
    )
    counter = SinkCounter(spark, paths)
    sink_counts: list[tuple[int, int]] = []

    def record_sink_counts(*_: Batch) -> None:
        sink_counts.append((counter.history(), counter.serving()))

    commit_log_df = score_replay_batches(
        replay, model, paths, [record_sink_counts], record_sink_counts
    )
    batch_counts = enumerate(
        zip(replay.deliveries, sink_counts[::2], sink_counts[1::2], strict=True)
    )
    counts_df = create_small_df(
        spark,
        (
            (batch_id, batch_no, *pre_commit, *post_commit)
            for batch_id, (batch_no, pre_commit, post_commit) in batch_counts
        ),
        "batch_id bigint, batch_no int, "
        "history_between bigint, serving_between bigint, history_after bigint, serving_after bigint",
    )
    return commit_log_df.join(counts_df, "batch_id").select(
        "batch_no", "n_messages", "n_anomalies", *counts_df.columns[2:]
    )
