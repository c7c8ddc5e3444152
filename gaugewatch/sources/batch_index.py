"""A data-skipping index that lets the monitor read only the serving table batches it needs.

Each batch has a commit marker that lists its files and holds statistics for spans (batch ranges) covering all batches
so far. Recent batches have one span each, while older ones are merged in groups of 16, then 256 and so on. This keeps
markers small in long runs. The children of a merged span are stored in the marker of that span's last batch.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from gaugewatch.sources import folders

COMMIT_MARKER = "_commit.json"
FAN_OUT = 16

# Sentinel batch ID for the table's contents as of its last overwrite or truncation.
BASE_BATCH_ID = -1

_BATCH_PREFIX = "batch-"


class BatchRangeStats(NamedTuple):
    """Statistics for batches ``first`` to ``last``: counts of rows with a device and of the anomalies among them.

    ``n_timed`` counts anomalies with a timestamp. These range from ``earliest`` to ``latest``, in microseconds.
    """

    first: int
    last: int
    level: int
    n_shown: int
    n_anomalies: int
    n_timed: int
    earliest: int | None
    latest: int | None


def _merged(spans: Sequence[BatchRangeStats]) -> BatchRangeStats:
    timestamped_spans = [span for span in spans if span.n_timed]
    return BatchRangeStats(
        spans[0].first,
        spans[-1].last,
        spans[0].level + 1,
        sum(span.n_shown for span in spans),
        sum(span.n_anomalies for span in spans),
        sum(span.n_timed for span in timestamped_spans),
        min((span.earliest for span in timestamped_spans), default=None),
        max((span.latest for span in timestamped_spans), default=None),
    )


def extend_batch_ranges(
    spans: Sequence[BatchRangeStats],
    batch_id: int,
    statistics: Mapping[str, int | None],
) -> list[BatchRangeStats]:
    """Build the spans for a new batch's commit marker from the previous batch's spans."""
    spans = list(spans)
    while len(spans) >= FAN_OUT and spans[-FAN_OUT].level == spans[-1].level:
        spans[-FAN_OUT:] = [_merged(spans[-FAN_OUT:])]
    return [*spans, BatchRangeStats(batch_id, batch_id, 0, **statistics)]


def get_batch_dir(version: str, batch_id: int) -> str:
    return (
        version
        if batch_id == BASE_BATCH_ID
        else f"{version}/{_BATCH_PREFIX}{batch_id:010d}"
    )


class BatchIndex:
    """A snapshot of one serving table version up to batch ``last``. Batches the scorer adds later are ignored."""

    def __init__(self, spark: SparkSession, version: str) -> None:
        self._spark, self.version = spark, version
        latest_dir = folders.find_last_match(spark, f"{version}/{_BATCH_PREFIX}*")
        self.last = (
            int(latest_dir.removeprefix(_BATCH_PREFIX)) if latest_dir else BASE_BATCH_ID
        )
        self._markers: dict[int, dict] = {}

    def marker(self, batch_id: int) -> dict:
        if batch_id not in self._markers:
            path = f"{get_batch_dir(self.version, batch_id)}/{COMMIT_MARKER}"
            self._markers[batch_id] = folders.read_record(self._spark, path) or {}
        return self._markers[batch_id]

    def spans(self, batch_id: int | None = None) -> list[BatchRangeStats]:
        """Return the spans up to a batch (default: the last), or an empty list if part of the table is unindexed."""
        return [
            BatchRangeStats(*span)
            for span in self.marker(self.last if batch_id is None else batch_id).get(
                "spans", []
            )
        ]

    def _batches(
        self,
        spans: Sequence[BatchRangeStats],
        predicate: Callable[[BatchRangeStats], bool],
    ) -> Iterator[BatchRangeStats]:
        """Yield spans newest first, recursively expanding those that match ``predicate`` into single batches."""
        for span in reversed(spans):
            if span.level and predicate(span):
                children = [
                    child
                    for child in self.spans(span.last)
                    if child.first >= span.first
                ]
                yield from self._batches(children, predicate)
            else:
                yield span

    def newest(self, n_rows: int) -> list[int]:
        """Return the IDs of the batches containing the latest ``n_rows`` rows with a device."""
        batch_ids = []
        for span in self._batches(self.spans(), lambda span: span.n_shown > 0):
            batch_ids += [span.last] if span.n_shown else []
            if (n_rows := n_rows - span.n_shown) <= 0:
                break
        return batch_ids

    def anomalies_after(self, cutoff_us: int) -> tuple[int, list[int]]:
        """Return the anomaly count of batches entirely after the cutoff, and the IDs of batches that overlap it."""

        def overlaps(span: BatchRangeStats) -> bool:
            return span.n_timed > 0 and span.earliest <= cutoff_us < span.latest

        spans = [
            span
            for span in self._batches(self.spans(), overlaps)
            if span.n_timed and span.latest > cutoff_us
        ]
        return sum(s.n_timed for s in spans if not overlaps(s)), [
            s.last for s in spans if overlaps(s)
        ]

    def with_anomalies_since(self, batch_id: int) -> list[int]:
        """Return the IDs of the batches after ``batch_id`` that contain anomalies."""

        def has_new_anomalies(span: BatchRangeStats) -> bool:
            return span.last > batch_id and span.n_anomalies > 0

        return [
            span.last
            for span in self._batches(self.spans(), has_new_anomalies)
            if has_new_anomalies(span)
        ]

    def files(self, batch_ids: Sequence[int]) -> list[str]:
        return [
            f"{get_batch_dir(self.version, n)}/{name}"
            for n in batch_ids
            for name in self.marker(n)["files"]
        ]
