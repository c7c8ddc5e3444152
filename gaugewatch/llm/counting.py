"""Counts over a fixed number of hash buckets, aggregated across a whole table."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugewatch.llm.arrays import release_memory, split_batches
from gaugewatch.session import parallelism

# Buckets are aggregated in stripes so that no single task receives every task's full counts. The number of stripes
# is the session's parallelism, clamped to these bounds.
_STRIPES = (128, 8192)

# One character can contribute to several buckets, so texts are processed in smaller slices than usual.
_SLICE_BYTES = 256 << 10
_SCHEMA = "stripe int, buckets array<int>, counts array<bigint>"


def _split_into_stripes(totals: np.ndarray, n_stripes: int) -> Iterator[pa.RecordBatch]:
    nonzero_buckets = np.flatnonzero(totals)
    bounds = nonzero_buckets.searchsorted(
        np.arange(n_stripes + 1) * len(totals) // n_stripes
    ).astype(np.int32)
    buckets, counts = (
        pa.ListArray.from_arrays(bounds, values)
        for values in (nonzero_buckets.astype(np.int32), totals[nonzero_buckets])
    )
    stripes = pa.record_batch(
        {
            "stripe": np.arange(n_stripes, dtype=np.int32),
            "buckets": buckets,
            "counts": counts,
        }
    )
    return (stripes[i : i + 1] for i in np.flatnonzero(np.diff(bounds)).tolist())


def _sum_bucket_counts(batches: Iterable[pa.RecordBatch], n_buckets: int) -> np.ndarray:
    totals = np.zeros(n_buckets, np.int64)
    for batch in batches:
        np.add.at(
            totals,
            batch["buckets"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    return totals


def count_buckets(
    docs: DataFrame, bucket_fn: Callable[[pa.RecordBatch], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each of ``n_buckets`` buckets over ``docs``, which needs a ``text`` column.

    Counts are aggregated map-side before the shuffle, so a frequent bucket costs no more than a rare one.
    """
    n_stripes = int(np.clip(parallelism(docs.sparkSession), *_STRIPES))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches, _SLICE_BYTES):
            np.add.at(totals, bucket_fn(batch), 1)
        release_memory()
        return _split_into_stripes(totals, n_stripes)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_into_stripes(_sum_bucket_counts(batches, n_buckets), n_stripes)

    stripes = (
        docs.mapInArrow(count_partition, _SCHEMA)
        .repartition("stripe")
        .mapInArrow(merge_counts, _SCHEMA)
    )
    totals = _sum_bucket_counts(stripes.toArrow().to_batches(), n_buckets)
    release_memory()
    return totals
