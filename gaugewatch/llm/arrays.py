"""Arrow and NumPy array helpers for the text operators that run on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text, so a task processes this many bytes at a time.
SLICE_BYTES = 1 << 20
ROW_BYTES = 64

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``target_bytes`` each. An oversized text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes``, regardless of the batch size Spark sends."""
    buffer, buffer_bytes = [], 0
    for batch in split_batches(batches):
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= target_bytes:
            merged_batch = pa.concat_batches(buffer)
            buffer = []
            buffer_bytes = 0
            yield merged_batch
    if buffer:
        merged_batch = pa.concat_batches(buffer)
        buffer = []
        yield merged_batch


def batch_to_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    """Build a record batch from rows and a flat Spark DDL schema. The inverse of ``batch_to_rows``."""
    names, dtypes = zip(*map(str.split, schema.split(",")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch(
        [
            pa.array(values, _ARROW_TYPES[dtype])
            for values, dtype in zip(columns, dtypes)
        ],
        list(names),
    )


def release_memory() -> None:
    """Release unused memory to the OS. A Python worker outlives its task and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and its byte ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list items and the index of each item's parent list."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Returns the dictionary-encoded words and the index of each word's text."""
    words, text_indices = flatten_lists(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty).dictionary_encode(), text_indices[non_empty]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
