"""Substring deduplication: remove passages that occur in an earlier document, using sliding windows of words.

1. Hash-partition the documents into blocks, the only shuffle of the text. Build a sketch of each block's windows and
   merge the sketches (see ``count_min``).
2. In a second pass, keep windows with an estimated count above one. A sketch can only overestimate, so no duplicate is
   missed. Group these exactly by a 128-bit digest of their words, first within each block and then across blocks.
3. Send each block the list of its windows that occur in an earlier document, and remove the words they cover.

Each block emits a distinct window only once, so even a passage found in a third of all documents causes no skew.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from xxhash import xxh3_128_digest

from gaugewatch.functions.sql import named_columns
from gaugewatch.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    array_from_bytes,
    flatten_lists,
    positions_within_runs,
    release_memory,
    run_bounds,
)
from gaugewatch.llm.count_min import (
    CELLS_PER_KEY,
    SKETCH_STRIPE_SCHEMA,
    STRIPE_CELLS,
    CountMin,
)
from gaugewatch.llm.expressions import TEXT, word_count
from gaugewatch.session import parallelism

_SPACE = ord(" ")
_MAX_DOC_ID = np.iinfo(np.int64).max
_ROW_BYTES = 64
_DIGEST_BATCH_SIZE = 1 << 16

# A window is identified by the index of its first word in the block. Rows with ``digests`` hold the ``starts`` of first
# occurrences, which are checked across blocks. Rows with ``leaders`` map later occurrences to their first occurrence.
_CANDIDATE_SCHEMA = "bucket bigint, block bigint, starts array<int>, leaders array<int>, doc_ids array<bigint>, digests binary"
_DUPLICATE_SCHEMA = "block bigint, starts array<int>, leaders array<int>"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, length: bigint>>, n_rows bigint"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication. Only ``window_words`` affects the result.

    Memory per task is a few tens of times ``block_bytes``. Larger blocks and stripes produce fewer, larger rows in
    the sketch shuffle, so increase both along with executor memory for terabyte-scale corpora.
    """

    window_words: int = 50
    block_bytes: int = 4 << 20
    cells_per_window: float = CELLS_PER_KEY
    stripe_cells: int = STRIPE_CELLS

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("a window needs at least one word")


class _Block(NamedTuple):
    """A block's documents sorted by id, and their concatenated bytes with a space after each text."""

    rows: pa.Table
    data: np.ndarray
    text_bounds: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        release_memory()
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = rows["text"].combine_chunks().cast(pa.string())
        data, text_bounds = flatten_bytes(pc.binary_join_element_wise(texts, "", " "))
        in_word = (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(rows, data, text_bounds, word_bounds[::2], word_bounds[1::2])

    @property
    def first_words(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.word_starts, self.text_bounds)

    def texts_at(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_words, word_indices, "right") - 1

    def ids_at(self, word_indices: np.ndarray) -> np.ndarray:
        return (
            self.rows["doc_id"]
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[self.texts_at(word_indices)]
        )

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and the digest of its words, each followed by a single space."""
        counts = np.maximum(np.diff(self.first_words) - window_size + 1, 0)
        starts = np.repeat(self.first_words[:-1], counts) + positions_within_runs(
            counts
        )
        normalised = self.data[
            _build_range_mask(self.word_starts, self.word_ends + 1, len(self.data))
        ]
        offsets = lengths_to_offsets(self.word_ends + 1 - self.word_starts)
        normalised[offsets[1:] - 1] = _SPACE
        get_window_bytes = normalised.tobytes().__getitem__
        digests = bytearray()
        for batch in np.split(
            starts, range(_DIGEST_BATCH_SIZE, len(starts), _DIGEST_BATCH_SIZE)
        ):
            slices = map(
                slice, offsets[batch].tolist(), offsets[batch + window_size].tolist()
            )
            digests += b"".join(map(xxh3_128_digest, map(get_window_bytes, slices)))
        return starts, np.frombuffer(digests, np.uint64).reshape(-1, 2)


def _build_range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` covering the ranges, which must be sorted and non-overlapping."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _find_first_occurrences(digests: np.ndarray) -> np.ndarray:
    """For each digest, return the index of its first occurrence."""
    values = array_from_bytes(
        np.ascontiguousarray(digests), np.arange(len(digests) + 1) * 16, pa.binary()
    )
    # Arrow assigns dictionary codes in order of first appearance.
    codes = values.dictionary_encode().indices.to_numpy()
    return run_bounds(np.maximum.accumulate(codes))[codes]


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _build_candidate_rows(
    block_id: int,
    block: _Block,
    starts: np.ndarray,
    digests: np.ndarray,
    n_buckets: int,
) -> pa.Table:
    """Build a block's ``_CANDIDATE_SCHEMA`` rows: one per digest bucket, plus one for repeats within the block."""
    first_starts = starts[_find_first_occurrences(digests)]
    first_indices = np.flatnonzero(first_starts == starts)
    repeat_indices = np.flatnonzero(first_starts != starts)
    buckets = (digests[:, 1] % np.uint64(n_buckets)).view(np.int64)
    first_indices = first_indices[np.argsort(buckets[first_indices], kind="stable")]
    bucket_offsets = run_bounds(buckets[first_indices])
    first_offsets = np.append(bucket_offsets, len(first_indices))
    repeat_offsets = np.append(np.zeros_like(bucket_offsets), len(repeat_indices))
    return pa.table(
        {
            "bucket": np.append(
                buckets[first_indices[bucket_offsets[:-1]]], block_id % n_buckets
            ),
            "block": np.full(len(bucket_offsets), block_id, np.int64),
            "starts": _to_list_array(
                starts[np.append(first_indices, repeat_indices)].astype(np.int32),
                first_offsets + repeat_offsets,
            ),
            "leaders": _to_list_array(
                first_starts[repeat_indices].astype(np.int32), repeat_offsets
            ),
            "doc_ids": _to_list_array(
                block.ids_at(starts[first_indices]), first_offsets
            ),
            "digests": array_from_bytes(
                digests[first_indices], first_offsets * 16, pa.binary()
            ),
        }
    )


def _find_bucket_duplicates(asked: pa.Table) -> pa.Table:
    """Return each block's first occurrences that also appear in a document with a smaller id. Repeats pass through."""
    release_memory()
    repeat_rows = asked.filter(pc.greater(pc.list_value_length(asked["leaders"]), 0))
    digest_rows = asked.filter(pc.greater(pc.binary_length(asked["digests"]), 0))
    starts, row_indices = flatten_lists(digest_rows["starts"].combine_chunks())
    doc_ids = digest_rows["doc_ids"].combine_chunks().flatten().to_numpy()
    groups = _find_first_occurrences(
        flatten_bytes(digest_rows["digests"].combine_chunks())[0].reshape(-1, 16)
    )
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, groups, doc_ids)
    duplicate_indices = np.flatnonzero(min_doc_ids[groups] < doc_ids)
    duplicate_starts = _to_list_array(
        starts.take(duplicate_indices),
        np.searchsorted(
            row_indices[duplicate_indices], np.arange(len(digest_rows) + 1)
        ),
    )
    passthrough = repeat_rows.select(["block", "starts", "leaders"])
    return pa.concat_tables(
        [
            passthrough,
            pa.table(
                [digest_rows["block"], duplicate_starts, digest_rows["leaders"]],
                schema=passthrough.schema,
            ),
        ]
    )


def _find_duplicate_windows(block: _Block, duplicate_rows: pa.Table) -> np.ndarray:
    """Return the sorted start indices of windows that also occur in a document with a smaller id."""
    starts, row_indices = flatten_lists(duplicate_rows["starts"].combine_chunks())
    first_starts = duplicate_rows["leaders"].combine_chunks()
    is_repeat = (pc.list_value_length(first_starts).to_numpy() > 0)[row_indices]
    starts = starts.to_numpy()
    first_starts = first_starts.flatten().to_numpy()
    is_duplicate = np.zeros(len(block.word_starts), bool)
    is_duplicate[starts[~is_repeat]] = True
    is_duplicate[starts[is_repeat]] = is_duplicate[first_starts] | (
        block.ids_at(first_starts) < block.ids_at(starts[is_repeat])
    )
    return np.flatnonzero(is_duplicate)


def _remove_windows(
    block: _Block, window_starts: np.ndarray, window_size: int
) -> pa.Table:
    """Remove the windows and return ``_RESULT_SCHEMA`` rows. Overlapping or adjacent windows in a text form one span."""
    text_indices = block.texts_at(window_starts)
    run_offsets = run_bounds(
        np.cumsum(
            (np.diff(window_starts, prepend=0) > window_size)
            | (np.diff(text_indices, prepend=0) > 0)
        )
    )
    span_starts = window_starts[run_offsets[:-1]]
    span_ends = window_starts[run_offsets[1:] - 1] + window_size
    text_indices = text_indices[run_offsets[:-1]]
    span_offsets = np.searchsorted(text_indices, np.arange(len(block.rows) + 1))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[span_offsets])

    start_bytes = block.word_starts[span_starts]
    end_bytes = block.word_ends[span_ends - 1]
    drop_mask = _build_range_mask(start_bytes, end_bytes, len(block.data))
    drop_mask[block.text_bounds[1:] - 1] = True
    remaining_bytes = (
        np.diff(block.text_bounds) - 1 - sum_per_text(end_bytes - start_bytes)
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - block.first_words[text_indices], span_ends - span_starts],
        ["start", "length"],
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "text": array_from_bytes(
                block.data[~drop_mask], lengths_to_offsets(remaining_bytes), pa.string()
            ),
            "n_words": np.diff(block.first_words),
            "n_removed": sum_per_text(span_ends - span_starts),
            "removed": _to_list_array(spans, span_offsets),
            "n_rows": block.rows["n_rows"],
        }
    )


def _group_into_blocks(texts: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows into blocks by content hash, so block assignment is deterministic across passes and retries."""
    partitioned_df = texts.selectExpr(
        "*", f"pmod(xxhash64(doc_id, text), {n_blocks}L) AS block"
    ).repartition("block")
    return (
        partitioned_df.groupBy("block", "doc_id", "text")
        .agg(*named_columns(n_rows="count(*)"))
        .groupBy("block")
    )


def _find_candidate_windows(
    docs: DataFrame, config: SubstringDedupConfig
) -> tuple[GroupedData, DataFrame]:
    """Return the blocks, and ``_CANDIDATE_SCHEMA`` rows for the windows that the sketch cannot prove unique."""
    window_size = config.window_words
    n_tasks = parallelism(docs.sparkSession)
    texts = docs.select(*named_columns(doc_id="bigint(doc_id)", text=TEXT))
    n_bytes, n_windows = texts.selectExpr(
        f"coalesce(sum(octet_length(text) + {_ROW_BYTES}L), 0)",
        f"coalesce(sum(greatest({word_count('text')} - {window_size - 1}, 0)), 0)",
    ).first()
    n_blocks = max(n_tasks, math.ceil(n_bytes / config.block_bytes))
    count_min = CountMin.sized_for(
        n_windows, n_tasks, config.cells_per_window, config.stripe_cells
    )

    def sketch_windows(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return count_min.sketch(key[0].as_py(), _Block.of(rows).windows(window_size)[1])

    def select_candidates(
        key: tuple[pa.Scalar], rows: pa.Table, sketch_rows: pa.Table
    ) -> pa.Table:
        block = _Block.of(rows)
        starts, digests = block.windows(window_size)
        candidates = count_min.may_repeat(digests, count_min.full_cells(sketch_rows))
        return _build_candidate_rows(
            key[0].as_py(), block, starts[candidates], digests[candidates], n_blocks
        )

    blocks = _group_into_blocks(texts, n_blocks)
    merged_sketch = count_min.merge(
        blocks.applyInArrow(sketch_windows, SKETCH_STRIPE_SCHEMA)
    )
    return blocks, blocks.cogroup(merged_sketch.groupBy("block")).applyInArrow(
        select_candidates, _CANDIDATE_SCHEMA
    )


def remove_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and
    the ``removed`` spans as ``start`` and ``length`` in words. Words are delimited by ASCII whitespace and must match
    exactly. Windows are compared on the original input, so the earliest document keeps all its occurrences of a
    passage. Whitespace around a removed span is preserved, and texts with no such span are returned unchanged.

    Null text is treated as empty, and texts shorter than a window are unchanged. Texts are never split, so task memory
    grows with the longest text. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and null ids sort last. Other columns are ignored. Empty input returns no rows.
    """
    blocks, candidates = _find_candidate_windows(docs, config)
    duplicates = candidates.groupBy("bucket").applyInArrow(
        _find_bucket_duplicates, _DUPLICATE_SCHEMA
    )

    def deduplicate_block(rows: pa.Table, duplicate_rows: pa.Table) -> pa.Table:
        block = _Block.of(rows)
        return _remove_windows(
            block, _find_duplicate_windows(block, duplicate_rows), config.window_words
        )

    distinct_df = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        deduplicate_block, _RESULT_SCHEMA
    )
    return distinct_df.selectExpr(
        "* EXCEPT (n_rows)", "explode(sequence(1L, n_rows)) AS copy"
    ).drop("copy")
