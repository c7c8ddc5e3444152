"""Pack documents into training sequences by first-fit decreasing.

A document is cut only where it exceeds a sequence. The pieces are dealt at random into groups of a few megabytes,
and each group is packed on its own. A huge document, or one that is repeated over and over, is spread over the groups.
"""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gaugewatch.functions.sql import named_columns
from gaugewatch.llm.arrays import (
    ROW_BYTES,
    flatten_bytes,
    lengths_to_offsets,
    array_from_bytes,
    rebatch_by_bytes,
    mixed,
    positions_within_runs,
    release_memory,
    slice_by_bytes,
)
from gaugewatch.llm.expressions import TEXT
from gaugewatch.llm.repeats import assign_salted_hashes
from gaugewatch.llm.spans import BATCH_BYTES, SpanChunk, load_tokenizer, extract_spans
from gaugewatch.schema import DEFAULT_SEED

SEQUENCE_LENGTH = 2048
END_ID = 1

# About a thousand documents and several hundred sequences, of which only the last is left part empty.
GROUP_BYTES = 4 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_PATTERN = r"^[ \n]\pL+$"
_ENCODE_BYTES = 32 << 10
_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, group bigint"


class Bins:
    """Bins of one capacity as a tournament tree: each node holds the most room of any bin below it."""

    def __init__(self, count: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item in the first bin that has room, in logarithmic time. Returns the bin and the offset in it."""
        room, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (room[2 * node] < size)
        placed = node - self._leaves, self._capacity - room[node]
        room[node] -= size
        while node := node // 2:
            room[node] = max(room[2 * node], room[2 * node + 1])
        return placed


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """The bin and offset of each item, taken in the given order."""
    return list(map(Bins(len(sizes), capacity).place, sizes))


def _first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """``first_fit`` for falling sizes. The items that fill a bin come first, and need no search."""
    n_full = np.count_nonzero(sizes == capacity)
    bins, offsets = (
        np.array(first_fit(sizes[n_full:].tolist(), capacity), np.int64)
        .reshape(-1, 2)
        .T
    )
    return np.append(np.arange(n_full), n_full + bins), np.pad(offsets, (n_full, 0))


def _encode_each(tokenizer: Tokenizer, spans: pa.Array) -> pa.Array:
    found = tokenizer.encode(
        spans.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(spans))
    return array_from_bytes(
        np.array(found.ids, _TOKEN_ID_DTYPE),
        lengths_to_offsets(counts) * _TOKEN_ID_DTYPE.itemsize,
        pa.binary(),
    )


def _encode_words(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words as one text and part them at the tokens that end a word, which is twice as fast as one by one."""
    (found,) = tokenizer.encode_batch_fast(
        [flatten_bytes(words)[0].tobytes().decode()], add_special_tokens=False
    )
    ids = np.array(found.ids, _TOKEN_ID_DTYPE)
    ends = np.flatnonzero(ends_word[ids]) + 1
    if len(ends) != len(words):
        return _encode_each(tokenizer, words)
    return array_from_bytes(
        ids, np.append(0, ends) * _TOKEN_ID_DTYPE.itemsize, pa.binary()
    )


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Whether each id ends a word; None if the vocabulary does not mark that."""
    if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
        return None
    vocabulary = tokenizer.get_vocab()
    return np.isin(
        np.arange(max(vocabulary.values()) + 1),
        [n for token, n in vocabulary.items() if token.endswith(suffix)],
    )


def _encode(
    tokenizer: Tokenizer, ends_word: np.ndarray | None, spans: pa.Array
) -> pa.Array:
    """The ids of each span, as bytes."""
    is_word = pc.match_substring_regex(spans, _WORD_PATTERN).to_numpy(
        zero_copy_only=False
    ) & (ends_word is not None)
    others = spans.filter(~is_word)
    words = spans.filter(is_word)
    encoded = [
        _encode_each(tokenizer, others[rows])
        for rows in slice_by_bytes(others, _ENCODE_BYTES)
    ]
    encoded += [
        _encode_words(tokenizer, ends_word, words[rows])
        for rows in slice_by_bytes(words, _ENCODE_BYTES)
    ]
    return pa.concat_arrays(encoded).take(
        np.where(is_word, len(others) + is_word.cumsum(), (~is_word).cumsum()) - 1
    )


def _chunk_batch(
    batch: pa.RecordBatch,
    span_ids: pa.Array,
    part: SpanChunk,
    capacity: int,
    n_groups: int,
) -> pa.RecordBatch:
    """Each document's ids, cut into full sequences and a remainder. The last of ``span_ids`` is the end id."""
    data, byte_bounds = flatten_bytes(
        span_ids.take(np.insert(part.codes, part.bounds[1:], len(span_ids) - 1))
    )
    totals = (
        np.diff(byte_bounds[part.bounds + np.arange(len(part.bounds))])
        // _TOKEN_ID_DTYPE.itemsize
    )
    counts = -(-totals // capacity)
    owners = np.repeat(np.arange(len(batch)), counts)
    starts = positions_within_runs(counts) * capacity
    lengths = np.minimum(totals[owners] - starts, capacity)
    columns = {"start": starts, "length": lengths, "doc_tokens": totals[owners]}
    columns["ids"] = array_from_bytes(
        data, lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize, pa.binary()
    )
    draws = mixed(
        batch["draw"].to_numpy().view(np.uint64)[owners] + starts.astype(np.uint64)
    )
    columns["group"] = (draws % np.uint64(n_groups)).astype(np.int64)
    return pa.record_batch({"doc_id": batch["doc_id"].take(owners), **columns})


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    group_bytes: int = GROUP_BYTES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The first half of ``pack``: ``doc_id, start, length, doc_tokens, ids``, and the ``group`` that a piece is dealt.

    There is a group for every ``group_bytes`` of text. Only texts that are repeated many times are shuffled.
    """
    if sequence_length < 1 or group_bytes < 1:
        raise ValueError("sequence_length and group_bytes must be positive")
    tokenizer = load_tokenizer(tokenizer_file)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _build_word_end_mask(tokenizer))
    )
    texts = docs.select(*named_columns(doc_id="bigint(doc_id)", text=TEXT))
    drawn = assign_salted_hashes(texts, f"octet_length(text) + {ROW_BYTES}L", seed)
    n_groups = max(1, math.ceil(drawn.size / group_bytes))

    def cut_up(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        distinct, parts = extract_spans(batch["text"])
        span_ids = pa.concat_arrays(
            [
                _encode(*vocabulary.value, distinct),
                pa.array([np.array(end_id, _TOKEN_ID_DTYPE).tobytes()]),
            ]
        )
        return (
            _chunk_batch(batch[part.rows], span_ids, part, sequence_length, n_groups)
            for part in parts
        )

    def to_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        yield from chain.from_iterable(
            map(cut_up, rebatch_by_bytes(batches, BATCH_BYTES))
        )
        release_memory()

    return drawn.rows.mapInArrow(to_pieces, _CHUNK_SCHEMA)


def pack_chunks(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The second half of ``pack``: each piece's ``group`` gives way to its ``sequence_id`` and ``offset``.

    Only ``group`` and ``length`` are needed. The other columns are shuffled along and settle ties, so whoever wants
    the layout alone should drop ``ids`` first. A piece that is longer than a sequence is an error.
    """
    layout = StructType([field for field in pieces.schema if field.name != "group"])
    order = [
        ("length", "descending"),
        *((name, "ascending") for name in layout.names if name != "length"),
    ]

    def place(group: pa.Table) -> pa.Table:
        ordered = group.sort_by(order)
        lengths = ordered["length"].to_numpy()
        if lengths[0] > sequence_length:
            raise ValueError(
                f"a piece of {lengths[0]} tokens does not fit a sequence of {sequence_length}"
            )
        bins, offsets = _first_fit_decreasing(lengths, sequence_length)
        numbered = ordered.append_column(
            "sequence_id", pc.add(pc.shift_left(ordered["group"], 32), bins)
        )
        return numbered.append_column("offset", [offsets]).drop_columns("group")

    return pieces.groupBy("group").applyInArrow(
        place, layout.add("sequence_id", "long").add("offset", "long")
    )


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    group_bytes: int = GROUP_BYTES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    A document is its token ids and then ``end_id``, so a null or empty text is that one id. ``ids`` holds the
    piece as little-endian unsigned 32-bit numbers, and ``start`` counts the document's ids before it. The
    pieces of a sequence follow each other from ``offset`` 0; sequence ids have gaps between groups.

    Every row is packed, also one that is repeated or has a null id. Equal lengths go by id, so the result does
    not depend on partitioning. Other columns are ignored, and no documents give no pieces.
    """
    return pack_chunks(
        chunk_documents(
            docs, tokenizer_file, sequence_length, end_id, group_bytes, seed
        ),
        sequence_length,
    )


def to_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """One row per sequence: its ``ids`` padded to full length, ``n_tokens`` and its pieces' ``offsets``."""
    pad = f"X'{np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()}'"
    joined = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    gathered = pieces.groupBy("sequence_id").agg(
        *named_columns(
            n_tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, ids)))",
        )
    )
    padded = f"rpad({joined}, {sequence_length * _TOKEN_ID_DTYPE.itemsize}, {pad})"
    return gathered.select(
        "sequence_id",
        *named_columns(ids=padded),
        "n_tokens",
        *named_columns(offsets="pieces.offset"),
    )
