"""Split texts into spans and deduplicate them so that each distinct span is tokenized once.

Texts are split at boundaries that no token crosses: where whitespace begins, and between a word and its punctuation.
In a batch of tens of megabytes, deduplication leaves about one span in fourteen.
"""

import os
import string
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaugewatch.llm.arrays import flatten_bytes, array_from_bytes, slice_by_bytes

# Bytes of text that share one span dictionary.
BATCH_BYTES = 48 << 20

_PROBE_TEXT = "It's  a\tprobe,\n\n of 12 3 naïve cuts. And!! so#\n: É   x  y 'll  "
_IS_GAP, _IS_LETTER, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (" \n", string.ascii_letters, "!#$%&*,.:;?")
)


class SpanChunk(NamedTuple):
    """A slice of a batch (``rows``), with its spans' dictionary indices (``codes``) and per-text offsets (``bounds``)."""

    rows: slice
    codes: np.ndarray
    bounds: np.ndarray


def _split_into_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = flatten_bytes(texts)
    candidates = np.flatnonzero((_IS_GAP | _IS_PUNCTUATION).take(data))
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:][candidates]
    prev2 = padded[1:][candidates]
    prev3 = padded[candidates]
    # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3. Never split after a character with those lead bytes.
    after_non_space = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _IS_LETTER.take(prev1) | (
        after_non_space & _IS_GAP.take(data[candidates])
    )
    is_boundary[text_offsets] = True
    span_offsets = np.flatnonzero(is_boundary)
    return array_from_bytes(data, span_offsets, pa.string()), np.searchsorted(
        span_offsets, text_offsets
    )


def extract_spans(texts: pa.Array) -> tuple[pa.Array, Iterator[SpanChunk]]:
    """Dictionary-encode the texts' spans, returning the distinct spans and an iterator of small encoded chunks."""
    row_slices = slice_by_bytes(texts)
    spans, text_offsets = zip(*(_split_into_spans(texts[rows]) for rows in row_slices))
    encoded = pa.chunked_array([pa.array([""]), *spans]).dictionary_encode()
    codes = pa.chunked_array([chunk.indices for chunk in encoded.chunks])
    chunk_starts = np.cumsum([1, *map(len, spans)]).tolist()
    span_chunks = (
        SpanChunk(rows, codes[start : start + offsets[-1]].to_numpy(), offsets)
        for rows, start, offsets in zip(row_slices, chunk_starts, text_offsets)
    )
    return encoded.chunks[0].dictionary, span_chunks


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file without truncation or padding. Raises ValueError if its tokens cross span boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def split_text(text: str) -> list[str]:
        return _split_into_spans(pa.array([text]))[0].to_pylist()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    splits_added_token = any(
        t.rstrip or len(split_text(t.content)) > 1
        for t in tokenizer.get_added_tokens_decoder().values()
    )
    if splits_added_token or encode(_PROBE_TEXT) != [
        token for span in split_text(_PROBE_TEXT) for token in encode(span)
    ]:
        raise ValueError(
            f"the tokens of {path} reach across white space or punctuation"
        )
    return tokenizer
