"""Weighted MinHash: TF-IDF vectors of word shingles, consistent weighted sampling and weighted Jaccard similarity."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from gaugewatch.llm.arrays import (
    lengths_to_offsets,
    mixed,
    positions_within_runs,
    split_words,
)

# Document frequencies are kept per hash bucket, as in MLlib's HashingTF, so their table has a fixed size.
FREQUENCY_BUCKETS = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 13
_BLOCK_SHINGLES = 512


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: each vector's sorted distinct shingle hashes, their values, and the row offsets."""

    shingles: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def count_shingles(texts: pa.Array, shingle_size: int) -> SparseVectors:
    """Count the word shingles in each text, ignoring case. A text shorter than ``shingle_size`` yields one shingle."""
    words, text_indices = split_words(pc.utf8_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    n_words = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that a short one still forms a full shingle.
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded[np.arange(len(words)) + shingle_size * text_indices] = word_hashes[
        words.indices.to_numpy()
    ]
    n_shingles = np.maximum(n_words - shingle_size + 1, 1)
    starts = np.repeat(
        lengths_to_offsets(n_words + shingle_size)[:-1], n_shingles
    ) + positions_within_runs(n_shingles)
    hashes = padded[starts]
    for offset in range(1, shingle_size):
        hashes = hashes * _HASH_MULTIPLIER + padded[starts + offset]
    hashes = mixed(hashes)
    bounds = lengths_to_offsets(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return SparseVectors(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, bounds),
    )


def frequency_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(FREQUENCY_BUCKETS - 1)).view(np.int64)


def compute_idf(doc_counts: np.ndarray, n_texts: int, smoothing: float) -> np.ndarray:
    """Compute each bucket's inverse document frequency as ``ln(1 + 1 / (doc_counts / n_texts + smoothing))``."""
    return np.log1p(1 / (doc_counts / max(n_texts, 1) + smoothing)).astype(np.float32)


def compute_tf_idf(
    texts: pa.Array, shingle_size: int, idf: np.ndarray
) -> SparseVectors:
    """Weight each text's shingles by ``1 + ln(count)`` times their inverse document frequency."""
    shingles, counts, bounds = count_shingles(texts, shingle_size)
    return SparseVectors(
        shingles,
        (1 + np.log(counts, dtype=np.float32)) * idf[frequency_buckets(shingles)],
        bounds,
    )


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two vectors produce the same sample with probability equal to their weighted Jaccard similarity. A shingle's
    random variables are looked up in seeded tables by two bit fields of its hash, so they are the same in every task.
    """

    def __init__(self, n_samples: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, n_samples)
        self._r = np.maximum(rng.standard_gamma(2, shape, np.float32), 1e-6)
        self._beta = rng.random(shape, np.float32)
        self._log_c = np.log(
            np.maximum(rng.standard_gamma(2, shape, np.float32), 1e-12)
        )
        self._columns = np.arange(n_samples)

    def _least(
        self, r_beta_rows: np.ndarray, c_rows: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return, per sample, the minimum ``ln a`` over these shingles, its index, and its step ``t``."""
        r = self._r[r_beta_rows]
        beta = self._beta[r_beta_rows]
        steps = np.floor(log_weights[:, None] / r + beta)
        log_a = self._log_c[c_rows] - r * (steps - beta + 1)
        argmin = log_a.argmin(axis=0)
        return log_a[argmin, self._columns], argmin, steps[argmin, self._columns]

    def sample(self, vectors: SparseVectors) -> np.ndarray:
        """Return a hash of the selected shingle and its step for each vector and sample."""
        mask = np.uint64((1 << _TABLE_BITS) - 1)
        r_beta_rows, c_rows = (
            (vectors.shingles >> np.uint64(shift) & mask).view(np.int64)
            for shift in (20, 33)
        )
        log_weights = np.log(vectors.values)
        shape = len(vectors.bounds) - 1, len(self._columns)
        min_log_a = np.full(shape, np.inf, np.float32)
        selected = np.zeros(shape, np.int64)
        steps = np.zeros(shape, np.int64)
        for i, (start, end) in enumerate(pairwise(vectors.bounds.tolist())):
            for block_start in range(start, end, _BLOCK_SHINGLES):
                block = slice(block_start, min(block_start + _BLOCK_SHINGLES, end))
                log_a, argmin, step = self._least(
                    r_beta_rows[block], c_rows[block], log_weights[block]
                )
                is_lower = log_a < min_log_a[i]
                min_log_a[i, is_lower], selected[i, is_lower] = (
                    log_a[is_lower],
                    block_start + argmin[is_lower],
                )
                steps[i, is_lower] = step[is_lower]
        return mixed(
            vectors.shingles[selected] + steps.view(np.uint64) * _HASH_MULTIPLIER
        )


def compute_band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute the LSH key for each vector and band by hashing the band index with its samples."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for column in samples.reshape(len(samples), n_bands, -1).transpose(2, 0, 1):
        keys = mixed(keys * _HASH_MULTIPLIER + column)
    return keys.view(np.int64)


def compute_weighted_jaccard(
    vectors: SparseVectors, n_probes: int
) -> Iterator[np.ndarray]:
    """Yield the exact weighted Jaccard similarity of each of the first ``n_probes`` vectors to every vector."""
    codes = pa.array(vectors.shingles).dictionary_encode().indices.to_numpy()
    starts = vectors.bounds[:-1]
    values = vectors.values
    totals = np.add.reduceat(values, starts, dtype=np.float64)
    dense_probe = np.zeros(len(codes), np.float32)
    for probe in range(n_probes):
        probe_slice = slice(*vectors.bounds[probe : probe + 2])
        dense_probe[codes[probe_slice]] = values[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(dense_probe[codes], values), starts, dtype=np.float64
        )
        dense_probe[codes[probe_slice]] = 0
        yield intersection / (totals + totals[probe] - intersection)
