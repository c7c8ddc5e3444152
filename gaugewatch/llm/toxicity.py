"""A linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

Each feature is an n-gram's log count multiplied by the log ratio of its frequency in toxic and non-toxic texts
(following Wang and Manning, 2012). Feature weights are fitted by logistic regression. N-grams do not cross word
boundaries, and only those with a statistically significant ratio are used. A text's score is the maximum over its
passages, so long clean texts accumulate little noise and a single toxic passage is not diluted.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from gaugewatch.frames import materialise
from gaugewatch.functions.draws import uniform
from gaugewatch.functions.sql import double, with_columns
from gaugewatch.llm.arrays import (
    lengths_to_offsets,
    positions_within_runs,
    release_memory,
    sigmoid,
    slice_by_bytes,
    split_batches,
)
from gaugewatch.llm.counting import count_buckets
from gaugewatch.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from gaugewatch.llm.expressions import TEXT
from gaugewatch.schema import DEFAULT_SEED

NGRAM_SIZES = (3, 4, 5, 6)
THRESHOLD = 0.5
PASSAGE_CHARS = 4096
MIN_EVIDENCE = 10.0
MAX_COUNT = 4
MAX_ENTRIES = 12_000_000

# The L2 penalty on the weights.
REGULARIZATION = 10.0

# Toxic examples are rare, so they are weighted by the non-toxic/toxic ratio to this power (0: unweighted, 1: balanced).
CLASS_BALANCE = 0.7

# Punctuation delimits words, except for characters commonly used to mask letters.
_MASK_CHARS = "*@#"
_IS_WORD_DELIMITER = np.array(
    [
        char.isspace()
        or (unicodedata.category(char)[0] == "P" and char not in _MASK_CHARS)
        for char in map(chr, range(1 << 16))
    ]
)
_SPACE = np.uint32(ord(" "))

_HASH_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARS = 1 << 17
_NEWTON_STEPS = 100
_CONJUGATE_STEPS = 100
_EXAMPLE_SCHEMA = "label int, key bigint, columns array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets of the selected n-grams, with their log-count ratios and weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


class SparseCounts(NamedTuple):
    """N-gram counts per text or passage, as a sparse COO matrix sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and lengths of the lowercased, space-padded texts, with delimiters replaced by spaces."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return np.where(
        _IS_WORD_DELIMITER.take(code_points, mode="clip"), _SPACE, code_points
    ), np.array(list(map(len, padded)))


def _hash_ngrams(
    code_points: np.ndarray, segment_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, each n-gram's hash bucket and the index of the segment it starts in.

    A segment is a text or a passage. An n-gram can contain a space only as its first or last character.
    """
    segment_ids = np.repeat(
        np.arange(len(segment_lengths), dtype=np.int32), segment_lengths
    )
    for offset in range(0, len(code_points), _CHUNK_CHARS):
        chunk = code_points[offset : offset + _CHUNK_CHARS + max(NGRAM_SIZES) - 1]
        hash_inputs = chunk.astype(np.uint64) + np.uint64(1)
        in_word = chunk != _SPACE
        hashes = hash_inputs * _HASH_MULTIPLIER
        is_valid = np.arange(len(chunk)) < _CHUNK_CHARS
        for size in range(2, max(NGRAM_SIZES) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> np.uint64(32)) ^ hash_inputs[size - 1 :]
            ) * _HASH_MULTIPLIER
            is_valid = is_valid[:-1] & (in_word[size - 2 : -1] if size > 2 else True)
            if size in NGRAM_SIZES:
                starts = np.flatnonzero(is_valid)
                yield (hashes[starts] >> np.uint64(64 - _HASH_BITS)).view(
                    np.int64
                ), segment_ids[offset + starts]


def _count_ngrams(ngrams: Iterable[tuple[np.ndarray, np.ndarray]]) -> SparseCounts:
    keys = np.concatenate(
        [
            np.empty(0, np.int64),
            *(
                segment_ids.astype(np.int64) << _HASH_BITS | bucket_ids
                for bucket_ids, segment_ids in ngrams
            ),
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return SparseCounts(keys >> _HASH_BITS, keys & ((1 << _HASH_BITS) - 1), counts)


def _extract_features(
    ngrams: Iterable[tuple[np.ndarray, np.ndarray]], buckets: np.ndarray
) -> SparseCounts:
    """Count occurrences of each bucket per segment. Columns are indices into ``buckets``, which must be sorted."""
    is_selected = np.zeros(1 << _HASH_BITS, bool)
    is_selected[buckets] = True
    matches = (
        (bucket_ids, segment_ids, np.flatnonzero(is_selected[bucket_ids]))
        for bucket_ids, segment_ids in ngrams
    )
    return _count_ngrams(
        (np.searchsorted(buckets, bucket_ids[indices]), segment_ids[indices])
        for bucket_ids, segment_ids, indices in matches
    )


def _extract_passage_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[SparseCounts, np.ndarray]:
    """Return the ``_extract_features`` counts for all passages, and the offsets delimiting each text's passages."""
    code_points, lengths = _to_code_points(texts)
    n_passages = -(-lengths // PASSAGE_CHARS)
    passage_lengths = np.minimum(
        np.repeat(lengths, n_passages)
        - PASSAGE_CHARS * positions_within_runs(n_passages),
        PASSAGE_CHARS,
    )
    return _extract_features(
        _hash_ngrams(code_points, passage_lengths), buckets
    ), lengths_to_offsets(n_passages)


def _select_discriminative_ngrams(
    counts: np.ndarray, min_evidence: float, max_count: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Select buckets by G-test and return them with their log-count ratios. ``counts`` has one row per class."""
    frequent_buckets = np.flatnonzero(counts.sum(axis=0) > (max_count or 0))
    observed = counts[:, frequent_buckets]
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    class_proportions = class_totals / class_totals.sum()
    g_statistic = 2 * (
        observed
        * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * class_proportions))
    ).sum(axis=0)
    selected = np.flatnonzero(np.maximum(g_statistic, 0) >= min_evidence)
    # Split the pseudo-count in proportion to class size, so an unseen n-gram would have a log ratio of 0.
    rates = (observed[:, selected] + class_proportions) / class_totals
    return frequent_buckets[selected], np.log(rates[1] / rates[0])


def _select_most_toxic_passages(
    texts: pa.Array, buckets: np.ndarray, ratios: np.ndarray
) -> list[pa.Array]:
    """Return the feature columns and values of each text's most toxic passage according to naive Bayes."""
    (rows, columns, counts), passage_offsets = _extract_passage_features(texts, buckets)
    values = np.log2(1 + counts) * ratios[columns]
    passage_scores = np.bincount(
        rows, values * np.maximum(ratios, 0)[columns], passage_offsets[-1]
    )
    top_passages = np.lexsort(
        [-passage_scores, np.repeat(np.arange(len(texts)), np.diff(passage_offsets))]
    )[passage_offsets[:-1]]
    is_selected = np.isin(rows, top_passages)
    list_offsets = np.append(
        0, np.searchsorted(rows[is_selected], top_passages, "right")
    ).astype(np.int32)
    return [
        pa.ListArray.from_arrays(list_offsets, x[is_selected])
        for x in (columns.astype(np.int32), values.astype(np.float32))
    ]


def _within(vectors: DataFrame, max_entries: int, seed: int) -> pa.Table:
    """Collect ``_EXAMPLE_SCHEMA`` rows, taking a seeded sample of whole rows if needed to fit about ``max_entries`` entries."""
    (n_entries,) = vectors.selectExpr("sum(size(columns))").first()
    sample = vectors.filter(
        f"{uniform(['key'], seed, 'regression')} * {n_entries} < {max_entries}"
    )
    return sample.toArrow().sort_by("key")


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_features: int,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton-CG. Return the weights followed by the bias.

    The design matrix has ``n_features`` columns and is given in COO format by ``rows``, ``columns`` and ``values``.
    """
    penalty = np.append(np.full(n_features, REGULARIZATION), 1e-3)
    # Process in chunks to keep temporary arrays small relative to the matrix.
    chunks = list(
        zip(
            *(
                np.split(array, range(_CHUNK_CHARS, len(array), _CHUNK_CHARS))
                for array in (rows, columns, values)
            )
        )
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        return (
            sum(
                np.bincount(row, vector.take(column) * x, len(labels))
                for row, column, x in chunks
            )
            + vector[-1]
        )

    def weighted_rmatvec(vector: np.ndarray) -> np.ndarray:
        weighted = vector * sample_weights
        totals = sum(
            np.bincount(column, weighted.take(row) * x, n_features)
            for row, column, x in chunks
        )
        return np.append(totals, weighted.sum())

    def compute_loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, matvec(weights) * (1 - 2 * labels))
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(matvec(weights))
        neg_gradient = weighted_rmatvec(labels - probabilities) - penalty * weights
        step = np.zeros_like(weights)
        residual = neg_gradient
        direction = neg_gradient
        for _ in range(_CONJUGATE_STEPS):
            if (residual_norm_sq := residual @ residual) <= 0.01 * (
                neg_gradient @ neg_gradient
            ):
                break
            hessian_product = (
                weighted_rmatvec(
                    probabilities * (1 - probabilities) * matvec(direction)
                )
                + penalty * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        if neg_gradient @ step < 1e-4:
            return weights
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    raise ArithmeticError(f"the classifier did not converge in {_NEWTON_STEPS} steps")


def _fit_weights(
    examples: pa.Table, n_features: int, class_weights: np.ndarray
) -> np.ndarray:
    """Run ``_fit_logistic`` on ``_EXAMPLE_SCHEMA`` rows, with ``class_weights`` indexed by label."""
    rows = np.repeat(
        np.arange(len(examples), dtype=np.int32),
        pc.list_value_length(examples["columns"]).to_numpy(),
    )
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    labels = examples["label"].to_numpy()
    return _fit_logistic(
        rows, columns, values, n_features, labels, class_weights[labels]
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    min_evidence: float = MIN_EVIDENCE,
    max_count: int | None = MAX_COUNT,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Train the classifier on a seeded sample of at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    An n-gram is selected if its likelihood-ratio statistic (G) is at least ``min_evidence``; 0 disables this filter.
    When computing ratios, its count is capped at ``max_count`` per text and must exceed that in total, so a single
    repeated line cannot appear significant; None disables the cap. Long examples are represented by their most toxic
    passage, as in scoring.

    N-grams are counted on the cluster. The regression is fitted on the driver, on a sample with about ``max_entries``
    n-gram entries in total. Selecting more n-grams therefore reduces the sample size; selected n-grams are never dropped.
    If either class has no examples, as with empty input, the model classifies nothing as toxic.
    """
    examples = sample_labelled_texts(docs, labels, label_col, max_examples, seed)
    label_counts = dict(examples.groupBy("label").count().collect())
    class_sizes = np.array([label_counts.get(label, 0) for label in (0, 1)])
    if not class_sizes.all():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), np.empty(0), -np.inf)

    def extract_class_buckets(batch: pa.RecordBatch) -> np.ndarray:
        rows, bucket_ids, counts = _count_ngrams(
            _hash_ngrams(*_to_code_points(batch["text"]))
        )
        return np.repeat(
            batch["label"].to_numpy()[rows] << _HASH_BITS | bucket_ids,
            counts.clip(0, max_count),
        )

    buckets, ratios = _select_discriminative_ngrams(
        count_buckets(examples, extract_class_buckets, 2 << _HASH_BITS).reshape(2, -1),
        min_evidence,
        max_count,
    )
    release_memory()

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = _select_most_toxic_passages(batch["text"], buckets, ratios)
            yield pa.record_batch(
                [batch["label"], batch["key"], *features],
                ["label", "key", "columns", "values"],
            )

    keyed_df = with_columns(examples, {"key": "xxhash64(text)"})
    vectors = materialise(keyed_df.mapInArrow(featurise, _EXAMPLE_SCHEMA))
    weights = _fit_weights(
        _within(vectors, max_entries, seed),
        len(ratios),
        (class_sizes[0] / class_sizes) ** CLASS_BALANCE,
    )
    release_memory()
    return ToxicityModel(buckets, ratios, weights[:-1], float(weights[-1]))


def _predict_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    (rows, columns, counts), passage_offsets = _extract_passage_features(
        texts, model.buckets
    )
    contributions = np.log2(1 + counts) * (model.ratios * model.weights)[columns]
    return sigmoid(
        np.maximum.reduceat(
            np.bincount(rows, contributions, passage_offsets[-1]) + model.bias,
            passage_offsets[:-1],
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``toxicity`` (a score from 0 to 1) and ``is_toxic`` (true if the score is at least ``threshold``).

    The score is based on the full text and nothing else. Null and empty texts have no n-grams and are scored on the
    bias alone. Duplicate rows and other columns are preserved, and there is no shuffle. Empty input returns no rows.
    """

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(_predict_scores(texts[row_slice], model))
            for texts in batches
            for row_slice in slice_by_bytes(texts)
        )

    scored_df = docs.withColumn("toxicity", toxicity(expr(TEXT)))
    return with_columns(scored_df, {"is_toxic": f"toxicity >= {double(threshold)}"})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(
        docs.selectExpr("text", "struct(*) AS document"), model, threshold
    )
    return scored_df.filter("NOT is_toxic").select("document.*")
