"""Quality filtering: two fixed rules, then gradient-boosted trees over whole-text statistics.

Monotonic constraints ensure that more symbols, upper-case words or repetition can never raise a document's score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from gaugewatch.functions.sql import ident, named_columns
from gaugewatch.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    flatten_lists,
    slice_by_bytes,
    split_words,
)
from gaugewatch.llm.boosting import Forest, fit_forest
from gaugewatch.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from gaugewatch.llm.expressions import TEXT
from gaugewatch.schema import DEFAULT_SEED

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
THRESHOLD = 0.5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is a ratio of counts: (numerator, denominator, monotonic constraint), where 0 means unconstrained.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words", 0),
    "symbols_per_word": ("n_symbols", "n_words", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", -1),
    "upper_case_word_share": ("n_upper_words", "n_words", -1),
    "exclamations_per_word": ("n_exclamations", "n_words", -1),
    "letter_share": ("n_letters", "word_chars", 1),
    "digit_share": ("n_digits", "word_chars", 0),
    "short_word_share": ("n_short_words", "n_words", 0),
    "words_per_line": ("n_words", "n_lines", 0),
}

_SYMBOLS = b"#*$%&|<>"
_SHORT_WORD_LENGTH = 3
_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        "base_failed boolean, quality double, kept boolean",
    ]
)


def _factorise_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(first, second)`` pair as a dense integer code."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_trigram_mask(
    word_codes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within their text."""
    text_word_codes = _factorise_pairs(text_indices, word_codes)
    trigrams = _factorise_pairs(
        _factorise_pairs(text_word_codes[:-1], text_word_codes[1:])[:-1],
        text_word_codes[2:],
    )
    # A trigram that crosses a text boundary contains codes from both texts, so it is always unique.
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(word_codes), bool)
    mask[starts] = mask[starts + 1] = mask[starts + 2] = True
    return mask


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts for each text. Word-level statistics are computed once per distinct word."""
    words, text_indices = split_words(texts)
    word_codes = words.indices.to_numpy()
    vocabulary = words.dictionary
    data, offsets = flatten_bytes(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values[word_codes], len(texts)).astype(
            np.int64
        )

    def count_chars(characters: bytes) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(np.isin(data, list(characters), kind="table"))[offsets]
        )

    lines, line_text_indices = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_text_indices = line_text_indices[has_word]
    line_codes = _factorise_pairs(
        line_text_indices, lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(count_chars(_SYMBOLS)),
        "n_dup_lines": np.bincount(
            line_text_indices[is_duplicate], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            text_indices[_repeated_trigram_mask(word_codes, text_indices)],
            minlength=len(texts),
        ),
        "n_lines": np.bincount(line_text_indices, minlength=len(texts)),
        "n_upper_words": sum_per_text(
            pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False) & (lengths > 1)
        ),
        "n_exclamations": sum_per_text(count_chars(b"!")),
        "n_letters": sum_per_text(
            lengths - count_chars(bytes(c for c in range(128) if not chr(c).isalpha()))
        ),
        "n_digits": sum_per_text(count_chars(b"0123456789")),
        "n_short_words": sum_per_text(lengths <= _SHORT_WORD_LENGTH),
    }


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build the ``FEATURES`` matrix, one row per text. A ratio with a zero denominator is 0."""
    return np.column_stack(
        [
            counts[num] / np.maximum(counts[denom], 1)
            for num, denom, _ in FEATURES.values()
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Fit the model on a seeded sample of at most ``max_examples`` documents labelled good (1) or bad (0).

    Features are computed on the executors, and the trees are trained on the driver using ten features per example.
    With no training examples, the model rejects nothing.
    """

    @arrow_udf("array<double>")
    def featurise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.array(
                    list(features(compute_text_statistics(texts[row_slice]))),
                    pa.list_(pa.float64()),
                )

    examples = sample_labelled_texts(docs, labels, label_col, max_examples, seed)
    featurised = examples.select(
        "label", featurise("text").alias("row"), *named_columns(key="xxhash64(text)")
    )
    table = featurised.toArrow().sort_by("key")
    feature_matrix = pc.list_flatten(table["row"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_forest(
        feature_matrix,
        table["label"].to_numpy(),
        [constraint for *_, constraint in FEATURES.values()],
    )


def score_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``COUNT_COLUMNS``, ``base_failed``, ``quality`` (0 to 1) and ``kept``, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in repeated trigrams. A text fails the base rules if it has fewer than 50 words (including null or empty
    text) or if more than half of its words are in repeated trigrams. A document is kept if it passes the base rules
    and its quality is at least ``threshold``. Duplicate rows and other columns pass through. Empty input returns
    no rows.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                counts = compute_text_statistics(texts[row_slice])
                n_words = counts["n_words"]
                quality = forest.predict(features(counts))
                failed = (n_words < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
                )
                result = {
                    "base_failed": failed,
                    "quality": quality,
                    "kept": ~failed & (quality >= threshold),
                }
                yield pa.record_batch(
                    {name: counts[name] for name in COUNT_COLUMNS} | result
                ).to_struct_array()

    result_cols = score_texts.returnType.names
    passthrough_cols = [
        ident(name) for name in docs.columns if name.lower() not in result_cols
    ]
    scored = docs.select(
        struct(*passthrough_cols).alias("document"),
        score_texts(expr(TEXT)).alias("verdict"),
    )
    return scored.select("document.*", "verdict.*")


def drop_low_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that pass the quality filter, with their columns unchanged."""
    scored = score_quality(
        docs.selectExpr("text", "struct(*) AS document"), forest, threshold
    )
    return scored.filter("kept").select("document.*")
