"""Predict outcomes for unreviewed pages from reviewed documents, using only DataFrame operations.

Host reputation needs outcomes for many pages per host, but few pages are reviewed, so a Naive Bayes model generalises
from the reviewers' labels. It uses only stylistic features, which transfer across languages and topics, so hosts are
not penalised for their subject matter. Each feature is binned on a log scale, and the model has one weight per bin.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gaugewatch.functions.sql import (
    array,
    with_columns_no_pushdown,
    double,
    doubles,
    ident,
    named_columns,
    text,
)
from gaugewatch.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from gaugewatch.llm.urls import visible_text_expr
from gaugewatch.schema import DEFAULT_SEED

# Each bin spans a factor of 1.41, so the bins cover ratios from 1 down to 1/46,000.
N_BINS = 32

# Smooth counts across neighbouring bins to fill the gaps left by sparse training data.
_SMOOTHING_KERNEL = np.array([1, 2, 3, 2, 1]) / 9


def _matches_per_word(pattern: str) -> str:
    return f"regexp_count(shown, {text(pattern)}) / (size(words) + 1)"


# Ratios from 0 to 1 over the visible text (``shown``) and its ``words``. None uses lines, which markup does not preserve.
FEATURES = {
    "brevity": "1 / (size(words) + 1)",
    "symbols": _matches_per_word("[#*$%&|<>]+"),
    "exclamations": _matches_per_word("!+"),
    "shouting": _matches_per_word(r"\p{Lu}{3,}+"),
    "numbers": _matches_per_word(r"\d++"),
    "repeated_triples": "(size(triples) - size(array_distinct(triples))) / (size(words) + 1)",
}


class OutcomeModel(NamedTuple):
    """Model of the log odds that a text is bad: ``bias`` plus the weight of the text's bin for each feature."""

    bias: float
    weights: tuple[tuple[float, ...], ...]


def bin_features(df: DataFrame, text_expr: str, keep_col: str) -> DataFrame:
    """Return ``keep_col`` and ``steps``, each feature's bin index over all of ``text_expr`` (null for null text)."""
    texts = with_columns_no_pushdown(
        df.select(*named_columns(kept=ident(keep_col), source=text_expr)),
        {"shown": "source"},
        ["source"],
    )
    with_words = with_columns_no_pushdown(
        texts, {"words": r"regexp_extract_all(shown, r'\S+', 0)"}
    )
    trigrams_expr = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"
    bin_exprs = (
        f"int(least(-2 * log2(least({ratio}, 1D) + 1e-9), {N_BINS - 1}))"
        for ratio in FEATURES.values()
    )
    with_trigrams = with_columns_no_pushdown(with_words, {"triples": trigrams_expr})
    binned = with_columns_no_pushdown(
        with_trigrams, {"steps": f"if(shown IS NULL, NULL, {array(bin_exprs)})"}
    )
    return binned.selectExpr(f"kept AS {ident(keep_col)}", "steps")


def fit_outcome_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> OutcomeModel | None:
    """Fit the model on a seeded sample of at most ``max_examples`` documents whose ``quality`` is 0 (bad) or 1.

    Texts are deduplicated, and null text is treated as empty. Returns None unless both classes are present.
    """
    binned = bin_features(
        sample_labelled_texts(docs, labels, "quality", max_examples, seed),
        "text",
        "label",
    )
    exploded = binned.selectExpr("label", "posexplode(steps) AS (measure, step)")
    counts = np.zeros((2, len(FEATURES), N_BINS))
    for label, feature_idx, bin_idx, count in (
        exploded.groupBy(*exploded.columns).count().collect()
    ):
        counts[label, feature_idx, bin_idx] = count
    n_bad, n_good = counts[:, 0].sum(axis=1)
    if not (n_bad and n_good):
        return None
    smoothed = np.apply_along_axis(np.convolve, 2, counts, _SMOOTHING_KERNEL, "same")
    # Add one pseudocount per bin, split by the class priors, so bins with no nearby examples get zero weight.
    p_bad, p_good = (
        class_counts / n + 1 / (n_bad + n_good)
        for class_counts, n in zip(smoothed, (n_bad, n_good))
    )
    return OutcomeModel(
        math.log(n_bad / n_good), tuple(map(tuple, np.log(p_bad / p_good).tolist()))
    )


def label_pages(pages: DataFrame, model: OutcomeModel) -> DataFrame:
    """Classify each ``url, html`` row by its visible text and return ``url, bad``, without a shuffle.

    Pages with null HTML get a null outcome, and duplicate rows are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    weight_exprs = (
        f"get({doubles(bin_weights)}, get(steps, {i}))"
        for i, bin_weights in enumerate(model.weights)
    )
    log_odds = " + ".join([double(model.bias), *weight_exprs])
    return bin_features(pages, visible_text_expr("html"), "url").select(
        "url", *named_columns(bad=f"{log_odds} > 0")
    )
