"""Tests for the toxicity and quality classifiers: held-out accuracy, brute-force statistics and edge cases."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugewatch.llm import quality, queries, toxicity
from gaugewatch.llm.boosting import fit_forest
from gaugewatch.llm.examples import sample_labelled_texts
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    junk,
    labels,
    with_clashing_columns,
    words,
)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    generator = TextGenerator(2)
    texts = [
        generator.edited(generator.prose(120), 3 * (n % 6 == 0), INSULTS)
        for n in range(600)
    ]
    return toxicity.fit_toxicity(
        documents(spark, texts),
        labels(spark, "toxic", [int(n % 6 == 0) for n in range(600)]),
    )


def test_classifies_unseen_toxic_and_clean_texts(spark, toxicity_model):
    generator = TextGenerator(3)
    clean = [generator.prose(150) for _ in range(40)]
    long_text = generator.prose(200_000)
    toxic = [
        generator.edited(text, 3, ["ZORBLAKS", "grumphy", "snivving"]) for text in clean
    ]
    texts = [
        *clean,
        *EDGE_CASE_TEXTS,
        long_text,
        *toxic,
        f"{long_text} zorblak grumpher snivv",
    ]
    docs = with_clashing_columns(documents(spark, texts), "toxicity")
    scored = sorted(
        toxicity.score_toxicity(docs, toxicity_model)
        .select("doc_id", "toxicity", "is_toxic")
        .collect()
    )
    n_clean = len(clean) + len(EDGE_CASE_TEXTS) + 1
    predictions = [row.is_toxic for row in scored]
    assert not any(predictions[:n_clean])
    assert np.mean(predictions[n_clean:]) >= 0.9 and predictions[-1]
    assert all(0 <= row.toxicity <= 1 for row in scored)
    filtered_df = toxicity.drop_toxic(docs.union(docs), toxicity_model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        2 * predictions.count(False),
    )


def compute_expected_ngrams(text: str) -> Counter:
    padded = [f" {word} " for word in re.split(r"[\s,.!]+", text.lower()) if word]
    return Counter(
        w[i : i + n]
        for w in padded
        for n in toxicity.NGRAM_SIZES
        for i in range(len(w) - n + 1)
    )


def test_ngrams_respect_word_boundaries_and_count_once_across_chunks():
    texts = [
        "Ab,  c!",
        "",
        "ab c",
        "a*c 😀😀",
        "abcd " * 60_000,
        TextGenerator(4).prose(30_000),
    ]
    rows, ids, counts = toxicity._count_ngrams(
        toxicity._hash_ngrams(*toxicity._to_code_points(pa.array(texts)))
    )
    assert ids[rows == 0].tolist() == ids[rows == 2].tolist()
    for index, text in enumerate(texts[:-1]):
        assert sorted(counts[rows == index]) == sorted(
            compute_expected_ngrams(text).values()
        )
    assert counts[rows == 5].sum() == compute_expected_ngrams(texts[5]).total()
    unbatched = toxicity._count_ngrams(
        toxicity._hash_ngrams(*toxicity._to_code_points(pa.array(texts[5:])))
    )
    assert (ids[rows == 5].tolist(), counts[rows == 5].tolist()) == (
        unbatched.columns.tolist(),
        unbatched.counts.tolist(),
    )


def test_ngram_selection_compares_class_rates_and_requires_multiple_texts():
    counts = np.array([[9000, 0, 0, 900, 100], [860, 40, toxicity.MAX_COUNT, 96, 0]])
    buckets, ratios = toxicity._select_discriminative_ngrams(
        counts, toxicity.MIN_EVIDENCE, toxicity.MAX_COUNT
    )
    assert buckets.tolist() == [1, 4]
    assert ratios[0] > 5 and ratios[1] < -4
    assert toxicity._select_discriminative_ngrams(counts, 0, None)[0].tolist() == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert (
        len(toxicity._select_discriminative_ngrams(np.tile(counts, 50_000), 10, 4)[0])
        == 100_000
    )


def test_logistic_regression_converges():
    rng = np.random.default_rng(5)
    features = (rng.random((300, 12)) < 0.3) * rng.normal(size=(300, 12))
    targets = (rng.random(300) < 0.2 + 0.6 * (features[:, 0] > 0)).astype(int)
    (rows, columns), sample_weights = np.nonzero(features), 1.0 + 2 * targets
    *weights, bias = toxicity._fit_logistic(
        rows, columns, features[rows, columns], 12, targets, sample_weights
    )
    errors = sample_weights * (1 / (1 + np.exp(-features @ weights - bias)) - targets)
    np.testing.assert_allclose(
        features.T @ errors + toxicity.REGULARIZATION * np.array(weights), 0, atol=0.05
    )


def test_training_examples_are_sampled_to_entry_limit(spark):
    vectors = spark.range(1000).selectExpr("id AS key", "sequence(1, 50) AS columns")
    assert len(toxicity._within(vectors, 50_000, 1)) == 1000
    assert len(toxicity._within(vectors, 10_000, 1)) == pytest.approx(200, abs=40)


def compute_expected_bucket(ngram: str) -> int:
    hash_value = 0
    for character in ngram:
        hash_value = (
            (hash_value ^ hash_value >> 32 ^ ord(character) + 1)
            * 0x9E3779B97F4A7C15
            % 2**64
        )
    return hash_value >> 43


def test_toxicity_score_matches_reference_max_passage_score(spark, toxicity_model):
    generator = TextGenerator(6)
    texts = [
        "",
        *(
            generator.edited(generator.prose(size), size % 4, INSULTS)
            for size in (4, 41, 150, 803, 2502)
        ),
    ]
    weights = dict(
        zip(
            toxicity_model.buckets.tolist(),
            toxicity_model.ratios * toxicity_model.weights,
        )
    )

    def compute_expected_score(text: str) -> float:
        normalized = re.sub(r"[\s,.]", " ", f" {text} ")
        margins = []
        for start in range(0, len(normalized), toxicity.PASSAGE_CHARS):
            spans = (
                (i, n)
                for i in range(start, start + toxicity.PASSAGE_CHARS)
                for n in toxicity.NGRAM_SIZES
            )
            ngrams = (
                normalized[i : i + n] for i, n in spans if i + n <= len(normalized)
            )
            counts = Counter(
                compute_expected_bucket(ngram)
                for ngram in ngrams
                if " " not in ngram[1:-1]
            )
            margins.append(
                sum(
                    np.log2(1 + n) * weights.get(bucket, 0)
                    for bucket, n in counts.items()
                )
            )
        return 1 / (1 + np.exp(-max(margins) - toxicity_model.bias))

    scored = toxicity.score_toxicity(documents(spark, texts), toxicity_model).select(
        "doc_id", "toxicity"
    )
    assert dict(scored.collect()) == pytest.approx(
        dict(enumerate(map(compute_expected_score, texts)))
    )


def test_examples_without_words_fit_only_the_bias(spark):
    docs = documents(spark, ["", "!", "?", None])
    model = toxicity.fit_toxicity(docs, labels(spark, "toxic", [0, 0, 1, 0]))
    assert toxicity.drop_toxic(docs, model).count() == 4


@pytest.mark.parametrize("values", [[], [0, 0, None], [1, 1, 7]])
def test_drop_toxic_keeps_all_rows_when_a_label_class_is_missing(spark, values):
    docs = documents(spark, ["one", None, "three"])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.fit_toxicity(docs, labels(spark, "toxic", values))
        ).count()
        == 3
    )


def test_labelled_sample_is_capped_and_deduplicated(spark):
    docs = documents(spark, ["same"] * 5 + list("abcdef"))
    labels_df = labels(spark, "y", [1, 1, 1, 0, 0, 0, 0, 0, None, 2])
    assert sorted(sample_labelled_texts(docs, labels_df, "y", 100, 1).collect()) == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
        ("same", 1),
    ]
    assert sample_labelled_texts(docs, labels_df, "y", 2, 1).count() <= 2


def test_held_out_toxicity_labels_are_predicted_and_excluded_from_training(
    spark, tables
):
    labels_df = queries.table(spark, tables, "labels")
    scored = (
        queries.score_document_toxicity(spark, tables)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    toxic_scores, clean_scores = (
        scored.score[scored.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (scored.predicted == scored.toxic).mean() > 0.93
    assert queries.read_training_labels(
        spark, tables
    ).count() == labels_df.count() - len(scored)


def counts_by_hand(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("ab é#\n\r\x0b\x1c ", max_size=40), min_size=1))
def test_text_statistics_match_reference(texts):
    counts = quality.compute_text_statistics(pa.array(texts))
    assert list(zip(*(counts[name] for name in quality.COUNT_COLUMNS))) == list(
        map(counts_by_hand, texts)
    )


def test_quality_model_rejects_unseen_junk_and_base_rules_take_precedence(spark):
    generator = TextGenerator(6)
    train_texts = [
        junk(generator, n) if n < 45 else generator.prose(60 + n) for n in range(200)
    ]
    forest = quality.fit_quality_model(
        documents(spark, train_texts),
        labels(spark, "quality", [int(n >= 45) for n in range(200)]),
    )
    good_texts = [generator.prose(n) for n in (50, 80, 500, 200_000)]
    texts = [
        *good_texts,
        generator.prose(49),
        generator.prose(30) * 2,
        *(junk(generator, n) for n in range(9)),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(documents(spark, texts), "kept", "N_WORDS", "verdict")
    scored = quality.score_quality(docs, forest).orderBy("doc_id").collect()
    for row, text in zip(scored, texts, strict=True):
        counts = counts_by_hand(text)
        assert tuple(row[name] for name in quality.COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert (row.kept, row.verdict) == (text in good_texts, "extra")
    filtered_df = quality.drop_low_quality(docs.union(docs), forest)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        2 * len(good_texts),
    )


def test_only_base_rules_apply_without_labels(spark):
    docs = documents(spark, [junk(TextGenerator(7), 1), None])
    forest = quality.fit_quality_model(docs, labels(spark, "quality", []))
    assert [row.doc_id for row in quality.drop_low_quality(docs, forest).collect()] == [
        0
    ]
    assert quality.score_quality(docs.limit(0), forest).collect() == []


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(8)
    features = rng.random((3000, 3))
    x, y, z = features.T
    targets = (
        np.sin(9 * x) + 2 * x - np.cos(7 * y) - 2 * y + 2 * (abs(z - 0.5) < 0.2) > 1
    )
    constrained, unconstrained = (
        fit_forest(features, targets.astype(int), constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    test_features = rng.uniform(-0.2, 1.2, (5000, 3))
    for step in ([0.07, 0, 0], [0, -0.07, 0]):
        assert (
            constrained.predict(test_features + step)
            >= constrained.predict(test_features) - 1e-12
        ).all()
        assert (
            unconstrained.predict(test_features + step)
            < unconstrained.predict(test_features) - 0.1
        ).any()
    assert ((unconstrained.predict(features) > 0.5) == targets).mean() > 0.95
    assert ((constrained.predict(features) > 0.5) == targets).mean() > 0.8


def test_forest_predictions_match_recursive_tree_traversal():
    features = np.random.default_rng(8).integers(0, 9, (400, 3)).astype(float)
    forest = fit_forest(
        features,
        (features[:, 0] * features[:, 1] > 3 * features[:, 2]).astype(int),
        [1, 0, -1],
    )

    def traverse(node: int, row: np.ndarray) -> float:
        if forest.left[node] == node:
            return forest.value[node]
        return traverse(
            forest.left[node]
            + (0 if row[forest.feature[node]] <= forest.threshold[node] else 1),
            row,
        )

    test_features = features[:60] + 0.5 * (np.arange(60) % 2)[:, None]
    margins = np.array(
        [
            forest.bias + sum(traverse(root, row) for root in forest.roots)
            for row in test_features
        ]
    )
    np.testing.assert_allclose(
        forest.predict(test_features), 1 / (1 + np.exp(-margins))
    )


def test_held_out_quality_labels_are_predicted(spark, tables):
    held_out = queries.table(spark, tables, "labels").where(queries.HELD_OUT)
    labels_df = held_out.selectExpr("doc_id", "quality = 1 AS is_good")
    scored = (
        queries.judge_document_quality(spark, tables)
        .join(labels_df, "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert (scored.kept == scored.is_good).mean() > 0.97
    assert not scored.kept.all()
