"""Test successor lookup against a sorted list, and version comparison against reference signature sets."""

import random

import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.llm import spotsigs
from gaugewatch.llm.successors import with_successors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    is_native,
    get_physical_plan,
    with_clashing_columns,
)
from tests.llm.test_spotsigs import compute_expected_signatures

TABLES = {
    "empty": [],
    "single": [(7, "only")],
    "odd": [
        (None, "no id"),
        (2**62, "a"),
        (2**62 + 1, "b"),
        (-(2**62), None),
        *enumerate(EDGE_CASE_TEXTS),
        (3, "again"),
    ],
    "many slices": [
        (n, f"text {pos % 900}")
        for pos, n in enumerate(random.Random(1).choices(range(700), k=1000))
    ],
}


@pytest.mark.parametrize("name", TABLES)
def test_pairs_each_row_with_its_successor_and_wraps_around(spark, name):
    docs = with_clashing_columns(
        create_small_df(spark, TABLES[name], "doc_id bigint, text string"),
        "is_lent",
        "next_id",
    )
    paired_df = with_successors(docs, {"next_id": "doc_id", "next_text": "text"})
    assert (
        is_native(paired_df)
        and get_physical_plan(paired_df).count("Exchange hashpartitioning") <= 1
    )
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in TABLES[name] if doc_id is not None
    )
    assert sorted(paired_df.collect()) == sorted(
        a + b for a, b in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    )


def test_version_similarity_matches_reference_jaccard(spark):
    generator = TextGenerator(2)
    base = generator.prose(400)
    texts = [
        base,
        generator.edited(base, 2),
        generator.prose(30),
        generator.prose(900),
        base,
    ]
    paired_df = spotsigs.with_successor_signatures(documents(spark, texts))
    comparison_df = spotsigs.compare_versions(
        paired_df.selectExpr("*", "left(text, 2000) AS edited_text")
    )
    rows = sorted(comparison_df.collect())
    assert is_native(comparison_df) and rows[0].fingerprint == rows[4].fingerprint
    for row, text, next_text in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        signatures = compute_expected_signatures(text)
        for name, other_signatures in (
            ("edited", compute_expected_signatures(text[:2000])),
            ("next", compute_expected_signatures(next_text)),
        ):
            similarity = len(signatures & other_signatures) / len(
                signatures | other_signatures
            )
            assert (row[f"near_{name}"], row[f"matches_{name}"]) == (
                similarity,
                similarity >= spotsigs.THRESHOLD,
            )
