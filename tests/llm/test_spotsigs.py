"""Test SpotSigs signatures and matching against a pure-Python reference implementation."""

import random
from itertools import combinations

import pytest
import regex

from gaugewatch.frames import materialise, create_small_df
from gaugewatch.llm import spotsigs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    is_native,
    get_physical_plan,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import compute_expected_components


def compute_expected_signatures(
    text: str | None, length: int = 3, distance: int = 1
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chains(starts) -> set:
        candidates = (
            (
                words[pos],
                [word for word in words[pos + 1 :] if word not in spotsigs.ANCHORS],
            )
            for pos in starts
        )
        return {
            (word, *rest[distance - 1 :: distance][:length])
            for word, rest in candidates
            if rest or word not in spotsigs.ANCHORS
        }

    anchored_chains = build_chains(
        pos for pos, word in enumerate(words) if word in spotsigs.ANCHORS
    )
    return frozenset(
        anchored_chains
        or build_chains(
            pos for pos, word in enumerate(words) if word not in spotsigs.ANCHORS
        )
        or {text or ""}
    )


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    generator = TextGenerator(15)
    base = generator.prose(300)
    boilerplate = generator.prose(30)
    near_duplicates = [
        generator.edited(base, 2 * n)[: len(base) - 40 * n] for n in range(12)
    ]
    boilerplate_texts = [boilerplate + generator.prose(20 + 5 * n) for n in range(25)]
    return [
        *near_duplicates,
        *boilerplate_texts,
        base,
        f"Home | News | {base.upper()}",
        "menu one two",
        "the cat",
        "cat the",
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("length, distance", [(3, 1), (2, 2)])
def test_signature_set_sizes_and_overlaps_match_reference(
    spark, texts, length, distance
):
    docs = with_clashing_columns(
        documents(spark, texts), "words", "word", "i", "signatures"
    )
    signatures_df = spotsigs.with_signatures(
        docs, chain_length=length, distance=distance
    )
    assert sorted(signatures_df.columns) == sorted(docs.columns)
    actual = {row.doc_id: frozenset(row.signatures) for row in signatures_df.collect()}
    expected = [compute_expected_signatures(text, length, distance) for text in texts]
    assert [len(actual[n]) for n in range(len(texts))] == list(map(len, expected))
    assert all(
        len(actual[a] & actual[b]) == len(expected[a] & expected[b])
        for a, b in combinations(range(len(texts)), 2)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_pruning_preserves_all_matching_pairs(spark, texts, threshold):
    signature_sets = [compute_expected_signatures(text) for text in texts]
    signatures_df = spotsigs.with_signatures(documents(spark, texts))
    matches = spotsigs.match_signatures(
        signatures_df.union(signatures_df.limit(3)), threshold
    )
    assert sorted(matches.members.collect()) == [
        (n, signature_sets.index(signatures))
        for n, signatures in enumerate(signature_sets)
    ]
    representative_ids = sorted(
        {signature_sets.index(signatures) for signatures in signature_sets}
    )
    expected = [
        (a, b, jaccard(signature_sets[a], signature_sets[b]))
        for a, b in combinations(representative_ids, 2)
    ]
    assert (
        sorted(matches.pairs.collect())
        == [pair for pair in expected if pair[2] >= threshold]
        != []
    )
    assert is_native(matches.pairs)


def test_tiled_self_join_finds_all_near_duplicates_with_bounded_tile_size(spark):
    near_duplicates_df = spark.range(60).selectExpr(
        "id AS doc_id", "array_append(sequence(1L, 20L), 100 + id) AS signatures"
    )
    pairs = spotsigs.match_signatures(near_duplicates_df, block_sets=8).pairs
    assert sorted(pairs.collect()) == [
        (a, b, 20 / 22) for a, b in combinations(range(60), 2)
    ]
    postings = spark.range(60).selectExpr(
        "id", "21 AS size", "7L AS signature", "0L AS part"
    )
    for join_side in spotsigs._tile_for_self_join(postings, 8):
        tile_sizes = dict(join_side.groupBy("tile").count().collect())
        assert len(tile_sizes) == 64 and max(tile_sizes.values()) <= 16


def test_connected_components_match_brute_force_reference(spark):
    rng = random.Random(3)
    signature_sets = [frozenset(range(100 * n, 100 * n + 5 + 6 * n)) for n in range(8)]
    while len(signature_sets) < 400:
        parent = sorted(rng.choice(signature_sets))
        shared_signatures = rng.sample(parent, max(len(parent) - rng.randrange(6), 1))
        signature_sets.append(
            frozenset(
                shared_signatures + rng.sample(range(1000, 1040), rng.randrange(6))
            )
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(signature_sets)), 2)
        if jaccard(signature_sets[a], signature_sets[b]) >= 0.8
    ]
    signatures_df = create_small_df(
        spark,
        enumerate(map(sorted, signature_sets)),
        "doc_id bigint, signatures array<bigint>",
    )
    components = spotsigs.find_signature_components(signatures_df, block_sets=4)
    assert dict(components.collect()) == compute_expected_components(
        range(len(signature_sets)), edges
    )
    assert is_native(components)


def test_similarity_is_null_when_size_ratio_is_below_threshold(spark):
    pairs = (
        spark.range(1, 13)
        .selectExpr("sequence(1L, 10L) AS a", "sequence(1L, id) AS b")
        .orderBy("id")
    )
    actual = [
        row[0] for row in pairs.selectExpr(spotsigs.likeness("a", "b", 0.8)).collect()
    ]
    assert actual == [None] * 7 + [0.8, 0.9, 1.0, 10 / 11, 10 / 12]


def test_long_text_is_processed_without_truncation_or_shuffle(spark):
    text = TextGenerator(16).prose(100_000)
    signatures_df = spotsigs.with_signatures(
        materialise(documents(spark, [text, f"{text} the very last words"]))
    )
    assert (
        signatures_df.selectExpr(spotsigs.fingerprint("signatures")).distinct().count()
        == 2
    )
    assert is_native(signatures_df) and "Exchange" not in get_physical_plan(
        signatures_df
    )


def test_empty_input_returns_no_matches(spark):
    matches = spotsigs.match_signatures(spotsigs.with_signatures(documents(spark, [])))
    assert matches.members.collect() == matches.pairs.collect() == []
    assert (
        spotsigs.find_signature_components(
            spotsigs.with_signatures(documents(spark, []))
        ).collect()
        == []
    )
