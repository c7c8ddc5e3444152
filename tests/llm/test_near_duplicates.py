"""Tests for weighted MinHash against exact pairwise weighted Jaccard similarity."""

import math
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.llm import near_duplicates, queries, weighted_minhash
from gaugewatch.llm.components import connected_components
from gaugewatch.llm.near_duplicates import (
    Settings,
    drop_near_duplicates,
    duplicate_classes,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
    words,
)


def compute_expected_similarities(
    texts: list[str | None], smoothing: float
) -> dict[tuple[int, int], float]:
    counts = {}
    for text in {text or "" for text in texts}:
        tokens = words(text.lower())
        counts[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
    doc_freqs = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    idf = {
        shingle: math.log1p(1 / (n / len(counts) + smoothing))
        for shingle, n in doc_freqs.items()
    }
    vectors = [
        {s: (1 + math.log(n)) * idf[s] for s, n in counts[text or ""].items()}
        for text in texts
    ]
    totals = [sum(vector.values()) for vector in vectors]
    similarities = {}
    for (a, left), (b, right) in combinations(enumerate(vectors), 2):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        similarities[a, b] = intersection / (totals[a] + totals[b] - intersection)
    return similarities


def compute_expected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return clusters of varying similarity, a chain with dissimilar ends, duplicates, and texts sharing only a passage."""
    generator = TextGenerator(9)
    base = generator.prose(400)
    passage = generator.prose(60)
    chain = [generator.prose(400)]
    for _ in range(12):
        chain.append(generator.edited(chain[-1], 4))
    outlier = generator.edited(base, 12)
    variants = [generator.edited(base, n % 7) for n in range(50)] + [
        generator.edited(outlier, 1) for _ in range(5)
    ]
    overlapping = [generator.prose(80) + passage for _ in range(30)]
    corpus = [
        *variants,
        *chain,
        *overlapping,
        *[base.upper()] * 20,
        *(generator.prose(100) for _ in range(150)),
        *EDGE_CASE_TEXTS,
    ]
    generator.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_classes_match_connected_components_of_similar_pairs(spark, texts, block_bytes):
    settings = Settings(block_bytes=block_bytes)
    exact = compute_expected_similarities(texts, settings.smoothing)
    result = find_near_duplicates(
        with_clashing_columns(documents(spark, texts), "digest", "class_id"), settings
    )
    classes = duplicate_classes(result).collect()
    # Frequencies are counted per hash bucket, so a similarity may differ in the third decimal place.
    strict, loose = (
        compute_expected_components(
            range(len(texts)), [p for p in exact if exact[p] >= t]
        )
        for t in (0.805, 0.795)
    )
    by_id = {row.doc_id: row.class_id for row in classes}
    assert len(classes) == len(texts)
    assert all(
        by_id[n] == by_id[strict[n]] and loose[n] == loose[by_id[n]]
        for n in range(len(texts))
    )
    assert {row.doc_id for row in classes if row.keep} == {
        min(n for n in by_id if by_id[n] == c) for c in by_id.values()
    }
    assert len(set(strict.values())) < len(texts) - 60
    for a, b, similarity in result.links.collect():
        assert similarity == pytest.approx(exact[min(a, b), max(a, b)], abs=0.005)


def test_members_not_matching_their_pivot_are_compared_with_each_other(spark):
    generator = TextGenerator(10)
    originals = [generator.prose(100) for _ in range(6)]
    texts = [
        generator.prose(100),
        *originals,
        *(generator.edited(text, 1) for text in originals),
    ]
    settings = Settings(block_bytes=1500)
    idf = np.ones(weighted_minhash.FREQUENCY_BUCKETS, np.float32)
    docs = documents(spark, texts)
    vectors = near_duplicates._build_shingle_vectors(
        docs, docs, spark.sparkContext.broadcast(idf), settings
    )
    neighbours = spark.range(1, 13).selectExpr(
        "0L AS pivot", "id AS doc_id", "800L AS n_bytes", "9600L AS all_bytes"
    )
    pivot_links = near_duplicates._link_to_pivots(neighbours, vectors, settings)
    links = near_duplicates._link_unmatched_members(
        neighbours, pivot_links, vectors, settings
    ).collect()
    assert pivot_links.isEmpty()
    assert {frozenset((link.a, link.b)) for link in links} == {
        frozenset((n, n + 6)) for n in range(1, 7)
    }


def test_avoids_all_pairs_comparison_for_texts_just_below_threshold(spark, monkeypatch):
    """Texts share a template; a pair reaches the threshold only if their suffixes start with the same word."""
    generator = TextGenerator(21)
    original_compare = near_duplicates._compare
    tile_counts = []
    template, n_texts = generator.prose(200), 3000
    suffix_starts = [
        f"open{n % 7}" if n % 3 == 0 else f"own{n}" for n in range(n_texts)
    ]
    texts = [f"{template} {word} and w{n} x y" for n, word in enumerate(suffix_starts)]

    def compare_spy(assignments_df, *args):
        tile_counts.append(
            assignments_df.selectExpr("coalesce(sum(size(tiles)), 0)").first()[0]
        )
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    classes = duplicate_classes(find_near_duplicates(documents(spark, texts)))
    assert dict(classes.drop("keep").collect()) == {
        n: suffix_starts.index(word) for n, word in enumerate(suffix_starts)
    }
    assert tile_counts[0] < 15 * n_texts and sum(tile_counts[1:]) < n_texts


def test_query_finds_similar_pairs_in_full_table(spark, tables):
    ids, texts = zip(
        *queries.table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    similar = [
        pair
        for pair, value in compute_expected_similarities(
            texts, Settings.smoothing
        ).items()
        if value >= 0.8
    ]
    classes = dict(queries.class_near_duplicates(spark, tables).drop("keep").collect())
    assert (
        np.mean(
            [
                classes[ids[a]] == classes[ids[b]]
                for a, b in similar
                if texts[a] != texts[b]
            ]
        )
        >= 0.9
    )


def test_multi_megabyte_texts_are_compared_without_truncation(spark):
    generator = TextGenerator(22)
    prefix = generator.prose(200_000)
    suffix = generator.prose(200_000)
    texts = [
        prefix + suffix,
        prefix + generator.edited(suffix, 100),
        prefix + generator.prose(200_000),
    ]
    assert sorted(
        drop_near_duplicates(documents(spark, texts)).select("doc_id").collect()
    ) == [(0,), (2,)]


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    generator = TextGenerator(11)
    text, other, null_id_text = (generator.prose(300) for _ in range(3))
    rows = [
        (5, text),
        (5, text),
        (7, generator.edited(text, 1)),
        (None, text),
        (9, other),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(3, None), (4, ""), (6, " \n")]
    docs = with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string"),
        "digest",
        "place",
        "class_id",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        (3, None),
        (5, text),
        (9, other),
        (None, null_id_text),
    ]


def test_empty_input_returns_no_classes(spark):
    assert duplicate_classes(find_near_duplicates(documents(spark, []))).collect() == []


@pytest.mark.parametrize("n_shingles", [10, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_shingles):
    rng = np.random.default_rng(12)
    shingles = np.sort(rng.integers(0, 2**64, n_shingles, np.uint64))
    left = rng.uniform(0.5, 8, n_shingles).astype(np.float32)
    right = (left * rng.choice([0.3, 1, 1, 2], n_shingles)).astype(np.float32)
    vectors = weighted_minhash.SparseVectors(
        np.tile(shingles, 2), np.append(left, right), np.arange(3) * n_shingles
    )
    exact = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    left_signature, right_signature = weighted_minhash.WeightedMinHashSampler(
        2000, seed=1
    ).sample(vectors)
    assert (left_signature == right_signature).mean() == pytest.approx(exact, abs=0.04)
    assert next(weighted_minhash.compute_weighted_jaccard(vectors, 1)) == pytest.approx(
        [1, exact]
    )


def test_lsh_bands_find_pairs_at_the_threshold():
    generator = TextGenerator(13)
    settings = replace(Settings(), seed=5)
    originals = [generator.prose(234).split() for _ in range(300)]
    texts = [
        " ".join(variant) for tokens in originals for variant in (tokens, tokens[:188])
    ]
    vectors = weighted_minhash.compute_tf_idf(
        pa.array(texts), 5, np.ones(weighted_minhash.FREQUENCY_BUCKETS, np.float32)
    )
    sampler = weighted_minhash.WeightedMinHashSampler(
        settings.n_bands * settings.band_samples, settings.seed
    )
    keys = weighted_minhash.compute_band_keys(sampler.sample(vectors), settings.n_bands)
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() >= 0.99
    assert len(np.unique(keys[::2])) == keys[::2].size


def test_connected_components_handles_long_path_hub_and_duplicate_edges(spark):
    path = np.random.default_rng(14).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 400)),
        (-1, 600),
        (600, -1),
        (7, 7),
    ]
    roots = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
