"""Tests for source mixing against a reference water-filling implementation."""

import random
from collections import Counter

import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    is_native,
    with_clashing_columns,
    words,
)


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        remaining = budget * sum(sizes.values()) - sum(
            targets[source] for source in sizes if source not in uncapped
        )
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def assert_follows_targets(
    rows, weights: dict | None = None, budget: float = 1.5, max_epochs: float = 2
) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        weights or {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted_sources)},
        budget,
        max_epochs,
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(21)
    names = ["hot", "B", "a", "é", "\U0001f600", "～", "", None]
    sources = [
        *rng.choices(names, [40, 10, 9, 8, 3, 2, 1, 5], k=1500),
        *["odd"] * len(EDGE_CASE_TEXTS),
        "wordless",
    ]
    return [
        *("w " * int(rng.paretovariate(1.5) * 5) for _ in range(1500)),
        *EDGE_CASE_TEXTS,
        None,
    ], sources


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_sources_reach_targets_and_output_matches_mix_plan(
    spark, corpus, broadcast_bytes
):
    docs = with_clashing_columns(
        documents(spark, *corpus), "size", "draw", "copies", "weight"
    )
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)))
    report_df = mixing.describe_mix(mix, broadcast_bytes)
    mixed_df = mixing.apply_mix(docs.repartition(5), mix, broadcast_bytes)
    rows = report_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        n: len(words(text)) for n, text in enumerate(corpus[0])
    }
    assert_follows_targets(rows)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )
    assert mixed_df.columns == docs.columns
    assert is_native(report_df) and is_native(mixed_df)


@pytest.mark.parametrize("budget, max_epochs", [(0.3, 1), (9, 2.5)])
def test_unlisted_sources_are_excluded_and_epoch_caps_override_budget(
    spark, corpus, budget, max_epochs
):
    weights = {"hot": 1.0, "a": 5.0, None: 0.5, "B": 0.0, "é": None, "absent": 3.0}
    weights_df = create_small_df(spark, weights.items(), "source string, weight double")
    mix = mixing.plan_mix(documents(spark, *corpus), weights_df, budget, max_epochs)
    assert_follows_targets(
        mixing.describe_mix(mix).collect(), weights, budget, max_epochs
    )


def test_seed_determines_sample_and_duplicate_rows_get_equal_copy_counts(spark):
    docs = documents(spark, ["w w"] * 200, ["s"] * 200)

    def get_copy_counts(df, seed: int) -> list:
        mix = mixing.plan_mix(df, mixing.assign_cyclic_weights(df, [1]), seed=seed)
        return sorted(mixing.describe_mix(mix).select("doc_id", "copies").collect())

    baseline = get_copy_counts(docs, 1)
    assert Counter(row.copies for row in baseline) == {1: 100, 2: 100}
    assert get_copy_counts(docs.union(docs).repartition(7), 1) == sorted(baseline * 2)
    assert get_copy_counts(docs, 2) != baseline
    assert get_copy_counts(docs.limit(0), 1) == []


def test_mix_sources_reaches_targets_on_realistic_documents(spark, tables):
    assert_follows_targets(queries.mix_sources(spark, tables).collect())


def test_multi_megabyte_text_is_counted_without_truncation(spark):
    docs = documents(spark, ["word " * 1_000_000, "two words"], ["s", "s"])
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1]), budget=2)
    assert sorted(mixing.describe_mix(mix).select("size", "taken").collect()) == [
        (2, 4),
        (1_000_000, 2_000_000),
    ]
