import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.llm import queries, substrings
from gaugewatch.llm.count_min import CountMin
from gaugewatch.llm.substrings import SubstringDedupConfig, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    get_physical_plan,
    with_clashing_columns,
    words,
)

MAX_INT64 = 2**63 - 1


def compute_expected_removals(rows: list[tuple], window_size: int) -> list[set[int]]:
    """Return the word positions to remove for each ``(doc_id, text)`` row."""
    windows = [
        [
            " ".join(w[pos : pos + window_size])
            for pos in range(len(w) - window_size + 1)
        ]
        for w in (words(t) for _, t in rows)
    ]
    ids = [MAX_INT64 if doc_id is None else doc_id for doc_id, _ in rows]
    min_id_by_window = {}
    for doc_id, doc_windows in zip(ids, windows):
        for window in doc_windows:
            min_id_by_window[window] = min(
                doc_id, min_id_by_window.get(window, MAX_INT64)
            )
    return [
        {
            pos + offset
            for pos, window in enumerate(doc_windows)
            if min_id_by_window[window] < doc_id
            for offset in range(window_size)
        }
        for doc_id, doc_windows in zip(ids, windows)
    ]


def assert_removals_match_reference(docs, settings: SubstringDedupConfig) -> list:
    rows = docs.select("doc_id", "text").collect()
    expected = Counter(
        (
            doc_id,
            len(words(text)),
            tuple(w for pos, w in enumerate(words(text)) if pos not in removed),
            tuple(sorted(removed)),
        )
        for (doc_id, text), removed in zip(
            rows, compute_expected_removals(rows, settings.window_words)
        )
    )
    actual = remove_repeated_passages(docs, settings).collect()
    removed_positions = [
        tuple(
            pos for start, length in row.removed for pos in range(start, start + length)
        )
        for row in actual
    ]
    assert (
        Counter(
            (r.doc_id, r.n_words, tuple(words(r.text)), removed)
            for r, removed in zip(actual, removed_positions)
        )
        == expected
    )
    assert [row.n_removed for row in actual] == list(map(len, removed_positions))
    return actual


def test_query_matches_reference_on_full_table(spark, tables):
    rows = queries.table(spark, tables, "documents").select("doc_id", "text").collect()
    expected = []
    for (doc_id, text), removed in zip(rows, compute_expected_removals(rows, 50)):
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words(text)) if pos not in removed
        )
        expected.append(
            (
                doc_id,
                len(words(text)),
                len(removed),
                hashlib.sha256(deduplicated_text.encode()).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, queries.cut_repeated_passages(spark, tables).collect())
    ) == sorted(expected)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


@pytest.mark.parametrize(
    "settings",
    [
        SubstringDedupConfig(1),
        SubstringDedupConfig(4, block_bytes=500, stripe_cells=900),
        SubstringDedupConfig(7, cells_per_window=0.01),
    ],
    ids=["single words", "many blocks and stripes", "a sketch that is full"],
)
def test_removals_match_reference_for_overlapping_small_vocabulary_texts(
    spark, settings
):
    rng = random.Random(1)
    separators = [" ", " ", "\n", " \t\r\x0b\x0c"]
    texts = [
        "".join(
            rng.choice("abé") + rng.choice(separators) for _ in range(rng.randrange(25))
        )
        for _ in range(150)
    ]
    assert_removals_match_reference(documents(spark, texts), settings)


def test_handles_edge_case_texts_ids_and_clashing_columns(spark):
    ids = [None, None, -(2**63), 5, 5, 2**62, 2**62 + 1]
    rows = [(doc_id, text) for doc_id in ids for text in EDGE_CASE_TEXTS] + [
        (9, "p q r s"),
        (9, "p q r t"),
        (None, "x y z"),
    ]
    docs = with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string"),
        "block",
        "n_rows",
        "removed",
    )
    assert len(assert_removals_match_reference(docs, SubstringDedupConfig(3))) == len(
        rows
    )


def test_removes_only_duplicate_span_and_keeps_it_in_first_document(spark):
    texts = [
        "a b c\na b c",
        " keep\tthis a  b\nc and\n\nthis ",
        "a b",
        "c x A b c",
        "keep this a b",
    ]
    actual = sorted(
        remove_repeated_passages(
            documents(spark, texts), SubstringDedupConfig(3)
        ).collect()
    )
    assert [row.text for row in actual] == [
        texts[0],
        " keep\tthis  and\n\nthis ",
        "a b",
        "c x A b c",
        "",
    ]
    assert [list(map(tuple, row.removed)) for row in actual] == [
        [],
        [(2, 3)],
        [],
        [],
        [(0, 4)],
    ]


def test_removes_duplicate_passage_from_multi_megabyte_text(spark):
    generator = TextGenerator(2)
    passage = generator.prose(60)
    long_text = generator.prose(400_000)
    actual = sorted(
        remove_repeated_passages(
            documents(spark, [passage, long_text + passage, long_text])
        )
        .drop("text")
        .collect()
    )
    assert [(row.n_words, row.n_removed) for row in actual] == [
        (60, 0),
        (400_060, 60),
        (400_000, 400_000),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["too short", "too short"]])
def test_handles_input_with_no_complete_window(spark, texts):
    assert len(
        assert_removals_match_reference(documents(spark, texts), SubstringDedupConfig())
    ) == len(texts)


def test_candidate_windows_are_filtered_to_repeats_and_deduplicated_per_block(spark):
    generator = TextGenerator(3)
    shared_passage = generator.prose(50)
    docs = documents(
        spark, [f"{generator.prose(149)} end{n} {shared_passage}" for n in range(600)]
    )
    _, candidates = substrings._find_candidate_windows(docs, SubstringDedupConfig())
    n_candidates, n_blocks = candidates.selectExpr(
        "sum(size(doc_ids))", "count(DISTINCT block)"
    ).first()
    assert n_blocks <= n_candidates < 0.01 * 600 * 150


def test_texts_are_shuffled_once_without_broadcast(spark, tables):
    result = queries.cut_repeated_passages(spark, tables)
    result.collect()
    plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "counter",
    [CountMin.sized_for(30_000, 8), CountMin(50), CountMin(1 << 40, 3, 1 << 30)],
)
def test_merged_sketch_matches_locally_computed_sketch(spark, counter):
    rng = np.random.default_rng(4)
    n_keys = 30_000 if counter.depth == 2 else 30
    keys = rng.integers(0, 2**64, (10 * n_keys, 2), np.uint64)[
        rng.integers(0, 10 * n_keys, n_keys)
    ]
    blocks = np.array_split(keys, 5)
    partial_sketches = pa.concat_tables(
        counter.sketch(block_id, block) for block_id, block in enumerate(blocks)
    )
    merged_cells = counter.merge(spark.createDataFrame(partial_sketches)).toArrow()
    actual = []
    for block_id, block in enumerate(blocks):
        block_cells = merged_cells.filter(merged_cells["block"].to_numpy() == block_id)
        actual += np.isin(
            np.arange(len(block)),
            counter.may_repeat(block, counter.full_cells(block_cells)),
        ).tolist()

    def count_occurrences(values: np.ndarray) -> np.ndarray:
        _, codes, totals = np.unique(values, return_inverse=True, return_counts=True)
        return totals[codes]

    estimates = np.min(
        [count_occurrences(counter._cells(keys, row)) for row in range(counter.depth)],
        axis=0,
    )
    assert actual == (estimates > 1).tolist()
    assert (estimates >= count_occurrences(keys[:, 0])).all()
