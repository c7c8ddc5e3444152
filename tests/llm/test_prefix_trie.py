"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random

import pytest

from gaugewatch.llm import prefix_trie, queries
from gaugewatch.llm.prefix_trie import Settings, build_trie, with_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    small_arrow_batches,
    with_clashing_columns,
)
from tests.llm.dialogues import (
    group_by_conversation,
    sha256,
    compute_expected_trie,
    create_turns_df,
)


def generate_branching_turns(
    seed: int, n_conversations: int, max_turns: int
) -> list[tuple]:
    """Generate turn rows where each conversation extends a random prefix of an earlier one."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(n_conversations):
        parent = rng.choice(conversations)
        n_new = rng.choice([0, 1, rng.randrange(max_turns)])
        new_turns = [
            (rng.choice(["user", "a", None]), rng.choice(["", "é", ":a", "yes.", None]))
            for _ in range(n_new)
        ]
        conversations.append(
            (parent[: rng.randint(0, 2 * len(parent))] + new_turns)[:max_turns]
        )
    ids = rng.sample(range(-50, 5000), len(conversations))
    return [
        (c, 3 * n if n else None, *turn)
        for c, turns in zip(ids, conversations)
        for n, turn in enumerate(turns)
    ]


def get_messages_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    return {
        c: [turn[1:] for turn in turns]
        for c, turns in group_by_conversation(rows).items()
        if c is not None
    }


def collect_nodes(trie) -> list[tuple]:
    return sorted(tuple(row)[:8] for row in trie.collect())


@pytest.mark.parametrize(
    ("longest", "settings"),
    [
        (6, Settings()),
        (300, Settings(block_turns=500)),
        (12, Settings(cells_per_prefix=0.001)),
    ],
    ids=["short", "deeper than every depth is sketched", "a sketch that is full"],
)
def test_trie_matches_reference_for_branching_conversations(spark, longest, settings):
    rows = generate_branching_turns(longest, 120, longest)
    with small_arrow_batches(spark, 37):
        assert collect_nodes(
            build_trie(create_turns_df(spark, rows), settings=settings)
        ) == compute_expected_trie(get_messages_by_conversation(rows))


def test_trie_matches_reference_on_full_table(spark, tables):
    turns = queries.table(spark, tables, "conversations")
    assert collect_nodes(build_trie(turns)) == compute_expected_trie(
        get_messages_by_conversation(turns.collect())
    )


def test_conversations_round_trip_through_trie(spark):
    rows = generate_branching_turns(1, 80, 10)
    turns = create_turns_df(spark, rows)
    nodes = {
        (row.conv_id, row.depth): row
        for row in with_texts(build_trie(turns), turns).collect()
    }

    def get_path(node) -> list[tuple[str, str]]:
        return (
            [
                *get_path(nodes[node.parent_conv_id, node.depth - 1]),
                (node.role, node.text),
            ]
            if node.depth
            else []
        )

    assert sorted(
        get_path(node) for node in nodes.values() for _ in range(node.n_ends)
    ) == sorted(get_messages_by_conversation(rows).values())


def test_handles_edge_case_texts_ids_and_clashing_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 600_000]
    rows = [
        (c, n, "user", text)
        for c in (None, -(2**63), 2**63 - 1)
        for n, text in enumerate(texts)
    ]
    rows += [
        (1, 0, "a", "b:c"),
        (2, 0, "a:b", "c"),
        (3, 0, "ab", ""),
        (4, 0, "a", "b"),
    ] + [(5, 0, "a", "b")] * 3
    turns = with_clashing_columns(
        create_turns_df(spark, rows), "depth", "block", "kind", "prefix", "owner"
    )
    conv_ids_df = spark.range(4, 8).selectExpr("id AS conv_id")
    assert collect_nodes(build_trie(turns, conv_ids_df)) == compute_expected_trie(
        get_messages_by_conversation(rows) | {6: [], 7: []}
    )


def test_turn_number_ties_are_broken_consistently_across_conversations(spark):
    rows = [(conv_id, 0, "user", text) for conv_id in range(9) for text in "abcd"]
    assert [
        node[:4] for node in collect_nodes(build_trie(create_turns_df(spark, rows)))
    ] == [(0, depth, 0 if depth else None, 9) for depth in range(5)]


@pytest.mark.parametrize(
    ("rows", "ids"), [([], 0), ([], 1), ([(0, 0, "user", "Alone.")], 1)]
)
def test_handles_zero_or_one_conversation(spark, rows, ids):
    trie = build_trie(
        create_turns_df(spark, rows), spark.range(ids).selectExpr("id AS conv_id")
    )
    assert collect_nodes(trie) == compute_expected_trie(
        dict.fromkeys(range(ids), []) | get_messages_by_conversation(rows)
    )


def test_handles_very_long_conversation_and_many_duplicates(spark):
    duplicates_df = spark.range(1, 20_001).selectExpr(
        "id AS conv_id", "0L AS turn", "'user' AS role", "'0' AS text"
    )
    long_conv_df = spark.range(100_000).selectExpr(
        "0L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    trie = build_trie(duplicates_df.union(long_conv_df))
    assert collect_nodes(trie.filter("n_convs > 1")) == [
        (0, 0, None, 20_001, 1, 1, 20_000, sha256("")),
        (0, 1, 0, 20_001, 1, 1, 20_000, sha256(",".join(map(str, range(1, 20_001))))),
    ]
    assert tuple(
        trie.selectExpr("count(*)", "max(depth)", "sum(n_children)").first()
    ) == (100_001, 100_000, 100_000)


def test_saved_tokens_uses_configured_token_column(spark):
    turns = create_turns_df(
        spark, [(c, 0, "user", "Hello.") for c in range(3)]
    ).selectExpr("*", "2 AS counted")
    assert {
        row.saved_tokens
        for row in build_trie(turns, settings=Settings(tokens="counted")).collect()
    } == {4}


def test_unique_prefixes_are_not_reshuffled(spark, tables):
    screened_df = prefix_trie._screen_prefixes(
        queries.table(spark, tables, "conversations"), None, Settings()
    )
    non_root_parts = [row.part for row in screened_df.collect() if row.depth]
    assert non_root_parts.count("doubtful") < 0.02 * len(non_root_parts)
    plan = get_physical_plan(screened_df).partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("- Exchange"),
    ) == (1, 1, 3)
    assert "Broadcast" not in plan
