"""Tests for conversation repair. All conversations are synthetic."""

import random
from collections import Counter
from itertools import product

import pandas as pd
import pytest

from gaugewatch.llm import conversation_repair, queries
from gaugewatch.llm.conversation_repair import repair_conversations
from gaugewatch.llm.turn_taking import EditCosts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    small_arrow_batches,
    with_clashing_columns,
)
from tests.llm.dialogues import (
    ROLES,
    group_by_conversation,
    compute_expected_repair,
    compute_expected_report,
    sha256,
    create_turns_df,
)


def generate_random_turns(
    seed: int, n_conversations: int, max_turns: int
) -> list[tuple]:
    rng = random.Random(seed)
    endings = [".", ".", "?", "!\n", "", "…"]
    return [
        (
            conv_id,
            None if rng.random() < 0.05 else rng.randrange(2 * max_turns),
            rng.choice(ROLES),
            (
                rng.choice([None, " \t"])
                if rng.random() < 0.1
                else f"é{rng.randrange(max_turns)}{rng.choice(endings)}"
            ),
        )
        for conv_id in range(n_conversations)
        for _ in range(rng.randint(1, max_turns))
    ]


def assert_report_matches_reference(
    turns_df, costs: EditCosts = EditCosts(), **options
) -> None:
    rows = turns_df.select("conv_id", "turn", "role", "text").collect()
    expected = [
        compute_expected_report(conv_id, turns, costs)
        for conv_id, turns in group_by_conversation(rows).items()
    ]
    report = repair_conversations(turns_df, costs=costs, **options).report
    assert Counter(map(tuple, report.collect())) == Counter(expected)


def test_all_short_conversations_match_reference(spark):
    turn_types = [
        (role, ending)
        for role in ("system", "user", "assistant", "tool")
        for ending in (".", "")
    ] + [("user", 0)]
    patterns = [
        pattern
        for length in (1, 2, 3, 4)
        for pattern in product(turn_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, " " if ending == 0 else f"turn {turn}{ending}")
        for conv_id, pattern in enumerate(patterns)
        for turn, (role, ending) in enumerate(pattern)
    ]
    assert_report_matches_reference(create_turns_df(spark, rows))


@pytest.mark.parametrize(
    ("costs", "held_turns"),
    [
        (EditCosts(), 1),
        (EditCosts(), 7),
        (EditCosts(1, 9, 1, 0), 3),
        (EditCosts(5, 0, 2, 7), 1000),
    ],
)
def test_result_is_independent_of_arrow_batching_and_spilling(spark, costs, held_turns):
    with small_arrow_batches(spark, 5):
        assert_report_matches_reference(
            create_turns_df(spark, generate_random_turns(held_turns, 40, 90)),
            costs,
            held_turns=held_turns,
        )


def test_full_table_report_matches_reference(spark, tables):
    assert_report_matches_reference(queries.table(spark, tables, "conversations"))


def test_repaired_turns_match_reference(spark):
    rows = generate_random_turns(5, 60, 12)
    expected = [
        (conv_id, turn_index, role, text)
        for conv_id, turns in group_by_conversation(rows).items()
        for turn_index, (role, text) in enumerate(compute_expected_repair(turns)[2])
    ]
    assert sorted(
        map(tuple, repair_conversations(create_turns_df(spark, rows)).turns.collect())
    ) == sorted(expected)


def test_edits_record_the_operation_for_each_turn(spark):
    rows = [
        (1, 0, "user", "Hello?"),
        (1, 0, "user", "Hello?"),
        (1, 3, "user", "Anyone"),
        (1, 4, "assistant", "Yes."),
    ]
    assert [
        tuple(row)[1:]
        for row in sorted(
            repair_conversations(create_turns_df(spark, rows)).edits.collect()
        )
    ] == [
        (0, "K", 0, 0, "user", "Hello?", 0, "user", None),
        (1, "D", 4, None, None, "Hello?", 0, "user", "duplicate"),
        (2, "D", 4, None, None, "Anyone", 3, "user", "truncated"),
        (3, "K", 0, 1, "assistant", "Yes.", 4, "assistant", None),
    ]


def test_handles_edge_case_texts_ids_and_clashing_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 600_000 + "."]
    ids = (None, 0, 2**62, 2**62 + 1)
    roles = ("user", "assistant")
    rows = [
        (conv_id, 2**60 + n if n else None, roles[n % 2], text)
        for conv_id in ids
        for n, text in enumerate(texts)
    ]
    assert_report_matches_reference(
        with_clashing_columns(
            create_turns_df(spark, rows), "fault", "place", "seen", "cost"
        )
    )


def test_conversations_without_turns(spark):
    empty_df = create_turns_df(spark, [])
    assert (
        repair_conversations(empty_df).report.collect()
        == repair_conversations(empty_df).turns.collect()
        == []
    )
    report = repair_conversations(
        empty_df, spark.range(2).selectExpr("7L AS conv_id")
    ).report
    assert list(map(tuple, report.collect())) == [(7, 0, 0, 0, 0, 0, 0, "", sha256(""))]


def test_very_long_conversation_is_fully_repaired(spark):
    n_turns, missing_turn = 200_000, 150_001
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns = (
        spark.range(n_turns)
        .where(f"id != {missing_turn}")
        .selectExpr("1 AS conv_id", "id AS turn", role_expr, "id || '.' text")
    )
    (report,) = repair_conversations(turns).report.collect()
    lines = (
        f"{('user', 'assistant')[n % 2]}:{'' if n == missing_turn else f'{n}.'}"
        for n in range(n_turns)
    )
    assert (report.gaps, report.illegal, report.cost, report.repaired_sha256) == (
        1,
        1,
        3,
        sha256("\n".join(lines)),
    )
    assert report.audit == "K" * missing_turn + "I" + "K" * (n_turns - missing_turn - 1)


def test_backpointers_are_spilled_before_a_long_conversation_ends():
    batch = pd.DataFrame(
        {
            "conv_id": "1",
            "turn": "0",
            "role": ["user", "assistant"] * 50,
            "text": "",
            "fault": None,
        }
    )
    output = conversation_repair._search_repairs(
        iter([batch] * 1000), EditCosts(), held_turns=30
    )
    turns, backpointers = next(output), next(output)
    assert len(turns) == 100
    assert list(map(len, backpointers["pointers"])) == [30, 30, 30]


def test_turns_are_shuffled_once(spark, tables):
    plan = get_physical_plan(
        repair_conversations(queries.table(spark, tables, "conversations")).report
    )
    assert plan.count("Exchange") == plan.count("MapInPandas") == 1


@pytest.mark.parametrize("costs", [{"insert": 0}, {"delete": -1}])
def test_rejects_invalid_edit_costs(costs):
    with pytest.raises(ValueError, match="cost"):
        EditCosts(**costs)
