"""Test data helpers and unoptimized reference implementations of the conversation operators. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.llm.queries import SCHEMAS
from gaugewatch.llm.turn_taking import EditCosts

ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "usher", "User", "", None]
)


def create_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(
        spark, random.Random(0).sample(rows, len(rows)), SCHEMAS["conversations"]
    ).repartition(3)


def sha256(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Return the sorted ``(turn, role, text)`` tuples for each conversation ID."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        c: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        for c, turns in conversations.items()
    }


def compute_expected_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_space_chars:
            faults.append("blank")
        else:
            faults.append(
                "duplicate"
                if (role, text) in seen
                else None if non_space_chars[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return faults


def compute_expected_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired turns of the minimum-cost repair.

    Searches all edit sequences with at most three consecutive insertions.
    """
    faults = compute_expected_faults(turns)

    @cache
    def find_best_repair(index: int, role_initials: str, n_inserts: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return float("inf"), "", ()
        # Collapse repeated user/assistant pairs, since their count does not affect which turns may follow.
        role_initials = role_initials.replace("uaua", "ua")
        transitions = [
            ("I", costs.insert, (role, ""), index, n_inserts + 1)
            for role in ("user", "assistant")
            if n_inserts < 3
        ]
        if index < len(turns):
            _, role, text = turns[index]
            transitions.append(("D", costs.delete, None, index + 1, 0))
            if faults[index] in (None, "truncated"):
                penalty = costs.truncated if faults[index] else 0
                transitions.append(("K", penalty, (role, text), index + 1, 0))
                transitions += [
                    ("R", penalty + costs.rerole, (new_role, text), index + 1, 0)
                    for new_role in ("user", "assistant")
                ]
        candidates = [
            (
                (
                    0
                    if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials)
                    else float("inf")
                ),
                "",
                (),
            )
        ]
        for edit, cost, output_turn, next_index, next_n_inserts in transitions:
            suffix = find_best_repair(
                next_index,
                role_initials + ((output_turn[0][:1] or "?") if output_turn else ""),
                next_n_inserts,
            )
            candidates.append(
                (
                    cost + suffix[0],
                    edit + suffix[1],
                    (output_turn, *suffix[2]) if output_turn else suffix[2],
                )
            )
        return min(candidates)

    return find_best_repair(0, "", 0)


def compute_expected_report(
    conv_id: int | None, turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    faults = compute_expected_faults(turns)
    cost, edit_script, repaired_turns = compute_expected_repair(turns, costs)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(faults.count(name) for name in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        edit_script,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired_turns)),
    )


def compute_expected_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return the first eight output columns for each node in the prefix trie of ``(role, text)`` turns."""
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent_id: int | None, last_text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            if len(conversations[conv_id]) > depth:
                children[conversations[conv_id][depth]].append(conv_id)
        child_stats = [
            visit(group, depth + 1, min(conv_ids), text)
            for (_, text), group in children.items()
        ]
        n_leaves = sum(n for n, _ in child_stats) or 1
        bytes_saved = (len(conv_ids) - 1) * len(last_text.encode()) + sum(
            n for _, n in child_stats
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in sorted(conv_ids)
            if len(conversations[conv_id]) == depth
        )
        nodes.append(
            (
                min(conv_ids),
                depth,
                parent_id,
                len(conv_ids),
                len(children),
                n_leaves,
                bytes_saved,
                sha256(terminal_ids),
            )
        )
        return n_leaves, bytes_saved

    if conversations:
        visit(list(conversations), 0, None, "")
    return sorted(nodes)
