"""Minimum-cost edits that enforce role alternation: at most one system turn, then user/assistant pairs.

This is a Viterbi search over four states, each named after the last emitted role. It processes one turn at a
time and stores one byte of backpointers per turn.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

START, SYSTEM, USER, ASSISTANT = STATES = range(4)

# The state for each role initial, the role expected after each state, and the turns needed to end the conversation.
ROLE_BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
CLOSING_ROLES = {
    START: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Sentinel stored instead of a state for a deleted turn. A backpointer packs one base-5 digit per state except START.
DELETED = 4
_BASE = 5

# (state, cost above the minimum) for each state that can still be optimal, in ASCII order of their edit sequences.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def of(self, edit: str, fault: str | None = None) -> int:
        if edit in (DELETE, INSERT):
            return self.delete if edit == DELETE else self.insert
        return (self.rerole if edit == REROLE else 0) + (
            self.truncated if fault == TRUNCATED else 0
        )


def _iter_transitions(
    state: int, role: int | None, fault: str | None
) -> Iterator[tuple[str, int]]:
    """Yield ``(edits, next_state)`` for each way to consume a turn.

    Consecutive insertions only help at the end, and an insertion before a deletion can equally follow it,
    so neither is generated.
    """
    yield DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    if state == START and role == SYSTEM:
        yield KEEP, SYSTEM
    for prefix, next_state in (
        ("", NEXT_ROLE[state]),
        (INSERT, NEXT_ROLE[NEXT_ROLE[state]]),
    ):
        yield prefix + (KEEP if role == next_state else REROLE), next_state


def advance(
    costs: EditCosts, frontier: Frontier, initial: str, fault: str | None
) -> tuple[Frontier, int]:
    """Process one turn and return the new frontier and the turn's packed backpointer."""
    best: dict[int, tuple[int, tuple[int, str], int]] = {}
    for rank, (state, cost) in enumerate(frontier):
        for edits, next_state in _iter_transitions(
            state, ROLE_BY_INITIAL.get(initial), fault
        ):
            total = cost + sum(costs.of(edit, fault) for edit in edits)
            candidate = total, (rank, edits), DELETED if edits == DELETE else state
            best[next_state] = min(candidate, best.get(next_state, candidate))
    min_cost = min(best.values())[0]
    # Any state can emulate any other at this cost, so a state with a larger excess is never optimal.
    # Pruning those keeps the number of distinct frontiers small.
    prune_threshold = 2 * costs.insert + costs.delete
    ranked = sorted(
        (order, state, total - min_cost) for state, (total, order, _) in best.items()
    )
    backpointer = sum(
        prev_state * _BASE ** (state - 1)
        for state, (_, _, prev_state) in best.items()
        if state != START
    )
    return (
        tuple(
            (state, excess) for _, state, excess in ranked if excess <= prune_threshold
        ),
        backpointer,
    )


def find_best_final_state(costs: EditCosts, frontier: Frontier) -> int:
    """Return the lowest-cost final state, including the cost of inserting its closing turns."""
    return min(
        frontier,
        key=lambda entry: entry[1] + costs.insert * len(CLOSING_ROLES[entry[0]]),
    )[0]


def trace_back(backpointers: bytes, state: int) -> tuple[int, bytearray]:
    """Backtrack from the end state of a run of turns, returning its start state and each turn's role or ``DELETED``."""
    roles = bytearray([DELETED]) * len(backpointers)
    for i in reversed(range(len(backpointers))):
        if (
            state != START
            and (prev_state := backpointers[i] // _BASE ** (state - 1) % _BASE)
            != DELETED
        ):
            roles[i], state = state, prev_state
    return state, roles
