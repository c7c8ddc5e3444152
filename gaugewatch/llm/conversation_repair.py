"""Repair conversations whose turns are missing, blank, duplicated, truncated or assigned the wrong role.

Turns are shuffled once by conversation, sorted by turn number and streamed through the ``turn_taking`` search, whose
state carries over between Arrow batches. The search buffers no text and at most ``held_turns`` bytes of backpointers;
longer conversations spill their backpointers as separate rows. Spark's external sort, which spills to disk as needed,
moves each of those rows ahead of the turns it covers, and a second streaming pass applies the edits. Tasks write no
files of their own, so a failed task is safe to retry.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugewatch.functions.sql import named_columns, over, text, with_columns
from gaugewatch.llm.arrays import rows_to_batch, batch_to_rows
from gaugewatch.llm.expressions import ROLE, TEXT
from gaugewatch.llm.turn_taking import (
    BLANK,
    CLOSING_ROLES,
    DELETE,
    DELETED,
    DUPLICATE,
    FAULTS,
    ROLE_BY_INITIAL,
    INSERT,
    KEEP,
    NEXT_ROLE,
    INITIAL_FRONTIER,
    REROLE,
    ROLE_NAMES,
    START,
    STATES,
    SYSTEM,
    TRUNCATED,
    EditCosts,
    advance,
    find_best_final_state,
    trace_back,
)
from gaugewatch.operators.joins import null_safe_join

MAX_BUFFERED_TURNS = 1 << 16
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_MAX_COUNT = 2**63 - 1
_REPORT_BATCH_SIZE = 4096

# Each turn reserves three sort keys: for the exit state of the segment it starts, for that segment's backpointers,
# and for the turn itself. IDs and turn numbers are passed as strings, as pandas would round nullable integers to doubles.
_EXIT, _POINTERS, _TURN = range(3)
_TRACEBACK_COLUMNS = ("place", "exit", "pointers", "opens")
_TURN_COLUMNS = ("conv_id", "turn", "role", "text", "fault")
_SEARCH_SCHEMA = "place bigint, exit int, pointers binary, opens boolean, " + ", ".join(
    f"{c} string" for c in _TURN_COLUMNS
)
_EDITS_SCHEMA = (
    "conv_id bigint, step bigint, edit string, cost bigint, new_turn bigint, role string, text string, "
    "old_turn bigint, old_role string, fault string"
)
_REPORT_SCHEMA = f"conv_id bigint, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, audit string, repaired_sha256 string"


class RepairResult(NamedTuple):
    """The edit log and summary report of a repair. Both are evaluated lazily.

    ``edits`` has one row per input turn and per insertion, numbered by ``step``. It holds the ``edit`` (K, R, D or I)
    and its ``cost``; the repaired ``new_turn``, ``role`` and ``text``, the first two of which are null for a deletion;
    and the original ``old_turn``, ``old_role`` and ``fault``.

    ``report`` has one row per conversation. It holds the counts of turn numbers missing between the minimum and maximum
    (``gaps``), of turns with each fault and of ``illegal`` role transitions; the total ``cost``; the edit sequence as
    ``audit``; and ``repaired_sha256``, the hash of the repaired turns as ``role:text`` lines.
    """

    edits: DataFrame
    report: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The repaired conversations as ``conv_id, turn, role, text``, with turns numbered from 0."""
        return self.edits.where("new_turn IS NOT NULL").selectExpr(
            "conv_id", "new_turn AS turn", "role", "text"
        )


def _sort_and_flag_turns(turns: DataFrame) -> DataFrame:
    """Sort turns by conversation and flag each one's first fault. Duplicates are found by a window, not an in-memory set."""
    typed = turns.select(
        *named_columns(
            conv_id="bigint(conv_id)", turn="bigint(turn)", role=ROLE, text=TEXT
        )
    )
    is_duplicate = f"row_number() {over(['conv_id', 'role', 'text'], ['turn'])} > 1"
    last_char = f"right(trim(TRAILING {text(_WHITE_SPACE)} FROM text), 1)"
    fault = f"""CASE WHEN ending = '' THEN '{BLANK}' WHEN seen THEN '{DUPLICATE}'
                     WHEN ending NOT IN ('.', '!', '?') THEN '{TRUNCATED}' END"""
    flagged = with_columns(
        typed.repartition("conv_id"), {"seen": is_duplicate, "ending": last_char}
    )
    sorted_turns = flagged.sortWithinPartitions(
        "conv_id", "turn", "role", "text", "seen"
    )
    return sorted_turns.select(
        *named_columns(conv_id="string(conv_id)", turn="string(turn)"),
        "role",
        "text",
        *named_columns(fault=fault),
    )


class _RepairSearch:
    """Streaming minimum-cost repair search, one conversation at a time. Traceback rows accumulate in ``trail``."""

    def __init__(self, costs: EditCosts, held_turns: int) -> None:
        self._costs = costs
        self._held_turns = held_turns
        self._advance = cache(partial(advance, costs))
        self._frontier = INITIAL_FRONTIER
        self._pointers = bytearray()
        # For each spilled segment: the index of its first turn, and a lookup from exit state to entry state.
        self._spilled: list[tuple[int, bytes]] = []
        self.n_turns = 0
        self.trail: list[tuple] = []

    def _release(self) -> int:
        segment_start = self.n_turns - len(self._pointers)
        self.trail.append(
            (
                3 * segment_start + _POINTERS,
                None,
                bytes(self._pointers),
                not self._spilled,
            )
        )
        self._pointers.clear()
        return segment_start

    def take(self, role: str, fault: str | None) -> None:
        if len(self._pointers) == self._held_turns:
            entry_states = bytes(
                trace_back(self._pointers, state)[0] for state in STATES
            )
            self._spilled.append((self._release(), entry_states))
        self._frontier, backpointer = self._advance(self._frontier, role[:1], fault)
        self._pointers.append(backpointer)
        self.n_turns += 1

    def end_conversation(self) -> None:
        if not self._pointers:
            return
        final_state = find_best_final_state(self._costs, self._frontier)
        state = trace_back(self._pointers, final_state)[0] if self._spilled else START
        self.trail.append((3 * self._release() + _EXIT, final_state, None, None))
        for segment_start, entry_states in reversed(self._spilled):
            self.trail.append((3 * segment_start + _EXIT, state, None, None))
            state = entry_states[state]
        self._frontier, self._spilled = INITIAL_FRONTIER, []

    def drain(self) -> pd.DataFrame:
        rows, self.trail = (
            pd.DataFrame(self.trail, columns=_TRACEBACK_COLUMNS, dtype=object),
            [],
        )
        return rows.assign(**dict.fromkeys(_TURN_COLUMNS))


def _search_repairs(
    batches: Iterable[pd.DataFrame], costs: EditCosts, held_turns: int
) -> Iterator[pd.DataFrame]:
    """Yield the turns with their ``place`` sort key, plus the traceback rows that determine their edits."""
    search = _RepairSearch(costs, held_turns)
    current_conv_id = None
    for batch in batches:
        sort_keys = 3 * (search.n_turns + np.arange(len(batch))) + _TURN
        for conv_id, role, fault in zip(
            batch["conv_id"], batch["role"], batch["fault"]
        ):
            if conv_id != current_conv_id:
                search.end_conversation()
                current_conv_id = conv_id
            search.take(role, fault)
        yield batch.assign(place=sort_keys, exit=None, pointers=None, opens=None)
        yield search.drain()
    search.end_conversation()
    yield search.drain()


class _ConversationEditor:
    """Builds the ``_EDITS_SCHEMA`` rows for one conversation."""

    def __init__(
        self, conv_id: str | None, costs: EditCosts, rows: list[tuple]
    ) -> None:
        self._conv_id = conv_id and int(conv_id)
        self._costs = costs
        self._rows = rows
        self._state = START
        self._n_steps = 0
        self._n_turns = 0

    def _add(
        self,
        edit: str,
        role: str | None,
        content: str,
        original: tuple = (None, None, None),
    ) -> None:
        new_turn = None if edit == DELETE else self._n_turns
        cost = self._costs.of(edit, original[-1])
        self._rows.append(
            (
                self._conv_id,
                self._n_steps,
                edit,
                cost,
                new_turn,
                role,
                content,
                *original,
            )
        )
        self._n_steps, self._n_turns = self._n_steps + 1, self._n_turns + (
            edit != DELETE
        )

    def apply(
        self, outcome: int, turn: str | None, role: str, content: str, fault: str | None
    ) -> None:
        original = turn and int(turn), role, fault
        if outcome == DELETED:
            self._add(DELETE, None, content, original)
            return
        if outcome not in (SYSTEM, NEXT_ROLE[self._state]):
            self._add(INSERT, ROLE_NAMES[NEXT_ROLE[self._state]], "")
        if ROLE_BY_INITIAL.get(role[:1]) == outcome:
            self._add(KEEP, role, content, original)
        else:
            self._add(REROLE, ROLE_NAMES[outcome], content, original)
        self._state = outcome

    def close(self) -> None:
        for role in CLOSING_ROLES[self._state]:
            self._add(INSERT, ROLE_NAMES[role], "")


def _apply_edits(
    batches: Iterable[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    """Trace each segment back from its exit state and apply the resulting edits to its turns as they stream in."""
    rows: list[tuple] = []
    editor = _ConversationEditor(None, costs, rows)
    exit_state = START
    outcomes = iter(())
    is_first_turn = False
    for batch in batches:
        for (
            sort_key,
            state,
            backpointers,
            starts_conversation,
            conv_id,
            *turn_fields,
        ) in batch_to_rows(batch):
            if sort_key % 3 == _EXIT:
                exit_state = state
            elif sort_key % 3 == _POINTERS:
                outcomes = iter(trace_back(backpointers, exit_state)[1])
                is_first_turn = starts_conversation
            else:
                if is_first_turn:
                    editor.close()
                    editor = _ConversationEditor(conv_id, costs, rows)
                    is_first_turn = False
                editor.apply(next(outcomes), *turn_fields)
        yield rows_to_batch(rows, _EDITS_SCHEMA)
        rows.clear()
    editor.close()
    yield rows_to_batch(rows, _EDITS_SCHEMA)


def _summarise_edits(edits: Iterable[tuple]) -> tuple:
    """Aggregate one conversation's edits into the report columns, buffering only the audit string."""
    counts = Counter()
    audit = io.StringIO()
    digest = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for _, _, edit, cost, _, role, content, turn, old_role, fault in edits:
        audit.write(edit)
        counts["cost"] += cost
        if edit != DELETE:
            digest.update(f"{separator}{role}:{content}".encode())
            separator = "\n"
        if edit != INSERT:
            counts[fault] += 1
            counts["illegal"] += (
                prev_initial is not None
                and prev_initial + old_role[:1] not in _VALID_ROLE_TRANSITIONS
            )
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            prev_turn, prev_initial = turn, old_role[:1]
    return (
        *(min(counts[name], _MAX_COUNT) for name in COUNT_COLUMNS),
        audit.getvalue(),
        digest.hexdigest(),
    )


def _build_report_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (row for batch in batches for row in batch_to_rows(batch)), itemgetter(0)
    )
    reports = ((conv_id, *_summarise_edits(edits)) for conv_id, edits in conversations)
    return (
        rows_to_batch(rows, _REPORT_SCHEMA)
        for rows in batched(reports, _REPORT_BATCH_SIZE)
    )


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    held_turns: int = MAX_BUFFERED_TURNS,
) -> RepairResult:
    """Apply minimum-cost edits so that each conversation is empty or its role initials match ``s?(ua)+``.

    ``turns`` has columns ``conv_id, turn, role, text``. A turn's fault is the first that applies: ``blank`` (only ASCII
    whitespace), ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (not ending in one of ``.!?``).
    Blank and duplicate turns are deleted. Other turns are kept, reassigned to the user or assistant, or deleted, and
    empty turns are inserted where one is missing. Cost ties are broken by the ASCII order of the repair's initials.

    Null turn numbers sort first, and equal turn numbers are ordered by role and then text, so a repeated row is a
    duplicate. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Texts
    and conversations may have any length. Other columns are ignored. Empty input produces no rows, except that every
    ``conv_id`` in ``conversations`` is reported, with zero counts and an empty audit if it has no turns.
    """
    if held_turns < 1:
        raise ValueError("the backpointers of at least one turn must be held")

    def search_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _search_repairs(batches, costs, held_turns)

    def edit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply_edits(batches, costs)

    edits = (
        _sort_and_flag_turns(turns)
        .mapInPandas(search_partition, _SEARCH_SCHEMA)
        .sortWithinPartitions("place")
        .mapInArrow(edit_partition, _EDITS_SCHEMA)
    )
    report = edits.mapInArrow(_build_report_batches, _REPORT_SCHEMA)
    if conversations is not None:
        conv_id_dfs = [
            df.selectExpr("bigint(conv_id) AS conv_id").distinct()
            for df in (conversations, turns)
        ]
        empty_report_columns = named_columns(
            **dict.fromkeys(COUNT_COLUMNS, "0L"),
            audit="''",
            repaired_sha256="sha2('', 256)",
        )
        report = report.unionByName(
            null_safe_join(*conv_id_dfs, ["conv_id"], "left_anti").select(
                "conv_id", *empty_report_columns
            )
        )
    return RepairResult(edits, report)
