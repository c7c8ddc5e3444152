"""Assemble CSV lines into records, handling line breaks inside quoted fields.

Whether a line starts a record depends on every preceding quote, which is why Spark's ``multiLine`` option reads each
file in a single task. Here each split is evaluated for both initial states: outside and inside quotes. The sequential
pass over the file that resolves the actual states then needs only one summary row per split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugewatch.frames import materialise
from gaugewatch.functions.csv_text import ends_inside_quotes, strip_trailing_cr
from gaugewatch.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    named_columns,
    over,
    with_columns,
)
from gaugewatch.operators.joins import broadcast_or_salted_join

# Each record is assembled in a single task, and an unclosed quote would turn the rest of its file into one record.
MAX_RECORD_LINES = 100_000

# Column suffixes for the assumed initial state: 0 is outside quotes, 1 is inside quotes.
_QUOTE_STATES = (0, 1)


def _accumulate_quote_state(
    transitions: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Convert ``open_0`` and ``open_1`` from per-row quote state transitions to cumulative ones.

    A transition preserves, flips or overwrites the state, so only the last overwrite and the flip count matter.
    """
    cumulative_window = over(keys, [order_by], CUMULATIVE_FRAME)
    with_flips = with_columns(
        transitions, {"flips": f"count_if(open_0 > open_1) {cumulative_window}"}
    )
    with_anchor = with_columns(
        with_flips,
        {
            "anchor": f"last(if(open_0 = open_1, open_0 + flips, NULL), true) {cumulative_window}"
        },
    )
    states = {
        f"open_{state}": f"int((coalesce(anchor, {state}) + flips) % 2)"
        for state in _QUOTE_STATES
    }
    return with_columns(with_anchor, states).drop("flips", "anchor")


def _scan_within_splits(lines: DataFrame) -> DataFrame:
    """Add each line's ``number`` within its split, the quote state after it, and the previous record's end line."""
    transitions = with_columns(
        lines,
        {
            f"open_{s}": f"int({ends_inside_quotes('line', bool(s))})"
            for s in _QUOTE_STATES
        },
    )
    numbered = with_columns(
        transitions, {"number": f"row_number() {over(['split'], ['place'])}"}
    )
    preceding_window = over(["split"], ["place"], PRECEDING_ROWS_FRAME)
    record_ends = {
        f"end_{state}": f"max(if(open_{state} = 0, number, NULL)) {preceding_window}"
        for state in _QUOTE_STATES
    }
    return with_columns(
        _accumulate_quote_state(numbered, ["split"], "place"), record_ends
    ).drop("place")


def _scan_across_splits(lines: DataFrame) -> DataFrame:
    """Return, per split, whether it starts ``inside`` quotes, its line offset and the previous record's end line."""
    aggregates = {"n_lines": "count(*)"}
    for state in _QUOTE_STATES:
        aggregates[f"open_{state}"] = f"max_by(open_{state}, number)"
        aggregates[f"end_{state}"] = f"max(if(open_{state} = 0, number, NULL))"
    splits = _accumulate_quote_state(
        lines.groupBy("file", "split").agg(*named_columns(**aggregates)),
        ["file"],
        "split",
    )
    preceding_window = over(["file"], ["split"], PRECEDING_ROWS_FRAME)
    initial_state = {
        "inside": f"last(open_0) {preceding_window} <=> 1",
        "lines_before": f"coalesce(sum(n_lines) {preceding_window}, 0)",
    }
    end_before = (
        f"coalesce(max(lines_before + if(inside, end_1, end_0)) {preceding_window}, 0)"
    )
    return with_columns(splits, initial_state).select(
        "split", *initial_state, *named_columns(end_before=end_before)
    )


def assemble_records(lines: DataFrame, max_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Return one row per record with ``file``, ``first_line`` (1-based), ``n_lines``, and its text as ``line``.

    ``lines`` has columns ``file``, ``split``, ``place`` and ``line``. Each split belongs to one file, and sorting by
    ``split`` and ``place`` gives the original line order. A quote opens a quoted field only at the start of the field.
    An unclosed quote consumes the rest of the file, but the job fails if any record exceeds ``max_lines``.
    """
    scanned = materialise(_scan_within_splits(lines))
    resolved = broadcast_or_salted_join(
        scanned, _scan_across_splits(scanned), "split", "number"
    ).select(
        "file",
        "line",
        *named_columns(
            line_no="lines_before + number",
            first_line="coalesce(lines_before + if(inside, end_1, end_0), end_before) + 1",
            is_open="if(inside, open_1, open_0) = 1",
        ),
    )
    is_single_line = "first_line = line_no AND NOT is_open"
    too_long_error = f"raise_error(concat('the record at line ', first_line, ' of ', file, ' exceeds {max_lines} lines'))"
    record_lines = f"collect_list(if(line_no - first_line < {max_lines}, struct(line_no, line), {too_long_error}))"
    multiline_records = (
        resolved.filter(f"NOT ({is_single_line})")
        .groupBy("file", "first_line")
        .agg(
            *named_columns(
                n_lines="int(count(*))",
                line=f"array_join(sort_array({record_lines}).line, '\\n')",
            )
        )
    )
    records = (
        resolved.filter(is_single_line)
        .select("file", "first_line", *named_columns(n_lines="1"), "line")
        .union(multiline_records)
    )
    return with_columns(records, {"line": strip_trailing_cr("line")})
