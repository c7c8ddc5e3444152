"""Build a prefix trie of conversation turns to measure the savings from storing or computing shared prefixes once.

1. Hash turns map-side, so no text is shuffled, and sort them within blocks of conversations. A prefix's digest is a
   hash chain over its turn digests.
2. Count prefixes in a count-min sketch (see ``count_min``). An estimate of one proves that a prefix, and every longer
   one, is unique to one conversation. The rest of that conversation is a tail, whose nodes need no further shuffle.
3. Shuffle and group exactly only the candidate prefixes, which may be shared.
4. Assign each node an owner: its member with the lowest id. Subtree totals are then sums, over the members of the
   subtree's root, of what each owns or shares below it, so the number of stages is independent of the trie's depth.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import CUMULATIVE_FRAME, named_columns, over, with_columns
from gaugewatch.llm.arrays import rows_to_batch, batch_to_rows
from gaugewatch.llm.count_min import CELLS_PER_KEY, SKETCH_STRIPE_SCHEMA, CountMin
from gaugewatch.llm.expressions import ROLE, TEXT
from gaugewatch.operators.joins import with_group_totals
from gaugewatch.session import parallelism

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
    "n_ends",
    "n_tokens",
    "turn_digest",
)

_DIGEST_BYTES = 16
_TURN_DIGEST = f"unhex(left(sha2(concat(octet_length({ROLE}), ':', {ROLE}, {TEXT}), 256), {2 * _DIGEST_BYTES}))"
_ROWS_PER_BATCH = 1 << 15
_SKETCHED_BITS = 6

# Within a block, sketch results sort before conversation turns.
_ANSWER, _TURN = range(2)

# Prefix categories: possibly shared (a candidate), the first known to be unique, and all subsequent ones.
_DOUBTFUL = "doubtful"
_HEAD = "head"
_TAIL = "tail"
_SCREENED_SCHEMA = "conv_id bigint, depth bigint, prefix binary, turn_digest binary, n_tokens bigint, is_last boolean, part string"
_CHECKSUM_SCHEMA = "owner bigint, depth bigint, ends_sha256 string"


@dataclass(frozen=True)
class Settings:
    """Trie settings. Only ``tokens``, a SQL expression for turn size (default: UTF-8 bytes), affects the result."""

    tokens: str = f"octet_length({TEXT})"
    block_turns: int = 1 << 18
    cells_per_prefix: float = CELLS_PER_KEY


class _Prefix(NamedTuple):
    conv_id: int | None
    depth: int
    digest: bytes
    turn_digest: bytes | None
    n_tokens: int
    is_last: bool

    @property
    def is_sketched(self) -> bool:
        """Whether this depth is counted in the sketch: every depth below 64, then 32 depths per doubling.

        This limits the keys a very long conversation adds to its block. A skipped depth is a candidate if its parent is.
        """
        return self.depth % (1 << max(self.depth.bit_length() - _SKETCHED_BITS, 0)) == 0


def _iter_prefixes(turns: Iterable[tuple]) -> Iterator[_Prefix]:
    """Yield each conversation's prefixes, empty prefix first. A null digest only marks that the conversation exists."""
    prefix = None
    for _, _, conv_id, turn_digest, n_tokens, is_last, *_ in turns:
        if prefix is None or prefix.is_last:
            yield (
                prefix := _Prefix(
                    conv_id,
                    0,
                    bytes(_DIGEST_BYTES),
                    None,
                    0,
                    is_last and turn_digest is None,
                )
            )
        if turn_digest is not None:
            digest = hashlib.blake2b(
                prefix.digest + turn_digest, digest_size=_DIGEST_BYTES
            ).digest()
            yield (
                prefix := _Prefix(
                    conv_id, prefix.depth + 1, digest, turn_digest, n_tokens, is_last
                )
            )


def _keys(prefixes: Iterable[_Prefix]) -> np.ndarray:
    return np.frombuffer(
        b"".join(prefix.digest for prefix in prefixes), np.uint64
    ).reshape(-1, 2)


def _sort_within_blocks(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Sort rows by block, kind, conversation and turn, and flag each conversation's final turn with ``is_last``."""
    next_conv = f"lead(struct(conv_id)) {over(['block'], ['kind', 'conv_id', 'turn', 'turn_digest'])}"
    flagged = with_columns(df, {"is_last": f"NOT {next_conv} <=> struct(conv_id)"})
    return flagged.select(
        "block", "kind", "conv_id", "turn_digest", "n_tokens", "is_last", *extra_cols
    )


def _parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[tuple]]]:
    return groupby(
        (row for batch in batches for row in batch_to_rows(batch)), itemgetter(0, 1)
    )


def _screen_block(
    prefixes: Iterable[_Prefix], count_min: CountMin, full_cells: pa.Array
) -> Iterator[pa.RecordBatch]:
    category = _DOUBTFUL
    for chunk in batched(prefixes, _ROWS_PER_BATCH):
        candidate_indices = set(count_min.may_repeat(_keys(chunk), full_cells).tolist())
        rows = []
        for i, prefix in enumerate(chunk):
            if prefix.depth and category != _DOUBTFUL:
                category = _TAIL
            else:
                category = (
                    _HEAD
                    if prefix.is_sketched and i not in candidate_indices
                    else _DOUBTFUL
                )
            rows.append((*prefix, category))
        yield rows_to_batch(rows, _SCREENED_SCHEMA)


def _screen_prefixes(
    turns: DataFrame, conversations: DataFrame | None, settings: Settings
) -> DataFrame:
    """Categorise every prefix of every conversation using the sketch, returning ``_SCREENED_SCHEMA`` rows."""
    spark = turns.sparkSession
    id_cols = named_columns(conv_id="bigint(conv_id)")
    size_expr = f"coalesce(bigint({settings.tokens}), 0L)"
    df = turns.select(
        *id_cols,
        *named_columns(
            turn="bigint(turn)", turn_digest=_TURN_DIGEST, n_tokens=size_expr
        ),
    )
    if conversations is not None:
        df = (
            conversations.select(*id_cols)
            .distinct()
            .unionByName(df, allowMissingColumns=True)
        )
    n_rows = df.count()
    n_partitions = parallelism(spark)
    n_blocks = max(n_partitions, math.ceil(n_rows / settings.block_turns))
    count_min = CountMin.sized_for(n_rows, n_partitions, settings.cells_per_prefix)
    with_block = with_columns(df, {"block": f"pmod(xxhash64(conv_id), {n_blocks}L)"})
    blocks = with_columns(
        with_block.repartition(n_partitions, "block"), {"kind": str(_TURN)}
    )

    def sketch_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (block, _), rows in _parts(batches):
            yield from count_min.sketch(
                block, _keys(p for p in _iter_prefixes(rows) if p.is_sketched)
            ).to_batches()

    def screen_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: list[tuple] = []
        for (block, kind), rows in _parts(batches):
            if kind == _ANSWER:
                stripes = [(block, *row[-2:]) for row in rows]
            else:
                full_cells = count_min.full_cells(
                    pa.table(rows_to_batch(stripes, SKETCH_STRIPE_SCHEMA))
                )
                stripes = []
                yield from _screen_block(_iter_prefixes(rows), count_min, full_cells)

    merged = count_min.merge(
        _sort_within_blocks(blocks).mapInArrow(sketch_prefixes, SKETCH_STRIPE_SCHEMA)
    )
    # Both sides are co-partitioned, so Spark unions them partition by partition without reshuffling the turns.
    sketch_results = with_columns(merged, {"kind": str(_ANSWER)}).repartition(
        n_partitions, "block"
    )
    combined = _sort_within_blocks(
        sketch_results.unionByName(blocks, allowMissingColumns=True), "stripe", "cells"
    )
    return combined.mapInArrow(screen_partition, _SCREENED_SCHEMA)


def _compute_prefix_contributions(screened: DataFrame) -> DataFrame:
    """Compute each conversation's contribution to its candidate prefixes' totals. Head rows only need their parent."""
    candidates = screened.filter(f"part = '{_DOUBTFUL}'")
    grouped = with_group_totals(
        candidates,
        "prefix",
        "conv_id",
        owner=("min", "conv_id"),
        is_leaf=("min", "is_last"),
    )
    heads = with_columns(
        screened.filter(f"part = '{_HEAD}'"), {"owner": "conv_id", "is_leaf": "true"}
    )
    bottom_up_window, cumulative_window = (
        over(["conv_id"], ["depth DESC"], frame) for frame in ("", CUMULATIVE_FRAME)
    )
    contribution_exprs = {
        "parent_conv_id": f"lead(owner) {bottom_up_window}",
        "owns_child": f"lag(owner = conv_id) {bottom_up_window}",
        "owns_leaf": f"first(owner = conv_id AND is_leaf) {cumulative_window}",
        "shared_tokens": f"sum(if(owner = conv_id, 0, n_tokens)) {cumulative_window}",
    }
    return with_columns(grouped.unionByName(heads).drop("prefix"), contribution_exprs)


def _compute_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum each node's sorted ids. The ids are streamed, as a third of all conversations may end at one node."""

    def hash_conv_ids(end_rows: Iterable[tuple]) -> str:
        digest = hashlib.sha256()
        for i, (_, _, conv_id) in enumerate(end_rows):
            digest.update(b",%d" % conv_id if i else b"%d" % conv_id)
        return digest.hexdigest()

    nodes = (
        (*node_key, hash_conv_ids(end_rows)) for node_key, end_rows in _parts(batches)
    )
    return (
        rows_to_batch(chunk, _CHECKSUM_SCHEMA)
        for chunk in batched(nodes, _ROWS_PER_BATCH)
    )


def _aggregate_nodes(contributions: DataFrame) -> DataFrame:
    aggregates = named_columns(
        n_convs="count(*)",
        n_children="count_if(owns_child)",
        n_leaves="count_if(owns_leaf)",
        saved_tokens="sum(shared_tokens)",
        n_ends="count_if(is_last)",
        n_tokens="min_by(n_tokens, conv_id)",
    )
    nodes = contributions.groupBy(
        "owner", "depth", "parent_conv_id", "turn_digest"
    ).agg(*aggregates)
    end_rows = (
        contributions.filter("is_last")
        .select("owner", "depth", "conv_id")
        .repartition("owner", "depth")
    )
    checksums = end_rows.sortWithinPartitions(*end_rows.columns).mapInArrow(
        _compute_checksums, _CHECKSUM_SCHEMA
    )
    joined = nodes.join(checksums, ["owner", "depth"], "left")
    return with_columns(
        joined,
        {"conv_id": "owner", "ends_sha256": "coalesce(ends_sha256, sha2('', 256))"},
    )


def _build_singleton_nodes(prefixes: DataFrame) -> DataFrame:
    singleton_exprs = {
        "n_convs": "1L",
        "n_children": "bigint(NOT is_last)",
        "n_leaves": "1L",
        "saved_tokens": "0L",
        "ends_sha256": "sha2(if(is_last, string(conv_id), ''), 256)",
        "n_ends": "bigint(is_last)",
    }
    return with_columns(prefixes, singleton_exprs).select(*NODE_COLUMNS)


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return one ``NODE_COLUMNS`` row per distinct conversation prefix, including the empty prefix at depth 0.

    ``turns`` has ``conv_id, turn, role, text``, and turns are compared by role and text. A node is keyed by its
    ``depth`` and ``conv_id``, the lowest id among its ``n_convs`` conversations; its parent's key is ``depth - 1`` and
    ``parent_conv_id``. ``n_leaves`` and ``saved_tokens`` are subtree totals, where each node saves the ``n_tokens`` of
    its last turn for all but one conversation. ``n_ends`` conversations end at the node, and ``ends_sha256`` is the
    checksum of their comma-separated ids in ascending order. Use ``with_texts`` to add the last turn's content.

    Null turn numbers sort first, ties are broken by digest, and duplicate rows count as separate turns. A null role
    or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts and conversations may be of any
    length. Other columns are ignored. Ids in ``conversations`` that have no turns end at the root.
    If there are no conversations, the result is empty.
    """
    valid_inputs = [
        df and df.filter("conv_id IS NOT NULL") for df in (turns, conversations)
    ]
    screened = materialise(_screen_prefixes(*valid_inputs, settings))
    contributions = materialise(_compute_prefix_contributions(screened))
    tails = with_columns(
        screened.filter(f"part = '{_TAIL}'"), {"parent_conv_id": "conv_id"}
    )
    grouped = _aggregate_nodes(contributions.filter(f"part = '{_DOUBTFUL}'")).select(
        *NODE_COLUMNS
    )
    return grouped.union(
        _build_singleton_nodes(contributions.filter(f"part = '{_HEAD}'"))
    ).union(_build_singleton_nodes(tails))


def with_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, null for the root. A shared turn appears once."""
    turn_texts = turns.select(
        *named_columns(
            conv_id="bigint(conv_id)", turn_digest=_TURN_DIGEST, role=ROLE, text=TEXT
        )
    )
    joined = nodes.join(
        turn_texts.dropDuplicates(["conv_id", "turn_digest"]),
        ["conv_id", "turn_digest"],
        "left",
    )
    return joined.select(*nodes.columns, "role", "text")
