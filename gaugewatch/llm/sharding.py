"""Sharding by fixed virtual slots, using only DataFrame operations.

A record's slot is a hash of its key (or its text, if the key is null) and never changes. A small persisted map assigns
slots to shards, so rebalancing or adding shards updates the map and moves only the records in reassigned slots.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.functions.sql import array, ident, named_columns, over, with_columns
from gaugewatch.sources import folders

SLOTS = 4096
RECORD_BYTES_EXPR = "bigint(coalesce(octet_length(text), 0) + 1)"

# Rebalancing stops when the largest and smallest shards differ by at most this fraction of the mean shard size.
BALANCE_TOLERANCE = 0.002

# A slot that exceeds both this row count and this fraction of all rows is skewed, and is salted for row numbering.
SKEW_ROW_THRESHOLD = 100_000
SKEW_FRACTION_THRESHOLD = 1 / 64

_SALT_BUCKETS = 256
_SALT_EXPR = f"int(pmod(xxhash64({_SALT_BUCKETS}, text), {_SALT_BUCKETS}))"
_VERSION_PREFIX = "version-"


class SlotStats(NamedTuple):
    """Byte and row counts, indexed by slot."""

    n_bytes: tuple[int, ...]
    n_rows: tuple[int, ...]


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from slot to shard."""

    shards: tuple[int, ...]
    n_shards: int
    version: int = 1


def _slot_expr(key: str, n_slots: int) -> str:
    return f"int(pmod(if({ident(key)} IS NULL, xxhash64(text), xxhash64({ident(key)})), {n_slots}))"


def _slot_lookup_expr(values: Sequence[int], index_expr: str) -> str:
    return f"get({array(f'{value}L' for value in values)}, {index_expr})"


def compute_slot_stats(
    docs: DataFrame, key: str = "doc_id", n_slots: int = SLOTS
) -> SlotStats:
    """Aggregate rows and bytes per slot, map-side. A record's size is its text's UTF-8 bytes (0 if null) plus 1."""
    totals = docs.groupBy(*named_columns(slot=_slot_expr(key, n_slots))).agg(
        *named_columns(n_bytes=f"sum({RECORD_BYTES_EXPR})", n_rows="count(*)")
    )
    stats_by_slot = {row.slot: (row.n_bytes, row.n_rows) for row in totals.collect()}
    return SlotStats(
        *zip(*(stats_by_slot.get(slot, (0, 0)) for slot in range(n_slots)))
    )


def _assign_slots_greedily(
    shards: list[int | None], slot_sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Assign unassigned slots, largest first, to the smallest shard. Mutates ``shards`` and returns the shard sizes."""
    shard_sizes = [0] * n_shards
    for slot in sorted(
        range(len(shards)), key=lambda slot: (shards[slot] is None, -slot_sizes[slot])
    ):
        if shards[slot] is None:
            shards[slot] = (
                shard_sizes.index(min(shard_sizes))
                if slot_sizes[slot]
                else slot % n_shards
            )
        shard_sizes[shards[slot]] += slot_sizes[slot]
    return shard_sizes


def plan_slots(stats: SlotStats, n_shards: int) -> SlotMap:
    """Build an initial slot map balanced by byte size. Empty slots are assigned round-robin for future records."""
    return rebalance(
        SlotMap((n_shards,) * len(stats.n_bytes), n_shards, version=0), stats
    )


def rebalance(
    current: SlotMap,
    stats: SlotStats,
    n_shards: int | None = None,
    tolerance: float = BALANCE_TOLERANCE,
) -> SlotMap:
    """Return the next version of a slot map, rebalanced for new slot sizes or a new shard count.

    Slots on removed shards are reassigned first. Slots then move one at a time from the largest shard to the smallest
    until the two are within ``tolerance`` or no move would narrow the gap. All other assignments are unchanged.
    """
    n_shards, slot_sizes = (
        current.n_shards if n_shards is None else n_shards
    ), stats.n_bytes
    if not 1 <= n_shards <= len(slot_sizes) == len(current.shards):
        raise ValueError(
            "the loads must be of the map's slots, and there must be from one shard to one per slot"
        )
    shards = [shard if shard < n_shards else None for shard in current.shards]
    shard_sizes = _assign_slots_greedily(shards, slot_sizes, n_shards)
    mean_size = sum(shard_sizes) / n_shards
    while (gap := max(shard_sizes) - min(shard_sizes)) > tolerance * mean_size:
        source, target = shard_sizes.index(max(shard_sizes)), shard_sizes.index(
            min(shard_sizes)
        )
        movable = [
            slot
            for slot, shard in enumerate(shards)
            if shard == source and 0 < slot_sizes[slot] < gap
        ]
        if not movable:
            break
        slot = min(
            movable,
            key=lambda slot: abs(
                slot_sizes[slot]
                - min(shard_sizes[source] - mean_size, mean_size - shard_sizes[target])
            ),
        )
        shards[slot] = target
        shard_sizes[source] -= slot_sizes[slot]
        shard_sizes[target] += slot_sizes[slot]
    return SlotMap(tuple(shards), n_shards, current.version + 1)


def save_slot_map(spark: SparkSession, path: str, slot_map: SlotMap) -> None:
    """Write a slot map atomically alongside its earlier versions. An existing version is never overwritten."""
    df = spark.range(1, numPartitions=1).selectExpr(
        f"posexplode({array(map(str, slot_map.shards))}) AS (virtual_slot, shard)",
        f"{slot_map.n_shards} AS n_shards",
    )
    folders.write_atomic(
        spark, f"{path}/{_VERSION_PREFIX}{slot_map.version:06d}", df.write.parquet
    )


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map, by default the latest version. Returns None if no map has been saved."""
    versions = [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in folders.list_dir(spark, path)
        if name.startswith(_VERSION_PREFIX)
    ]
    if not versions:
        return None
    version = version or max(versions)
    rows = sorted(
        spark.read.parquet(f"{path}/{_VERSION_PREFIX}{version:06d}").collect()
    )
    return SlotMap(tuple(row.shard for row in rows), rows[0].n_shards, version)


def with_shard(docs: DataFrame, slot_map: SlotMap, key: str = "doc_id") -> DataFrame:
    """Add or replace ``virtual_slot`` and ``shard``, without a shuffle."""
    slot_expr = _slot_expr(key, len(slot_map.shards))
    return with_columns(
        docs,
        {
            "virtual_slot": slot_expr,
            "shard": f"int({_slot_lookup_expr(slot_map.shards, slot_expr)})",
        },
    )


def _slot_position_expr(
    sharded: DataFrame, key: str, stats: SlotStats, crowded_rows: int
) -> str:
    """Build an expression that numbers each slot's rows from 0. Windows over skewed slots are salted by text hash."""
    skew_threshold = max(crowded_rows, SKEW_FRACTION_THRESHOLD * sum(stats.n_rows))
    skewed_slots = [
        slot for slot, n_rows in enumerate(stats.n_rows) if n_rows > skew_threshold
    ]
    if not skewed_slots:
        return f"row_number() {over(['virtual_slot'], [ident(key)])} - 1"
    # Bucket 0 covers all non-skewed slots. Fewer than 64 slots can be skewed, so the bucket counts are safe to collect.
    skew_index = f"int(array_position({array(map(str, skewed_slots))}, virtual_slot))"
    bucket_expr = f"if({skew_index} = 0, 0, 1 + ({skew_index} - 1) * {_SALT_BUCKETS} + {_SALT_EXPR})"
    bucket_counts = dict(
        sharded.select(*named_columns(part=bucket_expr))
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = [0]
    for first_bucket in range(1, len(skewed_slots) * _SALT_BUCKETS, _SALT_BUCKETS):
        offsets += accumulate(
            (
                bucket_counts.get(first_bucket + salt, 0)
                for salt in range(_SALT_BUCKETS - 1)
            ),
            initial=0,
        )
    return f"{_slot_lookup_expr(offsets, bucket_expr)} + row_number() {over(['virtual_slot', bucket_expr], [ident(key)])} - 1"


def shard_documents(
    docs: DataFrame,
    map_path: str,
    n_shards: int,
    key: str = "doc_id",
    n_slots: int = SLOTS,
    crowded_rows: int = SKEW_ROW_THRESHOLD,
) -> DataFrame:
    """Add or replace ``virtual_slot``, ``shard`` and ``position`` (contiguous from 0 within each shard).

    The slot map at ``map_path`` is created if missing and rebalanced otherwise; a changed map is saved as a new
    version. Rows are numbered per slot and offset by the row counts of the shard's earlier slots, so no task processes
    a whole shard. Duplicate texts are distributed by key, and rows with a null key by text. Rows with the same key share
    a slot but get distinct positions; if that slot is skewed, they are split across tasks by text. Empty input
    returns no rows but still saves a map.
    """
    spark = docs.sparkSession
    stored_map = load_slot_map(spark, map_path)
    stats = compute_slot_stats(
        docs, key, len(stored_map.shards) if stored_map else n_slots
    )
    slot_map = (
        rebalance(stored_map, stats, n_shards)
        if stored_map
        else plan_slots(stats, n_shards)
    )
    if not stored_map or (slot_map.shards, slot_map.n_shards) != (
        stored_map.shards,
        stored_map.n_shards,
    ):
        save_slot_map(spark, map_path, slot_map)
    rows_per_shard, slot_offsets = Counter(), []
    for shard, n_rows in zip(slot_map.shards, stats.n_rows):
        slot_offsets.append(rows_per_shard[shard])
        rows_per_shard[shard] += n_rows
    sharded = with_shard(docs, slot_map, key)
    position_expr = f"{_slot_lookup_expr(slot_offsets, 'virtual_slot')} + {_slot_position_expr(sharded, key, stats, crowded_rows)}"
    return with_columns(sharded, {"position": position_expr})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shard_documents`` output to a new folder, partitioned by ``shard`` and sorted by position in each task."""
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
