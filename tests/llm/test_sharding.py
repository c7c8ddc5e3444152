"""Shards are balanced, positions are contiguous, and rebalancing moves little data."""

import random
import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pytest
from xxhash import xxh64_intdigest

from gaugewatch.frames import create_small_df
from gaugewatch.llm import queries, sharding
from gaugewatch.session import lent_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    is_native,
    with_clashing_columns,
)


def compute_shard_sizes(slot_map, slot_stats) -> list[int]:
    totals = Counter()
    for shard, size in zip(slot_map.shards, slot_stats.n_bytes):
        totals[shard] += size
    return [totals[shard] for shard in range(slot_map.n_shards)]


def assert_contiguous_positions(shard_positions) -> None:
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


@pytest.mark.parametrize("n_shards", [1, 15, 16, 17, 40])
def test_rebalance_balances_shards_with_minimal_data_movement(n_shards):
    rng = random.Random(22)
    slot_stats = sharding.SlotStats(
        tuple(int(rng.lognormvariate(10, 1)) for _ in range(4096)), (1,) * 4096
    )
    old_map = sharding.plan_slots(slot_stats, 16)
    new_map = sharding.rebalance(old_map, slot_stats, n_shards)
    sizes = compute_shard_sizes(new_map, slot_stats)
    total_bytes = sum(slot_stats.n_bytes)
    assert (old_map.version, new_map.version, sum(sizes)) == (1, 2, total_bytes)
    assert max(sizes) - min(sizes) <= 0.005 * total_bytes / n_shards
    moved_bytes = sum(
        size
        for size, old, new in zip(slot_stats.n_bytes, old_map.shards, new_map.shards)
        if old != new
    )
    assert moved_bytes / total_bytes <= 1.1 * abs(n_shards - 16) / max(n_shards, 16)


def test_new_version_is_saved_only_when_slot_map_changes(spark, path):
    docs = with_clashing_columns(
        documents(spark, ["same text"] * 2000 + ["x" * n for n in range(900)]),
        "shard",
        "position",
    )

    def assign_shards(n_shards: int) -> dict[int, int]:
        sharded_df = sharding.shard_documents(docs, path, n_shards)
        assert is_native(sharded_df)
        assert_contiguous_positions(
            [tuple(row) for row in sharded_df.select("shard", "position").collect()]
        )
        return dict(sharded_df.select("doc_id", "shard").collect())

    before = assign_shards(4)
    assert assign_shards(4) == before
    assert max(Counter(before[n] for n in range(2000)).values()) < 1000
    after = assign_shards(5)
    assert {after[n] for n in after if after[n] != before[n]} == {4}
    assert sharding.load_slot_map(spark, path).version == 2
    old_map = sharding.load_slot_map(spark, path, version=1)
    assert (
        dict(sharding.with_shard(docs, old_map).select("doc_id", "shard").collect())
        == before
    )
    with pytest.raises(FileExistsError):
        sharding.save_slot_map(spark, path, old_map)


def test_writes_all_edge_case_duplicate_and_null_key_rows(spark, tmp_path, path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    sharding.write_shards(
        sharding.shard_documents(docs, str(tmp_path / "map"), 3), path
    )
    written_rows = spark.read.parquet(path).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert_contiguous_positions([(row.shard, row.position) for row in written_rows])


def test_null_key_rows_are_distributed_evenly_across_shards(spark, path):
    docs = create_small_df(
        spark,
        [(None, f"text {n:04d}") for n in range(2000)],
        "doc_id bigint, text string",
    )
    sizes = dict(
        sharding.shard_documents(docs, path, 4).groupBy("shard").count().collect()
    )
    assert sizes == pytest.approx(dict.fromkeys(range(4), 500), abs=5)


def test_positions_for_skewed_keys_are_assigned_across_tasks(spark, path):
    rows = [([n, -1, -2][n % 3], f"text {n}") for n in range(3000)]
    docs = with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string"), "part", "count"
    )
    with lent_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = sharding.shard_documents(
            docs.repartition(3), path, 2, crowded_rows=100
        )
        actual = sharded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert is_native(sharded_df)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_contiguous_positions([(row.shard, row.position) for row in actual])
    assert max(Counter((row.doc_id, row.task) for row in actual).values()) < 300


def test_empty_table_produces_slot_map_covering_all_shards(spark, path):
    assert sharding.shard_documents(documents(spark, []), path, 8).collect() == []
    assert set(Counter(sharding.load_slot_map(spark, path).shards).values()) == {
        sharding.SLOTS // 8
    }


def test_shard_by_bytes_on_realistic_documents(spark, tables):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.table(spark, tables, "documents").collect()
    }
    rows = queries.shard_by_bytes(spark, tables).collect()
    sizes = Counter()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    for row in rows:
        sizes[row.shard] += row.size
    assert len(sizes) == 16
    assert max(sizes.values()) < 1.01 * min(sizes.values())


def test_shard_assignments_and_positions_match_reference(spark, path):
    sizes = [3_000_001, *(n * n % 9973 * 3 + 1 for n in range(1, 600))]
    digests = (
        xxh64_intdigest(n.to_bytes(8, "little"), seed=42) for n in range(len(sizes))
    )
    slots = [digest % 64 for digest in digests]
    slot_sizes = Counter()
    shard_sizes = [0] * 3
    shard_by_slot = {}
    for slot, size in zip(slots, sizes):
        slot_sizes[slot] += size
    for slot, size in slot_sizes.most_common():
        shard_by_slot[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[shard_by_slot[slot]] += size
    rows = sorted((shard_by_slot[slot], slot, n) for n, slot in enumerate(slots))
    expected = [
        (*row, position)
        for _, shard_rows in groupby(rows, itemgetter(0))
        for position, row in enumerate(shard_rows)
    ]
    sharded_df = sharding.shard_documents(
        documents(spark, ["x" * (size - 1) for size in sizes]), path, 3, n_slots=64
    )
    assert (
        sorted(
            sharded_df.select("shard", "virtual_slot", "doc_id", "position").collect()
        )
        == expected
    )
