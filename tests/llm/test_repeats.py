"""Salted hashing splits up duplicate rows, preserves every row, and gives the same result with or without a broadcast."""

from collections import Counter

from gaugewatch.frames import create_small_df
from gaugewatch.llm.repeats import MAX_COPIES_PER_HASH, assign_salted_hashes
from tests.llm.corpus import get_physical_plan

SCHEMA = "doc_id bigint, text string"


def test_duplicates_are_salted_identically_with_and_without_broadcast(spark):
    counts = Counter(
        {
            (1, "a"): 2500,
            (None, None): 40,
            (2, "b"): MAX_COPIES_PER_HASH + 1,
            (2, "c"): MAX_COPIES_PER_HASH,
        }
    )
    counts.update((n, "single") for n in range(3, 50))
    df = create_small_df(spark, counts.elements(), SCHEMA)
    broadcast_result = assign_salted_hashes(df.repartition(5), "2", 7)
    shuffle_result = assign_salted_hashes(df, "2", 7, broadcast_rows=2)
    assert "Broadcast" in get_physical_plan(
        broadcast_result.rows
    ) and "Broadcast" not in get_physical_plan(shuffle_result.rows)
    actual = Counter(broadcast_result.rows.collect())
    assert actual == Counter(shuffle_result.rows.collect())
    assert broadcast_result.size == shuffle_result.size == 2 * counts.total()
    assert Counter(row[:2] for row in actual.elements()) == counts
    assert Counter(row[:2] for row in actual) == {
        row: -(-n // MAX_COPIES_PER_HASH) for row, n in counts.items()
    }


def test_few_duplicates_need_no_shuffle_and_hashes_are_deterministic_per_seed(spark):
    df = create_small_df(spark, [(1, "a"), (1, "a"), (2, None)], SCHEMA)
    first_df, same_seed_df, other_seed_df = (
        assign_salted_hashes(df, "1", seed).rows for seed in (1, 1, 2)
    )
    assert "Exchange" not in get_physical_plan(first_df)
    assert first_df.collect() == same_seed_df.collect() != other_seed_df.collect()


def test_empty_input_has_zero_size(spark):
    result = assign_salted_hashes(create_small_df(spark, [], SCHEMA), "1", 1)
    assert (result.rows.collect(), result.size) == ([], 0)
