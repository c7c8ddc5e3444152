"""Seeded row hashes, salted to avoid skew from heavily duplicated rows.

A plain hash sends all copies of a row to one partition, and a random salt may change when a task is retried. Instead,
copies are counted map-side and regenerated with sequence numbers, which spreads them out deterministically.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import ident, named_columns, with_columns
from gaugewatch.session import parallelism

# Maximum number of copies of a row that share a hash.
MAX_COPIES_PER_HASH = 16

# Maximum number of frequent-row hashes to broadcast, at eight bytes each.
BROADCAST_ROWS = 1_000_000

_COPIES_PER_BLOCK = 1024


class HashedRows(NamedTuple):
    """Rows with their hash in the ``draw`` column, and their total size."""

    rows: DataFrame
    size: int


def _salt_duplicates(df: DataFrame) -> DataFrame:
    """Salt ``draw`` for each group of copies after the first. Copies are regenerated in blocks spread across tasks."""
    counted = df.groupBy(*map(ident, df.columns)).agg(
        *named_columns(_copies="count(*)")
    )
    blocks = counted.selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {_COPIES_PER_BLOCK}L)) AS _first"
    )
    repartitioned = blocks.repartition(parallelism(df.sparkSession), "draw", "_first")
    copy_index_expr = f"explode(sequence(_first, least(_first + {_COPIES_PER_BLOCK}, _copies) - 1)) AS _copy"
    salted_hash = f"if(_copy < {MAX_COPIES_PER_HASH}, draw, xxhash64(draw, _copy div {MAX_COPIES_PER_HASH}))"
    return with_columns(
        repartitioned.selectExpr("*", copy_index_expr), {"draw": salted_hash}
    ).drop("_copies", "_first", "_copy")


def assign_salted_hashes(
    df: DataFrame, size_expr: str, seed: int, broadcast_rows: int = BROADCAST_ROWS
) -> HashedRows:
    """Add ``draw``, a 64-bit hash shared by at most ``MAX_COPIES_PER_HASH`` copies of a row, and sum ``size_expr``.

    One pass shuffles hashes to find rows over that limit, and only those are regrouped. If there are more than
    ``broadcast_rows`` of them, all rows are regrouped, with the same result. Nulls compare equal; empty input has size 0.
    """
    hashed = df.selectExpr("*", f"xxhash64({int(seed)}L, *) AS draw")
    hash_stats = hashed.groupBy("draw").agg(
        *named_columns(n="count(*)", size=f"sum({size_expr})")
    )
    frequent_hash_cols = named_columns(
        draw=f"if(n > {MAX_COPIES_PER_HASH}, draw, NULL)"
    )
    sizes = materialise(
        hash_stats.select("size", *frequent_hash_cols)
        .groupBy("draw")
        .agg(*named_columns(size="sum(size)"))
    )
    total_size, n_frequent = sizes.selectExpr(
        "coalesce(sum(size), 0)", "count(draw)"
    ).first()
    if not n_frequent:
        return HashedRows(hashed, total_size)
    if n_frequent > broadcast_rows:
        return HashedRows(_salt_duplicates(hashed), total_size)
    frequent_hashes = broadcast(sizes.select("draw"))
    rare, frequent = (
        hashed.join(frequent_hashes, "draw", how) for how in ("left_anti", "left_semi")
    )
    return HashedRows(
        rare.unionByName(_salt_duplicates(frequent)).select(
            *map(ident, hashed.columns)
        ),
        total_size,
    )
