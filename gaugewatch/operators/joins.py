"""Skew-resistant joins that keep partitions balanced even when one key holds a third of the rows.

Rows are salted with a hash of ``salt_by``, an expression that varies within a key, and the other side of the join
is replicated for each of the key's salt values. The rows are read twice, so they should be materialised or cheap
to recompute.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import named_columns, over, with_columns
from gaugewatch.session import parallelism

BROADCAST_BYTES = 8 << 20

_SALT = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return with_columns(
        rows,
        {_SALT: f"int(pmod(xxhash64({salt_by}), {parallelism(rows.sparkSession)}))"},
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    only: str = "true",
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add group-level aggregates to each row, keeping the groups whose aggregates satisfy ``only``.

    Each aggregate is a function name (``sum``, ``min`` or ``max``) and its argument. Only a key's per-salt
    partial aggregates are shuffled to a single task.
    """
    salted = _with_salt(rows, salt_by)
    partial_totals = salted.groupBy(key, _SALT).agg(
        *named_columns(
            **{name: f"{func}({arg})" for name, (func, arg) in aggregates.items()}
        )
    )
    group_totals = with_columns(
        partial_totals,
        {
            name: f"{func}({name}) {over([key])}"
            for name, (func, _) in aggregates.items()
        },
    )
    return null_safe_join(salted, group_totals.filter(only), [key, _SALT]).drop(_SALT)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per ``key``. Unmatched keys, including null, are also salted."""
    salted = _with_salt(rows, salt_by)
    salted_lookup = null_safe_join(salted.select(key, _SALT).distinct(), lookup, [key])
    return null_safe_join(salted, salted_lookup, [key, _SALT], "left").drop(_SALT)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Materialise ``lookup`` and broadcast-join it if it fits in ``broadcast_bytes``; otherwise use ``salted_join``."""
    lookup = materialise(lookup)
    (size_bytes,) = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if size_bytes <= broadcast_bytes:
        return null_safe_join(rows, broadcast(lookup), [key], "left")
    return salted_join(rows, lookup, key, salt_by)
