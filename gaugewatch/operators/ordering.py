"""Order-dependent calculations that stay parallel when the data is skewed towards one device.

A window partitioned by device sends all of a device's rows to one task. Here the rows are first
range-bucketed into slices of equal size. Windows run per device and slice, and only each slice's
partial aggregate goes through the device-level window.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession

from gaugewatch.frames import coalesce_for_sketches, materialise
from gaugewatch.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    double,
    doubles,
    named_columns,
    over,
    with_columns,
)
from gaugewatch.session import parallelism

SLICE = "_slice"

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 4
_MIN_SLICES = 128
_MAX_SLICES = 10_000
_ACCURACY_PER_PART = 8
_MAX_EXACT_DOUBLE_INT = 2**53


def compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], count: int
) -> list[list[float]]:
    """Return the distinct finite boundaries that split each numeric column into about ``count`` equal-sized buckets."""
    probabilities = doubles(i / count for i in range(1, count))
    quantile_exprs = (
        f"percentile_approx({name}, {probabilities}, {_ACCURACY_PER_PART * count})"
        for name in columns
    )
    quantiles = (
        coalesce_for_sketches(df).selectExpr(*quantile_exprs).first()
        if count > 1
        else [None] * len(columns)
    )
    return [sorted(set(filter(math.isfinite, values or ()))) for values in quantiles]


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices to use for the session's parallelism."""
    return min(max(_SLICES_PER_TASK * parallelism(spark), _MIN_SLICES), _MAX_SLICES)


def with_slice(
    df: DataFrame,
    key: str,
    tiebreak: str | None = None,
    count: int | None = None,
    cuts: Sequence[list[float]] = (),
) -> DataFrame:
    """Bucket rows into about ``count`` slices, adding a ``SLICE`` id non-decreasing in the numeric, non-null ``key``.

    The boundaries are quantiles, computed in one scan of the key, so slices are balanced for any
    distribution. They are inlined as literals, so a retried task assigns its rows to the same slices. A hot
    key too frequent for one slice is itself a boundary, and its rows are split further by ``tiebreak``.
    Pass precomputed ``cuts`` from ``compute_quantile_boundaries`` to skip the scan.
    """
    count = count or get_slice_count(df.sparkSession)
    key_exprs = {"_key": f"double({key})"} | (
        {"_tie": f"double({tiebreak})"} if tiebreak else {}
    )
    keyed_df = with_columns(df, key_exprs)
    cuts = [
        boundaries or [0.0]
        for boundaries in cuts
        or compute_quantile_boundaries(keyed_df, list(key_exprs), count)
    ]
    bucket_columns = [f"{name}_bucket" for name in key_exprs]
    splits = [[-math.inf, *boundaries, math.inf] for boundaries in cuts]
    bucketed_df = Bucketizer(
        splitsArray=splits, inputCols=list(key_exprs), outputCols=bucket_columns
    ).transform(keyed_df)
    slice_expr = "_key_bucket"
    if tiebreak:
        on_boundary = f"_key IN ({', '.join(map(double, cuts[0]))}) AND abs(_key) < {_MAX_EXACT_DOUBLE_INT}"
        slice_expr = (
            f"_key_bucket * {count + 1} + if({on_boundary}, _tie_bucket, {count})"
        )
    return bucketed_df.selectExpr(
        f"* EXCEPT ({', '.join([*key_exprs, *bucket_columns])})",
        f"bigint({slice_expr}) AS {SLICE}",
    )


def _with_running_aggregate(
    sliced_df: DataFrame, keys: Sequence[str], order_by: str, agg_func: str, value: str
) -> DataFrame:
    """Add the aggregates ``_within`` (running, in the row's slice), ``_before`` (earlier slices) and ``_all`` (all slices).

    Requires non-null ``keys``, an ``order_by`` that is unique per group, and a ``SLICE`` consistent with that order.
    """
    slice_keys = [*keys, SLICE]
    partials_df = sliced_df.groupBy(*slice_keys).agg(
        *named_columns(_part=f"{agg_func}({value})")
    )
    cross_slice_df = partials_df.selectExpr(
        *slice_keys,
        f"{agg_func}(_part) {over(keys, [SLICE], PRECEDING_ROWS_FRAME)} AS _before",
        f"{agg_func}(_part) {over(keys)} AS _all",
    )
    within_slice_df = with_columns(
        sliced_df,
        {
            "_within": f"{agg_func}({value}) {over(slice_keys, [order_by], CUMULATIVE_FRAME)}"
        },
    )
    return within_slice_df.join(cross_slice_df, slice_keys).drop(SLICE)


def with_running_total(
    sliced_df: DataFrame, keys: Sequence[str], order_by: str, value: str, name: str
) -> DataFrame:
    """Add the running sum of ``value`` as ``name`` and the group total as ``<name>_total``."""
    return _with_running_aggregate(sliced_df, keys, order_by, "sum", value).selectExpr(
        "* EXCEPT (_within, _before, _all)",
        f"coalesce(_before, 0) + _within AS {name}",
        f"_all AS {name}_total",
    )


def with_running_max(
    sliced_df: DataFrame, keys: Sequence[str], order_by: str, value: str, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group as ``name``."""
    return _with_running_aggregate(sliced_df, keys, order_by, "max", value).selectExpr(
        "* EXCEPT (_within, _before, _all)", f"greatest(_before, _within) AS {name}"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number over a total order as ``name``, without moving all rows to one partition.

    The rows are sorted across partitions and materialised; only the partition sizes are collected.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part")
        .agg(*named_columns(first="min(_row)", n="count(*)"))
        .collect()
    )
    start_rows = accumulate((stats.n for stats in partition_stats), initial=1)
    offsets = {
        stats._part: start_row - stats.first
        for stats, start_row in zip(partition_stats, start_rows)
    }
    offset_literals = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_part, _row)",
        f"_row + get(array({offset_literals}), _part) AS {name}",
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered by ``place``.

    For a filter of this shape Spark keeps only ``n`` rows per group on each map task before it shuffles,
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    return with_columns(df, {"place": f"row_number() {over(keys, order_by)}"}).filter(
        f"place <= {int(n)}"
    )
