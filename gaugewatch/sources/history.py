"""The history table: all scored readings, stored as Parquet partitioned by ``date`` and ``device_id``.

Always use ``read_history`` to read the table, so that appends become visible atomically (see ``appends``).
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugewatch.functions.sql import array, ident, with_columns
from gaugewatch.schema import HISTORY_FIELDS, HISTORY_TYPES, to_ddl
from gaugewatch.session import parallelism
from gaugewatch.sources import folders, mounted, partitions
from gaugewatch.sources.appends import (
    AppendLog,
    CommitCondition,
    append_number_expr,
    file_prefix,
)

_ROWS_PER_TASK = 8_000_000
_MIN_ROWS_PER_TASK = 100
_BUCKETS_PER_TASK = 64
_MAX_BUCKETS = 10_000

# Directory names cannot contain NUL or exceed 255 bytes, and Spark escapes each special character as three bytes.
# Spark also reads some names as null or skips them. To stop such a device ID from permanently blocking the scorer,
# it is stored in the data files and its hash is used as the partition value.
_IS_VALID_PARTITION_VALUE = r"""device_id IS NULL OR (
    device_id NOT IN ('', '__HIVE_DEFAULT_PARTITION__')
    AND NOT contains(device_id, chr(0)) AND NOT endswith(device_id, '._COPYING_')
    AND (octet_length(device_id) <= 80 OR octet_length(device_id) + 2 * regexp_count(device_id, r'[^\w.-]') <= 240)
)"""
_DEVICE_PARTITION_EXPRS = {
    "device_id": f"if({_IS_VALID_PARTITION_VALUE}, device_id, concat('sha256-', sha2(device_id, 256)))",
    "full_device_id": f"if({_IS_VALID_PARTITION_VALUE}, NULL, device_id)",
}
_PARTITION_COLUMNS = ("date", "device_id")
_STORED_TYPES = HISTORY_TYPES | {"full_device_id": "string"}


def _estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, math.ceil(n_rows / _ROWS_PER_TASK), min(cores, n_rows // _MIN_ROWS_PER_TASK)
    )


def _repartition_by_key_counts(df: DataFrame) -> DataFrame:
    """Repartition evenly using one count by partition key, avoiding the extra sampling pass of range partitioning.

    Keys are hashed into buckets, whose cumulative row counts are split into equal ranges. Only buckets that cross a
    range boundary are divided, using the ``_spread`` salt, so a skewed key gets tasks in proportion to its size.
    """
    n_buckets = min(_BUCKETS_PER_TASK * parallelism(df.sparkSession), _MAX_BUCKETS)
    bucket_expr = f"pmod(hash({', '.join(_PARTITION_COLUMNS)}), {n_buckets})"
    counts = dict(df.groupBy(expr(bucket_expr)).count().collect())
    sizes = [counts.get(bucket_id, 0) for bucket_id in range(n_buckets)]
    *offsets, n_rows = accumulate(sizes, initial=0)
    offset, size = (
        f"{array(f'{value}L' for value in values)}[{bucket_expr}]"
        for values in (offsets, sizes)
    )
    position = f"{offset} + pmod(_spread, greatest({size}, 1))"
    num_tasks = _estimate_num_tasks(df.sparkSession, n_rows)
    return df.repartitionById(
        num_tasks, expr(f"int(({position}) * {num_tasks} DIV {max(n_rows, 1)})")
    )


def _write(
    df: DataFrame, path: str, n_rows: int | None, append_number: int | None = None
) -> None:
    """Write one file per table partition, unless balancing splits the partition across several tasks."""
    sort_keys = (*_PARTITION_COLUMNS, "timestamp")
    # Rows in a micro-batch share a timestamp, so salt with a row hash to split them further.
    salt = {"_spread": "hash(*)"}
    if n_rows is None:
        balanced_df = with_columns(
            _repartition_by_key_counts(with_columns(df, salt)), _DEVICE_PARTITION_EXPRS
        )
    else:
        num_tasks = _estimate_num_tasks(df.sparkSession, n_rows)
        balanced_df = with_columns(
            df, _DEVICE_PARTITION_EXPRS | salt
        ).repartitionByRange(num_tasks, *sort_keys, "_spread")
    sorted_df = balanced_df.drop("_spread").sortWithinPartitions(*sort_keys)
    prefix = "part" if append_number is None else file_prefix(append_number)
    if local_root := folders.mounted_path(df.sparkSession, path):
        mounted.write_partitioned(sorted_df, _PARTITION_COLUMNS, local_root, prefix)
        return
    options = {
        "mapreduce.output.basename": prefix,
        # Determines Spark's temporary output directory, so one left by a killed job is not reused.
        "mapreduce.job.application.attempt.id": append_number or 0,
    }
    sorted_df.write.mode("append").options(**options).partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(path)


@dataclass(frozen=True)
class HistoryAppend:
    """An in-progress append. Its rows are not visible to readers until it is committed."""

    log: AppendLog
    path: str
    number: int

    def write(self, df: DataFrame, n_rows: int | None = None) -> None:
        """Write rows to this append. Pass an approximate ``n_rows`` to size the write without a count."""
        _write(df, self.path, n_rows, self.number)

    def check_current(self) -> None:
        self.log.check_current(self.number)


@contextmanager
def history_append(
    spark: SparkSession, path: str, decision: CommitCondition | None = None
) -> Iterator[HistoryAppend]:
    """Start an append that commits when the block succeeds, or as soon as the block writes the ``decision`` record."""
    partitions.recover_interrupted_replace(spark, path)
    log = AppendLog(spark, path)
    with log.append(decision) as append_number:
        yield HistoryAppend(log, path, append_number)


def append_history(df: DataFrame, path: str, n_rows: int | None = None) -> None:
    """Append history rows atomically. Pass an approximate ``n_rows`` to size the write without a count."""
    with history_append(df.sparkSession, path) as append:
        append.write(df, n_rows)


def create_history_conflict_check(
    spark: SparkSession, path: str, dates: Collection[str]
) -> folders.ConflictCheck:
    """Create a conflict check for ``dates``. Call this before reading them and run the check before overwriting.

    Fails immediately if the partitions contain files from a pending append, which would be overwritten unread.
    """
    check = partitions.create_partition_conflict_check(spark, path, dates)
    pending = AppendLog(spark, path).visible().pending
    for folder in (
        partitions.list_partition_paths(spark, path, dates) if pending else ()
    ):
        if folders.glob_paths(spark, f"{folder}/*/{file_prefix(pending)}-*"):
            raise folders.ConcurrentWriteError(
                f"an append to {folder} has not ended; let its job finish or restart it"
            )
    return check


def replace_history_dates(
    df: DataFrame,
    path: str,
    dates: Collection[str] = (),
    n_rows: int | None = None,
    unchanged: folders.ConflictCheck | None = None,
) -> None:
    """Overwrite the date partitions in ``df`` and clear any other ``dates``, if the ``unchanged`` check passes."""
    write = folders.with_conflict_check(
        lambda staging_path: _write(df, staging_path, n_rows), unchanged
    )
    partitions.replace_partitions(df.sparkSession, path, write, dates)


def list_history_dates(
    spark: SparkSession, path: str, since: str = "", before: str | None = None
) -> list[str]:
    """List the partition dates from ``since`` (inclusive) to ``before`` (exclusive). Defaults to all dates."""
    dates = partitions.list_partition_values(spark, path)
    return [
        date for date in dates if since <= date and (before is None or date < before)
    ]


def read_history(
    spark: SparkSession,
    path: str,
    dates: Collection[str] | None = None,
    columns: Sequence[str] = HISTORY_FIELDS,
    skip_appends: Collection[int] = (),
) -> DataFrame:
    """Read the history rows committed as of this call, or return an empty DataFrame if there are none.

    A mounted table with many partitions is listed and read inside tasks, with no predicate pushdown or column pruning,
    so pass only the ``dates`` and ``columns`` needed. The schema is explicit because Spark would otherwise infer
    device partition ``007`` as 7. Use ``skip_appends`` to exclude previously read appends by number.
    """
    file_filter = AppendLog(spark, path).visible().includes("_metadata.file_name")
    if skip_appends:
        file_filter += f" AND {append_number_expr('_metadata.file_name')} NOT IN ({', '.join(map(str, skip_appends))})"
    local_root = folders.mounted_path(spark, path)
    path_groups = (
        partitions.resolve_read_paths(spark, path, dates).values() if local_root else ()
    )
    local_paths = [
        local_root + folder.removeprefix(path)
        for group in path_groups
        for folder in group
    ]
    if mounted.has_many_folders(local_paths):
        read_columns = (
            [*columns, "full_device_id"] if "device_id" in columns else columns
        )
        schema = to_ddl({name: _STORED_TYPES[name] for name in read_columns})
        stored_df = mounted.read_partitioned(
            spark, local_paths, _PARTITION_COLUMNS, schema, file_filter
        )
    else:
        stored_df = partitions.read_partitions(
            spark, path, to_ddl(_STORED_TYPES), dates, file_filter
        )
    device_id_expr = "coalesce(full_device_id, device_id) AS device_id"
    return stored_df.selectExpr(
        *(device_id_expr if name == "device_id" else ident(name) for name in columns)
    )
