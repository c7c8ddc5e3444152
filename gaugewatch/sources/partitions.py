"""Date-partitioned Parquet tables with crash-safe replacement of individual partitions.

Dynamic partition overwrite deletes a partition before moving the new one in, and never empties a partition.
This module moves the old partition to a backup directory instead, so after an interruption every date is
either fully old or fully new. Replaced partitions end up under ``_replaced``, to be cleared by the table
owner's retention policy. Concurrent writers to a table are not supported.
"""

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugewatch.frames import create_small_df
from gaugewatch.session import limit_listing_parallelism
from gaugewatch.sources import folders

_BACKUP_DIR = "_aside"
_REPLACED_DIR = "_replaced"


def _list_partition_dirs(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the names of the partition directories directly under ``path``, keyed by partition value."""
    names = (
        name
        for name in folders.list_dir(spark, path)
        if "=" in name and name[0] not in "._"
    )
    return {unquote(name.partition("=")[2]): name for name in names}


def _find_orphaned_backups(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the partitions that an interrupted job backed up but did not replace."""
    backups = _list_partition_dirs(spark, f"{path}/{_BACKUP_DIR}")
    return {
        value: name
        for value, name in backups.items()
        if not folders.exists(spark, f"{path}/{name}")
    }


def list_partition_values(spark: SparkSession, path: str) -> list[str]:
    """List the values of the table's first partition column without reading any files."""
    return sorted(
        {*_list_partition_dirs(spark, path), *_find_orphaned_backups(spark, path)}
    )


def list_partition_paths(
    spark: SparkSession, path: str, values: Collection[str]
) -> list[str]:
    return [
        f"{path}/{name}"
        for value, name in _list_partition_dirs(spark, path).items()
        if value in values
    ]


def resolve_read_paths(
    spark: SparkSession, path: str, values: Collection[str] | None = None
) -> dict[str, list[str]]:
    """Return the top-level partition paths to read, grouped by base path and optionally limited to ``values``."""
    return {
        base_path: [
            f"{base_path}/{name}"
            for value, name in names.items()
            if values is None or value in values
        ]
        for base_path, names in (
            (path, _list_partition_dirs(spark, path)),
            (f"{path}/{_BACKUP_DIR}", _find_orphaned_backups(spark, path)),
        )
    }


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    values: Collection[str] | None = None,
    file_filter: str = "true",
) -> DataFrame:
    """Read the table, optionally pruned to ``values`` of its first partition column to avoid listing the rest.

    ``file_filter`` is a SQL predicate on ``_metadata``. Files that do not match are not opened.
    """
    result_df = create_small_df(spark, [], schema)
    for base_path, partition_paths in resolve_read_paths(spark, path, values).items():
        if partition_paths:
            with limit_listing_parallelism(spark):
                partitions_df = (
                    spark.read.schema(schema)
                    .option("basePath", base_path)
                    .parquet(*partition_paths)
                )
            result_df = result_df.unionByName(partitions_df.filter(file_filter))
    return result_df.select(*StructType.fromDDL(schema).names)


def recover_interrupted_replace(spark: SparkSession, path: str) -> None:
    """Restore or archive the backups left by an interrupted partition replacement. Every writer calls this first."""
    for name in _list_partition_dirs(spark, f"{path}/{_BACKUP_DIR}").values():
        is_replaced = folders.exists(spark, f"{path}/{name}")
        target = (
            f"{path}/{_REPLACED_DIR}/{uuid.uuid4().hex}/{name}"
            if is_replaced
            else f"{path}/{name}"
        )
        folders.move(spark, f"{path}/{_BACKUP_DIR}/{name}", target)


def create_partition_conflict_check(
    spark: SparkSession, path: str, values: Collection[str]
) -> folders.ConflictCheck:
    """Return a write conflict check. Create it before reading the partitions and run it before replacing them."""
    recover_interrupted_replace(spark, path)
    return folders.watch(spark, list_partition_paths(spark, path, values))


def replace_partitions(
    spark: SparkSession, path: str, write: folders.Writer, values: Collection[str] = ()
) -> None:
    """Replace the partitions that ``write`` produces, and drop any in ``values`` that it does not produce.

    ``write`` may read the table itself, since nothing is moved until it has finished.
    """
    recover_interrupted_replace(spark, path)
    staging_dir = folders.ManagedDirectory(spark, path, write)
    new_dirs = _list_partition_dirs(spark, staging_dir.path)
    old_dirs = _list_partition_dirs(spark, path)
    archive_path = f"{path}/{_REPLACED_DIR}/{uuid.uuid4().hex}"
    for value, name in new_dirs.items():
        if value in old_dirs:
            folders.move(spark, f"{path}/{name}", f"{path}/{_BACKUP_DIR}/{name}")
        folders.move(spark, f"{staging_dir.path}/{name}", f"{path}/{name}")
        if value in old_dirs:
            folders.move(
                spark, f"{path}/{_BACKUP_DIR}/{name}", f"{archive_path}/{name}"
            )
    for value in sorted(old_dirs.keys() & set(values) - new_dirs.keys()):
        folders.move(
            spark, f"{path}/{old_dirs[value]}", f"{archive_path}/{old_dirs[value]}"
        )
    staging_dir.remove()
