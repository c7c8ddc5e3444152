"""File and directory operations using the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
_STAGING = "_staging"

Writer = Callable[[str], None]
ConflictCheck = Callable[[], None]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_base_dir(spark: SparkSession, path: str) -> str:
    """Return the nearest directory at or above ``path`` as an absolute path with no scheme and a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not (fs.isDirectory(hadoop_path) or hadoop_path.isRoot()):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getPath().rstrip("/") + "/"


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is only accessible through Hadoop."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if there is no such directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last name matching a glob, if any. Hadoop sorts the matches, so only one is fetched from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def _get_raw_fs_and_path(spark: SparkSession, path: str):
    """Resolve a path with checksums bypassed, since a partially written checksum file makes its record unreadable."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    has_checksums = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return fs.getRawFileSystem() if has_checksums else fs, hadoop_path


def write_record(spark: SparkSession, path: str, record: Mapping[str, object]) -> None:
    """Write a small JSON object to a new file. Fails if the file already exists."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(json.dumps(record).encode())


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Read a record written by ``write_record``, or return None if the file is missing or truncated."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        content = file.readAllBytes()
    try:
        return json.loads(content)
    except ValueError:
        return None


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory atomically. Fails if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"cannot move {source} to {target}")


class ConcurrentWriteError(RuntimeError):
    """A table was modified while a job was rewriting it. Nothing was replaced, so the job is safe to retry."""


def watch(spark: SparkSession, paths: Iterable[str]) -> ConflictCheck:
    """Return a conflict check that fails if any directory's file count or total size has changed since this call."""

    def get_dir_stats(path: str) -> tuple[int, int] | None:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        summary = fs.getContentSummary(hadoop_path) if fs.exists(hadoop_path) else None
        return summary and (summary.getFileCount(), summary.getLength())

    initial_stats = {path: get_dir_stats(path) for path in paths}

    def check_unchanged() -> None:
        if changed_paths := [
            path
            for path, stats in initial_stats.items()
            if get_dir_stats(path) != stats
        ]:
            raise ConcurrentWriteError(
                f"written to in the meantime: {', '.join(changed_paths)}"
            )

    return check_unchanged


class ManagedDirectory:
    """A directory written by the current run. These are the only directories the library deletes.

    It is created in a hidden staging area under ``parent`` and published by moving it or its contents.
    """

    def __init__(self, spark: SparkSession, parent: str, write: Writer) -> None:
        self._spark = spark
        self.path = f"{parent}/{_STAGING}/{uuid.uuid4().hex}"
        try:
            write(self.path)
        except Exception:
            self.remove()
            raise

    def move_to(self, target: str) -> None:
        move(self._spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def write_atomic(spark: SparkSession, path: str, write: Writer) -> ManagedDirectory:
    """Write a new directory atomically by staging it and renaming it to ``path``."""
    staged_dir = ManagedDirectory(spark, path.rpartition("/")[0], write)
    staged_dir.move_to(path)
    return staged_dir


def write_if_absent(spark: SparkSession, path: str, write: Writer) -> None:
    """Call ``write_atomic`` unless the directory already exists, which makes retries idempotent."""
    if not exists(spark, path):
        write_atomic(spark, path, write)


def with_conflict_check(write: Writer, conflict_check: ConflictCheck | None) -> Writer:
    """Wrap a writer to run a conflict check from ``watch`` after writing."""

    def write_and_check(path: str) -> None:
        write(path)
        if conflict_check:
            conflict_check()

    return write_and_check
