"""Versioned tables in which every write is a full snapshot."""

import re
from collections import deque
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import run_concurrently, create_small_df
from gaugewatch.sources import folders

_VERSION_PATTERN = re.compile(r"version-(\d+)")


class Snapshots:
    """A table stored as numbered snapshot directories. Readers use the highest version.

    Unlike an overwrite, a failed write leaves the previous snapshot intact, and a new snapshot may be
    computed from the old one. With ``keep``, only that many of the versions written through this instance are
    retained, which bounds the storage of a table that a stream replaces every few seconds.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._keep = keep
        self._written: deque[folders.ManagedDirectory] = deque()

    def _last(self, before: int | None = None) -> int | None:
        if before is None:
            names = filter(
                None,
                [
                    folders.find_last_match(
                        self._spark, f"{self._path}/version-{'[0-9]' * 10}"
                    )
                ],
            )
        else:
            names = folders.list_dir(self._spark, self._path)
        versions = (
            int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
        )
        return max(
            (version for version in versions if before is None or version < before),
            default=None,
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/version-{version:010d}"

    def latest(self, before: int | None = None) -> str | None:
        """Return the directory of the latest version, optionally limited to versions below ``before``."""
        version = self._last(before)
        return None if version is None else self._folder(version)

    def publish(self, write: folders.Writer, version: int | None = None) -> str:
        """Call ``write`` to create the next version, or ``version`` unless it exists, and return its directory."""
        version_dir = self._folder(
            (self._last() or 0) + 1 if version is None else version
        )
        if version is None or not folders.exists(self._spark, version_dir):
            self._written.append(folders.write_atomic(self._spark, version_dir, write))
        if self._keep and len(self._written) > self._keep:
            self._written.popleft().remove()
        return version_dir

    def write(self, df: DataFrame, version: int | None = None) -> str:
        return self.publish(df.write.parquet, version)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently as one atomic version, and return them read back from storage."""

        def write(directory: str) -> None:
            run_concurrently(
                self._spark,
                [
                    partial(df.write.parquet, f"{directory}/{name}")
                    for name, df in tables.items()
                ],
            )

        version_dir = self.publish(write)
        return {
            name: self._spark.read.schema(df.schema).parquet(f"{version_dir}/{name}")
            for name, df in tables.items()
        }

    def read_tables(self) -> dict[str, DataFrame]:
        """Read the tables last written by ``write_tables``, or return an empty dict if there are none."""
        version_dir = self.latest()
        names = folders.list_dir(self._spark, version_dir) if version_dir else []
        return {
            name: self._spark.read.parquet(f"{version_dir}/{name}") for name in names
        }

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        """Read the latest Parquet snapshot, or return an empty DataFrame if there is none."""
        version_dir = self.latest(before)
        return (
            self._spark.read.schema(schema).parquet(version_dir)
            if version_dir
            else create_small_df(self._spark, [], schema)
        )
