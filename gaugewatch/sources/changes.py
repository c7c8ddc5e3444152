"""Merge-on-read tables with one row per key, updated by small streaming upserts."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.functions.sql import ident, named_columns
from gaugewatch.sources import folders

# Maximum number of batches a reader has to merge with the latest snapshot.
COMPACTION_INTERVAL = 30

_LOG_DIR_PATTERN = re.compile(r"(changes|whole)-(\d+)")


class ChangeLog:
    """Stores each batch's changed rows in a directory and periodically compacts them into a full snapshot.

    Each compaction deletes the directories superseded by the previous one, provided this instance wrote them.
    Data from another run is never deleted, but amounts to at most two snapshots and their changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_after: int = COMPACTION_INTERVAL,
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._keys = list(keys)
        self._fold_after = fold_after
        self._written: dict[str, folders.ManagedDirectory] = {}

    def _current_parts(self) -> list[str]:
        """List the directories of the latest snapshot, if any, and all subsequent changes, oldest first."""
        matches = filter(
            None,
            map(_LOG_DIR_PATTERN.fullmatch, folders.list_dir(self._spark, self._path)),
        )
        dir_names = [
            name for _, name in sorted((int(match[2]), match[0]) for match in matches)
        ]
        return dir_names[
            max(
                (i for i, name in enumerate(dir_names) if name.startswith("whole")),
                default=0,
            ) :
        ]

    def _write(self, dir_name: str, df: DataFrame) -> None:
        self._written[dir_name] = folders.write_atomic(
            self._spark, f"{self._path}/{dir_name}", df.write.parquet
        )

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changed rows, skipping the write if the batch already exists."""
        dir_name = f"changes-{batch_id:010d}"
        if folders.exists(self._spark, f"{self._path}/{dir_name}"):
            # The batch must still be evaluated so that the stream commits its state.
            changes_df.write.format("noop").mode("append").save()
            return
        self._write(
            dir_name, changes_df.select("*", *named_columns(batch=f"{batch_id}L"))
        )
        if len(active_dirs := self._current_parts()) > self._fold_after:
            obsolete_dirs = set(self._written) - set(active_dirs)
            self._write(f"whole-{batch_id:010d}", self._merged(active_dirs))
            for dir_name in obsolete_dirs:
                self._written.pop(dir_name).remove()

    def _merged(self, dir_names: Sequence[str]) -> DataFrame:
        df = self._spark.read.parquet(*(f"{self._path}/{name}" for name in dir_names))
        if len(dir_names) == 1:
            return df
        agg_exprs = {
            name: f"max_by({ident(name)}, batch)"
            for name in df.columns
            if name not in self._keys
        }
        return (
            df.groupBy(*map(ident, self._keys))
            .agg(*named_columns(**agg_exprs))
            .select(*map(ident, df.columns))
        )

    def read(self) -> DataFrame | None:
        """Return the latest row for each key, or None if no batch has been written."""
        dir_names = self._current_parts()
        return self._merged(dir_names).drop("batch") if dir_names else None
