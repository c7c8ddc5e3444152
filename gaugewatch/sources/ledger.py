"""Commit log for a scoring run, with one small JSON record per committed batch."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.sources import folders

COMMIT_LOG_SCHEMA = (
    "batch_id bigint, n_messages bigint, n_anomalies bigint, committed_at timestamp"
)


class CommitLog:
    """Tracks committed batches. Each attempt has its own ``token`` and file, so partial entries can be ignored."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path.rstrip("/")

    def entry_path(self, batch_id: int, token: str) -> str:
        return f"{self._path}/{batch_id // 1000:07d}/batch-{batch_id:010d}-{token}.json"

    def has(self, batch_id: int) -> bool:
        attempt_paths = folders.glob_paths(self._spark, self.entry_path(batch_id, "*"))
        return any(folders.read_record(self._spark, path) for path in attempt_paths)

    def record(
        self, batch_id: int, token: str, n_messages: int, n_anomalies: int
    ) -> None:
        entry = {
            "batch_id": batch_id,
            "n_messages": n_messages,
            "n_anomalies": n_anomalies,
            "token": token,
        }
        entry["committed_at"] = datetime.now(timezone.utc).isoformat()
        folders.write_record(self._spark, self.entry_path(batch_id, token), entry)

    def read(self) -> DataFrame:
        """Return one row per committed batch, or an empty DataFrame if there are none."""
        if not folders.exists(self._spark, self._path):
            return create_small_df(self._spark, [], COMMIT_LOG_SCHEMA)
        entries_df = self._spark.read.text(self._path, recursiveFileLookup=True).filter(
            "endswith(value, '}')"
        )
        return entries_df.selectExpr(
            f"inline(array(from_json(value, '{COMMIT_LOG_SCHEMA}')))"
        )
