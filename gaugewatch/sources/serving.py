"""The serving table: the rows of the current scoring run, stored as CSV with a header.

The 13 serving fields come first, with the timestamp as a string. The ``ARRIVAL_ORDER`` columns follow,
because the files of a distributed table are unordered. Each batch is a directory that is committed
atomically together with its commit marker (see ``batch_index``).
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.functions.numbers import format_round_trip
from gaugewatch.functions.sql import ident, named_columns
from gaugewatch.functions.times import parse_clock_text
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.schema import ARRIVAL_ORDER, SERVING_TYPES, to_ddl
from gaugewatch.sources import folders
from gaugewatch.sources.appends import CommitCondition
from gaugewatch.sources.batch_index import (
    BASE_BATCH_ID,
    COMMIT_MARKER,
    BatchIndex,
    BatchRangeStats,
    get_batch_dir,
    extend_batch_ranges,
)
from gaugewatch.sources.snapshots import Snapshots

_COLUMN_TYPES = (
    SERVING_TYPES | {"timestamp": "string"} | dict.fromkeys(ARRIVAL_ORDER, "bigint")
)
_SCHEMA = to_ddl(_COLUMN_TYPES)

# IDs are opaque strings, so their whitespace, quotes and line breaks must be preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = _CSV_OPTIONS | {
    "multiLine": True,
    "recursiveFileLookup": True,
    "positiveInf": "inf",
    "negativeInf": "-inf",
    # With the default, an empty ID (written in quotes) would be read back as null.
    "nullValue": "\0",
}

# Multiline CSV files are not splittable, so limit their size.
_ROWS_PER_FILE = 1_000_000

# Per-batch statistics for the index. An ID equal to the reader's nullValue is read back as null.
_IS_VISIBLE = "device_id != chr(0)"
_ANOMALY_TIME = f"if({_IS_VISIBLE} AND {IS_ANOMALY}, unix_micros({parse_clock_text('timestamp')}), NULL)"
_INDEX_METRICS = {
    "n_shown": f"count_if({_IS_VISIBLE})",
    "n_anomalies": f"count_if({_IS_VISIBLE} AND {IS_ANOMALY})",
    "n_timed": f"count({_ANOMALY_TIME})",
    "earliest": f"min({_ANOMALY_TIME})",
    "latest": f"max({_ANOMALY_TIME})",
}


def _create_batch_writer(
    df: DataFrame,
    batch_id: int,
    token: str,
    previous_ranges: Sequence[BatchRangeStats] | None,
) -> folders.Writer:
    """Return a writer that writes the rows and then their commit marker.

    Index metrics are observed during the write, so they need no extra scan.
    """
    select_exprs = [
        (
            f"{format_round_trip(ident(name))} AS {ident(name)}"
            if data_type in ("float", "double")
            else ident(name)
        )
        for name, data_type in _COLUMN_TYPES.items()
    ]

    def write(directory: str) -> None:
        spark = df.sparkSession
        observation = Observation()
        observed_df = df.observe(observation, *named_columns(**_INDEX_METRICS))
        observed_df.selectExpr(*select_exprs).write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
        ).csv(directory)
        files = [
            name for name in folders.list_dir(spark, directory) if name[0] not in "._"
        ]
        ranges = (
            []
            if previous_ranges is None
            else extend_batch_ranges(previous_ranges, batch_id, observation.get)
        )
        folders.write_record(
            spark,
            f"{directory}/{COMMIT_MARKER}",
            {"token": token, "files": files, "spans": ranges},
        )

    return write


def _read_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.options(**_CSV_READ_OPTIONS).csv(list(paths), _SCHEMA)
        if paths
        else create_small_df(spark, [], _SCHEMA)
    )


def is_serving_table(spark: SparkSession, path: str) -> bool:
    return Snapshots(spark, path).latest() is not None


def create_serving_conflict_check(
    spark: SparkSession, path: str
) -> folders.ConflictCheck:
    """Return a write conflict check. Create it before reading the table that will be replaced."""
    return folders.watch(spark, filter(None, [Snapshots(spark, path).latest()]))


def replace_serving(
    df: DataFrame, path: str, conflict_check: folders.ConflictCheck | None = None
) -> str:
    """Atomically replace the table's contents with ``df``, provided ``conflict_check`` passes."""
    write = _create_batch_writer(df, BASE_BATCH_ID, uuid.uuid4().hex, [])
    return Snapshots(df.sparkSession, path).publish(
        folders.with_conflict_check(write, conflict_check)
    )


def reset_serving(spark: SparkSession, path: str) -> str:
    """Truncate the table, keeping its header."""
    return replace_serving(create_small_df(spark, [], _SCHEMA), path)


class ServingBatch:
    """One batch of the table at ``path``, staged in a hidden directory and then committed."""

    def __init__(
        self, spark: SparkSession, path: str, batch_id: int, token: str
    ) -> None:
        self._spark, self._batch_id = spark, batch_id
        self._version = Snapshots(spark, path).latest() or reset_serving(spark, path)
        self._folder = get_batch_dir(self._version, batch_id)
        self._written: folders.ManagedDirectory | None = None
        self.decision = CommitCondition(f"{self._folder}/{COMMIT_MARKER}", token)

    def is_committed(self) -> bool:
        return folders.exists(self._spark, self._folder)

    def write(self, df: DataFrame) -> None:
        index = BatchIndex(self._spark, self._version)
        if self._batch_id <= index.last:
            raise ValueError(
                f"batch {self._batch_id} cannot follow batch {index.last} of the serving table"
            )
        write = _create_batch_writer(
            df, self._batch_id, self.decision.token, index.spans() or None
        )
        self._written = folders.ManagedDirectory(self._spark, self._version, write)

    def commit(self) -> None:
        self._written.move_to(self._folder)


def append_serving_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch atomically, skipping it if it is already committed.

    Batch IDs must increase, and each batch's rows must sort after all earlier rows by ``ARRIVAL_ORDER``.
    """
    batch = ServingBatch(df.sparkSession, path, batch_id, uuid.uuid4().hex)
    if not batch.is_committed():
        batch.write(df)
        batch.commit()


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    """Read the table as stored, or return an empty DataFrame if it does not exist."""
    version_dir = Snapshots(spark, path).latest()
    return _read_csv(spark, [version_dir] if version_dir else [])


def load_serving_index(spark: SparkSession, path: str) -> BatchIndex | None:
    """Load the table's current index. Returns None if the table is missing or not fully indexed."""
    version_dir = Snapshots(spark, path).latest()
    index = BatchIndex(spark, version_dir) if version_dir else None
    return index if index and index.spans() else None


def read_batches(
    spark: SparkSession, index: BatchIndex, batch_ids: Sequence[int]
) -> DataFrame:
    """Read the given batches without listing or opening any others."""
    return _read_csv(spark, index.files(batch_ids))


def read_indexed_rows(spark: SparkSession, index: BatchIndex) -> DataFrame:
    """Read all rows covered by ``index``, excluding any the scorer has appended since it was loaded."""
    batch_id_expr = r"try_cast(regexp_extract(_metadata.file_path, r'/batch-(\d+)/[^/]*\z', 1) AS bigint)"
    return _read_csv(spark, [index.version]).filter(
        f"coalesce({batch_id_expr}, {BASE_BATCH_ID}) <= {index.last}"
    )


def stream_serving(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of the current scoring run as a stream."""
    version_dir = Snapshots(spark, path).latest()
    if version_dir is None:
        raise FileNotFoundError(f"no scorer has started a serving table at {path}")
    return spark.readStream.options(**_CSV_READ_OPTIONS).csv(version_dir, _SCHEMA)
