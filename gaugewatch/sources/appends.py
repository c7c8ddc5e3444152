"""Atomic appends to a table whose files span many directories.

A single rename cannot publish these files together. Instead, each append puts a sequence number in its file names,
and readers skip files with uncommitted numbers. Files left by a killed job, including partial files, are therefore
never opened. The log is stored in the table's ``_log`` directory and has two small records per append:

- ``begun`` is written before any data file. It lists all previously abandoned appends, so only the latest is read.
- ``committed`` is written after the last data file and contains the glob pattern for the append's files.

An append can delegate its commit to an external record, so that two tables are updated atomically.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from gaugewatch.sources import folders

_APPEND_PREFIX = "append-"


class CommitCondition(NamedTuple):
    """Marks an append as committed once the JSON record at ``path`` contains ``token``."""

    path: str
    token: str


def file_prefix(append_number: int) -> str:
    return f"{_APPEND_PREFIX}{append_number:010d}"


def append_number_expr(file_name_expr: str) -> str:
    """Build a SQL expression that extracts the append number from a file name, or 0 if it has none."""
    return rf"coalesce(try_cast(regexp_extract({file_name_expr}, r'^{_APPEND_PREFIX}(\d+)-', 1) AS bigint), 0)"


@dataclass(frozen=True)
class AppendSnapshot:
    """The appends visible to a reader: all up to ``last``, excluding ``uncommitted``."""

    last: int = 0
    uncommitted: tuple[int, ...] = ()

    @property
    def pending(self) -> int | None:
        """The number of the append that may still be committed, if any."""
        return self.last if self.last in self.uncommitted else None

    @property
    def numbers(self) -> set[int]:
        """All visible append numbers, as extracted by ``append_number_expr``."""
        return set(range(self.last + 1)).difference(self.uncommitted)

    def includes(self, file_name_expr: str) -> str:
        """Build a SQL predicate that matches visible files. Files not written by an append are always visible."""
        number_expr = append_number_expr(file_name_expr)
        is_uncommitted = (
            f"{number_expr} IN ({', '.join(map(str, self.uncommitted))})"
            if self.uncommitted
            else "false"
        )
        return f"({number_expr} > {self.last} OR {is_uncommitted}) IS NOT TRUE"


class AppendLog:
    """Single-writer transaction log for the table at ``path``. Starting an append abandons any pending one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path.rstrip("/")

    def _record(self, number: int, record_type: str) -> str:
        return (
            f"{self._path}/_log/{number // 10_000:06d}/{number:010d}-{record_type}.json"
        )

    def _has(self, number: int, record_type: str) -> bool:
        return folders.exists(self._spark, self._record(number, record_type))

    def _last_begun(self) -> int:
        """Find the latest append number. Numbers are contiguous, so a binary search avoids listing the growing log."""
        low, high = 0, 1
        while self._has(high, "begun"):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid, "begun") else (low, mid)
        return low

    def _is_committed(self, number: int, condition: CommitCondition | None) -> bool:
        if self._has(number, "committed"):
            return True
        commit_record = condition and folders.read_record(self._spark, condition.path)
        return bool(commit_record) and commit_record.get("token") == condition.token

    def _visible(self, last_number: int) -> AppendSnapshot:
        # An append killed while writing its "begun" record has no data files, so it can be skipped.
        for number in range(last_number, 0, -1):
            if record := folders.read_record(
                self._spark, self._record(number, "begun")
            ):
                is_committed = self._is_committed(
                    number, record["decision"] and CommitCondition(*record["decision"])
                )
                return AppendSnapshot(
                    number, (*record["abandoned"], *([] if is_committed else [number]))
                )
        return AppendSnapshot()

    def visible(self) -> AppendSnapshot:
        """Return the current snapshot. Call this before listing files so every visible append is listed in full."""
        return self._visible(self._last_begun())

    def check_current(self, number: int) -> None:
        """Raise ``ConcurrentWriteError`` if another job has abandoned this append by starting a newer one."""
        if self._has(number + 1, "begun") and number in self.visible().uncommitted:
            raise folders.ConcurrentWriteError(
                f"another job has begun to append to {self._path}"
            )

    @contextmanager
    def append(self, condition: CommitCondition | None = None) -> Iterator[int]:
        """Start an append, yield its number and commit it if the block succeeds.

        If ``condition`` is given, the block commits the append by writing that record once all files are complete.
        """
        number = self._last_begun() + 1
        record = {
            "abandoned": self._visible(number - 1).uncommitted,
            "decision": condition,
        }
        folders.write_record(self._spark, self._record(number, "begun"), record)
        yield number
        self.check_current(number)
        folders.write_record(
            self._spark,
            self._record(number, "committed"),
            {"files": f"{file_prefix(number)}-*"},
        )
