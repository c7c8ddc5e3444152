"""Tests for read isolation during batch writes, failure recovery and the serving table index."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugewatch.frames import create_small_df
from gaugewatch.jobs import monitor, upkeep
from gaugewatch.jobs.score import (
    ScorerPaths,
    SinkCounter,
    run_atomic_commit_check,
    score_available,
)
from gaugewatch.plans.tables import load_stored_model, table
from gaugewatch.plans.upkeep import write_serving_batch
from gaugewatch.schema import MESSAGE_SCHEMA, SERVING_TYPES
from gaugewatch.sources import batch_index, folders, serving
from gaugewatch.sources.appends import AppendLog, CommitCondition, AppendSnapshot
from gaugewatch.sources.history import history_append, append_history, read_history
from gaugewatch.sources.ledger import CommitLog
from gaugewatch.sources.snapshots import Snapshots
from gaugewatch.streaming.replay import OrderedReplay
from tests.compare import assert_rows_equal
from tests.effort import count_rows_read
from tests.test_storage import create_history_df

START = datetime(2025, 3, 14)


class Killed(Exception):
    """Raised to simulate a job crash."""


def read_device_ids(spark, path: str) -> list[str]:
    return sorted(row.device_id for row in read_history(spark, path).collect())


def create_device_history_df(spark, *devices: str):
    return create_history_df(
        spark,
        *(
            (1 + i % 2, device, 0, "NORMAL|1.00|RAS")
            for i, device in enumerate(devices)
        ),
    )


def test_readers_skip_uncommitted_and_truncated_files(spark, path):
    append_history(create_device_history_df(spark, "a"), path)
    with pytest.raises(Killed), history_append(spark, path) as append:
        append.write(create_device_history_df(spark, "a", "lost"))
        raise Killed
    intact_file, truncated_file = Path(path).glob("date=*/*/append-0000000002-*")
    truncated_file.write_bytes(intact_file.read_bytes()[:40])
    assert read_device_ids(spark, path) == ["a"]
    with history_append(spark, path) as append:
        append.write(create_device_history_df(spark, "b", "c"))
        pre_commit_df = read_history(spark, path)
    assert pre_commit_df.count() == 1
    assert read_device_ids(spark, path) == ["a", "b", "c"]
    upkeep.compact_history(spark, path)
    assert read_device_ids(spark, path) == ["a", "b", "c"]
    assert not truncated_file.exists()


def test_commit_marker_pattern_matches_appended_files(spark, path):
    for devices in ("ab", "cde"):
        append_history(create_device_history_df(spark, *devices), path)
    patterns = (
        json.loads(marker.read_text())["files"]
        for marker in sorted(Path(path).rglob("*-committed.json"))
    )
    assert [
        len(list(Path(path).glob(f"date=*/*/{pattern}"))) for pattern in patterns
    ] == [2, 3]


def test_compaction_rejects_partitions_with_pending_append(spark, path):
    append_history(create_device_history_df(spark, "a", "b"), path)
    with history_append(spark, path) as append:
        append.write(create_device_history_df(spark, "late"))
        upkeep.compact_history(spark, path, since="2025-03-02")
        with pytest.raises(folders.ConcurrentWriteError):
            upkeep.compact_history(spark, path)
    assert read_device_ids(spark, path) == ["a", "b", "late"]


def test_superseded_append_raises_concurrent_write_error(spark, path):
    log = AppendLog(spark, path)
    with pytest.raises(folders.ConcurrentWriteError), log.append(), log.append():
        pass
    assert log.visible() == AppendSnapshot(2, (1,))


def test_append_log_tolerates_truncated_records_and_requires_matching_token(
    spark, tmp_path, path
):
    log = AppendLog(spark, path)
    token_file = tmp_path / "verdict.json"
    for _ in range(11):
        with log.append():
            pass
    with pytest.raises(Killed), log.append(CommitCondition(str(token_file), "mine")):
        raise Killed
    for content, uncommitted in (
        ('{"token": "mi', (12,)),
        ('{"token": "other"}', (12,)),
        ('{"token": "mine"}', ()),
    ):
        token_file.write_text(content)
        assert log.visible() == AppendSnapshot(12, uncommitted)
    Path(path, "_log/000000/0000000013-begun.json").write_text('{"aband')
    with log.append() as append_id:
        token_file.write_text("")
    assert (append_id, log.visible()) == (14, AppendSnapshot(14))


def test_truncated_commit_log_entry_is_ignored(spark, path):
    commit_log = CommitLog(spark, path)
    assert commit_log.read().collect() == []
    commit_log.record(0, "first", 5, 1)
    Path(commit_log.entry_path(1, "torn")).write_text(
        '{"batch_id": 1, "n_messages": 7, "n_anom'
    )
    assert (commit_log.has(0), commit_log.has(1)) == (True, False)
    commit_log.record(1, "again", 7, 0)
    assert sorted(
        row[:3] for row in commit_log.read().filter("committed_at <= now()").collect()
    ) == [(0, 5, 1), (1, 7, 0)]


@pytest.mark.parametrize(
    ("with_serving", "dies_at", "is_committed"),
    [
        (True, "_commit.json", False),
        (True, "/ledger/", True),
        (False, "/ledger/", False),
        (False, "-committed", True),
    ],
)
def test_batch_commit_is_atomic_across_sinks_when_scorer_crashes(
    spark, awkward, tmp_path_factory, monkeypatch, with_serving, dies_at, is_committed
):
    work_dir = str(tmp_path_factory.mktemp("scorer"))
    model = load_stored_model(spark, awkward)
    paths = ScorerPaths.under(work_dir, serving=with_serving)
    write_record = folders.write_record
    messages_df = table(spark, awkward, "sensor_messages").filter(
        f"msg_offset < {2**33 + 4}"
    )
    replay = OrderedReplay(messages_df, "msg_offset % 2", None, f"{work_dir}/topic")

    def count_sink_rows() -> set[int]:
        serving_dfs = (
            [serving.read_serving(spark, paths.serving)] if with_serving else []
        )
        return {
            sink.count() for sink in (read_history(spark, paths.history), *serving_dfs)
        }

    def write_record_or_crash(session, path: str, record: dict) -> None:
        if dies_at in path:
            raise Killed
        write_record(session, path, record)

    replay.deliver()
    score_available(replay.stream(), model, paths)
    replay.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Killed"
    ):
        patch.setattr(folders, "write_record", write_record_or_crash)
        score_available(replay.stream(), model, paths)
    assert count_sink_rows() == {12 if is_committed else 6}
    score_available(replay.stream(), model, paths)
    assert count_sink_rows() == {12}
    assert sorted(
        row[:2] for row in CommitLog(spark, paths.ledger).read().collect()
    ) == [(0, 6), (1, 6)]


def test_atomic_commit_check_reads_each_written_row_once(spark, awkward, tmp_path):
    # Synthetic messages with valid, null, empty and truncated payloads, each sent twice.
    payloads = [b'{"device_id": "a"}', None, b"", b'{"device_id": "b']
    messages = [(0, offset, START, payloads[offset % 4]) for offset in range(300)] * 2
    messages_df = create_small_df(spark, messages, MESSAGE_SCHEMA)
    model = load_stored_model(spark, awkward)
    commits = []
    n_read = count_rows_read(
        spark,
        lambda: commits.extend(
            run_atomic_commit_check(
                messages_df, model, str(tmp_path / "full"), 3
            ).collect()
        ),
    )
    assert sorted(row[3:] for row in commits) == [
        (n, n, n + 200, n + 200) for n in (0, 200, 400)
    ]
    # Each row is read once from the topic and once from each sink.
    assert 3 * len(messages) <= n_read < 3.5 * len(messages)
    assert (
        run_atomic_commit_check(
            messages_df.limit(0), model, str(tmp_path / "empty")
        ).collect()
        == []
    )


@pytest.mark.parametrize("few_folders", [0, 1000])
def test_repeated_history_counts_match_fresh_read(
    spark, tmp_path, monkeypatch, few_folders
):
    monkeypatch.setattr("gaugewatch.sources.mounted._FEW_FOLDERS", few_folders)
    paths = ScorerPaths.under(str(tmp_path))
    token_file = tmp_path / "verdict.json"
    counter = SinkCounter(spark, paths)
    create_device_history_df(spark, "plain").write.partitionBy(
        "date", "device_id"
    ).parquet(paths.history)
    with pytest.raises(Killed), history_append(
        spark, paths.history, CommitCondition(str(token_file), "mine")
    ) as append:
        append.write(create_device_history_df(spark, "a", None))
        raise Killed
    for content, n_rows in (
        ("", 1),
        ('{"token": "mine"}', 3),
        ('{"token": "mine"}', 3),
        ("", 1),
    ):
        token_file.write_text(content)
        assert counter.history() == n_rows
    append_history(create_device_history_df(spark, "b", "", "b"), paths.history)
    assert counter.history() == read_history(spark, paths.history).count() == 4


def test_repeated_serving_counts_reflect_new_batches_and_reset(
    spark, awkward, tmp_path
):
    paths = ScorerPaths.under(str(tmp_path / "a b"))
    serving_df = table(spark, awkward, "serving_rows")
    counter = SinkCounter(spark, paths)
    for batch_id in range(2):
        write_serving_batch(serving_df, paths.serving, batch_id)
        assert (
            counter.serving()
            == counter.serving()
            == (batch_id + 1) * serving_df.count()
        )
    serving.reset_serving(spark, paths.serving)
    assert counter.serving() == 0


def test_large_index_lookups_read_few_small_markers(spark, path):
    rng = random.Random(1)
    batch_ranges = []
    times_by_batch = {}
    for batch_id in range(0, 15_000, 3):
        times_by_batch[batch_id] = [
            batch_id + rng.randrange(5) for _ in range(rng.choice([0, 0, 3]))
        ]
        times_by_batch[batch_id] += [10**9] * (batch_id == 300)
        times, n = times_by_batch[batch_id], len(times_by_batch[batch_id])
        statistics = {"n_shown": n, "n_anomalies": n, "n_timed": n}
        statistics |= {
            "earliest": min(times, default=None),
            "latest": max(times, default=None),
        }
        batch_ranges = batch_index.extend_batch_ranges(
            batch_ranges, batch_id, statistics
        )
        batch_dir = Path(batch_index.get_batch_dir(path, batch_id))
        batch_dir.mkdir(parents=True)
        (batch_dir / batch_index.COMMIT_MARKER).write_text(
            json.dumps({"spans": batch_ranges})
        )
        assert len(batch_ranges) <= 4 * batch_index.FAN_OUT
    nonempty_ids = [batch_id for batch_id, times in times_by_batch.items() if times][
        ::-1
    ]
    for cutoff in (-1, 301, 7777, 12_289, 14_990, 10**9):
        index = batch_index.BatchIndex(spark, path)
        n_anomalies, boundary_ids = index.anomalies_after(cutoff)
        n_anomalies += sum(
            time > cutoff
            for batch_id in boundary_ids
            for time in times_by_batch[batch_id]
        )
        assert n_anomalies == sum(
            time > cutoff for times in times_by_batch.values() for time in times
        )
        assert index.newest(50) == nonempty_ids[:17]
        assert index.with_anomalies_since(14_900) == [
            batch_id for batch_id in nonempty_ids if batch_id > 14_900
        ]
        assert len(boundary_ids) <= 3 and len(index._markers) <= 12


def write_serving_batches(spark, path: str, batch_ids: range) -> None:
    """Write synthetic batches of 40 rows at one-minute intervals, with some null device IDs and timestamps."""
    column_exprs = {
        name: f"CAST(id AS {dtype})" for name, dtype in SERVING_TYPES.items()
    } | {
        "seq": "id",
        "device_id": "nullif(concat('d', id % 7), 'd0')",
        "status": "if(id % 3 = 0, 'ANOMALY', 'NORMAL')",
        "timestamp": "if(id % 11 = 0, NULL, timestamp_seconds(1741910400 + 60 * id))",
    }
    for batch_id in batch_ids:
        df = spark.range(40 * batch_id, 40 * batch_id + 40, numPartitions=1)
        write_serving_batch(
            df.selectExpr(
                *(f"{expr} AS {name}" for name, expr in column_exprs.items())
            ),
            path,
            batch_id,
        )


def assert_refresh_matches_full_scan(
    spark, path: str, output: Path, as_of: datetime, skipped_files=()
) -> None:
    """Compare a refresh with a full scan, temporarily removing ``skipped_files`` to prove it does not read them."""
    serving_df, order_by = monitor.load_serving_rows(spark, path)
    expected = monitor.refresh(
        serving_df, Snapshots(spark, f"{output}-full"), order_by, as_of
    )
    backups = {file: file.read_bytes() for file in skipped_files}
    for file in backups:
        file.unlink()
    reports = monitor.refresh_from(spark, path, str(output), as_of)
    for file, content in backups.items():
        file.write_bytes(content)
    for name in monitor.REPORTS:
        assert reports[name].dtypes == expected[name].dtypes
        assert_rows_equal(reports[name].collect(), expected[name].collect())


def test_incremental_refresh_skips_old_batches_and_detects_new_run(
    spark, tmp_path, path
):
    write_serving_batches(spark, path, range(17))
    assert_refresh_matches_full_scan(
        spark, path, tmp_path / "reports", START + timedelta(minutes=150)
    )
    write_serving_batches(spark, path, range(17, 20))
    old_files = sorted(Path(path).glob("*/batch-*/*.csv"))[:17]
    assert_refresh_matches_full_scan(
        spark, path, tmp_path / "reports", START + timedelta(minutes=798), old_files
    )
    assert_refresh_matches_full_scan(
        spark, path, tmp_path / "reports", START + timedelta(days=1), old_files
    )
    serving.replace_serving(
        serving.read_serving(spark, path).filter("msg_offset < 100"), path
    )
    write_serving_batches(spark, path, range(30, 31))
    assert_refresh_matches_full_scan(
        spark, path, tmp_path / "reports", START + timedelta(minutes=90)
    )


def test_index_ignores_batches_written_after_loading(spark, path):
    write_serving_batches(spark, path, range(1))
    index = serving.load_serving_index(spark, path)
    write_serving_batches(spark, path, range(5, 6))
    assert serving.read_indexed_rows(spark, index).count() == 40
    with pytest.raises(ValueError, match="cannot follow"):
        write_serving_batches(spark, path, range(3, 4))


def test_table_without_markers_accepts_appends_and_falls_back_to_full_scan(
    spark, tmp_path, path
):
    write_serving_batches(spark, path, range(1))
    for marker in list(Path(path).rglob(batch_index.COMMIT_MARKER)):
        marker.unlink()
    write_serving_batches(spark, path, range(1, 2))
    assert serving.load_serving_index(spark, path) is None
    indicators = monitor.refresh_from(spark, path, str(tmp_path / "reports"), START)[
        "indicators"
    ].first()
    assert indicators.recent_anomalies == sum(
        n % 3 == 0 and n % 7 > 0 and n % 11 > 0 for n in range(80)
    )
