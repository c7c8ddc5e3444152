"""History is partitioned by date and device, so per-partition overhead must stay low for large fleets."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from gaugewatch.jobs import upkeep
from gaugewatch.jobs.score import (
    ScorerPaths,
    run_atomic_commit_check,
    score_available,
    read_sink_rows,
)
from gaugewatch.plans.tables import load_stored_model
from gaugewatch.schema import MESSAGE_SCHEMA
from gaugewatch.sources import folders
from gaugewatch.sources.history import history_append, append_history, read_history
from gaugewatch.sources.mounted import read_partitioned
from gaugewatch.sources.topics import read_parquet_stream
from tests.compare import assert_rows_equal
from tests.effort import (
    count_files_listed,
    count_completed_tasks,
    count_threads_started,
)
from tests.test_storage import create_history_df, list_visible_files

DEVICES = 600
MANY_DEVICES = 1100


@pytest.fixture
def fleet(spark):
    """One history row per device on 1 March; every tenth row is an anomaly."""
    analyses = ["ANOMALY|4.00|co"] + ["NORMAL|1.00|RAS"] * 9
    return create_history_df(
        spark, *((1, f"d{i}", i, analyses[i % 10]) for i in range(DEVICES))
    )


@pytest.fixture
def large_fleet(spark):
    """Like ``fleet``, but with enough partitions to exceed the limit for using Spark's native scan."""
    analyses = ["ANOMALY|4.00|co"] + ["NORMAL|1.00|RAS"] * 9
    return create_history_df(
        spark, *((1, f"d{i}", i, analyses[i % 10]) for i in range(MANY_DEVICES))
    )


@pytest.fixture
def columns_read(monkeypatch) -> list[set[str]]:
    """Record the columns read by each ``read_partitioned`` call."""
    column_sets = []

    def spy_read_partitioned(*args):
        df = read_partitioned(*args)
        column_sets.append(set(df.columns) - {"full_device_id"})
        return df

    monkeypatch.setattr(
        "gaugewatch.sources.mounted.read_partitioned", spy_read_partitioned
    )
    return column_sets


def test_history_avoids_per_partition_write_processes_and_listing_tasks(
    spark, path, fleet
):
    assert (
        count_threads_started(spark, lambda: append_history(fleet, path)) < DEVICES / 2
    )
    assert (
        count_completed_tasks(spark, lambda: read_history(spark, path))
        <= spark.sparkContext.defaultParallelism
    )
    assert_rows_equal(read_history(spark, path).collect(), fleet.collect())


def test_mounted_history_has_same_layout_and_rows_as_other_stores(
    spark, tmp_path, monkeypatch
):
    ids = [
        None,
        "",
        " ",
        "007",
        "é ü",
        "..",
        "x" * 300,
        *(f"a{chr(code)}b" for code in range(128)),
    ]
    df = create_history_df(spark, *((1, device, 0, None) for device in ids))
    mounted = tmp_path / "a 100% mounted one"
    other = tmp_path / "other"
    append_history(df, f"file:{mounted}")
    monkeypatch.setattr(folders, "mounted_path", lambda spark, path: None)
    append_history(df, str(other))
    layouts = [
        {file.parent.relative_to(root) for file in list_visible_files(root)}
        for root in (mounted, other)
    ]
    assert layouts[0] == layouts[1] and len(layouts[0]) == len(ids)
    for root in (mounted, other):
        assert_rows_equal(read_history(spark, str(root)).collect(), df.collect())


def test_hot_device_file_is_split_into_row_groups(spark, path, monkeypatch):
    monkeypatch.setattr("gaugewatch.sources.mounted._ROW_GROUP_ROWS", 10_000)
    df = (
        create_history_df(spark, (1, "busy", 0, ""))
        .drop("cluster")
        .selectExpr("*", "explode(sequence(1, 25000)) cluster")
    )
    append_history(df, path, n_rows=1)
    (file,) = Path(path).glob("date=*/*/*")
    assert pq.read_metadata(file).num_row_groups == 3
    assert sorted(row.cluster for row in read_history(spark, path).collect()) == list(
        range(1, 25_001)
    )


def test_counting_committed_rows_avoids_per_partition_tasks(spark, path, fleet):
    append_history(fleet, path)
    counts = []

    def record_count() -> None:
        counts.append(read_history(spark, path).count())

    with history_append(spark, path) as append:
        append.write(fleet)
        tasks_before_commit = count_completed_tasks(spark, record_count)
    assert (
        max(tasks_before_commit, count_completed_tasks(spark, record_count))
        < DEVICES / 4
    )
    assert counts == [DEVICES, 2 * DEVICES]


def test_repair_avoids_per_partition_tasks(spark, path, fleet):
    append_history(fleet.filter("device_id != 'd7'"), path)
    serving_df = fleet.selectExpr(
        "*", "1L AS seq", "'NORMAL' AS status", "1.0D AS score", "'RAS' AS cause"
    )
    assert (
        count_completed_tasks(
            spark,
            lambda: upkeep.repair_history(serving_df.drop("date", "analysis"), path),
        )
        < DEVICES / 2
    )
    assert_rows_equal(read_history(spark, path).collect(), fleet.collect())


def test_first_scoring_run_avoids_per_device_processes(spark, awkward, tmp_path, fleet):
    paths = ScorerPaths.under(str(tmp_path))
    topic = str(tmp_path / "topic")
    append_history(fleet, paths.history)
    fleet.selectExpr(
        "0L AS partition_id",
        "unix_seconds(timestamp) AS msg_offset",
        "timestamp AS broker_ts",
        "binary(to_json(struct(device_id))) AS payload",
    ).coalesce(1).write.parquet(topic)
    messages = read_parquet_stream(spark, topic, MESSAGE_SCHEMA)
    model = load_stored_model(spark, awkward)
    assert (
        count_threads_started(spark, lambda: score_available(messages, model, paths))
        < DEVICES / 2
    )
    assert dict(read_sink_rows(spark, paths).groupBy("sink").count().collect()) == {
        "history": 2 * DEVICES,
        "serving": DEVICES,
    }


def test_expiry_avoids_per_partition_tasks(spark, path, fleet):
    append_history(fleet, path)
    assert (
        count_completed_tasks(
            spark, lambda: upkeep.expire_history(spark, path, "2025-03-02")
        )
        < DEVICES / 2
    )
    assert_rows_equal(
        read_history(spark, path).collect(),
        fleet.filter("analysis LIKE 'ANOMALY%'").collect(),
    )


def test_atomic_commit_check_does_not_collect_file_listing_to_driver(
    spark, awkward, tmp_path, monkeypatch
):
    messages = spark.range(2 * MANY_DEVICES).selectExpr(
        "0L AS partition_id",
        "id AS msg_offset",
        "timestamp_seconds(1740787200) AS broker_ts",
        f"binary(to_json(named_struct('device_id', concat('d', id % {MANY_DEVICES})))) AS payload",
    )
    input_file_counts = []

    def spy_read_history(*args, **kwargs):
        df = read_history(*args, **kwargs)
        input_file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr("gaugewatch.jobs.score.read_history", spy_read_history)
    batch_counts = run_atomic_commit_check(
        messages, load_stored_model(spark, awkward), str(tmp_path), 2
    ).collect()
    assert input_file_counts == [0, 0, 0, 0]
    assert sorted((row.history_between, row.history_after) for row in batch_counts) == [
        (0, MANY_DEVICES),
        (MANY_DEVICES, 2 * MANY_DEVICES),
    ]


def test_task_based_read_matches_native_scan(spark, tmp_path, monkeypatch):
    root = tmp_path / "a 100% mounted one"
    ids = [
        None,
        "",
        " ",
        "007",
        "é ü",
        "%41",
        "%C3%A9",
        "..",
        "x" * 300,
        *(f"a{chr(code)}b" for code in range(128)),
    ]
    edge_case_df = create_history_df(spark, *((1, device, 0, None) for device in ids))
    hot_df = (
        create_history_df(spark, (2, "busy", 0, ""))
        .drop("cluster")
        .selectExpr("*", "explode(sequence(1, 250)) cluster")
    )
    base_df = create_history_df(
        spark, (1, "007", 5, "NORMAL|1.00|RAS"), (3, None, -(10**9), "ERROR|0|NONE")
    )
    base_df.write.partitionBy("date", "device_id").parquet(str(root))
    path = f"file:{root}/"
    append_history(edge_case_df.unionByName(hot_df), path, n_rows=1)
    (root / "date=2025-03-01/device_id=007/empty.parquet").touch()
    (root / "_aside").mkdir()
    (root / "date=2025-03-03").rename(root / "_aside/date=2025-03-03")
    with pytest.raises(InterruptedError), history_append(spark, path) as append:
        append.write(base_df.limit(1))
        raise InterruptedError
    (partial_file,) = root.glob("date=*/*/append-0000000002-*")
    partial_file.write_bytes(b"PAR1")  # Simulate a truncated file left by a killed job.
    native_df = read_history(spark, path)
    monkeypatch.setattr("gaugewatch.sources.mounted._FEW_FOLDERS", 0)
    monkeypatch.setattr("gaugewatch.sources.mounted._BATCH_ROWS", 100)
    task_read_df = read_history(spark, path)
    assert native_df.inputFiles() and not task_read_df.inputFiles()
    assert (
        task_read_df.dtypes == native_df.dtypes and native_df.count() == len(ids) + 252
    )
    assert_rows_equal(task_read_df.collect(), native_df.collect())
    for columns in (["date"], ["device_id"], ["cluster", "date"]):
        pruned_df = read_history(spark, path, ["2025-03-01", "2025-03-02"], columns)
        assert_rows_equal(
            pruned_df.collect(),
            native_df.filter("date < '2025-03-03'").select(*columns).collect(),
        )


def test_large_history_read_is_a_snapshot_and_not_broadcast_on_size_estimate(
    spark, path, large_fleet
):
    append_history(large_fleet, path)
    assert count_files_listed(spark, lambda: read_history(spark, path).count()) == 0
    snapshot = read_history(spark, path)
    append_history(large_fleet.limit(5), path)
    assert snapshot.count() == MANY_DEVICES
    # AQE may broadcast the history once shuffle statistics show it is small, but Spark must not do so on an estimate.
    unmatched = large_fleet.join(snapshot, "device_id", "left_anti")
    assert unmatched.collect() == []
    final_plan = (
        unmatched._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    _, _, broadcast = final_plan.partition("BroadcastExchange")
    assert not broadcast or "ShuffleQueryStage" in broadcast.partition("MapInArrow")[0]
    upkeep.compact_history(spark, path)
    assert_rows_equal(read_history(spark, path).collect(), large_fleet.collect())
    with pytest.raises(Exception, match="FileNotFoundError"):
        snapshot.collect()


def test_large_history_repair_reads_only_compared_columns(
    spark, path, large_fleet, columns_read
):
    append_history(large_fleet.filter("device_id != 'd7'"), path)
    serving_df = large_fleet.selectExpr(
        "*", "1L AS seq", "'NORMAL' AS status", "1.0D AS score", "'RAS' AS cause"
    )
    assert (
        count_files_listed(
            spark,
            lambda: upkeep.repair_history(serving_df.drop("date", "analysis"), path),
        )
        == 0
    )
    assert columns_read == [{"device_id", "timestamp", "temp", "humidity", "smoke"}]
    assert_rows_equal(read_history(spark, path).collect(), large_fleet.collect())


def test_counting_sink_rows_prunes_large_history_columns(
    spark, tmp_path, large_fleet, columns_read
):
    paths = ScorerPaths.under(str(tmp_path))
    counts = {}
    append_history(large_fleet, paths.history)
    assert (
        count_files_listed(
            spark,
            lambda: counts.update(
                read_sink_rows(spark, paths).groupBy("status").count().collect()
            ),
        )
        == 0
    )
    assert columns_read == [{"date", "device_id", "analysis"}]
    assert counts == {"ANOMALY": MANY_DEVICES // 10, "NORMAL": MANY_DEVICES * 9 // 10}


def test_expiry_reads_old_rows_once_to_count_and_once_to_rewrite(
    spark, path, large_fleet, monkeypatch
):
    append_history(large_fleet, path)
    n_read = spark.sparkContext.accumulator(0)
    count_udf = udf(lambda date: n_read.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        upkeep,
        "read_history",
        lambda *args: read_history(*args).filter(count_udf("date")),
    )
    assert upkeep.expire_history(spark, path, "2025-03-02") == {
        "2025-03-01": MANY_DEVICES * 9 // 10
    }
    assert n_read.value == 2 * MANY_DEVICES
    assert_rows_equal(
        read_history(spark, path).collect(),
        large_fleet.filter("analysis LIKE 'ANOMALY%'").collect(),
    )
