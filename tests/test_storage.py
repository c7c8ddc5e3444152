import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler

from gaugewatch.frames import create_small_df
from gaugewatch.jobs import upkeep
from gaugewatch.model import ModelError
from gaugewatch.operators.prepare import MissingColumnError, prepare_finite_readings
from gaugewatch.operators.scaling import assemble_features
from gaugewatch.operators.scoring import with_centroid_distance
from gaugewatch.plans.tables import get_table_path, load_stored_model, table
from gaugewatch.plans.upkeep import load_serving
from gaugewatch.schema import HISTORY_FIELDS
from gaugewatch.session import get_checkpoint_dir
from gaugewatch.sources import csv_files, folders, models, serving
from gaugewatch.sources.history import list_history_dates, append_history, read_history
from gaugewatch.sources.snapshots import Snapshots
from tests.compare import assert_rows_equal
from tests.effort import count_rows_read


def create_history_df(spark, *rows):
    """Create a history DataFrame from (day of March 2025, device ID, offset in seconds, analysis) tuples."""
    return create_small_df(
        spark, rows, "day int, device_id string, second int, analysis string"
    ).selectExpr(
        "device_id",
        "timestamp_seconds(1740787200 + 86400 * (day - 1) + second) AS timestamp",
        "format_string('2025-03-%02d', day) AS date",
        *(f"float(20) AS {name}" for name in ("temp", "humidity", "smoke")),
        "0 AS cluster",
        "analysis",
    )


def list_visible_files(path) -> set[Path]:
    return set(Path(path).glob("[!_]*/**/*.parquet"))


@pytest.fixture
def stored(spark, path):
    """Append the same three days of history twice and return a single copy of the rows."""
    df = create_history_df(
        spark,
        (1, "007", 0, "NORMAL|1.00|RAS"),
        (2, "007", 0, "NORMAL|1.00|RAS"),
        (2, "a:b", 1, "ANOMALY|4.00|co"),
        (2, None, 2, None),
        (3, "007", 0, "NORMAL|1.00|RAS"),
    )
    append_history(df, path)
    append_history(df, path)
    return df


def test_history_is_partitioned_by_date_and_device(spark, path, stored):
    assert {
        file.parent.relative_to(path).as_posix()
        for file in list_visible_files(path)
        if "03-02" in str(file)
    } == {
        "date=2025-03-02/device_id=007",
        "date=2025-03-02/device_id=a%3Ab",
        "date=2025-03-02/device_id=__HIVE_DEFAULT_PARTITION__",
    }
    assert_rows_equal(read_history(spark, path).collect(), stored.collect() * 2)
    single_day_df = read_history(spark, path, ["2025-03-03"])
    assert {Path(file).parts[-3] for file in single_day_df.inputFiles()} == {
        "date=2025-03-03"
    }


def test_append_supports_history_written_by_native_spark_writer(spark, path):
    existing_df = create_history_df(spark, (1, "007", 0, "NORMAL|1.00|RAS"))
    new_df = create_history_df(spark, (1, "", 9, "ERROR|0|NONE"))
    existing_df.write.partitionBy("date", "device_id").parquet(path)
    append_history(new_df, path)
    assert_rows_equal(
        read_history(spark, path).collect(), existing_df.collect() + new_df.collect()
    )


def test_read_history_returns_empty_df_for_missing_path(spark, path):
    assert read_history(spark, path).columns == list(HISTORY_FIELDS)
    assert read_history(spark, path).collect() == []


def test_append_ignores_uncommitted_files_from_killed_job(spark, path, stored):
    orphaned_dir = Path(
        path, "_temporary/0/task_202501010000_0001_m_000000/date=2025-03-09/device_id=x"
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(next(iter(list_visible_files(path))), orphaned_dir)
    append_history(stored, path)
    assert read_history(spark, path).count() == 15


def test_skewed_partition_is_written_by_multiple_tasks(spark, path):
    df = (
        create_history_df(spark, (1, "hot", 0, ""))
        .drop("temp")
        .selectExpr("*", "explode(sequence(1, 4000)) AS temp")
    )
    append_history(df.withColumn("temp", df.temp.cast("float")), path)
    assert len(list_visible_files(path)) == min(
        40, spark.sparkContext.defaultParallelism
    )


def test_input_of_unknown_size_is_scanned_twice_and_balanced_across_tasks(
    spark, tmp_path, path
):
    devices = (
        "hot" if second % 5 == 0 else f"d{second % 200}" for second in range(20_000)
    )
    input_df = create_history_df(
        spark, *((1, device, second, "") for second, device in enumerate(devices))
    )
    input_df.write.parquet(str(tmp_path / "given"))
    parquet_df = spark.read.parquet(str(tmp_path / "given"))
    assert (
        count_rows_read(spark, lambda: append_history(parquet_df, path)) == 2 * 20_000
    )
    files = list_visible_files(path)
    rows_per_task = Counter()
    for file in files:
        rows_per_task[file.name.split("-")[2]] += pq.read_metadata(file).num_rows
    assert len(rows_per_task) == min(200, spark.sparkContext.defaultParallelism)
    assert max(rows_per_task.values()) < 1.2 * 20_000 / len(rows_per_task)
    assert len(files) <= len({file.parent for file in files}) + 2 * len(rows_per_task)
    assert_rows_equal(read_history(spark, path).collect(), input_df.collect())


@pytest.mark.parametrize("copies", [0, 1, 300])
def test_history_round_trips_null_keys_duplicates_and_empty_input(spark, path, copies):
    edge_cases = [
        (None, None, None, None),
        (1, None, 0, ""),
        (None, "a", 0, None),
        (1, "", 0, ""),
        (1, "x" * 300, 0, ""),
    ]
    df = create_history_df(spark, *edge_cases * copies)
    append_history(df, path)
    assert_rows_equal(read_history(spark, path).collect(), df.collect())


def test_compaction_writes_one_file_per_partition_only_before_cutoff(
    spark, path, stored
):
    latest_files = {file for file in list_visible_files(path) if "03-03" in str(file)}
    expected = stored.collect() + stored.filter("date = '2025-03-03'").collect()
    for _ in range(2):
        upkeep.compact_history(spark, path, before="2025-03-03")
        assert len(
            list_visible_files(path) - latest_files
        ) == 4 and latest_files < list_visible_files(path)
        assert_rows_equal(read_history(spark, path).collect(), expected)


@pytest.mark.parametrize("moves_before_the_stop", range(4))
def test_interrupted_partition_swap_loses_no_rows(
    spark, path, stored, monkeypatch, moves_before_the_stop
):
    original_move = folders.move
    allowed_moves = iter(range(moves_before_the_stop))

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, "move", move_or_fail)
        upkeep.compact_history(spark, path)
    assert_rows_equal(read_history(spark, path).distinct().collect(), stored.collect())
    late_df = create_history_df(spark, (1, "late", 5, "NORMAL|1.00|RAS"))
    append_history(late_df, path)
    upkeep.compact_history(spark, path)
    assert_rows_equal(
        read_history(spark, path).collect(), stored.collect() + late_df.collect()
    )


def test_concurrent_append_aborts_compaction_without_data_loss(
    spark, path, stored, monkeypatch
):
    late_df = create_history_df(spark, (1, "late", 5, "NORMAL|1.00|RAS"))
    original_read = upkeep.read_history

    def read_then_append(*args):
        df = original_read(*args)
        append_history(late_df, path)
        return df

    monkeypatch.setattr(upkeep, "read_history", read_then_append)
    with pytest.raises(folders.ConcurrentWriteError):
        upkeep.compact_history(spark, path)
    assert read_history(spark, path).count() == 11
    assert list(Path(path, "_staging").iterdir()) == []


def test_expiry_is_idempotent_and_retains_anomalies_and_newer_files(
    spark, path, stored
):
    latest_files = {file for file in list_visible_files(path) if "03-03" in str(file)}
    assert upkeep.expire_history(spark, path, "2025-03-03", since="2025-03-02") == {
        "2025-03-02": 4
    }
    assert upkeep.expire_history(spark, path, "2025-03-03") == {"2025-03-01": 2}
    assert list_history_dates(spark, path) == ["2025-03-02", "2025-03-03"]
    retained_df = stored.filter("device_id = 'a:b' OR date = '2025-03-03'")
    assert_rows_equal(read_history(spark, path).collect(), retained_df.collect() * 2)
    files_after = list_visible_files(path)
    assert latest_files < files_after
    assert upkeep.expire_history(spark, path, "2025-03-03") == {}
    assert list_visible_files(path) == files_after


def test_repair_is_append_only_and_idempotent(spark, awkward, path):
    serving_df = table(spark, awkward, "serving_rows")
    history_df = table(spark, awkward, "history_rows")
    append_history(history_df, path)
    files_before = list_visible_files(path)
    assert upkeep.repair_history(serving_df, path, since="2025-03-16").collect() == []
    added_rows = (
        upkeep.repair_history(serving_df, path).select(*HISTORY_FIELDS).collect()
    )
    assert added_rows and files_before < list_visible_files(path)
    assert upkeep.repair_history(serving_df, path).collect() == []
    assert_rows_equal(
        read_history(spark, path).collect(), history_df.collect() + added_rows
    )


def test_daily_summary_overwrites_only_requested_dates(spark, path):
    normal = "NORMAL|1.00|RAS"
    upkeep.update_daily_summary(
        create_history_df(spark, *((day, "a", 0, normal) for day in (1, 2, 3))), path
    )
    revised_df = create_history_df(
        spark, *((2, "b", second, normal) for second in (-1, 0, 86399, 2 * 86400))
    )
    summary_df = upkeep.update_daily_summary(
        revised_df, path, [date(2025, 3, 2), date(2025, 3, 3)]
    )
    assert sorted(
        summary_df.selectExpr("day(day)", "device_id", "n_rows").collect()
    ) == [(1, "a", 1), (2, "b", 2)]


def test_device_state_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward, tmp_path, path
):
    readings_df = table(spark, awkward, "train_readings")
    early_df = readings_df.filter(f"reading_id < {2**40 + 700}")
    late_df = readings_df.filter(f"reading_id >= {2**40 + 700}")
    for batch_df in (early_df, early_df, late_df, late_df, early_df):
        state_df = upkeep.upsert_device_state(batch_df, path)
    assert_rows_equal(
        state_df.collect(),
        upkeep.upsert_device_state(readings_df, str(tmp_path / "at once")).collect(),
    )


def test_serving_table_keeps_header_after_reset(spark, awkward, path):
    load_serving(spark, awkward, path)
    (file,) = Path(serving.reset_serving(spark, path)).glob("*.csv")
    assert file.read_text() == (
        "device_id,temp,humidity,smoke,co,lpg,motion,light,cluster,status,score,cause,timestamp,"
        "batch_id,partition_id,msg_offset\n"
    )
    assert serving.read_serving(spark, path).collect() == []


def test_rescore_overwrites_stored_scoring_results(spark, awkward, path):
    load_serving(spark, awkward, path)
    changes_df = upkeep.rescore_serving(spark, path, load_stored_model(spark, awkward))
    assert_rows_equal(
        serving.read_serving(spark, path).collect(),
        changes_df.drop("old_status", "changed").collect(),
    )
    assert (
        upkeep.rescore_serving(spark, path, load_stored_model(spark, awkward))
        .filter("changed")
        .isEmpty()
    )


def test_failed_write_preserves_previous_snapshot(spark, path):
    snapshots = Snapshots(spark, path)
    snapshots.write(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        snapshots.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) AS id")
        )
    assert snapshots.read("id bigint").count() == 3


def test_snapshots_prune_only_versions_written_by_same_instance(spark, path):
    Snapshots(spark, path).write(spark.range(1))
    snapshots = Snapshots(spark, path, keep=2)
    for size in range(2, 6):
        snapshots.write(spark.range(size))
    assert sorted(
        int(version.name[-2:]) for version in Path(path).glob("version-*")
    ) == [1, 4, 5]


def test_models_round_trip_and_missing_model_raises(spark, awkward, path):
    with pytest.raises(ModelError):
        models.load_model(spark, path)
    with pytest.raises(ModelError):
        models.load_model(spark, get_table_path(awkward, "stored_models"), "retired")
    for name in ("candidate", "live"):
        models.save_model(spark, load_stored_model(spark, awkward, name), path)
        assert models.load_model(spark, path) == load_stored_model(spark, awkward, name)


def test_stored_model_requires_seven_features(spark, path):
    incomplete_rows = [("live", None, [0.0] * 6, [1.0] * 6, [[0.0] * 6])]
    create_small_df(spark, incomplete_rows, models.MODEL_SCHEMA).write.parquet(path)
    with pytest.raises(ModelError, match="7 features"):
        models.load_model(spark, path)


def test_imported_mllib_model_assigns_same_clusters(spark, awkward, path):
    vectors_df = assemble_features(
        prepare_finite_readings(table(spark, awkward, "train_readings")), output="raw"
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors_df
    )
    kmeans = KMeans(k=3, seed=1, maxIter=2).fit(scaler.transform(vectors_df))
    scaler.save(f"{path}/scaler")
    kmeans.save(f"{path}/kmeans")
    imported_model = models.load_mllib_model(f"{path}/scaler", f"{path}/kmeans")
    predictions_df = kmeans.transform(scaler.transform(vectors_df))
    assert (
        with_centroid_distance(predictions_df, imported_model)
        .filter("cluster != prediction")
        .isEmpty()
    )


def test_csv_supports_inferred_and_explicit_schemas(spark, path):
    Path(path).write_text("device,light,temp\nd1,true,20.5\nd2,,21\n")
    inferred_df = csv_files.csv_scan_inferred(spark, path)
    explicit_df = csv_files.csv_scan_inferred(
        spark, path, "device string, light boolean, temp float"
    )
    assert dict(inferred_df.dtypes) == {
        "device": "string",
        "light": "boolean",
        "temp": "double",
    }
    assert dict(explicit_df.dtypes)["temp"] == "float"


def test_csv_header_is_trimmed_and_requires_device_column(spark, path):
    Path(path).write_text(" device , temp \n007,20.5\n")
    assert csv_files.csv_scan_validated(spark, path).first().asDict() == {
        "device": "007",
        "temp": "20.5",
    }
    Path(path).write_text("Device,temp\n007,20.5\n")
    with pytest.raises(MissingColumnError):
        csv_files.csv_scan_validated(spark, path)


@pytest.mark.parametrize(
    "content, expected",
    [
        (None, []),
        ("", []),
        ("a,b,c\n", []),
        (
            "a,b,c\r\n1,2,3\r\n4,5\n\n6,7,8,9\n6,7,8,\n",
            [("1", "2", "3"), ("4", "5", None)],
        ),
        (
            'a,b,c\n"x,""y""",,z\n1,"torn, ',
            [('x,"y"', None, "z"), ("1", "torn, ", None)],
        ),
    ],
)
def test_tolerant_csv_pads_short_lines_and_skips_long_ones(
    spark, path, content, expected
):
    if content is not None:
        Path(path).write_text(content)
    assert (
        csv_files.csv_scan_tolerant(spark, path, "abc")
        .orderBy("seq")
        .select(*"abc")
        .collect()
        == expected
    )


def test_tolerant_csv_skips_header_of_every_file(spark, path):
    Path(path).mkdir()
    for index, lines in enumerate(["1,2,3\n4,5", "", "6,7,8,9\n10,11,12\r"]):
        Path(path, f"part-{index}.csv").write_text(f"a,b,c\n{lines}\n")
    rows = csv_files.csv_scan_tolerant(spark, path, "abc").select(*"abc").collect()
    assert sorted(rows) == [("1", "2", "3"), ("10", "11", "12"), ("4", "5", None)]


def test_read_lines_preserves_order_across_file_splits(spark, path):
    Path(path).write_text("".join(f"{number}\n" for number in range(3000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = csv_files.read_lines(session, path)
    assert lines_df.rdd.getNumPartitions() > 5
    assert [int(row.line) for row in lines_df.orderBy("seq").collect()] == list(
        range(3000)
    )


def test_non_local_master_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
