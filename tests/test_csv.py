"""Tests for CSV files with differing headers and multiline records. All test files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.jobs import prepare, publish, train
from gaugewatch.jobs.monitor import refresh_from
from gaugewatch.operators.csv_records import assemble_records
from gaugewatch.operators.prepare import MissingColumnError
from gaugewatch.schema import SENSORS, SERVING_FIELDS
from gaugewatch.sources.csv_files import (
    csv_scan_inferred,
    csv_scan_tolerant,
    csv_scan_validated,
    read_serving_file,
)
from gaugewatch.sources.csv_folders import CsvDirectory
from gaugewatch.sources.snapshots import Snapshots
from gaugewatch.sources.topics import FILE_FORMAT, Topic
from tests.compare import assert_rows_equal
from tests.effort import count_completed_tasks

HEADER = ",".join(SERVING_FIELDS)


def write_files(directory: str, files: dict[str, str]) -> str:
    for name, content in files.items():
        Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, name).write_bytes(content.encode())
    return directory


@pytest.fixture(scope="module")
def splitting(spark):
    """Provide a Spark session that reads files in 1,000-byte input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    return session


def test_each_file_is_parsed_with_its_own_header(spark, path):
    files = {
        "a.csv": "device,temp,humidity\nd1,20.5,50\n",
        "b.csv": "device,temp,humidity\n007,21\ndevice,temp,humidity\n\n",
        "c.csv": '﻿ humidity ,"device",temp,temp\r\n60,"d,""2""",22,99,surplus\r\n',
        "more/d.csv": "\nTemp,device,\nhot,d3,x",
    }
    write_files(path, files)
    raw_df = csv_scan_validated(spark, path)
    typed_df = csv_scan_inferred(spark, path)
    assert (
        raw_df.columns
        == typed_df.columns
        == ["device", "temp", "humidity", "Temp3", "_c2"]
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "double",
        "int",
        "string",
        "string",
    ]
    nulls = (None, None)
    expected = [
        ("d1", 20.5, 50, *nulls),
        ("007", 21.0, None, *nulls),
        ('d,"2"', 22.0, 60, *nulls),
    ]
    assert_rows_equal(typed_df.collect(), [*expected, ("d3", *nulls, "hot", "x")])
    assert dict(raw_df.select("device", "humidity").collect()) == {
        "d1": "50",
        "007": None,
        'd,"2"': "60",
        "d3": None,
    }
    explicit_schema_df = csv_scan_inferred(
        spark, f"{path}/[ac].csv", "humidity float, device string"
    )
    assert sorted(explicit_schema_df.collect()) == [(50.0, "d1"), (60.0, 'd,"2"')]


@pytest.mark.parametrize("content", ["temp,humidity\n20,50\n", "Device,temp\n", ""])
def test_publisher_fails_before_sending_if_any_file_lacks_device_column(
    spark, tmp_path, path, content
):
    write_files(
        path,
        {
            "a.csv": "device,temp\nd1,20\n",
            "é +%41.csv": content,
            "z.csv": "temp,device\n21,d2\n",
        },
    )
    with pytest.raises(MissingColumnError, match=r"but é \+%41\.csv has [^;]*$"):
        publish.publish_table(spark, path, Topic(FILE_FORMAT, str(tmp_path / "topic")))
    assert not (tmp_path / "topic").exists()


@pytest.mark.parametrize("map_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_large_files_are_split_and_parsed_with_correct_headers(
    splitting, path, map_bytes
):
    content = "n,device\n" + "".join(f"{n},d{n}\n" for n in range(1000))
    write_files(
        path,
        {
            "a.csv": content,
            "b.csv": "device,n\n" + "".join(f"d{n},{n}\n" for n in range(1000, 2000)),
        },
    )
    lines_df = CsvDirectory(splitting, path, map_bytes).read(["n", "device"])
    assert_rows_equal(
        [row.fields for row in lines_df.collect()],
        [(str(n), f"d{n}") for n in range(2000)],
    )
    if map_bytes:
        assert lines_df.rdd.getNumPartitions() > 15


def test_schema_inference_matches_spark(spark, path):
    columns = {
        "small": ["1", "-2", ""],
        "large": ["1", "3000000000", "7"],
        "real": ["1", "2.5e-3", "NaN"],
        "switch": ["true", "FALSE", ""],
        "day": ["2025-03-01", "", "2024-02-29"],
        "moment": ["2025-03-01T10:00:00Z", "2025-03-01T10:00:00.250+02:00", ""],
        "junk": ["1.5", "n/a", "2"],
        "mixed": ["1", "true", "0"],
        "impossible": ["2025-03-01", "2025-13-01", ""],
        "nothing": ["", "", ""],
    }
    Path(path).write_text("\n".join(map(",".join, [columns, *zip(*columns.values())])))
    actual_df = csv_scan_inferred(spark, path)
    expected_df = spark.read.csv(path, header=True, inferSchema=True)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df.collect(), expected_df.collect())


def test_naive_timestamps_are_utc_and_numeric_device_ids_stay_strings(spark, path):
    Path(path).write_text("device,ts\n007,1970-01-02\n7,1970-01-01 00:00:05\n")
    assert dict(
        csv_scan_inferred(spark, path).selectExpr("device", "bigint(ts)").collect()
    ) == {"007": 86400, "7": 5}


def test_training_does_not_depend_on_each_files_column_order(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        {name: rng.gauss(n % 2 * 9, 1 + i) for i, name in enumerate(SENSORS)}
        for n in range(60)
    ]

    def to_csv(columns: tuple[str, ...], records: list[dict]) -> str:
        return "\n".join(
            [
                ",".join(columns),
                *(",".join(str(row[name]) for name in columns) for row in records),
            ]
        )

    files = {
        "a.csv": to_csv(SENSORS, rows[:30]),
        "b.csv": to_csv(SENSORS[::-1], rows[30:]),
    }
    model, _ = train.train_from_csv(
        spark, write_files(str(tmp_path / "in"), files), str(tmp_path / "model")
    )
    assert model.scaler.mean == pytest.approx(
        [sum(row[name] for row in rows) / 60 for name in SENSORS], rel=1e-6
    )


UPLOADS = {
    "b.csv": "ts,device,temp,light\n1.0004,a, 2e1 ,TRUE\n1,a,20,true\n2.0005,a ,NaN,yes\n1.5945120943859746E9,a,1d,\n",
    "a/é.csv": "light,temp,device,ts,ts\r\n true ,20.0,a,0.9995,7\r\n,,a,253402300799.999\r\n,,a,1e-999999999\r\n",
    "bad.csv": "ts,device\n1,\n,a\nsoon,a\n-1,a\n253402300799.9995,a\n1e999999999,a\n",
    "no time.csv": "device,temp\na,20\n",
    "no device.csv": "ts,unit\n1,a\n",
    "empty.csv": "",
}


def test_import_accounts_for_every_line_and_file(spark, tmp_path, path):
    tables = prepare.import_uploads(
        spark, write_files(str(tmp_path / "in"), UPLOADS), path
    )
    readings_df = tables["readings"].selectExpr(
        "device", "unix_millis(ts)", "temp", "light", "n_copies", "file_name"
    )
    expected = [
        ("a", 1000, 20.0, True, 3, "a/é.csv"),
        ("a ", 2001, None, None, 1, "b.csv"),
        ("a", 1594512094386, None, None, 1, "b.csv"),
        ("a", 253402300799999, None, None, 1, "a/é.csv"),
        ("a", 0, None, None, 1, "a/é.csv"),
    ]
    assert_rows_equal(readings_df.collect(), expected)
    invalid_ts_rows = [
        ("bad.csv", line, "no_time") for line in UPLOADS["bad.csv"].split()[2:]
    ]
    expected_quarantine = [
        ("bad.csv", "1,", "no_device"),
        *invalid_ts_rows,
        ("no time.csv", "a,20", "no_time"),
    ]
    assert_rows_equal(tables["quarantine"].collect(), expected_quarantine)
    rejected = dict(tables["rejected"].select("file_name", "reason").collect())
    assert rejected == {"no device.csv": "no_device_column", "empty.csv": "empty"}


def test_reimport_is_noop_until_input_changes(spark, tmp_path, path):
    uploads_dir = write_files(
        str(tmp_path / "in"), {"a.csv": "ts,device\n1,a\n", "empty.csv": ""}
    )
    prepare.import_uploads(spark, uploads_dir, path)
    output_paths = set(Path(path).rglob("*"))
    assert prepare.import_uploads(spark, uploads_dir, path)["readings"].select(
        "n_copies"
    ).collect() == [(1,)]
    assert set(Path(path).rglob("*")) == output_paths
    prepare.import_uploads(
        spark, write_files(uploads_dir, {"b.csv": "device,ts\na,1\n"}), path
    )
    assert prepare.load_readings(spark, path).select("n_copies").collect() == [(2,)]


def test_empty_directory_imports_no_readings(spark, tmp_path, path):
    (tmp_path / "in").mkdir()
    assert all(
        df.isEmpty()
        for df in prepare.import_uploads(spark, str(tmp_path / "in"), path).values()
    )


def parse_expected_records(content: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(content, newline="\n"))
    records = []
    first_line = 1
    for fields in reader:
        if first_line > 1 and 0 < len(fields) <= len(SERVING_FIELDS):
            padded = [field or None for field in fields] + [None] * (
                len(SERVING_FIELDS) - len(fields)
            )
            records.append((first_line, reader.line_num - first_line + 1, *padded))
        first_line = reader.line_num + 1
    return records


def generate_edge_case_csv(seed: int) -> str:
    """Generate CSV text with random quotes, commas, line endings and long quote-free runs, leaving no quote open."""
    rng = random.Random(seed)
    tokens = ['"', '""', ',"', '",', ",", "\n", "\r\n", "é x", "plain,line\n" * 250]
    return f"{HEADER}\n" + "".join(rng.choices(tokens, [40] * 8 + [1], k=3000)) + 'x"\n'


@pytest.mark.parametrize("seed", range(2))
def test_records_spanning_splits_match_python_csv_reader(splitting, path, seed):
    content = generate_edge_case_csv(seed)
    Path(path).write_bytes(content.encode())
    expected = parse_expected_records(content)
    assert_rows_equal(read_serving_file(splitting, path).collect(), expected)
    assert max(n_lines for _, n_lines, *_ in expected) > 250


def test_records_can_span_part_files(spark, path):
    lines = io.StringIO(generate_edge_case_csv(3), newline="\n").readlines()
    write_files(
        path,
        {
            f"piece-{i // 200}": "".join(lines[i : i + 200])
            for i in range(0, len(lines), 200)
        },
    )
    assert_rows_equal(
        read_serving_file(spark, path).collect(), parse_expected_records("".join(lines))
    )


@pytest.mark.parametrize("content", [None, "", f"{HEADER}\n"])
def test_missing_empty_or_header_only_serving_file_has_no_records(spark, path, content):
    if content is not None:
        Path(path).write_text(content)
    df = read_serving_file(spark, path)
    assert df.dtypes == [
        ("first_line", "bigint"),
        ("n_lines", "int"),
        *((n, "string") for n in SERVING_FIELDS),
    ]
    assert df.collect() == []


def test_unclosed_quote_ends_at_file_boundary(spark, path):
    write_files(path, {"1.csv": 'a,b\n1,"torn\n2,x\n', "2.csv": 'a,b\n"3\n",y\n'})
    rows = (
        csv_scan_tolerant(spark, path, "ab", multiline=True)
        .orderBy("seq")
        .drop("seq")
        .collect()
    )
    assert rows == [("1", "torn\n2,x"), ("3\n", "y")]


def test_record_exceeding_max_lines_raises_with_location(spark):
    rows = [
        ("f", 0, position, line) for position, line in enumerate(["a", '"b', "c", "d"])
    ]
    with pytest.raises(Exception, match="record at line 2 of f exceeds 2 lines"):
        assemble_records(
            create_small_df(
                spark, rows, "file string, split int, place int, line string"
            ),
            max_lines=2,
        ).collect()


def test_monitor_counts_multiline_record_once(spark, tmp_path, path):
    Path(path).write_text(
        f'{HEADER}\n"hall\n2",60,1,1,1,1,0,1,0,ANOMALY,4.5,temp,2999-01-01 00:00:00\n'
    )
    reports = refresh_from(spark, path, str(tmp_path / "reports"), multiline=True)
    assert reports["top_failures"].collect() == [("hall\n2", 1, 1)]
    assert reports["feed"].count() == 1


def test_import_avoids_per_gateway_tasks_and_keeps_all_quarantined_lines(
    spark, tmp_path, path
):
    files = {f"gateway-{i}/a.csv": f"device,ts\nd{i},1\n,2\n" for i in range(600)}
    uploads_dir = write_files(
        str(tmp_path / "uploads"),
        files | {"stuck.csv": "device,ts\n" + ",2\n" * 20_001},
    )
    assert (
        count_completed_tasks(
            spark, lambda: prepare.import_uploads(spark, uploads_dir, path)
        )
        < len(files) / 2
    )
    tables = Snapshots(spark, path).read_tables()
    assert tables["readings"].count() == len(files)
    expected = [(name, ",2", "no_device", 1) for name in files] + [
        ("stuck.csv", ",2", "no_device", 20_001)
    ]
    assert_rows_equal(
        tables["quarantine"].groupBy("file_name", "line", "reason").count().collect(),
        expected,
    )
