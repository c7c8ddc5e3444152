import math
from datetime import datetime, timedelta
from pathlib import Path
from threading import Barrier

import pytest

from gaugewatch.frames import run_concurrently, create_small_df
from gaugewatch.jobs.monitor import REPORTS, refresh_from
from gaugewatch.operators import monitor, records
from gaugewatch.schema import SERVING_FIELDS

NOON = datetime(2025, 3, 14, 12)
HEADER = ",".join(SERVING_FIELDS)

ROWS = [
    ("a", "09:00:00", "ANOMALY"),
    ("a", "11:00:00", "ANOMALY"),
    ("b", "11:00:01", "ANOMALY"),
    ("b", "12:30:00", "ANOMALY"),
    ("a", "pending", "ANOMALY"),
    ("c", "11:30:00", "NORMAL"),
    ("", "11:59:00", "ANOMALY"),
]
LINES = [
    f"{device},{45 + seq},60,0.02,0.004,0.007,0,1,0,{status},{seq}.25,temp,2025-03-14 {time}"
    for seq, (device, time, status) in enumerate(ROWS, 1)
]


@pytest.fixture(scope="module")
def served(spark):
    return records.parse_serving_lines(
        create_small_df(spark, enumerate(LINES, 1), "seq bigint, line string")
    )


def test_trailing_window_excludes_start_and_includes_future_rows(served):
    assert [row.seq for row in monitor.filter_trailing(served, NOON).collect()] == [
        3,
        4,
        6,
        7,
    ]
    assert monitor.count_recent_anomalies(served, NOON).collect() == [(2,)]
    assert monitor.count_recent_anomalies(served).collect() == [(0,)]


def test_top_failures_counts_full_table_but_requires_recent_anomalies(served):
    assert sorted(monitor.top_failures(served, NOON).collect()) == [
        ("a", 3, 1),
        ("b", 2, 2),
    ]
    no_alerts_df = monitor.top_failures(served, NOON + timedelta(hours=2))
    assert (no_alerts_df.columns, no_alerts_df.collect()) == (
        ["device_id", "n_anomalies", "place"],
        [],
    )


def test_latest_readings_use_arrival_order(served):
    assert monitor.get_latest_reading(served).first().seq == 6
    assert [row.score for row in monitor.score_series(served, n=3).collect()] == [
        4.25,
        5.25,
        6.25,
    ]
    assert [row.device_id for row in monitor.recent_feed(served).collect()] == list(
        "cabbaa"
    )


def test_missing_columns_are_skipped(served):
    subset_df = served.drop("smoke", "timestamp", "temp")
    assert monitor.recent_feed(subset_df).columns == [
        "place",
        "device_id",
        "status",
        "humidity",
        "co",
        "lpg",
        "cause",
    ]
    assert records.parse_timestamp(subset_df).columns == subset_df.columns
    assert monitor.flag_cause(subset_df).select("is_alert", "cause_value").first() == (
        True,
        None,
    )


def test_refresh_writes_all_reports_from_a_raw_file(spark, tmp_path, path):
    (tmp_path / "serving.csv").write_text("\n".join([HEADER, *LINES, LINES[0] * 2, ""]))
    reports = refresh_from(spark, str(tmp_path / "serving.csv"), path, NOON)
    assert sorted(folder.name for folder in Path(path).glob("version-*/*")) == sorted(
        REPORTS
    )
    assert reports["indicators"].collect() == [
        ("c", 51.0, "HOT", "NORMAL", 6.25, 2, "51.0 °C", "Score: 6.25")
    ]
    assert [
        row.score for row in reports["score_series"].orderBy("place").collect()
    ] == [n + 0.25 for n in range(1, 7)]
    assert sorted(reports["top_failures"].collect()) == [("a", 3, 1), ("b", 2, 2)]
    feed = reports["feed"].orderBy("place").select("temp", "cause_value").collect()
    assert feed == [(51, None), (50, 50), (49, 49), (48, 48), (47, 47), (46, 46)]


@pytest.mark.parametrize("content", [None, f"{HEADER}\n"])
def test_refresh_without_rows_returns_empty_reports(spark, tmp_path, path, content):
    if content:
        (tmp_path / "serving.csv").write_text(content)
    reports = refresh_from(spark, str(tmp_path / "serving.csv"), path)
    assert {name: report.count() for name, report in reports.items()} == dict.fromkeys(
        REPORTS, 0
    )


def test_concurrent_actions_overlap_and_all_finish_before_error_is_raised(spark):
    start_barrier = Barrier(2, timeout=30)
    results = []

    def fail() -> None:
        start_barrier.wait()
        raise OSError("disk full")

    def count() -> None:
        start_barrier.wait()
        results.append(spark.range(5).count())

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, [fail, count])
    assert results == [5]


def test_infinity_parsing_is_case_insensitive_but_rejects_padding(spark):
    expected = {
        "inf": math.inf,
        "-Inf": -math.inf,
        "+INFINITY": math.inf,
        " inf": 0,
        "infinit": 0,
        "nan": 0,
        " 1e1 ": 10,
    }
    lines = create_small_df(
        spark,
        ((field, f"a,{field}") for field in expected),
        "field string, line string",
    )
    assert (
        dict(records.parse_serving_lines(lines).select("field", "temp").collect())
        == expected
    )
