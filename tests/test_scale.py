"""Scalability tests: hot keys are spread across tasks, and query plans have the expected shape."""

import re
import sys
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from gaugewatch.frames import materialise, create_small_df
from gaugewatch.functions.times import to_micros
from gaugewatch.jobs.publish import uploads_to_messages
from gaugewatch.operators import cooldown
from gaugewatch.operators.device_models import join_models
from gaugewatch.operators.incidents import compute_score_trend
from gaugewatch.operators.messages import deduplicate_resends, aggregate_payload_bursts
from gaugewatch.operators.ordering import (
    SLICE,
    with_global_row_number,
    with_running_total,
    with_slice,
)
from gaugewatch.operators.resampling import resample
from gaugewatch.operators.uploads import parse_upload_readings
from gaugewatch.plans import catalog
from gaugewatch.plans.tables import (
    DEFAULT_AS_OF,
    load_stored_model,
    stored_models,
    table,
)
from gaugewatch.streaming.scorer import score_stream, score_stream_with_cutover
from tests.compare import assert_rows_equal
from tests.effort import most_rows_in_a_task

# Methods with more bytecode than this are not JIT-compiled and run about 20x slower in the JVM interpreter.
JIT_LIMIT = 8000


@pytest.fixture(scope="module")
def unmerged(spark):
    """Create a session with partition coalescing and auto-broadcast joins disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_max_key_fraction(df, *keys) -> float:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] / df.count()


def test_slices_are_balanced_and_ordered_when_most_rows_tie(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, pow(id, 3), 5e8) AS time")
    sliced = with_slice(df, "time", tiebreak="id")
    assert compute_max_key_fraction(sliced, SLICE) < 0.06
    slice_ids = [row[SLICE] for row in sliced.orderBy("time", "id").collect()]
    assert slice_ids == sorted(slice_ids)


def test_running_total_matches_window_sum(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 97) AS device", "id % 5 - 1 AS step"
    )
    actual = with_running_total(with_slice(df, "id"), ["device"], "id", "step", "sum")
    device_window = Window.partitionBy("device")
    expected = df.select(
        "id",
        F.sum("step").over(device_window.orderBy("id")),
        F.sum("step").over(device_window),
    )
    assert sorted(actual.select("id", "sum", "sum_total").collect()) == sorted(
        expected.collect()
    )


def test_global_row_numbers_are_consecutive_across_partitions(unmerged):
    df = unmerged.range(3000).selectExpr("id", "id % 3 AS n")
    ranked = with_global_row_number(df, [desc("n"), "id"], "place")
    assert compute_max_key_fraction(ranked, spark_partition_id()) < 0.3
    assert [row.place for row in ranked.orderBy(desc("n"), "id").collect()] == list(
        range(1, 3001)
    )


def test_rolling_mean_score_spans_chunks_of_a_hot_device(spark):
    serving_df = spark.range(4000).selectExpr(
        "id AS seq",
        "'busy' AS device_id",
        "timestamp_seconds(id) AS timestamp",
        "'ANOMALY' AS status",
        "double(id) AS score",
    )
    expected = [
        (seq, (seq + max(0, seq - 49)) / 2, min(seq + 1, 3600)) for seq in range(4000)
    ]
    assert (
        sorted(compute_score_trend(serving_df).drop("device_id").collect()) == expected
    )


def test_single_large_upload_is_parsed_in_parallel(spark):
    content = "device,temp\n" + "".join(f"{i * 0.7:e},{i}\n" for i in range(1, 800_001))
    readings = parse_upload_readings(
        create_small_df(spark, [("huge", content)], "file_name string, content string")
    )
    assert readings.where("line_no = temp").count() == 800_000
    assert compute_max_key_fraction(readings, spark_partition_id()) < 0.3


def test_join_above_broadcast_limit_avoids_skew_on_null_unmatched_and_hot_keys(
    unmerged,
):
    device_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 'new' WHEN 2 THEN '0' ELSE string(id % 100) END"
    readings = unmerged.range(8000).selectExpr("id", f"{device_expr} AS device_id")
    models = unmerged.range(100).selectExpr("string(id) AS device_id", "id AS model")
    joined = materialise(join_models(readings, models, 100, limit=10))
    assert_rows_equal(
        joined.select("id", "model").collect(),
        [(n, [None, None, 0, n % 100][n % 4]) for n in range(8000)],
    )
    for predicate in ("device_id IS NULL", "device_id = 'new'", "device_id = '0'"):
        assert (
            compute_max_key_fraction(joined.where(predicate), spark_partition_id())
            < 0.3
        )


def compute_expected_notifications(
    times: list[int], cooldown_micros: int
) -> list[tuple]:
    notifications = []
    last_notified_ts = None
    n_suppressed = 0
    for seq, ts in enumerate(times):
        if last_notified_ts is None or ts >= last_notified_ts + cooldown_micros:
            notifications.append((seq, ts, n_suppressed))
            last_notified_ts, n_suppressed = ts, 0
        else:
            n_suppressed += 1
    return notifications


@pytest.mark.parametrize("wait", [timedelta(seconds=7), timedelta(milliseconds=1500)])
def test_cooldown_aggregates_distinct_timestamps_of_a_hot_device_into_few_buckets(
    spark, monkeypatch, wait
):
    rng = np.random.default_rng(6)
    times = (
        np.cumsum(rng.integers(1, 300, 200_000))
        - 9_000_000
        - (rng.random(200_000) < 0.1) * 2_000_000
    )
    events = spark.createDataFrame(
        pa.table({"seq": np.arange(len(times)), "at": times})
    )
    serving_df = events.selectExpr(
        "seq",
        "'hot' AS device_id",
        "'ANOMALY' AS status",
        "'co' AS cause",
        "timestamp_micros(at) AS timestamp",
    )
    bucket_counts = []
    time_cells = cooldown.time_cells
    monkeypatch.setattr(
        cooldown,
        "time_cells",
        lambda df: bucket_counts.append(time_cells(df).count()) or time_cells(df),
    )
    decisions = cooldown.decide_notifications(
        serving_df, create_small_df(spark, [], cooldown.WAIT_SCHEMA), cooldown=wait
    )
    expected = compute_expected_notifications(times.tolist(), to_micros(wait))
    actual = cooldown.select_notifications(decisions).selectExpr(
        "seq", "unix_micros(timestamp)", "n_suppressed_before"
    )
    assert sorted(actual.collect()) == expected
    assert (
        cooldown.get_cooldown_state(decisions).first().n_suppressed
        == len(times) - 1 - expected[-1][0]
    )
    assert max(bucket_counts) < len(times) / 20


def test_resends_of_a_hot_payload_are_deduplicated_in_parallel(unmerged):
    # A 10-second gap continues a resend chain; every 500th gap is 11 seconds and starts a new one.
    broker_ts_expr = "timestamp_seconds(10 * id + id div 500) AS broker_ts"
    messages = unmerged.range(40_000).selectExpr(
        "0L AS partition_id",
        "id AS msg_offset",
        broker_ts_expr,
        "binary(NULL) AS payload",
    )
    bursts = aggregate_payload_bursts(messages)
    deduplicated = deduplicate_resends(bursts).select("msg_offset", "n_copies")
    assert sorted(deduplicated.collect()) == [
        (offset, 500) for offset in range(0, 40_000, 500)
    ]
    assert re.search(
        r"Exchange hashpartitioning\(digest#\d+, slice_start#",
        get_physical_plan(deduplicate_resends(materialise(bursts))),
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_stored_readings",
        "decode_messages",
        "plant_faults",
        "load_serving_lines",
        "explain_anomalies",
    ],
)
def test_row_wise_jobs_have_no_shuffles_or_python_udfs(spark, awkward, name):
    assert not re.search(
        "Exchange|Python|Arrow|Pandas",
        get_physical_plan(catalog.queries()[name](spark, awkward)),
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("recent_feed", "TakeOrderedAndProject"),
        ("worst_anomalies_per_device", r"WindowGroupLimit .*Partial"),
        ("sample_alerts_for_review", r"WindowGroupLimit .*Partial"),
        ("count_recent_anomalies", r"PushedFilters: \[[^\]]*GreaterThan\(timestamp"),
        ("silent_device_gaps", "ReadSchema: struct<ts:timestamp,device:string>"),
    ],
)
def test_limits_filters_and_projections_are_pushed_down(spark, awkward, name, expected):
    assert re.search(
        expected, get_physical_plan(catalog.queries()[name](spark, awkward))
    )


def test_generated_methods_stay_under_jit_limit(spark, awkward):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    messages = table(no_aqe_spark, awkward, "sensor_messages")
    queries = catalog.queries()
    plans = [
        score_stream(messages, load_stored_model(no_aqe_spark, awkward)),
        score_stream_with_cutover(
            messages,
            stored_models(no_aqe_spark, awkward),
            "live",
            "candidate",
            DEFAULT_AS_OF,
        ),
        uploads_to_messages(table(no_aqe_spark, awkward, "replay_files"), rate=0.15),
        *(
            queries[name](no_aqe_spark, awkward)
            for name in ("load_serving_lines", "explain_anomalies", "run_fault_drill")
        ),
    ]
    for plan in plans:
        codegen_output = no_aqe_spark._jvm.PythonSQLUtils.explainString(
            plan._jdf.queryExecution(), "codegen"
        )
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
            < JIT_LIMIT
        )


def test_python_workers_run_with_safe_path(spark):
    assert spark.sparkContext.parallelize([0], 1).map(
        lambda _: sys.flags.safe_path
    ).collect() == [True]


def test_resampling_bounds_rows_per_task_and_forward_fills_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("gaugewatch.frames.ROWS_PER_TASK", 1000, raising=False)
    minutes = range(-17_500, 17_500, 7)
    readings = spark.range(minutes.start, minutes.stop, minutes.step).selectExpr(
        "if(id < 20000, 'busy', '') AS device_id",
        "timestamp_seconds(60 * id + 30) AS ts",
        "double(id) AS temp",
    )
    grid = resample(readings, ["temp"])
    assert most_rows_in_a_task(grid) < 2000
    actual = grid.selectExpr(
        "unix_seconds(period_start) div 60", "n_readings", "temp"
    ).collect()
    assert sorted(actual) == [
        (minute + age, int(age == 0), minute) for minute in minutes for age in range(6)
    ]
