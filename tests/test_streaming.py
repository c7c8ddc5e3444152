"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import logging
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from gaugewatch.frames import create_small_df
from gaugewatch.jobs import publish
from gaugewatch.jobs.score import ScorerPaths, score_available, start_scoring
from gaugewatch.operators.records import to_history_rows
from gaugewatch.plans import ingestion_sql, monitoring_sql, scoring
from gaugewatch.plans.tables import load_stored_model, stream, table
from gaugewatch.schema import MESSAGE_POSITION, MESSAGE_SCHEMA, SENSORS
from gaugewatch.sources.changes import ChangeLog
from gaugewatch.sources.csv_files import read_uploads, stream_uploads
from gaugewatch.sources.history import read_history
from gaugewatch.sources.models import load_model
from gaugewatch.sources.serving import read_serving
from gaugewatch.sources.topics import FILE_FORMAT, Topic, read_message_stream
from gaugewatch.streaming import monitors
from gaugewatch.streaming.alerts import read_alerts, start_alerts
from gaugewatch.streaming.online import OnlineScorer
from gaugewatch.streaming.replay import OrderedReplay
from gaugewatch.streaming.resends import read_deduplicated_messages, start_resend_log
from gaugewatch.streaming.running import AVAILABLE_NOW, drain, start_changelog_query
from gaugewatch.streaming.scorer import score_stream
from tests import by_hand
from tests.compare import assert_matches_sql, assert_rows_equal

HASH_ORDER = "xxhash64(*)"


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sinks wrote the last batch."""
    commit = max(
        Path(checkpoint).glob("**/commits/[0-9]*"),
        key=lambda file: int(file.name.split(".")[0]),
    )
    for file in commit.parent.glob(f"*{commit.name.split('.')[0]}*"):
        file.unlink()


def run_with_restarts(df, order_by: str, query_dir: str, start_query) -> None:
    """Stream the input in three batches, restarting the query and replaying its last batch between them."""
    replay = OrderedReplay(df, order_by, 3, f"{query_dir}-input")
    while replay.deliver():
        start_query(replay.stream()).awaitTermination()
        delete_last_commit(query_dir)


@pytest.fixture(scope="module")
def model(spark, awkward):
    return load_stored_model(spark, awkward)


def assert_exactly_once_delivery(spark, awkward, model, paths):
    expected_df = score_stream(
        table(spark, awkward, "sensor_messages"), model, clock="broker_ts"
    )
    expected_history_df = to_history_rows(expected_df).replace("", None, "device_id")
    assert_rows_equal(
        read_history(spark, paths.history).collect(), expected_history_df.collect()
    )
    serving_cols = (*MESSAGE_POSITION, "device_id", "status", "score")
    assert_rows_equal(
        read_serving(spark, paths.serving).select(*serving_cols).collect(),
        expected_df.select(*serving_cols).collect(),
    )


def test_restart_completes_partial_batch_and_replay_is_idempotent(
    spark, awkward, model, path
):
    paths = ScorerPaths.under(path)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        score_available(
            stream(spark, awkward, "sensor_messages"),
            model,
            paths,
            extra_sinks=[lambda batch: 1 / 0],
        )
    for file in sorted(Path(paths.history).glob("date=*/*/*.parquet"))[::2]:
        file.unlink()
    score_available(stream(spark, awkward, "sensor_messages"), model, paths)
    assert_exactly_once_delivery(spark, awkward, model, paths)
    delete_last_commit(paths.checkpoint)
    score_available(stream(spark, awkward, "sensor_messages"), model, paths)
    assert_exactly_once_delivery(spark, awkward, model, paths)


def test_scorer_fails_on_history_write_error_and_recovers_after_fix(
    spark, awkward, model, tmp_path, path
):
    paths = ScorerPaths(
        f"{path}/checkpoint", str(tmp_path / "blocked" / "history"), f"{path}/serving"
    )
    (tmp_path / "blocked").write_text("a file where a folder should be")
    with pytest.raises(StreamingQueryException):
        score_available(stream(spark, awkward, "sensor_messages"), model, paths)
    assert read_serving(spark, paths.serving).isEmpty()
    (tmp_path / "blocked").unlink()
    score_available(stream(spark, awkward, "sensor_messages"), model, paths)
    assert_exactly_once_delivery(spark, awkward, model, paths)


def test_scorer_logs_and_timestamps_batches_and_skips_empty_ones(
    spark, model, path, caplog
):
    paths = ScorerPaths.under(path)
    topic = Topic(FILE_FORMAT, f"{path}/topic", {"maxFilesPerTrigger": "1"})
    messages_df = create_small_df(
        spark,
        [(0, offset, datetime(2025, 1, 1), b"{}") for offset in (1, 2)],
        MESSAGE_SCHEMA,
    )
    messages_df.limit(0).write.parquet(topic.location)
    messages_df.coalesce(1).write.mode("append").parquet(topic.location)
    started_at = datetime.now(timezone.utc)
    with caplog.at_level(logging.INFO, "gaugewatch"):
        start_scoring(
            read_message_stream(spark, topic), model, paths, trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert [
        record.getMessage() for record in caplog.records if "gaugewatch" in record.name
    ] == ["batch 1: 2 messages"]
    assert [batch_dir.name for batch_dir in Path(paths.serving).glob("*/batch-*")] == [
        "batch-0000000001"
    ]
    (batch_timestamp,) = set(
        by_hand.to_pandas(read_history(spark, paths.history)).timestamp
    )
    assert started_at <= batch_timestamp <= datetime.now(timezone.utc)


def test_backfill_limits_files_per_trigger_and_publishes_exactly_once(
    spark, tmp_path, path
):
    upload_dir = tmp_path / "uploads"
    topic = Topic(FILE_FORMAT, f"{path}/topic")
    upload_dir.mkdir()
    for new_file_ids in (range(3), range(3, 5), ()):
        for file_id in new_file_ids:
            (upload_dir / f"{file_id}.csv").write_text(
                f"temp,device\r\n{file_id},a\r\n\r\n{file_id}.5,b\r\n"
            )
        publish.start_backfill(
            stream_uploads(spark, str(upload_dir), 2), topic, f"{path}/checkpoint"
        ).awaitTermination()
        assert len(list(Path(path).glob("checkpoint/*/commits/[0-9]"))) == (
            2 if 0 in new_file_ids else 3
        )
        delete_last_commit(f"{path}/checkpoint")
    published_df = publish.read_published(spark, topic.location)
    assert sorted(row.temp for row in published_df.collect()) == [
        n / 2 for n in range(10)
    ]


def test_subscriber_receives_messages_from_all_publishers(spark, tmp_path, path):
    upload_dir = tmp_path / "uploads"
    topic = Topic(FILE_FORMAT, f"{path}/topic")
    upload_dir.mkdir()
    (upload_dir / "day.csv").write_text("device,temp\na,1\n")
    for checkpoint in ("first", "second"):
        publish.publish(read_uploads(spark, str(upload_dir)), topic)
        publish.start_backfill(
            stream_uploads(spark, str(upload_dir), 5), topic, f"{path}/{checkpoint}"
        ).awaitTermination()
    received_df = drain(read_message_stream(spark, topic), f"{path}/received")
    assert (
        received_df.count()
        == received_df.select(*MESSAGE_POSITION).distinct().count()
        == 4
    )


def compute_final_report(spark, df, path, aggregate, monitor_name):
    keys = [monitors.MONITORS[monitor_name][0]]
    run_with_restarts(
        df,
        HASH_ORDER,
        path,
        lambda source: start_changelog_query(
            aggregate(source), keys, path, AVAILABLE_NOW
        ),
    )
    assert len(list(Path(path).glob("changes-*"))) >= 3
    return monitors.read_monitor_report(spark, path, monitor_name)


def test_device_monitor_matches_batch_sql(spark, awkward, path):
    report_df = compute_final_report(
        spark,
        table(spark, awkward, "serving_rows"),
        path,
        monitors.stream_monitor,
        "devices",
    )
    assert_matches_sql(report_df, awkward, monitoring_sql.STREAM_DEVICE_MONITOR)


def test_trailing_hour_anomalies_match_batch_sql(spark, awkward, path):
    report_df = compute_final_report(
        spark,
        table(spark, awkward, "serving_rows"),
        path,
        monitors.slide_totals,
        "hours",
    )
    assert_matches_sql(
        report_df, awkward, monitoring_sql.STREAM_TRAILING_HOUR_ANOMALIES
    )


def test_silent_devices_match_batch_sql(spark, awkward, path):
    report_df = compute_final_report(
        spark,
        table(spark, awkward, "sensor_messages"),
        path,
        monitors.last_seen,
        "silence",
    )
    assert_matches_sql(report_df, awkward, monitoring_sql.STREAM_SILENT_DEVICES)


def test_running_scaler_matches_batch_sql(spark, awkward, model, path):
    messages_df = table(spark, awkward, "sensor_messages")
    report_df = compute_final_report(
        spark,
        messages_df,
        path,
        lambda source: monitors.compute_scaler_drift(source, model.scaler),
        "scaler",
    )
    assert_matches_sql(report_df, awkward, monitoring_sql.STREAM_RUNNING_SCALER)


def test_restarted_monitor_writes_only_changed_devices(spark, path):
    df = spark.range(300).selectExpr(
        "id AS seq", "string(if(id < 100, id, 7)) AS device_id"
    )
    run_with_restarts(
        df,
        "seq",
        path,
        lambda source: start_changelog_query(
            source.groupBy("device_id").count(), ["device_id"], path, AVAILABLE_NOW
        ),
    )
    assert spark.read.parquet(str(max(Path(path).glob("changes-*")))).select(
        "device_id"
    ).collect() == [("7",)]
    assert dict(ChangeLog(spark, path, ["device_id"]).read().collect()) == {
        str(n): 1 for n in range(100)
    } | {"7": 201}


def test_high_cardinality_state_uses_rocksdb_and_survives_restarts(spark, path):
    df = spark.range(300_000).selectExpr(
        "id AS seq",
        "string(id * 7919 % 100003) AS device_id",
        "if(id % 5 = 0, 'ANOMALY', 'NORMAL') AS status",
        *(
            "double(id) AS score",
            "float(id % 90) AS temp",
            "timestamp_seconds(id) AS timestamp",
        ),
    )
    report_df = compute_final_report(
        spark, df, path, monitors.stream_monitor, "devices"
    )
    expected_df = monitors.stream_monitor(df)
    assert report_df.count() == 100_003 and report_df.exceptAll(expected_df).isEmpty()
    suffixes = {
        file.suffix for file in Path(path, "_checkpoint/state").rglob("[0-9]*.*")
    }
    assert ".changelog" in suffixes and ".delta" not in suffixes
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_monitor_resumes_from_on_heap_state_store_checkpoint(spark, path):
    low_cardinality_flags = iter([True, False, False])
    df = spark.range(30).selectExpr("id AS seq", "string(id % 2) AS device_id")

    def start_query(source):
        return start_changelog_query(
            source.groupBy("device_id").count(),
            ["device_id"],
            path,
            AVAILABLE_NOW,
            next(low_cardinality_flags),
        )

    run_with_restarts(df, "seq", path, start_query)
    assert dict(ChangeLog(spark, path, ["device_id"]).read().collect()) == {
        "0": 15,
        "1": 15,
    }


def test_changelog_compaction_deletes_only_files_from_current_run(spark, path):
    for batch_ids in (range(8), range(8, 16)):
        dirs_before = set(Path(path).glob("*-*"))
        changelog = ChangeLog(spark, path, ["key"], fold_after=2)
        for batch_id in batch_ids:
            changelog.append(
                spark.sql(
                    f"SELECT nullif({batch_id % 3}, 0) AS key, nullif({batch_id}, 14) AS value"
                ),
                batch_id,
            )
        dirs_after = set(Path(path).glob("*-*"))
        assert dirs_before <= dirs_after
        assert len(dirs_after - dirs_before) <= 5
    assert dict(changelog.read().collect()) == {None: 15, 1: 13, 2: None}


def test_deduplicates_resent_messages_across_out_of_order_batches(spark, awkward, path):
    messages_df = table(spark, awkward, "sensor_messages")
    run_with_restarts(
        messages_df,
        HASH_ORDER,
        path,
        lambda source: start_resend_log(source, path, trigger=AVAILABLE_NOW),
    )
    assert_matches_sql(
        read_deduplicated_messages(spark, path),
        awkward,
        ingestion_sql.STREAM_DROP_RESENT_MESSAGES,
    )


def test_cooldown_survives_restarts_without_duplicate_alerts(spark, awkward, path):
    serving_df = table(spark, awkward, "serving_rows")
    run_with_restarts(
        serving_df,
        "seq",
        path,
        lambda source: start_alerts(source, path, trigger=AVAILABLE_NOW),
    )
    assert_matches_sql(
        read_alerts(spark, path), awkward, monitoring_sql.STREAM_ALERT_COOLDOWN
    )


def test_online_centroids_update_from_normal_messages_in_each_batch(
    spark, awkward, model, path
):
    scorer = OnlineScorer(path, model, half_life=100)
    messages_df = table(spark, awkward, "sensor_messages")
    run_with_restarts(
        messages_df,
        "msg_offset",
        path,
        lambda source: scorer.start(source, AVAILABLE_NOW),
    )
    raw_pdf = by_hand.load(awkward, "sensor_messages")
    decoded_pdf = raw_pdf.join(
        pd.DataFrame(map(by_hand.decode, raw_pdf.payload)).drop(columns="device_id")
    )
    scored_pdf = by_hand.to_pandas(scorer.verdicts(spark)).merge(
        decoded_pdf, on=list(MESSAGE_POSITION), validate="one_to_one"
    )
    assert len(scored_pdf) == len(raw_pdf)
    mean, std, centroids = by_hand.stored_model(awkward)
    for _, batch_pdf in scored_pdf.groupby("batch_id"):
        clusters, distances = by_hand.score(batch_pdf, mean, std, centroids)
        assert (batch_pdf.status == "NORMAL").tolist() == (distances < 3).tolist()
        training_mask = (distances < 3) & batch_pdf[list(SENSORS)].notna().all(
            axis=1
        ).to_numpy()
        for cluster in set(clusters[training_mask]):
            points = by_hand.standardize(
                by_hand.fill_missing_values(batch_pdf), mean, std
            )[training_mask & (clusters == cluster)]
            centroids[cluster] += (1 - 0.5 ** (len(points) / 100)) * (
                points.mean(axis=0) - centroids[cluster]
            )
    np.testing.assert_allclose(load_model(spark, f"{path}/model").centres, centroids)
    assert not np.allclose(centroids, model.centres)


def test_online_centroid_updates_chain_from_live_model(spark, awkward):
    steps_pdf = by_hand.to_pandas(
        scoring.stream_online_centres(spark, awkward)
    ).sort_values("batch_id")
    centroids = by_hand.stored_model(awkward)[2]
    assert steps_pdf.batch_id.nunique() == 3
    for (cluster, sensor), updates_pdf in steps_pdf.groupby(["cluster", "sensor"]):
        assert updates_pdf.old_centre.tolist() == [
            centroids[cluster][SENSORS.index(sensor)],
            *updates_pdf.centre.iloc[:-1],
        ]
