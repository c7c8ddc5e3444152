"""End-to-end tests that run CLI commands in sequence on plain CSV files."""

import random
from datetime import date, timedelta

import pytest

from gaugewatch.cli import main
from gaugewatch.model import ModelError
from gaugewatch.operators.incidents import find_anomaly_episodes
from gaugewatch.operators.ordering import with_global_row_number
from gaugewatch.operators.records import parse_timestamp
from gaugewatch.plans.tables import table
from gaugewatch.schema import ARRIVAL_ORDER
from gaugewatch.sources.history import read_history
from gaugewatch.sources.models import load_model
from gaugewatch.sources.serving import read_serving
from gaugewatch.sources.snapshots import Snapshots
from gaugewatch.streaming.alerts import read_alerts
from gaugewatch.streaming.monitors import read_monitor_report

FUTURE_DATE = (date.today() + timedelta(days=2)).isoformat()


def write_readings(file, count: int) -> None:
    """Write a CSV of synthetic readings for two devices in different climates."""
    uniform = random.Random(count).uniform
    lines = ["device,co,humidity,light,lpg,motion,smoke,temp,scenario"]
    for i in range(count):
        warm = i % 2
        gas = uniform(0.003, 0.004) + 0.002 * warm
        climate = f"{uniform(45, 50) + 25 * warm},{bool(warm)},{gas * 2},False,{gas * 4},{uniform(19, 21) + 7 * warm}"
        lines.append(f"unit-{warm},{gas},{climate},none")
    file.parent.mkdir(exist_ok=True)
    file.write_text("\n".join(lines))


def watched(spark, base_dir, kind):
    return read_monitor_report(spark, str(base_dir / kind), kind).collect()


def latest(spark, snapshot_dir) -> list:
    return spark.read.parquet(Snapshots(spark, str(snapshot_dir)).latest()).collect()


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the temp directory and returns captured stdout."""
    write_readings(tmp_path / "train.csv", 400)
    write_readings(tmp_path / "uploads" / "day.csv", 200)

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_csv_to_reports_and_maintenance(spark, tmp_path, run):
    score_args = "--model @model --history @history --serving @serving --checkpoint @progress --trigger available-now"
    assert "humidity" in run("train --readings @train.csv --model @model")
    run("publish --uploads @uploads --topic @topic --rate 0.3")
    run(f"score --topic @topic {score_args}")
    run("publish-table --csv @train.csv --topic @topic --rate 0")
    run(f"score --topic @topic {score_args}")
    serving_df = read_serving(spark, str(tmp_path / "serving"))
    n_anomalies = serving_df.filter("status = 'ANOMALY'").count()
    assert serving_df.count() == 600 and 35 <= n_anomalies <= 80
    assert "|0       |200 " in run("ledger --checkpoint @progress")
    episodes_df = find_anomaly_episodes(
        with_global_row_number(parse_timestamp(serving_df), ARRIVAL_ORDER, "seq")
    )
    assert sum(episode.n_rows for episode in episodes_df.collect()) == n_anomalies

    assert f"|{n_anomalies} " in run("monitor --serving @serving --output @reports")
    run("watch-devices --serving @serving --output @devices --trigger available-now")
    run("watched --watch devices --state @devices --save @report")
    assert (
        sum(
            device.n_anomalies
            for device in spark.read.parquet(str(tmp_path / "report")).collect()
        )
        == n_anomalies
    )
    run("watch-hours --serving @serving --output @hours --trigger available-now")
    assert (
        sum(window.n_anomalies for window in watched(spark, tmp_path, "hours"))
        == 12 * n_anomalies
    )
    run("alerts --serving @serving --output @alerts --trigger available-now")
    assert read_alerts(spark, str(tmp_path / "alerts"), ARRIVAL_ORDER).count() == 2

    run("repair --history @history --serving @serving")
    run(f"compact --history @history --before {FUTURE_DATE}")
    run("summarise --history @history --output @daily")
    assert (
        sum(day.n_rows for day in spark.read.parquet(str(tmp_path / "daily")).collect())
        == 600
    )
    run(f"expire --history @history --before {FUTURE_DATE}")
    assert read_history(spark, str(tmp_path / "history")).count() == n_anomalies
    run("rescore --serving @serving --model @model --threshold 1e9")
    assert (
        read_serving(spark, str(tmp_path / "serving"))
        .filter("status = 'NORMAL'")
        .count()
        == 600
    )


def test_workflow_and_query_commands(spark, tmp_path, tables, run):
    run("backfill --uploads @uploads --topic @topic --checkpoint @progress")
    assert "|unit-0   |100 " in run(
        "train-score-rank --readings @train.csv --topic @topic --output @system"
    )
    assert "|unit-1   |100 " in run(
        "replay-score-count --uploads @uploads --model @system/model --output @replay"
    )
    assert "retrained" in run(
        "promote --readings @train.csv --labelled @uploads --model @system/model"
    )
    run("train-devices --readings @train.csv --output @devices")
    for i, extra_args in enumerate(["", "--device-models @devices"]):
        run(
            f"score-table --readings @uploads --model @system/model --output @scored-{i} {extra_args}"
        )
        assert (
            spark.read.parquet(str(tmp_path / f"scored-{i}"))
            .filter("cause IS NOT NULL")
            .count()
            == 200
        )
    assert "not_object" in run(
        f"quarantine --messages {tables}/sensor_messages.parquet --output @sorted"
    )
    run(f"query --name recent_feed --tables {tables} --save @feed")
    assert spark.read.parquet(str(tmp_path / "feed")).count() == 10


def test_uploads_are_imported_cleaned_and_trained_on(spark, tmp_path, tables, run):
    for upload in table(spark, tables, "replay_files").collect():
        (tmp_path / "uploads" / upload.file_name).write_bytes(
            (upload.content or "").encode()
        )
    assert "no_device_column" in run("import --csv @uploads --output @imported")
    run("clean --readings @imported --output @clean")
    assert "humidity" in run("train --readings @clean --model @model")
    assert "residual" in run(
        f"project --readings @clean --labelled {tables}/drill_readings.parquet"
    )
    (tmp_path / "raw.csv").write_text('"hall\n2",21\n')
    assert "|1         |2 " in run("records --serving @raw.csv")


def test_topic_consumer_jobs(spark, tmp_path, tables, run):
    topic_arg = f"--topic {tables}/sensor_messages.parquet"
    model = f"{tables}/stored_models.parquet"
    stream_args = f"{topic_arg} --trigger available-now"
    total = table(spark, tables, "sensor_messages").count()
    run(
        f"score-switching {stream_args} --model {model} --next-model {model} --at 2025-03-15T12:00 --output @switched"
    )
    counts_by_model = dict(
        spark.read.parquet(str(tmp_path / "switched"))
        .groupBy("model_name")
        .count()
        .collect()
    )
    assert counts_by_model["current"] + counts_by_model["next"] == total
    run(f"score-adaptive {stream_args} --model {model} --output @adaptive")
    assert load_model(spark, str(tmp_path / "adaptive" / "model")) != load_model(
        spark, model
    )
    run(f"watch-silence {stream_args} --output @silence")
    assert {device.is_silent for device in watched(spark, tmp_path, "silence")} == {
        True,
        False,
    }
    run(f"watch-scaler {stream_args} --model {model} --output @scaler")
    assert len(watched(spark, tmp_path, "scaler")) == 7
    run(f"resends {topic_arg} --output @log --save @originals")
    assert (
        sum(
            row.n_copies
            for row in spark.read.parquet(str(tmp_path / "originals")).collect()
        )
        == total
    )
    run(f"merge-state --readings {tables}/train_readings.parquet --output @state")
    assert all(device.n_readings > 0 for device in latest(spark, tmp_path / "state"))


def test_scorer_fails_before_writing_when_model_is_missing(tmp_path, run):
    with pytest.raises(ModelError):
        run(
            "score --topic @uploads --model @model --history @history --serving @serving --checkpoint @progress"
        )
    assert not (tmp_path / "serving").exists()
