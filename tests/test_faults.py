import json
import logging

import numpy as np
import pandas as pd
import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.jobs import publish
from gaugewatch.operators import faults
from gaugewatch.plans import evaluation, ingestion, steps
from gaugewatch.plans.tables import table
from gaugewatch.schema import SENSORS, UPLOAD_SCHEMA
from gaugewatch.sources.snapshots import Snapshots
from gaugewatch.sources.topics import FILE_FORMAT, Topic, read_messages
from tests import by_hand


def assert_faults_applied(result: pd.DataFrame, original: pd.DataFrame):
    """Assert that each row's injected sensor values are in range and its other sensor values are unchanged."""
    assert len(result) == len(original)
    for sensor in SENSORS:
        unchanged_mask = np.ones(len(result), bool)
        for scenario, ranges in faults.SCENARIOS.items():
            if sensor in ranges:
                scenario_mask = (result.scenario == scenario).to_numpy()
                assert result[sensor][scenario_mask].between(*ranges[sensor]).all()
                unchanged_mask &= ~scenario_mask
        np.testing.assert_array_equal(
            result[sensor][unchanged_mask],
            original[sensor].astype(float)[unchanged_mask],
        )


def assert_balanced_scenarios(scenarios: pd.Series):
    std = (len(scenarios) * 0.03 * 0.97) ** 0.5
    for scenario in faults.SCENARIOS:
        assert abs((scenarios == scenario).sum() - 0.03 * len(scenarios)) <= 5 * std


def test_injected_faults_are_balanced_uniform_and_preserve_other_values(spark, folder):
    result = by_hand.to_pandas(ingestion.plant_faults(spark, folder)).sort_values(
        "reading_id"
    )
    original = by_hand.load(folder, "train_readings").sort_values("reading_id")
    assert result.device_id.tolist() == original.device.tolist()
    assert_faults_applied(result, original)
    assert_balanced_scenarios(result.scenario)
    for scenario, ranges in faults.SCENARIOS.items():
        rows = result[result.scenario == scenario]
        normalized_samples = [
            np.array((rows[sensor] - low) / (high - low))
            for sensor, (low, high) in ranges.items()
        ]
        for values in normalized_samples:
            assert (
                np.abs(np.sort(values) - np.linspace(0, 1, len(rows))).max()
                < 2 / len(rows) ** 0.5
            )
        if len(normalized_samples) == 2:
            assert abs(np.corrcoef(*normalized_samples)[0, 1]) < 4 / len(rows) ** 0.5


def test_fault_injection_depends_only_on_row_key_and_seed(spark):
    df = spark.range(4000).selectExpr("id", "20D AS temp")
    baseline = set(faults.plant_faults(df, ["id"]).collect())
    assert (
        set(faults.plant_faults(df.where("id > 1000").repartition(7), ["id"]).collect())
        < baseline
    )
    assert set(faults.plant_faults(df, ["id"], seed=1).collect()) != baseline
    assert {row for row in baseline if row.scenario != "none"} < set(
        faults.plant_faults(df, ["id"], rate=0.5).collect()
    )


def test_boundary_and_out_of_range_fault_rates(spark):
    df = spark.range(500)
    assert (
        faults.assign_fault_scenarios(df, ["id"], rate=0)
        .where("scenario != 'none'")
        .isEmpty()
    )
    assert (
        faults.assign_fault_scenarios(df, ["id"], rate=1)
        .where("scenario = 'none'")
        .isEmpty()
    )
    with pytest.raises(ValueError):
        faults.assign_fault_scenarios(df, ["id"], rate=15)


def test_scenario_assignment_and_fault_injection_in_isolation(spark, awkward):
    assert_balanced_scenarios(
        by_hand.to_pandas(steps.fault_select(spark, awkward)).scenario
    )
    result = by_hand.to_pandas(steps.fault_apply(spark, awkward)).sort_values(
        "reading_id"
    )
    assert_faults_applied(
        result, by_hand.load(awkward, "drill_readings").sort_values("reading_id")
    )


def test_published_readings_match_csv_rows_with_injected_faults(spark, folder):
    keys = ["file_name", "line_no"]
    result = by_hand.to_pandas(ingestion.publish_readings(spark, folder)).sort_values(
        keys
    )
    original = by_hand.parse_uploads(by_hand.load(folder, "replay_files")).sort_values(
        keys
    )
    assert (
        result[[*keys, "device_id"]].to_numpy().tolist()
        == original[[*keys, "device_id"]].to_numpy().tolist()
    )
    assert_faults_applied(result, original)
    assert_balanced_scenarios(result.scenario)


def test_publish_reports_rejected_files_and_omits_scenario_from_payload(
    spark, tmp_path, path, caplog
):
    uploads = [
        ("good", "\ufeff device ,temp\na,1\nb,2\n"),
        ("unnamed", "unit,temp\na,1\n"),
        ("void", None),
    ]
    report_path = str(tmp_path / "rejected")
    with caplog.at_level(logging.WARNING):
        publish.publish(
            create_small_df(spark, uploads, UPLOAD_SCHEMA),
            Topic(FILE_FORMAT, path),
            1.0,
            3,
            report_path,
        )
    assert "rejected 2 file(s)" in caplog.text
    rejected_df = Snapshots(spark, report_path).read("file_name string, reason string")
    assert sorted(rejected_df.collect()) == [
        ("unnamed", "no_device_column"),
        ("void", "empty"),
    ]
    payloads = [json.loads(row.payload) for row in read_messages(spark, path).collect()]
    assert sorted(payload["device_id"] for payload in payloads) == ["a", "b"]
    assert all(set(payload) <= {"device_id", *SENSORS} for payload in payloads)


def test_fault_drill_counts_match_reference_scoring(spark, folder):
    injected = by_hand.to_pandas(
        faults.plant_faults(steps.reading_projection(spark, folder), ["reading_id"])
    )
    _, distances = by_hand.score(injected, *by_hand.stored_model(folder))
    alert_groups = injected.assign(alert=distances >= 3).groupby("scenario").alert
    result = evaluation.run_fault_drill(spark, folder).collect()
    assert sorted(result) == sorted(
        zip(alert_groups.size().index, alert_groups.size(), alert_groups.sum())
    )
    assert (
        sum(row.n_readings for row in result)
        == table(spark, folder, "train_readings").count()
    )
