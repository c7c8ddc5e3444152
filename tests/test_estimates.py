"""Tests that approximate, sampling and ML queries stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.operators.diagnosis import (
    cluster_anomaly_patterns,
    fit_fault_classifier,
)
from gaugewatch.operators.history import estimate_active_devices
from gaugewatch.operators.incidents import sample_alerts
from gaugewatch.plans import evaluation, incidents, monitoring, quality
from gaugewatch.plans.tables import load_stored_model, table
from gaugewatch.schema import CONTINUOUS_SENSORS, SENSORS
from tests import by_hand


def test_sensor_quantiles_are_within_their_rank_error(spark, folder):
    result = by_hand.to_pandas(
        quality.approx_sensor_quantiles(spark, folder)
    ).set_index(["device_id", "sensor"])
    values = (
        by_hand.load(folder, "train_readings")
        .dropna(subset="device")
        .melt("device", CONTINUOUS_SENSORS, "sensor")
    )
    groups = values[np.isfinite(values.value)].groupby(["device", "sensor"]).value
    assert len(result) == len(groups)
    for key, group in groups:
        assert result.n_values[key] == len(group)
        for column, quantile in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            estimate = result[column][key]
            assert (group == estimate).any()
            assert (group < estimate).sum() <= (quantile + 0.002) * len(group) + 1
            assert (group <= estimate).sum() >= (quantile - 0.002) * len(group) - 1


def test_calibrated_thresholds_match_target_alert_rates(spark, folder):
    result = evaluation.calibrate_alert_threshold(spark, folder).collect()
    readings = by_hand.filter_finite_readings(by_hand.load(folder, "train_readings"))
    clusters, distances = by_hand.score(readings, *by_hand.stored_model(folder))
    expected = {
        (cluster, rate) for cluster in [None, *clusters] for rate in (0.05, 0.01, 0.001)
    }
    assert {(row.cluster, row.alert_rate) for row in result} == expected
    for row in result:
        group = distances if row.cluster is None else distances[clusters == row.cluster]
        tolerance = 0.0002 * len(group) + 1
        assert row.n_readings == len(group)
        assert (group > row.threshold * (1 + 1e-9)).sum() <= row.alert_rate * len(
            group
        ) + tolerance
        assert (group >= row.threshold * (1 - 1e-9)).sum() >= row.alert_rate * len(
            group
        ) - tolerance


def test_approx_device_counts_are_exact_for_small_fleet(spark, folder):
    result = by_hand.to_pandas(monitoring.approx_alerting_devices(spark, folder))
    history = by_hand.load(folder, "history_rows").dropna(subset="device_id")
    history["alerting"] = history.device_id.where(
        history.analysis.str.split("|").str[0] == "ANOMALY"
    )
    for period, freq in {"hour": "h", "day": "D"}.items():
        groups = history.groupby(history.timestamp.dt.floor(freq))
        expected = zip(
            groups.size().index,
            groups.size(),
            groups.device_id.nunique(),
            groups.alerting.nunique(),
        )
        actual = (
            result[result.period == period]
            .drop(columns="period")
            .itertuples(index=False, name=None)
        )
        assert sorted(actual) == list(expected)


def test_approx_device_counts_are_within_tolerance_for_large_fleet(spark):
    history_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS device_id",
        "timestamp_seconds(3600 * (id DIV 100000)) AS timestamp",
        "if(id < 30000, 'ANOMALY|4.00|co', 'NORMAL|1.00|RAS') AS analysis",
    )
    day = estimate_active_devices(history_df).where("period = 'day'").first()
    assert day.n_rows == 300_000
    assert (day.reporting_devices, day.alerting_devices) == pytest.approx(
        (100_000, 30_000), rel=0.03
    )


def test_stratified_sample_has_exact_sizes_and_no_rank_bias(spark, folder):
    result = by_hand.to_pandas(incidents.sample_alerts_for_review(spark, folder))
    alerts = (
        by_hand.load(folder, "serving_rows")
        .dropna(subset=["device_id", "cause"])
        .query("status == 'ANOMALY'")
    )
    assert result.seq.is_unique and set(result.cause) == set(alerts.cause)
    for cause, candidates in alerts.groupby("cause"):
        sample = result[result.cause == cause]
        total = len(candidates)
        assert len(sample) == min(50, total)
        assert sample.weight.tolist() == [total / len(sample)] * len(sample)
        ranks = pd.Series(candidates.seq.rank().to_numpy(), candidates.seq)[sample.seq]
        standard_error = (
            (total + 1) * (total - len(sample)) / (12 * len(sample))
        ) ** 0.5
        assert abs(ranks.mean() - (total + 1) / 2) <= 4 * standard_error


def test_sample_depends_on_the_seed_but_not_on_row_order(spark, awkward):
    serving_df = table(spark, awkward, "serving_rows")

    def sample_seqs(df, seed):
        return {row.seq for row in sample_alerts(df, 5, seed).collect()}

    assert (
        sample_seqs(serving_df, 1)
        == sample_seqs(serving_df.repartition(5), 1)
        != sample_seqs(serving_df, 2)
    )


def assert_accurate(result: pd.DataFrame):
    is_correct = result.predicted == result.scenario
    assert is_correct.mean() >= 0.95
    label_stats = is_correct.groupby(result.scenario).agg(["mean", "size"])
    assert (label_stats.query("size >= 15")["mean"] >= 0.8).all()


def test_classifier_is_accurate_on_holdout_set(spark, tables):
    readings_df = table(spark, tables, "drill_readings")
    holdout_filter = "pmod(hash(reading_id), 5) = 0"
    predictions_df = fit_fault_classifier(
        readings_df.where(f"NOT {holdout_filter}")
    ).predict(readings_df.where(holdout_filter))
    assert_accurate(by_hand.to_pandas(predictions_df).dropna(subset="scenario"))


def test_classifier_labels_every_reading_using_only_sensor_features(spark, folder):
    result = by_hand.to_pandas(incidents.classify_fault_scenarios(spark, folder))
    joined = by_hand.load(folder, "drill_readings").merge(
        result, on=["reading_id", "scenario"], validate="one_to_one"
    )
    assert len(joined) == len(result) == table(spark, folder, "drill_readings").count()
    assert set(joined.predicted) <= set(joined.scenario.dropna())
    assert joined.groupby(list(SENSORS), dropna=False).predicted.nunique().max() == 1
    assert_accurate(joined.dropna(subset="scenario").query("scenario != 'None'"))


@pytest.mark.parametrize("label", [None, "fire"])
def test_classifier_with_fewer_than_two_labels(spark, label):
    df = create_small_df(
        spark, [(1.0, label), (None, None)], "temp double, scenario string"
    )
    assert [
        row.predicted
        for row in fit_fault_classifier(df, ["temp"]).predict(df).collect()
    ] == [label, label]


def test_anomaly_patterns_form_compact_direction_clusters(spark, folder):
    result = by_hand.to_pandas(
        incidents.group_anomaly_patterns(spark, folder)
    ).sort_values("reading_id")
    readings = by_hand.filter_finite_readings(
        by_hand.load(folder, "drill_readings")
    ).sort_values("reading_id")
    mean, std, centroids = by_hand.stored_model(folder)
    clusters, distances = by_hand.score(readings, mean, std, centroids)
    is_anomaly = distances >= 3
    residuals = (
        by_hand.standardize(by_hand.fill_missing_values(readings), mean, std)
        - centroids[clusters]
    )
    directions = (residuals / distances[:, None])[is_anomaly]
    assert result.reading_id.tolist() == readings.reading_id[is_anomaly].tolist()
    np.testing.assert_allclose(result.distance, distances[is_anomaly])
    assert result.cause.tolist() == [
        SENSORS[axis] for axis in np.abs(directions).argmax(axis=1)
    ]
    patterns = result.pattern.to_numpy()
    pattern_centroids = [
        directions[patterns == pattern].mean(axis=0) for pattern in range(8)
    ]
    assert (
        by_hand.assign_clusters(directions, pattern_centroids)[0] == patterns
    ).mean() >= 0.98
    assert (
        by_hand.compute_clustering_cost(directions, patterns)
        <= by_hand.compute_clustering_cost(directions, result.cause.to_numpy()) / 2
    )


def test_no_anomalies_give_no_patterns(spark, awkward):
    readings_df = table(spark, awkward, "drill_readings")
    model = load_stored_model(spark, awkward)
    assert (
        cluster_anomaly_patterns(
            readings_df, model, ["reading_id"], threshold=1e12
        ).collect()
        == []
    )
