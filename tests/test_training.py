import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler

from gaugewatch.frames import create_small_df
from gaugewatch.jobs import train
from gaugewatch.model import Detector, ModelError, ConvergenceError, Scaler
from gaugewatch.operators import clustering, scaling
from gaugewatch.operators.device_models import (
    describe_device_models,
    fit_device_models,
    score_by_device,
)
from gaugewatch.operators.prepare import MissingColumnError, prepare_finite_readings
from gaugewatch.operators.training import fit_detector
from gaugewatch.plans import scoring, steps, training
from gaugewatch.plans.tables import readings, load_stored_model, table
from gaugewatch.schema import SENSORS
from gaugewatch.sources.models import load_model, save_model
from tests import by_hand
from tests.compare import assert_rows_equal


def extract_centres(model_pdf, column="centre") -> np.ndarray:
    return model_pdf.pivot(index="cluster", columns="sensor", values=column)[
        list(SENSORS)
    ].to_numpy()


def assert_converged(points, centroids, expected_sizes, tolerance) -> float:
    """Assert that cluster sizes match and each centroid is near its cluster mean, then return the k-means cost."""
    clusters, distances = by_hand.assign_clusters(points, centroids)
    assert np.bincount(clusters, minlength=len(centroids)).tolist() == list(
        expected_sizes
    )
    for cluster_id, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[clusters == cluster_id].mean(axis=0) - centroid)
            <= tolerance
        )
    return (distances**2).sum()


def load_training_points(data_dir):
    values = by_hand.fill_missing_values(
        by_hand.filter_finite_readings(by_hand.load(data_dir, "train_readings"))
    )
    return values, by_hand.standardize(values, *by_hand.scaler(values))


def test_trained_detector_finds_best_two_centroids(spark, folder):
    result_pdf = by_hand.to_pandas(training.train_detector(spark, folder))
    values, points = load_training_points(folder)
    for column, expected in zip(["mean", "std"], by_hand.scaler(values)):
        np.testing.assert_allclose(
            extract_centres(result_pdf, column)[0], expected, rtol=1e-9
        )
    centroids = extract_centres(result_pdf)
    cost = assert_converged(
        points, centroids, extract_centres(result_pdf, "n_readings")[:, 0], 1e-3
    )
    assert (
        cost
        <= (
            by_hand.assign_clusters(points, by_hand.fit_two_centres(points))[1] ** 2
        ).sum()
        * 1.0001
    )
    assert centroids.tolist() == sorted(centroids.tolist())


def test_fit_agrees_with_mllib(spark, tables):
    vectors_df = scaling.assemble_features(
        prepare_finite_readings(table(spark, tables, "train_readings")), output="raw"
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors_df
    )
    mllib_model = KMeans(k=2, seed=42).fit(scaler.transform(vectors_df))
    model, fit = fit_detector(table(spark, tables, "train_readings"))
    np.testing.assert_allclose(
        [model.scaler.mean, model.scaler.std],
        [scaler.mean.toArray(), scaler.std.toArray()],
    )
    assert fit.cost <= mllib_model.summary.trainingCost * 1.0001


def test_kmeans_step_converges_on_features_scaled_by_live_model(spark, awkward):
    result_pdf = by_hand.to_pandas(steps.kmeans_fit(spark, awkward))
    points = by_hand.standardize(
        load_training_points(awkward)[0], *by_hand.stored_model(awkward)[:2]
    )
    assert_converged(
        points,
        extract_centres(result_pdf),
        extract_centres(result_pdf, "n_readings")[:, 0],
        1e-3,
    )


def test_kmeans_recovers_well_separated_clusters(spark):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.normal(centroid, 3, (4000, 4)) for centroid in (-20, 0, 20)]
    )
    df = create_small_df(
        spark, points.tolist(), "a double, b double, c double, d double"
    )
    fit = clustering.kmeans_fit(df, df.columns, 3)
    np.testing.assert_allclose(fit.centres, [[-20] * 4, [0] * 4, [20] * 4], atol=0.3)
    assert [cluster.n_kept for cluster in fit.clusters] == [4000] * 3


def test_kmeans_returns_k_centroids_for_nearly_identical_points(spark):
    fit = clustering.kmeans_fit(
        create_small_df(spark, [[0.0], [1e-5], [2e-5], [2e-5]], "a double"), "a", 3
    )
    assert [cluster.n_kept for cluster in fit.clusters] == [1, 1, 2]


def test_kmeans_finds_small_outlier_cluster_regardless_of_partitioning(spark):
    points = np.vstack(
        [
            np.random.default_rng(4).normal(0, 5, (30_000, 4)),
            [[3000.0, 0, 0, n] for n in range(3)],
        ]
    )
    df = create_small_df(
        spark, points.tolist(), "a double, b double, c double, d double"
    )
    single_partition_fit, multi_partition_fit = (
        clustering.kmeans_fit(df.repartition(n), df.columns, 2) for n in (1, 16)
    )
    assert [cluster.n_kept for cluster in single_partition_fit.clusters] == [30_000, 3]
    np.testing.assert_allclose(
        single_partition_fit.centres, multi_partition_fit.centres, atol=1e-9
    )


@pytest.mark.parametrize("radius", [math.inf, 1.5])
def test_skipping_stable_assignments_matches_standard_lloyd_iterations(
    spark, monkeypatch, radius
):
    points = np.random.default_rng(6).normal([(-1.5, 0), (1.5, 0), (1, 3)] * 1700)
    initial_centroids = [
        [(0.0, 0.0), (1.0, 1.0)],
        [(-1.0, 1.0), (1.0, -1.0), (1.0, 2.0)],
    ]
    df = create_small_df(spark, points.tolist(), "a double, b double")
    assignment_counts = []
    original_groups = clustering._groups

    def spy_on_groups(*args):
        groups = original_groups(*args)
        assignment_counts.append(sum(group.n for group in groups))
        return groups

    monkeypatch.setattr(clustering, "_groups", spy_on_groups)
    fits = clustering.refine(
        df,
        "ab",
        clustering.evaluate_layouts(df, "ab", initial_centroids, radius),
        0,
        26,
        radius,
    )
    for centroids, fit in zip(map(np.array, initial_centroids), fits):
        for _ in range(26):
            clusters, distances = by_hand.assign_clusters(points, centroids)
            inlier_masks = [
                (clusters == cluster_id) & (distances < radius)
                for cluster_id in range(len(centroids))
            ]
            centroids = np.array(
                [
                    points[mask].mean(axis=0) if mask.any() else previous
                    for mask, previous in zip(inlier_masks, centroids)
                ]
            )
        np.testing.assert_allclose(fit.means, centroids, atol=1e-12)
        assert [cluster.n_kept for cluster in fit.clusters] == [
            mask.sum() for mask in inlier_masks
        ]
        assert fit.cost == pytest.approx(
            (distances[distances < radius] ** 2).sum(), rel=1e-12
        )
    assert np.median(assignment_counts) < 0.3 * len(points) * len(initial_centroids)


def test_fit_uses_no_python_udfs(spark, awkward, monkeypatch):
    dataframe_cls = type(spark.range(1))
    original_collect = dataframe_cls.collect
    plans = []

    def spy_on_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_on_collect)
    fit_detector(table(spark, awkward, "train_readings"))
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_fit_raises_convergence_error_at_max_steps(spark):
    values = np.random.default_rng(5).exponential(1, (2000, 1))
    df = create_small_df(spark, (values**2).tolist(), "a double").selectExpr(
        "a", "'d' AS device_id"
    )
    with pytest.raises(ConvergenceError, match="after 1 steps"):
        clustering.kmeans_fit(df, ["a"], 5, max_steps=1)
    with pytest.raises(ConvergenceError, match="1 devices"):
        fit_device_models(df, ["a"], max_steps=1)


def test_identical_readings_yield_one_centroid_and_empty_input_raises(spark):
    constant_df = create_small_df(
        spark, [(0.1, 5.0)] * 9, "a double, b double"
    ).repartition(4)
    model, fit = fit_detector(constant_df, features=["a", "b"])
    assert (model.scaler.std, model.centres, fit.clusters[0].n_kept) == (
        (0.0, 0.0),
        ((0.0, 0.0),),
        9,
    )
    with pytest.raises(ModelError):
        fit_detector(constant_df.limit(0), features=["a", "b"])


def test_zero_variance_feature_scales_to_zero(spark):
    df = create_small_df(
        spark, [(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double"
    )
    scaler = scaling.scaler_fit(df, df.columns)
    scaled_df = scaling.scaler_transform(
        create_small_df(spark, [(4.0, math.inf)], "a double, b double"), scaler
    )
    assert scaled_df.select("z_a", "z_b").first() == (2.0, 0.0)


def test_sigma_clipping_handles_extreme_outliers_and_empty_columns(spark):
    rows = [(20.0 + n % 5, None, 1.0 if n == 0 else None) for n in range(200)] + [
        (1e30, math.nan, None)
    ]
    result_df = scaling.fit_sigma_clipped_scaler(
        create_small_df(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    expected = [
        ("a", 201, 200, 22.0, math.sqrt(400 / 199), 1),
        ("b", 0, 0, None, None, 0),
        ("c", 1, 1, 1.0, None, 0),
    ]
    assert_rows_equal(result_df.collect(), expected)


def compute_pairwise_silhouette(points, clusters) -> float:
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    coefficients = []
    for row, cluster_id in zip(squared_distances, clusters):
        size = (clusters == cluster_id).sum()
        intra_distance = row[clusters == cluster_id].sum() / max(size - 1, 1)
        inter_distance = min(
            row[clusters == other_id].mean()
            for other_id in set(clusters) - {cluster_id}
        )
        coefficients.append(
            (inter_distance - intra_distance) / max(inter_distance, intra_distance)
            if size > 1
            else 0.0
        )
    return np.mean(coefficients)


def test_cluster_counts_are_compared_by_exact_cost_and_silhouette(spark, awkward):
    result_pdf = by_hand.to_pandas(
        training.choose_cluster_count(spark, awkward)
    ).sort_values(["k", "cluster"])
    _, points = load_training_points(awkward)
    for k, fit_pdf in result_pdf.groupby("k"):
        centroids = fit_pdf[list(SENSORS)].to_numpy()
        assert len(centroids) == k
        assert fit_pdf.cost.iloc[0] == pytest.approx(
            assert_converged(points, centroids, fit_pdf.n_readings, 0.05)
        )
        assert fit_pdf.silhouette.iloc[0] == pytest.approx(
            compute_pairwise_silhouette(
                points, by_hand.assign_clusters(points, centroids)[0]
            )
        )
    metrics_pdf = result_pdf.drop_duplicates("k").set_index("k")
    assert metrics_pdf.index.tolist() == list(range(2, 9))
    assert metrics_pdf.cost.is_monotonic_decreasing
    assert metrics_pdf.index[metrics_pdf.chosen].tolist() == [
        metrics_pdf.silhouette.idxmax()
    ]


def assert_device_models(result_pdf, data_dir):
    readings_pdf = by_hand.filter_finite_readings(
        by_hand.load(data_dir, "train_readings")
    ).dropna(subset="device")
    assert set(result_pdf.device_id) == set(readings_pdf.device)
    for device, device_pdf in readings_pdf.groupby("device"):
        model_pdf = result_pdf[result_pdf.device_id == device]
        values = by_hand.fill_missing_values(device_pdf)
        mean, std = by_hand.scaler(values)
        np.testing.assert_allclose(
            [
                extract_centres(model_pdf, "mean")[0],
                extract_centres(model_pdf, "std")[0],
            ],
            [mean, std],
            rtol=1e-9,
        )
        points = by_hand.standardize(values, mean, std)
        centroids = extract_centres(model_pdf)
        assert len(centroids) == (2 if std.any() else 1)
        cost = assert_converged(
            points, centroids, extract_centres(model_pdf, "n_readings")[:, 0], 0.05
        )
        assert (
            cost
            <= by_hand.compute_clustering_cost(
                points, values[:, SENSORS.index("light")]
            )
            + 1e-6
        )


def test_centroids_converge_for_every_device(spark, folder):
    assert_device_models(
        by_hand.to_pandas(training.train_per_device_detectors(spark, folder)), folder
    )


def test_device_models_are_independent_of_partitioning_and_broadcast_limit(
    spark, awkward
):
    results = []
    for num_partitions, broadcast_limit in ((2, 1000), (64, 4)):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        models_df = fit_device_models(
            readings(session, awkward).repartition(num_partitions),
            broadcast_limit=broadcast_limit,
        )
        results.append(by_hand.to_pandas(describe_device_models(models_df)))
        assert_device_models(results[-1], awkward)
    assert_rows_equal(
        *(list(result_pdf.itertuples(index=False)) for result_pdf in results)
    )


@pytest.mark.parametrize("broadcast_limit", [1000, 3])
def test_scoring_uses_per_device_model_with_fleet_fallback(
    spark, awkward, path, broadcast_limit
):
    models_df = train.train_devices(
        table(spark, awkward, "train_readings").where("device != 'a'"), path
    )
    drill_df = readings(spark, awkward, "drill_readings")
    live_model = load_stored_model(spark, awkward)
    scored_pdf = by_hand.to_pandas(
        score_by_device(
            drill_df, models_df, live_model, broadcast_limit=broadcast_limit
        )
    )
    models_by_device = {
        row.device_id: (row.mean, row.std, np.array(row.centres))
        for row in models_df.collect()
    }
    assert len(scored_pdf) == drill_df.count()
    assert set(scored_pdf.device_id[scored_pdf.model_scope == "fleet"]) == {"a", None}
    for device, device_pdf in scored_pdf.groupby("device_id", dropna=False):
        mean, std, centroids = models_by_device.get(
            device, by_hand.stored_model(awkward)
        )
        clusters, distances = by_hand.score(device_pdf, mean, std, centroids)
        cause_indices = np.abs(
            by_hand.standardize(by_hand.fill_missing_values(device_pdf), mean, std)
            - centroids[clusters]
        ).argmax(axis=1)
        np.testing.assert_allclose(device_pdf.distance, distances, atol=1e-9)
        assert (
            device_pdf.cause.tolist()
            == np.where(distances < 3, "RAS", np.array(SENSORS)[cause_indices]).tolist()
        )


def test_device_models_detect_labelled_faults(spark, tables):
    scored_pdf = by_hand.to_pandas(scoring.score_with_device_models(spark, tables))
    labels = (
        by_hand.load(tables, "drill_readings")
        .set_index("reading_id")
        .scenario[scored_pdf.reading_id]
        .to_numpy()
    )
    assert (
        scored_pdf.status[np.isin(labels, ["overheat", "freeze", "gas_leak", "fire"])]
        == "ANOMALY"
    ).mean() > 0.95


def fit_reference_model(data_dir):
    values, points = load_training_points(data_dir)
    return *by_hand.scaler(values), by_hand.fit_two_centres(points)


def test_retraining_reports_confusion_counts_and_f1_for_both_models(spark, folder):
    result_pdf = by_hand.to_pandas(
        training.retrain_and_promote_model(spark, folder)
    ).set_index("model_name")
    labelled_pdf = by_hand.filter_finite_readings(
        by_hand.load(folder, "drill_readings")
    ).dropna(subset="scenario")
    is_fault = (labelled_pdf.scenario != "none").to_numpy()
    for name, model in {
        "live": by_hand.stored_model(folder),
        "retrained": fit_reference_model(folder),
    }.items():
        is_alert = by_hand.score(labelled_pdf, *model)[1] >= 3
        counts = [
            (is_fault & is_alert).sum(),
            (~is_fault & is_alert).sum(),
            (is_fault & ~is_alert).sum(),
        ]
        assert (
            result_pdf.loc[name, ["true_pos", "false_pos", "false_neg"]].tolist()
            == counts
        )
        assert result_pdf.f1[name] == pytest.approx(
            2 * counts[0] / (counts[0] + sum(counts))
        )
    assert result_pdf.index[result_pdf.in_service].tolist() == [result_pdf.f1.idxmax()]


def test_retrained_model_is_promoted_only_if_better(spark, awkward, path):
    training_df = table(spark, awkward, "train_readings")
    labelled_df = table(spark, awkward, "drill_readings")
    always_normal_model = Detector(Scaler(SENSORS, [0] * 7, [0] * 7), [[0] * 7])
    save_model(spark, always_normal_model, path)

    def retrain_and_get_selected_name() -> str:
        return (
            train.retrain_and_promote(training_df, labelled_df, path)
            .where("in_service")
            .first()
            .model_name
        )

    assert retrain_and_get_selected_name() == "retrained"
    promoted_model = load_model(spark, path)
    assert promoted_model != always_normal_model
    assert retrain_and_get_selected_name() == "live"
    assert load_model(spark, path) == promoted_model


def test_end_to_end_device_ranking_matches_reference_model(spark, folder):
    result_pdf = by_hand.to_pandas(
        scoring.train_score_and_rank(spark, folder)
    ).sort_values("place")
    messages_pdf = pd.DataFrame(
        map(by_hand.decode, by_hand.load(folder, "sensor_messages").payload)
    )
    alerts = (
        messages_pdf.assign(
            alert=by_hand.score(messages_pdf, *fit_reference_model(folder))[1] >= 3
        )
        .groupby("device_id")
        .alert
    )
    ranked = sorted(zip(-alerts.sum(), alerts.size().index, alerts.size()))
    expected = [
        (device, total, -neg_alert_count, rank)
        for rank, (neg_alert_count, device, total) in enumerate(ranked, 1)
    ]
    assert list(result_pdf.itertuples(index=False, name=None)) == expected


def test_train_from_csv_overwrites_model_and_requires_all_sensor_columns(
    spark, awkward, tmp_path, path
):
    save_model(spark, load_stored_model(spark, awkward), path)
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "device,co,humidity,light,lpg,motion,smoke,temp\n"
        "a,0.004,50,true,0.007,false,0.02,20\n"
        "a,0.004,52,true,0.007,false,0.02,NaN\n"
        "b,0.004,80,false,junk,,0.02,28\n"
    )
    model, fit = train.train_from_csv(spark, str(csv_path), path)
    assert model == load_model(spark, path)
    assert model.scaler.mean[SENSORS.index("light")] == pytest.approx(2 / 3)
    assert model.scaler.mean[SENSORS.index("temp")] == 16
    assert sorted(cluster.n_kept for cluster in fit.clusters) == [1, 2]
    csv_path.write_text("device,co,temp\na,0.004,20\n")
    with pytest.raises(MissingColumnError, match="humidity"):
        train.train_from_csv(spark, str(csv_path), path)
    assert model == load_model(spark, path)
