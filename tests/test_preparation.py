"""Tests for cleaning readings and projecting them onto their principal components."""

import math

import numpy as np
import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.jobs import prepare
from gaugewatch.operators.cleaning import (
    clean_readings,
    impute_missing,
    deduplicate_readings,
)
from gaugewatch.operators.projection import fit_projection, project
from gaugewatch.plans import training
from gaugewatch.plans.tables import table
from tests import by_hand
from tests.compare import assert_rows_equal
from tests.effort import most_rows_in_a_task, count_rows_read, count_rows_shuffled


def test_missing_values_are_imputed_from_nearest_valid_values(spark):
    rows = [
        (1, "a", 0, None, None),
        (2, "a", 10, 20.0, True),
        (3, "a", 10, 99.0, False),
        (4, "a", 20, math.nan, None),
        (5, "a", 40, math.inf, None),
        (6, "a", 50, 28.0, False),
        (7, "a", 60, None, None),
        (8, "A", 20, -math.inf, None),
        (9, None, 30, 1.0, True),
        (10, "a", None, 1.0, True),
    ]
    df = create_small_df(
        spark,
        rows,
        "reading_id bigint, device string, ts int, temp double, light boolean",
    )
    cleaned, quarantine = clean_readings(
        df.withColumn("ts", df.ts.cast("timestamp")), ["temp", "light"]
    )
    assert sorted(cleaned.drop("device", "ts").collect()) == [
        (1, 20.0, True, 2),
        (2, 20.0, True, 0),
        (4, 22.0, True, 2),
        (5, 26.0, True, 2),
        (6, 28.0, False, 0),
        (7, 28.0, False, 2),
        (8, None, None, 0),
    ]
    assert dict(quarantine.select("reading_id", "reason").collect()) == {
        3: "repeat",
        9: "no_device",
        10: "no_time",
    }


def test_imputation_interpolates_across_slices_of_a_hot_device(spark):
    temp_expr = "if(id IN (100, 9000, 19900), double(id), NULL) AS temp"
    readings = spark.range(20_000).selectExpr(
        "id", "'busy' AS device", "timestamp_seconds(id) AS ts", temp_expr
    )
    imputed = by_hand.to_pandas(impute_missing(readings, ["temp"]))
    np.testing.assert_allclose(imputed.temp, imputed.id.clip(100, 19_900))


def test_cleaning_retains_or_quarantines_every_reading_and_is_idempotent(
    spark, awkward, tmp_path, path
):
    readings = table(spark, awkward, "train_readings")
    first_run = prepare.clean(readings, path)
    rejected = readings.join(first_run["readings"], "reading_id", "left_anti")
    assert_rows_equal(
        first_run["quarantine"].drop("reason").collect(), rejected.collect()
    )
    rerun = prepare.clean(prepare.load_readings(spark, path), str(tmp_path / "again"))
    assert rerun["quarantine"].isEmpty()
    assert_rows_equal(
        rerun["readings"].drop("n_estimated").collect(),
        first_run["readings"].drop("n_estimated").collect(),
    )


def test_pca_projection_matches_numpy_svd(spark, folder):
    train, drill = (
        by_hand.filter_finite_readings(by_hand.load(folder, name))
        for name in ("train_readings", "drill_readings")
    )
    drill = drill.sort_values("reading_id")
    scaler = by_hand.scaler(by_hand.fill_missing_values(train))
    _, singular_values, axes = np.linalg.svd(
        by_hand.standardize(by_hand.fill_missing_values(train), *scaler),
        full_matrices=False,
    )
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])
    projected = (
        by_hand.standardize(by_hand.fill_missing_values(drill), *scaler) @ axes.T
    )
    result = by_hand.to_pandas(
        training.project_principal_components(spark, folder)
    ).sort_values("reading_id")
    assert (
        result[["reading_id", "scenario"]].values.tolist()
        == drill[["reading_id", "scenario"]].values.tolist()
    )
    np.testing.assert_allclose(result[["pc1", "pc2"]], projected[:, :2], atol=1e-8)
    np.testing.assert_allclose(
        result.residual, np.linalg.norm(projected[:, 2:], axis=1), atol=1e-8
    )
    np.testing.assert_allclose(
        result.explained_share,
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )


def test_pca_takes_sign_from_first_tied_loading_and_ignores_constant_sensors(spark):
    df = create_small_df(
        spark,
        [(0.1, -0.3, 5.0), (0.2, -0.6, 5.0), (0.3, -0.9, 5.0)],
        "a double, b double, c double",
    )
    fitted = fit_projection(df, 1, df.columns)
    np.testing.assert_allclose(
        fitted.directions, [[0.5**0.5, -(0.5**0.5), 0]], atol=1e-12
    )
    assert fitted.explained_share == pytest.approx(1)
    outlier = project(
        create_small_df(spark, [(0.3, -0.3, 70.0)], "a double, b double, c double"),
        fitted,
    ).first()
    assert (outlier.pc1, outlier.residual) == pytest.approx((0, 2**0.5), abs=1e-6)


def test_explained_share_is_null_for_zero_variance_or_empty_input(spark):
    df = create_small_df(spark, [(1.0, 2.0)], "a double, b double")
    for train_df in (df, df.limit(0)):
        assert project(df, fit_projection(train_df, features="ab")).drop(
            "a", "b"
        ).first() == (0, 0, 0, None)


def test_cleaning_bounds_rows_per_task_even_with_a_stuck_clock(spark, monkeypatch):
    monkeypatch.setattr("gaugewatch.frames.ROWS_PER_TASK", 1000, raising=False)
    readings = spark.range(30_000).selectExpr(
        "id AS reading_id",
        "string(id % 7) AS device",
        "timestamp_seconds(if(id % 7 = 0, 0, id)) AS ts",
        "if(id % 5 IN (1, 2), NULL, double(id)) AS temp",
    )
    deduplicated, quarantine = deduplicate_readings(readings)
    assert deduplicated.where("device = '0'").select("reading_id").collect() == [(0,)]
    assert quarantine.count() == len(range(7, 30_000, 7))
    imputed = impute_missing(deduplicated, ["temp"])
    assert max(map(most_rows_in_a_task, (deduplicated, quarantine, imputed))) < 2000
    assert imputed.count() == deduplicated.count()
    assert imputed.where(
        "reading_id BETWEEN 20 AND 29980 AND NOT round(temp, 6) <=> reading_id"
    ).isEmpty()


@pytest.mark.parametrize("copies", [1, 2])
def test_cleaning_shuffles_input_once_and_scans_it_twice(spark, path, copies):
    spark.range(40_000).selectExpr(
        "id AS reading_id",
        "string(id % 2) AS device",
        "timestamp_seconds(id) AS ts",
        "if(id % 101 = 50, NULL, double(id)) AS temp",
        f"explode(sequence(1, {copies})) AS copy",
    ).write.parquet(path)
    readings = spark.read.parquet(path)
    n_rows = 40_000 * copies

    def run_cleaning() -> None:
        for df in clean_readings(readings, ["temp"]):
            df.write.format("noop").mode("append").save()

    assert n_rows <= count_rows_shuffled(spark, run_cleaning) < 1.25 * n_rows
    assert count_rows_read(spark, run_cleaning) == 2 * n_rows


@pytest.mark.parametrize("stopped_at", ["0", "253402214400", "NULL"])
def test_duplicates_and_null_keys_do_not_affect_imputation_or_cause_skew(
    spark, monkeypatch, stopped_at
):
    monkeypatch.setattr("gaugewatch.frames.ROWS_PER_TASK", 1000)
    micros_expr = f"if(id % 3 = 0, {stopped_at} * 1000000L + id % 7, (1 + pmod(hash(id), 1500)) * 1000000L)"
    base_df = spark.range(9000).selectExpr(
        "nullif(id, 4) AS reading_id",
        "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 50 = 1 THEN NULL WHEN id % 2 = 0 THEN 'a' ELSE '' END AS device",
        f"timestamp_micros({micros_expr}) AS ts",
        "if(id % 5 = 0, NULL, double(id)) AS temp",
    )
    readings = base_df.union(base_df.where("reading_id % 4 = 0"))
    cleaned, quarantine = clean_readings(readings, ["temp"])
    assert cleaned.columns == [
        *readings.columns,
        "n_estimated",
    ] and quarantine.columns == [*readings.columns, "reason"]
    assert most_rows_in_a_task(quarantine) < 2000

    columns = ("reading_id", "device", "unix_micros(ts) AS at", "temp")
    first_by_key = {}
    expected_quarantine = []
    expected_cleaned = []
    for row in readings.selectExpr(*columns).orderBy("reading_id").collect():
        is_duplicate = (row.device, row.at) in first_by_key
        reason = (
            "no_device"
            if row.device is None
            else "no_time" if row.at is None else "repeat" if is_duplicate else None
        )
        if reason:
            expected_quarantine.append((*row, reason))
        else:
            first_by_key[row.device, row.at] = row
    for row in first_by_key.values():
        temp = row.temp
        if temp is None:
            observed = sorted(
                (r.at - row.at, r.temp)
                for r in first_by_key.values()
                if r.device == row.device and r.temp
            )
            temp = float(np.interp(0, *zip(*observed)))
        expected_cleaned.append((*row[:3], temp, int(row.temp is None)))
    assert_rows_equal(
        quarantine.selectExpr(*columns, "reason").collect(), expected_quarantine
    )
    assert_rows_equal(
        cleaned.selectExpr(*columns, "n_estimated").collect(), expected_cleaned
    )


def test_cleaning_handles_empty_input_missing_ids_and_integer_timestamps(spark, path):
    df = create_small_df(
        spark,
        [("a", 5, 2.0), ("a", 5, 1.0), ("a", 6, 3.0)],
        "device string, ts int, temp double",
    )
    deduplicated, quarantine = deduplicate_readings(df)
    assert sorted(deduplicated.collect()) == [("a", 5, 1.0), ("a", 6, 3.0)]
    assert quarantine.collect() == [("a", 5, 2.0, "repeat")]
    empty_df = df.withColumn("ts", df.ts.cast("timestamp")).limit(0)
    empty_df.write.parquet(path)
    for input_df in (empty_df, spark.read.parquet(path)):
        assert all(
            output_df.isEmpty() for output_df in clean_readings(input_df, ["temp"])
        )
