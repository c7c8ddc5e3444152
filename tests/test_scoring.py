import math
import random

import numpy as np
import pytest

from gaugewatch.frames import create_small_df
from gaugewatch.functions.numbers import format_fixed_point, round_hundredths
from gaugewatch.model import Detector, ModelError, Scaler
from gaugewatch.operators.prepare import MissingColumnError, prepare_readings
from gaugewatch.operators.records import pack_analysis, unpack_analysis
from gaugewatch.operators.scoring import rescore, score_readings
from gaugewatch.plans.tables import load_stored_model, table
from gaugewatch.schema import SENSORS, to_ddl
from tests import by_hand
from tests.compare import assert_rows_equal

UNIT_MODEL = Detector(Scaler(SENSORS, [0] * 7, [1] * 7), [[0] * 7, [10] * 7])

SCORING_CASES = [
    ({}, 0, "NORMAL|0.00|RAS"),
    ({"temp": 3}, 0, "ANOMALY|3.00|temp"),
    ({"temp": 2.996}, 0, "NORMAL|3.00|RAS"),
    ({"temp": 0.125}, 0, "NORMAL|0.12|RAS"),
    ({"co": 3, "temp": 4}, 0, "ANOMALY|5.00|temp"),
    ({"humidity": -4, "temp": 3}, 0, "ANOMALY|5.00|humidity"),
    ({"co": 3, "lpg": 3}, 0, "ANOMALY|4.24|co"),
    (dict.fromkeys(SENSORS, 1.25), 0, "ANOMALY|3.31|co"),
    (dict.fromkeys(SENSORS, 10), 1, "NORMAL|0.00|RAS"),
    (dict.fromkeys(SENSORS, 5), 0, "ANOMALY|13.23|co"),
    ({"smoke": -math.inf, "temp": math.inf}, 0, "ANOMALY|inf|smoke"),
    ({"temp": -12345.5}, 0, "ANOMALY|12345.50|temp"),
    ({"light": None}, None, "ERROR|0|NONE"),
    ({"temp": math.nan}, None, "ERROR|0|NONE"),
]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (case_id, *(values.get(name, 0) for name in SENSORS))
        for case_id, (values, _, _) in enumerate(SCORING_CASES)
    ]
    return score_readings(
        create_small_df(
            spark, rows, f"id int, {to_ddl(dict.fromkeys(SENSORS, 'double'))}"
        ),
        UNIT_MODEL,
    )


def test_scoring_edge_cases(examples):
    packed = (
        pack_analysis(examples).orderBy("id").select("cluster", "analysis").collect()
    )
    assert packed == [(cluster, analysis) for _, cluster, analysis in SCORING_CASES]


def test_pack_unpack_round_trip(examples):
    result_cols = ("id", "status", "score", "cause")
    unpacked_df = unpack_analysis(pack_analysis(examples).select("id", "analysis"))
    assert_rows_equal(
        unpacked_df.select(*result_cols).collect(),
        examples.select(*result_cols).collect(),
    )


def test_rounding_matches_python_float_rounding(spark):
    rng = random.Random(5)
    values = [n / 200 for n in range(-50, 4000)] + [
        rng.uniform(0, 10 ** rng.randrange(9)) for _ in range(2000)
    ]
    rounded_df = create_small_df(
        spark, ([value] for value in values), "x double"
    ).selectExpr(
        "x",
        format_fixed_point("x", 2),
        format_fixed_point("x", 1),
        round_hundredths("x"),
    )
    assert [
        row
        for row in rounded_df.collect()
        if row[1:] != (f"{row.x:.2f}", f"{row.x:.1f}", round(row.x, 2))
    ] == []


def test_scoring_supports_many_centroids_and_special_characters_in_feature_names(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(0, 6, (400, 3)).astype(float)
    centroids = rng.integers(0, 6, (40, 3))
    features = ("flow rate", "a.b", "it's")
    model = Detector(Scaler(features, [0] * 3, [1] * 3), centroids.tolist())
    df = create_small_df(
        spark, points.tolist(), to_ddl(dict.fromkeys(features, "double"))
    )
    scored_pdf = by_hand.to_pandas(
        score_readings(prepare_readings(df, features), model, threshold=1.0)
    )
    clusters, distances = by_hand.assign_clusters(
        scored_pdf[list(features)].to_numpy(), centroids
    )
    assert scored_pdf.cluster.tolist() == clusters.tolist()
    np.testing.assert_allclose(scored_pdf.distance, distances)
    assert set(scored_pdf.cause) == {*features, "RAS"}


def test_rescore_changes_only_scoring_columns(spark, awkward):
    serving_df = table(spark, awkward, "serving_rows")
    rescored_df = rescore(serving_df, load_stored_model(spark, awkward))
    result_cols = ("cluster", "status", "score", "cause")
    assert rescored_df.columns == [*serving_df.columns, "old_status"]
    assert_rows_equal(
        rescored_df.drop(*result_cols, "old_status").collect(),
        serving_df.drop(*result_cols).collect(),
    )


def test_scoring_requires_all_feature_columns(spark):
    with pytest.raises(MissingColumnError):
        prepare_readings(create_small_df(spark, [], "temp double"))


@pytest.mark.parametrize(
    "mean, std, centres",
    [
        ([0] * 6, [1] * 6, [[0] * 6]),
        ([0] * 7, [math.nan] * 7, [[0] * 7]),
        ([0] * 7, [1] * 7, []),
        ([0] * 7, [1] * 7, [[0] * 7, [None] * 7]),
        (None, [1] * 7, [[0] * 7]),
    ],
)
def test_incomplete_model_raises_model_error(mean, std, centres):
    with pytest.raises(ModelError):
        Detector(Scaler(SENSORS, mean, std), centres)
