"""Diagnose a reading's fault type using supervised classification or unsupervised clustering."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame

from gaugewatch.frames import aggregate_sensors, coalesce_for_sketches, materialise
from gaugewatch.functions.numbers import finite_or_null
from gaugewatch.functions.sql import array, double, ident, text, with_columns
from gaugewatch.model import Detector
from gaugewatch.operators.clustering import kmeans_fit
from gaugewatch.operators.scaling import assemble_features
from gaugewatch.operators.scoring import (
    anomalies_with_offsets,
    offset_names,
    with_nearest_centre,
)
from gaugewatch.schema import DEFAULT_SEED, SENSORS, ANOMALY_THRESHOLD

PATTERNS = 8

_PATTERN_TOLERANCE = 0.001

# Each fault accounts for a few percent of the readings, so the bins must be finer than that. Requiring several
# rows per leaf keeps the tree from overfitting to individual mislabelled rows.
_TREE_PARAMS = {"maxDepth": 8, "maxBins": 256, "minInstancesPerNode": 3}


def _finite_double_expr(column: str) -> str:
    return finite_or_null(f"double({column})")


def _with_feature_vector(
    readings: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Add ``_vector``, imputing missing sensor values from ``fill_values``. Filling with 0 would look like frost."""
    inputs = {
        f"_input_{name}": f"coalesce({_finite_double_expr(ident(name))}, {double(value)})"
        for name, value in fill_values.items()
    }
    return assemble_features(
        with_columns(readings, inputs), list(inputs), "_vector"
    ).drop(*inputs)


@dataclass(frozen=True)
class FaultClassifier:
    """Predicts a reading's scenario from its sensor values alone. ``tree`` is None with fewer than two labels."""

    labels: Sequence[str]
    typical: Mapping[str, float]
    tree: DecisionTreeClassificationModel | None

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add a ``predicted`` column containing the predicted scenario label."""
        if self.tree is None:
            return with_columns(
                readings,
                {"predicted": text(self.labels[0]) if self.labels else "string(NULL)"},
            )
        label = f"get({array(map(text, self.labels))}, int(_class))"
        classified = self.tree.transform(_with_feature_vector(readings, self.typical))
        return classified.selectExpr(
            "* EXCEPT (_vector, _class)", f"{label} AS predicted"
        )


def fit_fault_classifier(
    readings: DataFrame, features: Sequence[str] = SENSORS, seed: int = DEFAULT_SEED
) -> FaultClassifier:
    """Train on readings labelled with a ``scenario``. Faults are ranges of sensor values, which suits a decision tree."""
    labelled = readings.filter("scenario IS NOT NULL")
    medians = aggregate_sensors(
        coalesce_for_sketches(labelled),
        [],
        features,
        lambda x: {
            "median": f"coalesce(percentile_approx({_finite_double_expr(x)}, 0.5D, 100), 0D)"
        },
    )
    fill_values = dict(medians.collect())
    indexer = StringIndexer(
        inputCol="scenario", outputCol="_label", stringOrderType="alphabetAsc"
    ).fit(labelled)
    if len(indexer.labels) < 2:
        return FaultClassifier(indexer.labels, fill_values, None)
    estimator = DecisionTreeClassifier(
        featuresCol="_vector",
        labelCol="_label",
        predictionCol="_class",
        probabilityCol="",
        rawPredictionCol="",
        seed=seed,
        **_TREE_PARAMS,
    )
    return FaultClassifier(
        indexer.labels,
        fill_values,
        estimator.fit(indexer.transform(_with_feature_vector(labelled, fill_values))),
    )


def cluster_anomaly_patterns(
    readings: DataFrame,
    model: Detector,
    key_columns: Sequence[str],
    k: int = PATTERNS,
    seed: int = DEFAULT_SEED,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Cluster anomalies into ``k`` patterns by the direction of their offset from the nearest centre.

    Small and large gas leaks have the same direction, so patterns capture fault type rather than severity.
    """
    offset_columns = offset_names(model.features)
    keys = [ident(name) for name in key_columns]
    directions = materialise(
        anomalies_with_offsets(readings, model, threshold).selectExpr(
            *keys,
            "distance AS _distance",
            "cause",
            *(
                f"coalesce(try_divide({ident(name)}, distance), 0D) AS {ident(name)}"
                for name in offset_columns
            ),
        )
    )
    centres = [(0.0,) * len(offset_columns)]
    if not directions.isEmpty():
        centres = kmeans_fit(
            directions, offset_columns, k, seed, _PATTERN_TOLERANCE
        ).centres
    assigned = with_nearest_centre(
        directions,
        list(map(ident, offset_columns)),
        [list(map(double, centre)) for centre in centres],
    )
    return assigned.selectExpr(
        *keys, "_distance AS distance", "cause", "cluster AS pattern"
    )
