"""Initialise k-means centroids by running k-means++ on the weighted means of cells that partition the points.

The initial cells need no search: points are bucketed by direction and distance from the origin, which is the mean of
standardised data. While there are too few cells, each samples candidates from its points, favouring those far from
existing candidates (based on k-means||, Bahmani et al., 2012), and is split among them. A point is compared only with
the candidates in its own cell, so the search stays a short, compiled expression regardless of the candidate count.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain

import numpy as np
from pyspark.sql import DataFrame

from gaugewatch.functions.draws import uniform
from gaugewatch.functions.geometry import select_points, greatest, first_matching_label
from gaugewatch.functions.sql import array, ident, named_columns, with_columns
from gaugewatch.model import ModelError, Point
from gaugewatch.operators.scoring import with_nearest_centre

# Initial cell resolution: the number of axes bucketed by sign, and of log2 distance buckets either side of 1.
_SIGNED_AXES = 7
_DOUBLINGS = 8

_BRANCHES = 8
_CELLS_PER_CENTROID = 12
_KMEANS_RESTARTS = 12
_MAX_LOCAL_ITERATIONS = 100


def _initial_cell_expr(axes: Sequence[str]) -> str:
    """Build a cell ID expression from a point's signs, dominant axis and log2 magnitude on that axis."""
    magnitudes = [f"abs({axis})" for axis in axes]
    sign_bits = " + ".join(
        f"if({axis} > 0, {1 << bit}, 0)" for bit, axis in enumerate(axes[:_SIGNED_AXES])
    )
    dominant_axis = first_matching_label(
        greatest(magnitudes), magnitudes, range(len(axes))
    )
    magnitude_bucket = f"int(floor(least(greatest(log2({greatest(magnitudes)}), -{_DOUBLINGS}), {_DOUBLINGS})))"
    return f"({magnitude_bucket} * {len(axes)} + {dominant_axis}) * {1 << _SIGNED_AXES} + {sign_bits}"


def _collect_cell_totals(
    cells: DataFrame, axes: Sequence[str]
) -> list[tuple[int, int, list[float]]]:
    sums = array(f"sum({axis})" for axis in axes)
    return sorted(
        cells.groupBy("cell").agg(*named_columns(size="count(*)", sums=sums)).collect()
    )


def _sample_candidates(
    cells: DataFrame, axes: Sequence[str], seed: int, salt: str
) -> list[tuple[int, Point]]:
    """Sample one new candidate per cell and hash bucket, weighted by squared distance."""
    sampling_cols = named_columns(
        stripe=f"floor({uniform(axes, seed, f'{salt}-stripe')} * {_BRANCHES - 1})",
        key=f"pow(distance, 2) / (1e-300 - log1p(-{uniform(axes, seed, salt)}))",
    )
    eligible_df = cells.filter("distance > 0").select("cell", *axes, *sampling_cols)
    sampled_df = eligible_df.groupBy("cell", "stripe").agg(
        *named_columns(point=array(f"max_by({axis}, key)" for axis in axes))
    )
    return sorted((row.cell, tuple(row.point)) for row in sampled_df.collect())


def _split_cells(
    cells: DataFrame, axes: Sequence[str], candidates: Mapping[int, Sequence[Point]]
) -> DataFrame:
    """Assign each point to the nearest of its cell's ``candidates``, numbering new cells in candidate order."""
    start_indices = array(
        map(str, accumulate(map(len, candidates.values()), initial=0))
    )
    indexed_df = with_columns(
        cells, {"cell": f"int(array_position({array(map(str, candidates))}, cell)) - 1"}
    )
    assigned_df = with_nearest_centre(
        indexed_df, axes, select_points(list(candidates.values()), "cell")
    )
    return assigned_df.selectExpr(
        *axes, f"get({start_indices}, cell) + cluster AS cell", "distance"
    )


def compute_weighted_candidates(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition the points into cells, at least ``k`` if possible, and return their means and sizes."""
    axes = [f"x{axis}" for axis in range(len(columns))]
    points = points.selectExpr(
        *(f"double({ident(name)}) AS {axis}" for axis, name in zip(axes, columns))
    )
    cells, representatives = (
        with_columns(points, {"cell": _initial_cell_expr(axes), "distance": "1D"}),
        [],
    )
    while len(totals := _collect_cell_totals(cells, axes)) < _CELLS_PER_CENTROID * k:
        samples = _sample_candidates(
            cells, axes, seed, f"candidates-{len(representatives)}"
        )
        if not samples:
            break
        candidates = {
            cell: [representative]
            for cell, representative in enumerate(representatives)
        }
        for cell, point in samples:
            candidates.setdefault(cell, []).append(point)
        cells, representatives = _split_cells(cells, axes, candidates), list(
            chain.from_iterable(candidates.values())
        )
    if not totals:
        raise ModelError("there are no readings to fit")
    _, sizes, sums = (np.array(column, float) for column in zip(*totals))
    return sums / sizes[:, None], sizes


def _run_kmeans_plus_plus(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, tuple[Point, ...]]:
    """Run weighted k-means once with k-means++ initialisation and return the cost and centroids."""
    centroids = np.empty((0, means.shape[1]))
    sampling_weights = weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(means, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * ((means[:, None] - centroids) ** 2).sum(
            axis=2
        ).min(axis=1)
    labels = None
    for _ in range(_MAX_LOCAL_ITERATIONS):
        previous_labels = labels
        labels = ((means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ means,
            cluster_weights,
            out=centroids,
            where=cluster_weights > 0,
        )
    return float(weights @ ((means - centroids[labels]) ** 2).sum(axis=1)), tuple(
        sorted(map(tuple, centroids.tolist()))
    )


def select_initial_centroids(
    means: np.ndarray, weights: np.ndarray, k: int, count: int, seed: int
) -> list[tuple[Point, ...]]:
    """Return up to ``count`` distinct centroid sets from several k-means++ runs, lowest cost first."""
    rng = np.random.default_rng([seed, k])
    results = sorted(
        _run_kmeans_plus_plus(means, weights, k, rng) for _ in range(_KMEANS_RESTARTS)
    )
    return list(dict.fromkeys(centroids for _, centroids in results))[:count]
