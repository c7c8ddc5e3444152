"""K-means implemented as DataFrame aggregations.

MLlib's ``KMeans`` does not support custom initial centres, outlier trimming, multiple initialisations or fitting
several k at once. Here each iteration is at most one scan with map-side aggregation, returning a few rows per centre.
"""

import math
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, combinations, islice, starmap

from pyspark.sql import DataFrame

from gaugewatch.frames import cached
from gaugewatch.functions.geometry import (
    select_points,
    select_values,
    first_matching_label,
    least,
    squared_distance,
)
from gaugewatch.functions.sql import (
    array,
    with_columns_no_pushdown,
    double,
    doubles,
    ident,
    named_columns,
)
from gaugewatch.model import ConvergenceError, Point
from gaugewatch.operators.scoring import with_nearest_centre
from gaugewatch.operators.seeding import (
    select_initial_centroids,
    compute_weighted_candidates,
)
from gaugewatch.schema import DEFAULT_SEED

# The centres of one clustering, ordered by cluster id.
Layout = Sequence[Point]

TOLERANCE = 1e-4
MAX_STEPS = 500

# Number of initialisations per k to evaluate on the full dataset.
_STARTS = 3

# Limits on centre drift between full scans: a multiple of the latest drift, capped at a fraction of the centre spacing.
_STEPS_PER_CENSUS = 16
_GREATEST_REACH = 0.05


@dataclass(frozen=True)
class Cluster:
    """A centre and statistics for its assigned points. ``mean`` and ``cost`` exclude trimmed points."""

    centre: Point
    n_kept: int
    n_trimmed: int
    mean: Point
    cost: float


@dataclass(frozen=True)
class KMeansFit:
    """A layout of centres evaluated on the full dataset."""

    clusters: tuple[Cluster, ...]

    @property
    def centres(self) -> tuple[Point, ...]:
        return tuple(cluster.centre for cluster in self.clusters)

    @property
    def means(self) -> tuple[Point, ...]:
        return tuple(cluster.mean for cluster in self.clusters)

    @property
    def cost(self) -> float:
        """The sum of squared distances to the nearest centres."""
        return sum(cluster.cost for cluster in self.clusters)

    @property
    def drift(self) -> float:
        """The maximum distance any centre would move in the next iteration."""
        return max(math.dist(cluster.centre, cluster.mean) for cluster in self.clusters)


@dataclass(frozen=True)
class _PartialClusterStats:
    """Aggregates for a subset of one cluster's points, with the cost relative to ``centre``."""

    layout: int
    cluster: int
    kept: bool
    settled: bool
    n: int
    sums: Sequence[float]
    cost: float
    centre: Point

    def cost_from(self, centre: Point) -> float:
        mean = [total / self.n for total in self.sums]
        return self.cost + self.n * (
            math.dist(mean, centre) ** 2 - math.dist(mean, self.centre) ** 2
        )


def _replicate_per_layout(
    points: DataFrame, columns: Sequence[str], numbers: Iterable[int]
) -> DataFrame:
    return points.selectExpr(
        *map(ident, columns), f"explode({array(map(str, numbers))}) AS layout"
    )


def _assign_clusters(
    replicated: DataFrame, columns: Sequence[str], layouts: Sequence[Layout]
) -> DataFrame:
    return with_nearest_centre(
        replicated, list(map(ident, columns)), select_points(layouts, "layout")
    )


def _groups(
    assigned: DataFrame,
    columns: Sequence[str],
    layouts: Sequence[Layout],
    radius: float,
    settled: str = "false",
) -> list[_PartialClusterStats]:
    grouped = assigned.groupBy(
        "layout",
        "cluster",
        *named_columns(kept=f"distance < {double(radius)}", settled=settled),
    )
    sums = array(f"sum({ident(name)})" for name in columns)
    totals = grouped.agg(
        *named_columns(n="count(*)", sums=sums, cost="sum(distance * distance)")
    )
    return [
        _PartialClusterStats(*row, layouts[row.layout][row.cluster])
        for row in sorted(totals.collect())
    ]


def _build_fit(
    groups: Sequence[_PartialClusterStats], layouts: Sequence[Layout], index: int
) -> KMeansFit:
    def build_cluster(cluster_id: int, centre: Point) -> Cluster:
        cluster_groups = [
            group
            for group in groups
            if (group.layout, group.cluster) == (index, cluster_id)
        ]
        inliers = [group for group in cluster_groups if group.kept]
        n_kept = sum(group.n for group in inliers)
        cost = sum((group.cost_from(centre) for group in inliers), 0.0)
        mean = tuple(
            sum(axis_sums) / n_kept
            for axis_sums in zip(*(group.sums for group in inliers))
        )
        return Cluster(
            centre,
            n_kept,
            sum(group.n for group in cluster_groups) - n_kept,
            mean or centre,
            cost,
        )

    return KMeansFit(
        tuple(
            build_cluster(cluster_id, tuple(centre))
            for cluster_id, centre in enumerate(layouts[index])
        )
    )


def evaluate_layouts(
    points: DataFrame,
    columns: Sequence[str],
    layouts: Sequence[Layout],
    radius: float = math.inf,
) -> list[KMeansFit]:
    """Assign every point to a cluster for each layout, in one scan. Points at ``radius`` or beyond are trimmed."""
    layout_ids = range(len(layouts))
    groups = _groups(
        _assign_clusters(
            _replicate_per_layout(points, columns, layout_ids), columns, layouts
        ),
        columns,
        layouts,
        radius,
    )
    return [_build_fit(groups, layouts, index) for index in layout_ids]


class _BoundedLloyd:
    """Lloyd's algorithm with distance bounds to skip points that cannot change cluster (based on Hamerly, 2010).

    While every centre stays within the drift bound (``_reach``) of its position at the last full scan, no distance
    changes by more than that bound. A point is stable (``settled``) if the gap between its nearest and second-nearest
    centre distances exceeds twice the bound, unless it is within the bound of the trimming radius. Only aggregates are
    stored for stable points. The remaining boundary points are cached and reassigned on each iteration, until a centre
    reaches the bound and triggers another full scan. The result is exact.
    """

    def __init__(
        self, points: DataFrame, columns: Sequence[str], radius: float
    ) -> None:
        self._points = points
        self._columns = columns
        self._radius = radius
        self._anchors: Sequence[Layout] = []
        self._reach: Sequence[float] = []
        self._groups: Sequence[_PartialClusterStats] = []
        self._doubtful: DataFrame | None = None

    def start(self, layouts: Sequence[Layout]) -> list[KMeansFit]:
        """Evaluate the layouts like ``evaluate_layouts``, using the same scan to initialise the bounds."""
        groups = self._census(layouts, range(len(layouts)), [math.inf] * len(layouts))
        return [_build_fit(groups, layouts, index) for index in range(len(layouts))]

    def refine(
        self,
        fits: Sequence[KMeansFit],
        indices: Sequence[int],
        tolerance: float,
        max_steps: int,
    ) -> list[KMeansFit]:
        """Refine and return the fits at ``indices``. Their initial evaluation counts as the first of ``max_steps``."""
        for _ in range(max_steps - 1):
            active_ids, layouts = [
                index for index in indices if fits[index].drift > tolerance
            ], [fit.means for fit in fits]
            if not active_ids:
                break
            if self._anchors and all(
                self._within_reach(layouts, index) for index in active_ids
            ):
                groups = [
                    group for group in self._groups if group.settled
                ] + self._reassign(layouts, active_ids)
            else:
                groups = self._census(layouts, active_ids, [fit.drift for fit in fits])
            fits = [
                _build_fit(groups, layouts, index) if index in active_ids else fit
                for index, fit in enumerate(fits)
            ]
        return [fits[index] for index in indices]

    def close(self) -> None:
        if self._doubtful:
            self._doubtful.unpersist()

    def _within_reach(self, layouts: Sequence[Layout], index: int) -> bool:
        return (
            max(map(math.dist, layouts[index], self._anchors[index]))
            < self._reach[index]
        )

    def _census(
        self,
        layouts: Sequence[Layout],
        active_ids: Sequence[int],
        drifts: Sequence[float],
    ) -> Sequence[_PartialClusterStats]:
        self.close()
        self._anchors, self._reach = layouts, list(
            map(_compute_drift_bound, layouts, drifts)
        )
        assigned = _assign_clusters(
            _replicate_per_layout(self._points, self._columns, active_ids),
            self._columns,
            layouts,
        )
        centres = enumerate(select_points(layouts, "layout"))
        other_centres = [
            (f"if(_cluster = {cluster_id}, NULL, {first})", *rest)
            for cluster_id, (first, *rest) in centres
        ]
        nearest = assigned.withColumnsRenamed(
            {"cluster": "_cluster", "distance": "_distance"}
        )
        point = list(map(ident, self._columns))
        drift_bound = f"get({doubles(self._reach)}, layout)"
        margin = f"least((distance - _distance) / 2, abs(_distance - {double(self._radius)}))"
        flagged = with_nearest_centre(nearest, point, other_centres).selectExpr(
            *point,
            "layout",
            "_cluster AS cluster",
            "_distance AS distance",
            f"{margin} > {drift_bound} AS _settled",
        )
        self._groups = _groups(
            flagged, self._columns, layouts, self._radius, "_settled"
        )
        self._doubtful = flagged.filter("NOT _settled").selectExpr(*point, "layout")
        return self._groups

    def _reassign(
        self, layouts: Sequence[Layout], active_ids: Sequence[int]
    ) -> list[_PartialClusterStats]:
        if all(group.settled for group in self._groups if group.layout in active_ids):
            return []
        if not self._doubtful.is_cached:
            self._doubtful.persist()
        boundary_points = self._doubtful.filter(
            f"layout IN ({', '.join(map(str, active_ids))})"
        )
        return _groups(
            _assign_clusters(boundary_points, self._columns, layouts),
            self._columns,
            layouts,
            self._radius,
        )


def _compute_drift_bound(layout: Layout, drift: float) -> float:
    """Return a bound allowing several more iterations at this drift, capped by centre spacing to limit boundary points."""
    return min(
        _STEPS_PER_CENSUS * drift,
        _GREATEST_REACH * min(starmap(math.dist, combinations(layout, 2)), default=1),
    )


def refine(
    points: DataFrame,
    columns: Sequence[str],
    fits: Sequence[KMeansFit],
    tolerance: float,
    max_steps: int,
    radius: float = math.inf,
) -> list[KMeansFit]:
    """Run Lloyd iterations until each fit's centres are within ``tolerance`` of their cluster means.

    The fits share scans, and converged fits are skipped. The initial evaluation counts as the first of at most
    ``max_steps`` iterations; a fit that has not converged by then is returned with ``drift`` above ``tolerance``.
    """
    with closing(_BoundedLloyd(points, columns, radius)) as solver:
        return solver.refine(fits, range(len(fits)), tolerance, max_steps)


def _refine_best_starts(
    points: DataFrame,
    columns: Sequence[str],
    starts: Sequence[Sequence[Layout]],
    tolerance: float,
    max_steps: int,
) -> list[KMeansFit]:
    """Refine the lowest-cost initialisation in each list. Raise ``ConvergenceError`` if any fails to converge."""
    with closing(_BoundedLloyd(points, columns, math.inf)) as solver:
        initial_fits = solver.start(list(chain.from_iterable(starts)))
        layout_ids = iter(range(len(initial_fits)))
        best_ids = [
            min(
                islice(layout_ids, len(candidates)),
                key=lambda index: initial_fits[index].cost,
            )
            for candidates in starts
        ]
        fits = solver.refine(initial_fits, best_ids, tolerance, max_steps)
    if (drift := max(fit.drift for fit in fits)) > tolerance:
        raise ConvergenceError(
            f"a centre still moves by {drift:.3g} after {max_steps} steps; the tolerance is {tolerance}"
        )
    return fits


def kmeans_fit_each(
    points: DataFrame,
    columns: Sequence[str],
    ks: Sequence[int],
    seed: int = DEFAULT_SEED,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> list[KMeansFit]:
    """Fit k-means for each k in ``ks``, which must be ascending; the cost never increases with k.

    A single random initialisation can easily waste a centre on a cluster of zero-filled readings, so several are
    evaluated on the full dataset and the lowest-cost one is run to convergence. Fewer than k distinct points yield
    fewer than k centres. The coordinates are cached during fitting.
    """
    if min(ks) < 1:
        raise ValueError("k must be at least 1")
    with cached(points.select(*map(ident, columns))) as points:
        means, weights = compute_weighted_candidates(points, columns, max(ks), seed)
        starts = [
            select_initial_centroids(means, weights, k, _STARTS, seed) for k in ks
        ]
        fits = _refine_best_starts(points, columns, starts, tolerance, max_steps)
        for index in range(1, len(fits)):
            smaller, larger = fits[index - 1 : index + 1]
            if larger.cost > smaller.cost:
                # Poor local optimum. Restart from the smaller fit, since adding centres can only lower its cost.
                farthest_first = sorted(
                    larger.centres,
                    key=lambda c: -min(
                        math.dist(c, existing) for existing in smaller.centres
                    ),
                )
                extended = [*smaller.centres, *farthest_first][: len(larger.centres)]
                (fits[index],) = _refine_best_starts(
                    points, columns, [[extended]], tolerance, max_steps
                )
    return fits


def kmeans_fit(
    points: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> KMeansFit:
    """Fit k-means. Clusters are sorted by centre coordinates so their ids do not depend on initialisation order."""
    (fit,) = kmeans_fit_each(points, columns, [k], seed, tolerance, max_steps)
    return KMeansFit(tuple(sorted(fit.clusters, key=lambda cluster: cluster.centre)))


def compute_silhouette_scores(
    points: DataFrame, columns: Sequence[str], fits: Sequence[KMeansFit]
) -> list[float | None]:
    """Return each fit's mean silhouette score using squared Euclidean distance, or None if it has one cluster.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus the
    cluster's variance, so no pairwise distances are needed and all fits share one scan.
    """
    point = [ident(name) for name in columns]
    variances = select_values(
        [[_spread(cluster) for cluster in fit.clusters] for fit in fits], "layout"
    )
    means = select_points([fit.means for fit in fits], "layout")
    assigned = _assign_clusters(
        _replicate_per_layout(points, columns, range(len(fits))),
        columns,
        [fit.centres for fit in fits],
    )
    distance_columns = [f"_to_{cluster_id}" for cluster_id in range(len(variances))]
    for name, mean, variance in zip(distance_columns, means, variances):
        assigned = with_columns_no_pushdown(
            assigned, {name: f"{squared_distance(point, mean)} + {variance}"}
        )
    cluster_ids = range(len(distance_columns))
    sizes = select_values(
        [[cluster.n_kept for cluster in fit.clusters] for fit in fits], "layout"
    )
    size = first_matching_label("cluster", cluster_ids, sizes)
    distance_exprs = {
        "inside": f"{first_matching_label('cluster', cluster_ids, distance_columns)} / nullif(1 - 1 / {size}, 0)",
        "outside": least(
            [
                f"if(cluster = {cluster_id}, NULL, {name})"
                for cluster_id, name in enumerate(distance_columns)
            ]
        ),
    }
    coefficient = (
        "coalesce(try_divide(outside - inside, greatest(outside, inside)), 0D)"
    )
    mean = f"avg({coefficient}) FILTER (WHERE outside IS NOT NULL)"
    scores = dict(
        with_columns_no_pushdown(assigned, distance_exprs)
        .groupBy("layout")
        .agg(*named_columns(mean=mean))
        .collect()
    )
    return [scores.get(index) for index in range(len(fits))]


def _spread(cluster: Cluster) -> float | None:
    """Return the cluster's variance: the mean squared distance of its points from their mean."""
    if not cluster.n_kept:
        return None
    return max(
        0.0,
        cluster.cost / cluster.n_kept - math.dist(cluster.centre, cluster.mean) ** 2,
    )
