"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import named_columns
from gaugewatch.operators.joins import with_group_totals


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.filter(f"{src_col} != {dst_col}")
        .select(
            *named_columns(
                node=f"greatest({src_col}, {dst_col})",
                root=f"least({src_col}, {dst_col})",
            )
        )
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node AS centre, root AS other), struct(root AS centre, node AS other)))"
    )
    edges_with_min = with_group_totals(
        symmetric_edges, "centre", "other", least=("min", "least(centre, other)")
    )
    return _orient_edges(edges_with_min.filter("other > centre"), "other", "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_totals(edges, "node", "root", least=("min", "root"))
    return _orient_edges(
        edges_with_min.selectExpr("if(root = least, node, root) AS other", "least"),
        "other",
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS is_leaf), struct(root AS id, false AS is_leaf)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(*named_columns(tangled="bool_or(is_leaf) AND count(*) > 1"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, src_col: str = "a", dst_col: str = "b"
) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the minimum node of its component.

    The number of iterations is logarithmic in the size of the largest component, and each step is materialised to
    shared storage. High-degree nodes are spread across tasks, and nothing is collected to the driver.
    """
    edges = materialise(_orient_edges(input_edges, src_col, dst_col))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges
