"""Distances between points whose coordinates are SQL expressions.

The arithmetic is unrolled term by term. Higher-order array functions would be shorter, but Spark
interprets them instead of generating code.
"""

from collections.abc import Sequence
from itertools import zip_longest

from gaugewatch.functions.sql import double, doubles


def standardise(value: str, mean: float, std: float) -> str:
    """Return the z-score of a value, or null if the value is null or NaN."""
    value_or_null = f"nanvl(double({value}), NULL)"
    if std == 0:
        return f"if({value_or_null} IS NULL, NULL, 0D)"
    return f"(({value_or_null} - {double(mean)}) / {double(std)})"


def squared_distance(point: Sequence[str], centroid: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(f"pow({a} - {b}, 2)" for a, b in zip(point, centroid, strict=True))
        + ")"
    )


def dot(point: Sequence[str], weights: Sequence[float]) -> str:
    return (
        "("
        + " + ".join(f"{a} * {double(b)}" for a, b in zip(point, weights, strict=True))
        + ")"
    )


def select_values(
    candidates: Sequence[Sequence[float | None]], index: str
) -> list[str]:
    """Return one expression per element of the candidate at ``index``, padding shorter candidates with null.

    Indexing into array literals keeps the generated code independent of the values, so it is compiled only once.
    """
    return [f"get({doubles(values)}, {index})" for values in zip_longest(*candidates)]


def select_points(
    candidates: Sequence[Sequence[Sequence[float]]], index: str
) -> list[Sequence[str]]:
    """Apply ``select_values`` to candidates that are lists of points."""
    axes = (
        [[point[axis] for point in candidate] for candidate in candidates]
        for axis in range(len(candidates[0][0]))
    )
    return list(zip(*(select_values(values, index) for values in axes)))


def least(values: Sequence[str]) -> str:
    """Return the smallest non-null value."""
    return f"least({', '.join(values)})" if len(values) > 1 else values[0]


def greatest(values: Sequence[str]) -> str:
    """Return the largest non-null value."""
    return f"greatest({', '.join(values)})" if len(values) > 1 else values[0]


def first_matching_label(
    target: str, values: Sequence[str], labels: Sequence[object]
) -> str:
    """Return the label of the first value equal to ``target``, so ties resolve to the earliest match."""
    branches = " ".join(
        f"WHEN {value} THEN {label}"
        for value, label in zip(values, labels, strict=True)
    )
    return f"CASE {target} {branches} END"
