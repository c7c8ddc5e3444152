"""Type inference and casting for the string columns of a CSV table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugewatch.functions.numbers import (
    BOOLEAN_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
)
from gaugewatch.functions.sql import ident, with_columns

# Candidate types, narrowest first.
_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")

_NON_FINITE_PATTERN = r"^ *(?:NaN|[+-]?Inf(?:inity)?) *\z"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _cast_expr(field: str, data_type: str) -> str:
    """Build a cast expression that yields null for invalid values. Timestamps without a time zone are read as UTC."""
    if data_type == "timestamp":
        field = rf"""concat({field}, CASE WHEN {field} RLIKE r'^{_DATE_PATTERN}\z' THEN ' 00:00:00Z'
                                         WHEN {field} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}\z' THEN 'Z' ELSE '' END)"""
    return f"try_cast({field} AS {data_type})"


def _compatible_types_expr(field: str) -> str:
    """Build an expression for the bitmask of ``_TYPES`` compatible with the value. Null input yields null."""

    def bitmask(*data_types: str) -> int:
        return sum(1 << _TYPES.index(data_type) for data_type in data_types)

    return rf"""CASE
        WHEN {field} RLIKE r'{INTEGER_PATTERN}' THEN {bitmask("double")}
            + nvl2(try_cast({field} AS bigint), {bitmask("bigint")}, 0) + nvl2(try_cast({field} AS int), {bitmask("int")}, 0)
        WHEN {field} RLIKE r'{DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}' THEN {bitmask("double")}
        WHEN {field} RLIKE r'{BOOLEAN_PATTERN}' THEN {bitmask("boolean")}
        WHEN {field} RLIKE r'^{_DATE_PATTERN}(?:{_TIME_PATTERN}{_ZONE_PATTERN}?)?\z' AND try_cast({field} AS timestamp) IS NOT NULL
            THEN if(contains({field}, ':'), {bitmask("timestamp")}, {bitmask("date", "timestamp")})
        WHEN {field} IS NOT NULL THEN 0 END"""


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type compatible with all values in each of ``columns``, using one full scan.

    A column falls back to ``string`` if any value matches no type, or if it has no non-null values.
    """
    mask_exprs = (
        f"coalesce(bit_and({_compatible_types_expr(ident(name))}), 0)"
        for name in columns
    )
    masks = df.selectExpr(*mask_exprs).first() if columns else ()
    return {
        name: next(
            (data_type for bit, data_type in enumerate(_TYPES) if mask >> bit & 1),
            "string",
        )
        for name, mask in zip(columns, masks)
    }


def with_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Values that cannot be cast become null."""
    return with_columns(
        df,
        {name: _cast_expr(ident(name), data_type) for name, data_type in types.items()},
    )
