"""Literals, and the bridge from expression text to DataFrames."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ident(name: str) -> str:
    """A column name, safe to use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """A literal that is exactly this double; a bare ``0.1`` would be a decimal."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def doubles(values: Iterable[float | None]) -> str:
    """An array of double literals."""
    return array(map(double, values))


def epoch_micros(moment: datetime) -> int:
    """Microseconds since 1970. A moment without a time zone is taken as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (aware - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(moment: datetime) -> str:
    """A timestamp literal."""
    return f"timestamp_micros({epoch_micros(moment)}L)"


def struct(**fields: str) -> str:
    """A struct of named expressions."""
    return f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in fields.items())})"


def inline(structs: Iterable[str]) -> str:
    """A generator that turns each struct into a row."""
    return f"inline({array(structs)})"


def over(partition: Iterable[str], order: Iterable[str] = (), frame: str = "") -> str:
    """A window clause."""
    keys = ", ".join(partition)
    ordering = ", ".join(order)
    return f"OVER (PARTITION BY {keys} {f'ORDER BY {ordering}' if ordering else ''} {frame})"


def named_columns(**expressions: str) -> list[Column]:
    """Columns for ``select``, ``groupBy`` or ``agg``, named by their keywords."""
    return [expr(f"{value} AS {ident(name)}") for name, value in expressions.items()]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: expr(value) for name, value in expressions.items()})


def with_columns_no_pushdown(
    df: DataFrame, expressions: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Add columns behind a generator of one row, dropping the columns in ``drop``.

    Catalyst would otherwise copy a costly expression into every later filter on its result, and fuse a
    long chain of projections into a method that is too large for the JVM to compile.
    """
    dropped = ", ".join(map(ident, drop))
    return df.selectExpr(
        f"* EXCEPT ({dropped})" if dropped else "*", inline([struct(**expressions)])
    )
