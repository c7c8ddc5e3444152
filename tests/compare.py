"""Compare a DataFrame with a DuckDB query result or with expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugewatch.plans.tables import SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in [*SCHEMAS, "stored_models"]:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    pairs = zip(
        sorted(map(tuple, actual), key=_sort_key),
        sorted(map(tuple, expected), key=_sort_key),
    )
    mismatches = [
        (a, b)
        for a, b in pairs
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def _format_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert [(f.name, _format_type(f.type)) for f in actual.schema] == [
        (f.name, _format_type(f.type)) for f in expected.schema
    ]
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
