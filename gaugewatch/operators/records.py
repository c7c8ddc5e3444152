"""Format and parse records for the history and serving tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugewatch.functions import times, verdicts
from gaugewatch.functions.csv_text import field_value, split_fields
from gaugewatch.functions.numbers import parse_integer, parse_number, zero_if_missing
from gaugewatch.functions.sql import with_columns_no_pushdown, ident, with_columns
from gaugewatch.schema import HISTORY_FIELDS, MONITORED_NUMERIC_FIELDS, SERVING_FIELDS

PROCESSING_TIME = "current_timestamp()"


def with_timestamp(df: DataFrame, timestamp_expr: str = PROCESSING_TIME) -> DataFrame:
    """Add ``timestamp`` from a column or expression; defaults to the query or micro-batch processing time."""
    return with_columns(df, {"timestamp": timestamp_expr})


def format_time(df: DataFrame) -> DataFrame:
    """Add UTC ``date`` and ``timestamp_text`` columns derived from ``timestamp``."""
    return with_columns(
        df,
        {
            "date": times.format_utc_date("timestamp"),
            "timestamp_text": times.format_timestamp("timestamp"),
        },
    )


def parse_timestamp(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string column, if present. Values in any other format become null."""
    if dict(df.dtypes).get(column) != "string":
        return df
    return with_columns(df, {column: times.parse_clock_text(ident(column))})


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = MONITORED_NUMERIC_FIELDS
) -> DataFrame:
    """Coerce ``columns`` to numeric where present. Null, NaN and unparseable values become 0; infinity is preserved."""
    return with_columns(
        df,
        {
            name: zero_if_missing(
                parse_number(ident(name)) if dtype == "string" else ident(name)
            )
            for name, dtype in df.dtypes
            if name in columns
        },
    )


def pack_analysis(df: DataFrame) -> DataFrame:
    """Serialise ``status``, ``score`` and ``cause`` into the ``analysis`` string stored in the history table."""
    return with_columns(
        df, {"analysis": verdicts.pack_verdict("status", "score", "cause")}
    )


def unpack_analysis(df: DataFrame) -> DataFrame:
    """Parse ``analysis`` into ``status``, ``score`` and ``cause``; unparseable fields become null."""
    field_exprs = {
        name: verdicts.verdict_field("analysis", i)
        for i, name in enumerate(("status", "score", "cause"), 1)
    }
    return with_columns(with_columns(df, field_exprs), {"score": parse_number("score")})


def to_history_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert scored, timestamped readings to the history schema, followed by the ``keep`` columns."""
    return pack_analysis(format_time(df)).selectExpr(
        *map(ident, [*HISTORY_FIELDS, *keep])
    )


def to_serving_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert scored, timestamped readings to the serving schema (string timestamp), followed by the ``keep`` columns."""
    formatted_df = with_columns(df, {"timestamp": times.format_timestamp("timestamp")})
    return formatted_df.selectExpr(*map(ident, [*SERVING_FIELDS, *keep]))


def parse_csv_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the CSV text in ``line`` with one string column per name, tolerating malformed records.

    Empty lines and lines with too many fields (usually two concatenated records) are skipped. Short lines
    are kept with their trailing fields missing, whereas Spark's ``DROPMALFORMED`` would drop them too.
    """
    split_df = with_columns(
        lines_df.filter("line != ''"), {"line": split_fields("line")}
    )
    field_exprs = {
        name: field_value("line", index) for index, name in enumerate(columns)
    }
    parsed_df = with_columns_no_pushdown(
        split_df, {**field_exprs, "_width": "size(line)"}, drop=["line"]
    )
    return parsed_df.filter(f"_width <= {len(columns)}").drop("_width")


def cast_serving_fields(df: DataFrame) -> DataFrame:
    """Cast serving fields to their types. Invalid measurements and scores become 0, other invalid values null."""
    parsers = {"motion": parse_number, "light": parse_number, "cluster": parse_integer}
    existing_columns = df.columns
    typed_df = with_columns(
        df,
        {
            name: parse(name)
            for name, parse in parsers.items()
            if name in existing_columns
        },
    )
    return parse_timestamp(coerce_numeric(typed_df))


def parse_serving_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the raw lines of a serving file into typed rows."""
    return cast_serving_fields(parse_csv_lines(lines_df, SERVING_FIELDS))
