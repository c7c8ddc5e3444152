"""Parse and validate gateway CSV uploads, given as one row per file with ``file_name`` and ``content``.

Every file has its own header, so columns are resolved by name within each file. Header names are
trimmed and case-sensitive. If a name is duplicated, its first occurrence is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugewatch.functions.csv_text import field_value, split_fields
from gaugewatch.functions.numbers import (
    BOOLEAN_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_measurement,
)
from gaugewatch.functions.sql import (
    array,
    with_columns_no_pushdown,
    ident,
    named_columns,
    text,
)
from gaugewatch.schema import SENSORS

_DEVICE_COLUMN = "device"
_LINES_PER_BLOCK = 256


def _with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the array of column names in the first line, stripping any byte order mark."""
    first_line = (
        r"regexp_replace(substring_index(content, '\n', 1), r'^\uFEFF|\r\z', '')"
    )
    names = f"transform({split_fields(first_line)}, name -> trim(name))"
    return with_columns_no_pushdown(
        files, {"header": f"if(content != '', {names}, array())"}
    )


def _header_index_expr(name: str) -> str:
    """Build an expression for the zero-based index of ``name`` in the header, or -1 if it is missing."""
    return f"int(array_position(header, {text(name)})) - 1"


def _explode_data_lines(files_with_header: DataFrame, **file_exprs: str) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``fields`` and the ``file_exprs`` columns for each non-empty data line.

    A file arrives as one row in one task. Its lines are repartitioned in blocks before parsing, so a
    very large file is spread across many tasks. An empty block yields a row with null ``fields``, so that
    files without data lines are not dropped.
    """
    lines = (
        r"slice(split(replace(content, '\r\n', '\n'), '\n'), 2, octet_length(content))"
    )
    files = with_columns_no_pushdown(
        files_with_header,
        {**file_exprs, "lines": f"coalesce(array_remove({lines}, ''), array())"},
    )
    blocks_expr = f"transform(sequence(0, size(lines), {_LINES_PER_BLOCK}), at -> slice(lines, at + 1, {_LINES_PER_BLOCK}))"
    blocks = files.selectExpr(
        "file_name", *file_exprs, f"posexplode({blocks_expr}) AS (block, lines)"
    )
    exploded_df = blocks.repartition("file_name", "block").selectExpr(
        "*", "posexplode_outer(lines) AS (at, line)"
    )
    line_cols = named_columns(
        line_no=f"block * {_LINES_PER_BLOCK} + at + 1", fields=split_fields("line")
    )
    return exploded_df.select("file_name", *file_exprs, *line_cols)


def find_rejected_uploads(files: DataFrame) -> DataFrame:
    """Return the files rejected because their header has no device column, with the rejection reason."""
    rejected_df = _with_header(files).filter(
        f"{_header_index_expr(_DEVICE_COLUMN)} < 0"
    )
    return rejected_df.selectExpr(
        "file_name",
        "if(size(header) = 0, 'empty', 'no_device_column') AS reason",
        "header",
    )


def parse_upload_readings(
    files: DataFrame, features: Sequence[str] = SENSORS
) -> DataFrame:
    """Parse each non-empty data line of the accepted files into a reading, numbered by ``line_no``.

    The device ID is kept verbatim. Sensor values are doubles, or null if missing, empty or malformed.
    """
    accepted_df = _with_header(files).filter(
        f"{_header_index_expr(_DEVICE_COLUMN)} >= 0"
    )
    positions = array(map(_header_index_expr, [_DEVICE_COLUMN, *features]))
    lines = _explode_data_lines(accepted_df, positions=positions).filter(
        "line_no IS NOT NULL"
    )
    fields = {
        name: field_value("fields", f"get(positions, {index})")
        for index, name in enumerate(["device_id", *features])
    }
    raw_df = with_columns_no_pushdown(lines, fields, drop=["positions", "fields"])
    parsed_df = with_columns_no_pushdown(
        raw_df,
        {f"_{name}": parse_measurement(ident(name)) for name in features},
        drop=features,
    )
    return parsed_df.toDF("file_name", "line_no", "device_id", *features)


def validate_uploads(files: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Report whether each file is accepted, its missing sensor columns and its malformed line counts."""
    missing_sensors_sql = ", ".join(
        f"if({_header_index_expr(name)} < 0, {text(name)}, NULL)" for name in features
    )
    lines = _explode_data_lines(
        _with_header(files),
        width="size(header)",
        device_at=_header_index_expr(_DEVICE_COLUMN),
        missing_sensors=f"concat_ws(',', {missing_sensors_sql})",
    )
    return lines.groupBy(
        "file_name", *named_columns(accepted="device_at >= 0"), "missing_sensors"
    ).agg(
        *named_columns(
            n_lines="count(line_no)",
            n_ragged="count(line_no) FILTER (WHERE size(fields) != width)",
            n_without_device=f"count(line_no) FILTER (WHERE {field_value('fields', 'device_at')} IS NULL)",
        )
    )


def infer_upload_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header column.

    A single malformed value widens a sensor column to ``string``, which reveals a faulty gateway.
    """
    cells = _explode_data_lines(_with_header(files), names="header").selectExpr(
        "*", "posexplode(names) AS (at, column_name)"
    )
    values = cells.select(
        "file_name",
        "column_name",
        *named_columns(column_no="at + 1", value="trim(get(fields, at))"),
    )
    # Type codes: 0 = boolean, 1 = integer, 2 = any other number, 3 = string.
    type_code = f"""CASE WHEN value RLIKE r'{DECIMAL_PATTERN}' THEN if(value RLIKE r'{INTEGER_PATTERN}', 1, 2)
                    WHEN value RLIKE r'{BOOLEAN_PATTERN}' THEN 0
                    WHEN value = 'NaN' THEN 2
                    WHEN value != '' THEN 3 END"""
    inferred_type = """CASE WHEN max(kind) = 0 THEN 'boolean'
                       WHEN min(kind) > 0 AND max(kind) = 1 THEN 'integer'
                       WHEN min(kind) > 0 AND max(kind) = 2 THEN 'double' ELSE 'string' END"""
    by_column = with_columns_no_pushdown(values, {"kind": type_code}).groupBy(
        "file_name", "column_no", "column_name"
    )
    return by_column.agg(
        *named_columns(n_values="count(kind)", inferred_type=inferred_type)
    )
