"""CSV readers for training exports, gateway uploads and raw serving files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugewatch.frames import create_small_df
from gaugewatch.functions.sql import (
    with_columns_no_pushdown,
    named_columns,
    struct,
    text,
    with_columns,
)
from gaugewatch.operators.csv_records import assemble_records
from gaugewatch.operators.csv_types import infer_types, with_types
from gaugewatch.operators.prepare import MissingColumnError, require_columns
from gaugewatch.operators.records import parse_csv_lines
from gaugewatch.schema import SERVING_FIELDS
from gaugewatch.sources import folders
from gaugewatch.sources.csv_folders import CsvDirectory, read_lines_with_metadata

# Identify uploads by full path, since gateways may reuse file names in different directories.
_UPLOAD_SELECT_EXPRS = ("_metadata.file_path AS file_name", "value AS content")
_MAX_REPORTED_FILES = 10


def _read_as_strings(csv_dir: CsvDirectory, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings. Spark ignores case, so a name that clashes with an earlier one gets an index suffix."""
    if not columns:
        raise MissingColumnError("no file has a header")
    unique_names: dict[str, str] = {}
    for i, name in enumerate(columns):
        while name.lower() in unique_names:
            name += str(i)
        unique_names[name.lower()] = name
    fields = {f"_{i}": f"fields[{i}]" for i in range(len(columns))}
    return (
        with_columns_no_pushdown(csv_dir.read(columns), fields)
        .select(*fields)
        .toDF(*unique_names.values())
    )


def csv_scan_inferred(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    string_columns: Sequence[str] = ("device", "device_id"),
) -> DataFrame:
    """Read a CSV file or directory into a typed DataFrame, using each file's own header. Missing columns are null.

    Types are inferred from all rows, which costs an extra scan. ``string_columns`` are exempt, so device ``007``
    does not become 7. Pass ``schema`` to specify the columns and their types instead.
    """
    csv_dir = CsvDirectory(spark, path)
    if schema:
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        return with_types(_read_as_strings(csv_dir, list(types)), types)
    raw_df = _read_as_strings(csv_dir, csv_dir.columns())
    return with_types(
        raw_df,
        infer_types(
            raw_df, [name for name in raw_df.columns if name not in string_columns]
        ),
    )


def csv_scan_validated(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ("device",)
) -> DataFrame:
    """Read a CSV file or directory as string columns, using each file's own trimmed header.

    Fails fast with ``MissingColumnError`` if a file lacks any ``required_columns``, listing the first few such files.
    """
    csv_dir = CsvDirectory(spark, path)
    if (
        invalid_files := csv_dir.lacking(required_columns)
        .orderBy("file_name")
        .take(_MAX_REPORTED_FILES)
    ):
        details = "; ".join(
            f"{row.file_name} has {', '.join(row.header) or 'none'}"
            for row in invalid_files
        )
        raise MissingColumnError(
            f"every file needs the column(s) {', '.join(required_columns)}, but {details}"
        )
    return require_columns(
        _read_as_strings(csv_dir, csv_dir.columns()), required_columns
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a ``line`` column, or return an empty DataFrame if the path is missing.

    ``seq`` orders lines by file and position. It uses the split offset and the position within the
    split, so large files can still be read in parallel.
    """
    if not folders.exists(spark, path):
        return create_small_df(
            spark,
            [],
            "seq struct<file: string, split: bigint, place: bigint>, line string",
        )
    seq_expr = struct(
        file="_metadata.file_path",
        split="_metadata.file_block_start",
        place="monotonically_increasing_id()",
    )
    return spark.read.text(path).selectExpr(f"{seq_expr} AS seq", "value AS line")


def read_records(spark: SparkSession, path: str, in_pieces: bool = False) -> DataFrame:
    """Like ``read_lines``, but for multiline CSV: each ``line`` is a complete record spanning ``n_lines`` lines.

    ``seq`` holds the record's ``file`` and ``first_line``. With ``in_pieces``, a directory is treated as one file split
    at line boundaries into parts ordered by name. Large files are read in parallel in either mode.
    """
    if not folders.exists(spark, path):
        return create_small_df(
            spark,
            [],
            "seq struct<file: string, first_line: bigint>, n_lines int, line string",
        )
    key_exprs = {
        "split": "struct(length(file), file, split)",
        "file": text(path) if in_pieces else "file",
    }
    lines_df = with_columns(read_lines_with_metadata(spark, path), key_exprs).select(
        "file", "split", "place", "line"
    )
    return assemble_records(lines_df).select(
        *named_columns(seq="struct(file, first_line)"), "n_lines", "line"
    )


def csv_scan_tolerant(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read ``seq`` and string columns from CSV that may be malformed or partially written.

    Headers and lines with too many fields are skipped, short lines are padded with nulls, and a missing file
    yields no rows. With ``multiline``, quoted fields may contain line breaks. Otherwise each line is one
    record, so a line truncated inside a quoted field cannot corrupt the records after it.
    """
    records_df = (
        read_records(spark, path).drop("n_lines")
        if multiline
        else read_lines(spark, path)
    )
    return parse_csv_lines(
        records_df.filter(f"line != {text(','.join(columns))}"), columns
    )


def read_serving_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw serving file, or a directory of its parts, as string columns plus ``first_line`` and ``n_lines``.

    Line breaks in quoted fields are preserved. The header, empty lines and records with too many fields are skipped.
    """
    df = read_records(spark, path, in_pieces=True).select(
        "seq.first_line", "n_lines", "line"
    )
    return parse_csv_lines(
        df.filter(f"first_line > 1 OR line != {text(','.join(SERVING_FIELDS))}"),
        SERVING_FIELDS,
    )


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row of ``file_name`` and ``content``. Spark skips empty files."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        *_UPLOAD_SELECT_EXPRS
    )


def stream_uploads(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Like ``read_uploads``, but stream at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        *_UPLOAD_SELECT_EXPRS
    )
