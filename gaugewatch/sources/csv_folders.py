"""Read CSV files with different headers as a single table.

Spark's CSV reader applies one file's header to all others by position, which silently misaligns their columns.
Whole-file reads would fix that, but limit each large file to one task. Instead, this module finds every file's
header in one pass and joins that mapping to a regular line scan, which Spark can split freely.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from gaugewatch.frames import materialise, create_small_df
from gaugewatch.functions.csv_text import field_value, split_fields, strip_trailing_cr
from gaugewatch.functions.sql import (
    array,
    with_columns_no_pushdown,
    named_columns,
    struct,
    text,
    with_columns,
)
from gaugewatch.operators.joins import broadcast_or_salted_join
from gaugewatch.session import limit_listing_parallelism
from gaugewatch.sources import folders

# Same limit as Spark's CSV reader. A directory of headerless files can reach it.
MAX_COLUMNS = 20_480

# Broadcast threshold for the header map, above which the join shuffles the lines.
# The map only contains files whose header differs from the most common one.
HEADER_MAP_BYTES = 64 << 20


def read_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` under ``path`` with its ``file``, ``split`` and order in the split (``place``).

    ``size`` and ``modified`` describe the file. Spark skips files whose names start with a dot or an underscore.
    """
    with limit_listing_parallelism(spark):
        lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        *named_columns(
            file="_metadata.file_path",
            size="_metadata.file_size",
            modified="_metadata.file_modification_time",
            split="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            line="value",
        )
    )


def _header_names_expr(header_line: str) -> str:
    """Build a SQL expression for a header's trimmed column names. Empty names get a positional default, as in Spark."""
    name_expr = "coalesce(nullif(trim(name), ''), concat('_c', at))"
    return f"coalesce(transform({split_fields(header_line)}, (name, at) -> {name_expr}), array())"


class CsvDirectory:
    """A CSV file or directory whose file listing is fixed at construction time.

    Lines end with LF or CRLF, and a file's header is its first non-empty line. Column names are trimmed and
    case-sensitive. For duplicate names, the first occurrence is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_broadcast_bytes: int = HEADER_MAP_BYTES,
    ) -> None:
        self._spark = spark
        self._map_bytes = max_broadcast_bytes
        self._text = read_lines_with_metadata(spark, path)
        self._lines = with_columns(
            self._text, {"line": strip_trailing_cr("line")}
        ).filter("line != ''")
        decoded_path_expr = "url_decode(replace(regexp_replace(file, '^[^:/]*:(//[^/]*)?', ''), '+', '%2B'))"
        self._file_name = f"substring({decoded_path_expr}, {len(folders.get_base_dir(spark, path)) + 1})"

    @cached_property
    def _headers(self) -> DataFrame:
        first_lines_df = self._lines.groupBy("file", "size", "modified").agg(
            *named_columns(header_line="min_by(line, struct(split, place))")
        )
        return materialise(
            with_columns(first_lines_df, {"header": _header_names_expr("header_line")})
        )

    @cached_property
    def _usual(self) -> tuple[str, list[str]]:
        """The raw line and column names of the most common header."""
        counts_df = self._headers.groupBy("header_line", "header").agg(
            *named_columns(n="count(*)", first="min(file)")
        )
        return (counts_df.orderBy(desc("n"), "first").first() or ("", []))[:2]

    @cached_property
    def files(self) -> DataFrame:
        """Per-file metadata: relative ``file_name``, ``size``, ``modified`` time and ``header`` column names."""
        paths_df = create_small_df(
            self._spark, zip(self._text.inputFiles()), "file string"
        )
        names_df, headers_df = (
            with_columns(df, {"file_name": self._file_name})
            for df in (paths_df, self._headers)
        )
        joined_df = names_df.join(headers_df, "file_name", "left")
        return joined_df.select(
            "file_name",
            "size",
            "modified",
            *named_columns(header="coalesce(header, array())"),
        )

    def lacking(self, required_columns: Sequence[str]) -> DataFrame:
        """Return the ``files`` that are missing any of ``required_columns``, including empty files."""
        return self.files.filter(
            f"size(array_except({array(map(text, required_columns))}, header)) > 0"
        )

    def columns(self) -> list[str]:
        """Return the most common header's columns in order, followed by all other columns alphabetically."""
        names = (
            self._headers.selectExpr("explode(header)").distinct().take(MAX_COLUMNS + 1)
        )
        if len(names) > MAX_COLUMNS:
            raise ValueError(
                f"the headers have more than {MAX_COLUMNS} different names"
            )
        return list(
            dict.fromkeys([*self._usual[1], *sorted(name for (name,) in names)])
        )

    def read(
        self, columns: Sequence[str], required_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``file_name``, ``line`` and ``fields`` for each data line in files with all ``required_columns``.

        ``fields`` is an array of the unquoted values of ``columns``, with null for values that are empty or missing
        from the line or file. Repeated header lines, such as those left by concatenating files, are skipped.
        """
        common_header_line, common_columns = self._usual

        def layout_expr(header_line: str, header: str) -> str:
            return struct(
                header_line=header_line,
                positions=array(
                    f"int(array_position({header}, {text(name)})) - 1"
                    for name in columns
                ),
                accepted=f"size(array_except({array(map(text, required_columns))}, {header})) = 0",
            )

        other_headers_df = self._headers.filter(
            f"header_line != {text(common_header_line)}"
        )
        layouts = other_headers_df.select(
            "file", *named_columns(layout=layout_expr("header_line", "header"))
        )
        default = layout_expr(
            text(common_header_line),
            f"CAST({array(map(text, common_columns))} AS array<string>)",
        )
        joined_df = broadcast_or_salted_join(
            self._lines.select("file", "line"), layouts, "file", "line", self._map_bytes
        )
        with_layout_df = with_columns(
            joined_df, {"layout": f"coalesce(layout, {default})"}
        )
        data_df = with_layout_df.filter(
            "layout.accepted AND line != layout.header_line"
        )
        fields_expr = array(
            field_value("written", f"layout.positions[{i}]")
            for i in range(len(columns))
        )
        return with_columns_no_pushdown(
            data_df, {"written": split_fields("line")}
        ).select(
            *named_columns(file_name=self._file_name),
            "line",
            *named_columns(fields=fields_expr),
        )
