"""Expressions for parsing CSV lines stored in a column.

``from_csv`` needs one schema for all rows and cannot distinguish a missing field from an empty one.
Each upload has its own header, and malformed lines are detected by their field count.
"""

# A field is quoted only if it starts with a quote. An unterminated quote consumes the rest of the line.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'
_CLOSED_FIELDS_PATTERN = r'^(?:,(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+)*+\z'


def split_fields(line: str) -> str:
    """Split a line into unquoted fields. Lines without quotes skip the regex parsing."""
    unescaped = (
        f"""replace(regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', 1), '""', '"')"""
    )
    unquoted = f"""if(startswith(field, '"'), concat({unescaped}, regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', 2)), field)"""
    regex_split = f"transform(regexp_extract_all(concat(',', {line}), r'{_FIELD_PATTERN}', 1), field -> {unquoted})"
    return f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def field_value(fields: str, index: str | int) -> str:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    return f"nullif(get({fields}, {index}), '')"


def strip_trailing_cr(line: str) -> str:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def ends_inside_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a quoted field is still open at the end of a line."""
    prefix = ',"' if starts_in_quotes else ","
    return f"""if(contains({line}, '"'), concat('{prefix}', {line}) NOT RLIKE r'{_CLOSED_FIELDS_PATTERN}', {starts_in_quotes})"""
