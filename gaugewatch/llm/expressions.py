"""Spark SQL expressions shared by several corpus operators."""

from gaugewatch.functions.sql import text

# Sanitised text and role columns for tasks: nulls become empty strings and invalid UTF-8 bytes become U+FFFD.
TEXT = "coalesce(make_valid_utf8(text), '')"
ROLE = "coalesce(make_valid_utf8(role), '')"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def word_count(expr: str) -> str:
    """Return an expression that counts words separated by ASCII whitespace. Null input gives null."""
    return f"regexp_count({expr}, {text(_WORD_PATTERN)})"


def normalise_whitespace(expr: str) -> str:
    """Return an expression that collapses each run of ASCII whitespace to a single space and trims the result."""
    return f"trim(regexp_replace({expr}, {text(_IRREGULAR_WHITESPACE_PATTERN)}, ' '))"
