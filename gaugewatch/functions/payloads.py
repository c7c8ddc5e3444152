"""Parse and serialize the JSON payload of a sensor message: a device id and one number per sensor."""

import re
from collections.abc import Sequence

from gaugewatch.functions.sql import ident, text

# JSON tokens (RFC 8259), plus the unquoted NaN and Infinity that sensors emit.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"((?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+)"'
_NON_FINITE = "NaN|-?Infinity"
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_VALID_TOKENS = (
    rf"^(?:[ \t\r\n{{}}\[\],:]|{_STRING}|{_NUMBER}|{_NON_FINITE}|true|false|null)*+\z"
)
_LAST_BRACE = rf"\}}{_SPACE}\z"
_EMPTY_OBJECT = rf"^{_SPACE}\{{{_SPACE}{_LAST_BRACE}"

# Fast path: nearly all payloads are a flat object of numbers and a device id. A match needs no further validation.
_NUMERIC_MEMBER = rf'"\w+": ?{_NUMBER}'
_SIMPLE_PAYLOAD = rf'^\{{(?:{_NUMERIC_MEMBER}, ?)*+"device_id": ?"[^"\\\x00-\x1F]*"(?:, ?{_NUMERIC_MEMBER})*+\}}\z'

_JSON_TYPES_BY_PREFIX = {
    "": "null",
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def _is_valid_json_object(json: str) -> str:
    """Check whether the entire string is a single well-formed JSON object.

    Spark's parsers skip some invalid tokens and ignore anything after the first value, so a regex validates the tokens
    and the parser only validates the structure. Before parsing, every string is emptied and a sentinel key is inserted
    before the last brace. The sentinel is returned only if the object ends there, and a payload cannot spoof it.
    """
    normalised = f"""regexp_replace(regexp_replace({json}, {text(_STRING)}, '""'), {text(_NON_FINITE)}, 'null')"""
    keys = f"""json_object_keys(regexp_replace({normalised}, {text(_LAST_BRACE)}, ',"end":0}}'))"""
    has_members = (
        f"{json} RLIKE {text(_VALID_TOKENS)} AND array_contains({keys}, 'end')"
    )
    return f"({json} RLIKE {text(_EMPTY_OBJECT)} OR {has_members})"


def _escaped_key_pattern(name: str) -> str:
    """Build a regex for a JSON key in which any character may be Unicode-escaped."""

    def build_escape_pattern(char: str) -> str:
        return "".join(
            rf"\\u(?i:{code_unit})"
            for code_unit in char.encode("utf-16-be").hex(" ", 2).split()
        )

    return "".join(
        f"(?:{re.escape(char)}|{build_escape_pattern(char)})" for char in name
    )


def _mask_non_numeric_features(json: str, features: Sequence[str]) -> str:
    """Null out non-numeric feature values in a well-formed JSON object by moving them to an unused key.

    Otherwise Spark would parse ``"NaN"`` as a number, and for other non-numbers keep a duplicate key's earlier value.
    """
    if not features:
        return json
    non_numeric_pattern = rf'[{{,]{_SPACE}"(?:{"|".join(map(_escaped_key_pattern, features))})"{_SPACE}:{_SPACE}(?=["tf\[{{])'
    return f"""regexp_replace({json}, {text(non_numeric_pattern)}, '$0null,"":')"""


def parse_payload(payload: str, features: Sequence[str], number_type: str) -> str:
    """Parse a payload into a struct of ``device_id`` and features, or null if it is not one valid UTF-8 JSON object."""
    json = f"string({payload})"
    validated = f"""CASE WHEN NOT is_valid_utf8({json}) THEN NULL WHEN {json} RLIKE {text(_SIMPLE_PAYLOAD)} THEN {json}
                       WHEN {_is_valid_json_object(json)} THEN {_mask_non_numeric_features(json, features)} END"""
    fields = [
        "device_id string",
        *(f"{ident(name)} {number_type}" for name in features),
    ]
    return f"from_json({validated}, {text(', '.join(fields))})"


def extract_key_types(payload: str) -> str:
    """Return the top-level entries of a well-formed object, in order, as structs of ``key_name`` and ``value_type``.

    Parsing into a string map makes strings indistinguishable from numbers, so every string, including keys, is
    first prefixed with a letter that no other JSON value starts with.
    """
    prefixed = f"regexp_replace(string({payload}), {text(_STRING)}, '\"s$1\"')"
    branches = " ".join(
        f"WHEN {text(prefix)} THEN {text(json_type)}"
        for prefix, json_type in _JSON_TYPES_BY_PREFIX.items()
    )
    json_type = f"CASE left(coalesce(e.value, ''), 1) {branches} ELSE 'number' END"
    entries = f"map_entries(from_json({prefixed}, 'map<string, string>'))"
    return f"transform({entries}, e -> struct(substring(e.key, 2) AS key_name, {json_type} AS value_type))"


def deduplicate_keys(keys: str) -> str:
    """Deduplicate the output of ``extract_key_types``, keeping the last occurrence of each key."""
    deduplicated = f"filter({keys}, (k, i) -> NOT array_contains(slice({keys}.key_name, i + 2, size({keys})), k.key_name))"
    return f"if(size(array_distinct({keys}.key_name)) = size({keys}), {keys}, {deduplicated})"


def reading_to_json(columns: Sequence[str]) -> str:
    """Serialize the columns as a JSON object. Nulls are omitted and non-finite numbers are quoted."""
    return f"to_json(struct({', '.join(map(ident, columns))}), map('ignoreNullFields', 'true'))"


def unquote_non_finite(json: str, features: Sequence[str]) -> str:
    """Unquote NaN and Infinity to match sensor output, so that they parse as numbers."""
    if not features:
        return json
    quoted_pattern = rf'("(?:{"|".join(map(re.escape, features))})":)"({_NON_FINITE})"'
    may_have_non_finite = " OR ".join(
        f"""contains({json}, '{token}"')""" for token in ("NaN", "Infinity")
    )
    return f"if({may_have_non_finite}, regexp_replace({json}, {text(quoted_pattern)}, '$1$2'), {json})"
