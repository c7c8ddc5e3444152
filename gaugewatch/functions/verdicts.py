"""Expressions for verdicts, stored as three columns or one pipe-delimited string: ``status|score|cause``."""

from gaugewatch.functions.numbers import format_fixed_point
from gaugewatch.schema import ANOMALY, ERROR

IS_ANOMALY = f"status = '{ANOMALY}'"
IS_PACKED_ANOMALY = f"substring_index(analysis, '|', 1) <=> '{ANOMALY}'"


def pack_verdict(status: str, score: str, cause: str) -> str:
    """Serialize a verdict, e.g. ``ANOMALY|12.40|temp``. Errors have no distance, so their score is written as ``0``."""
    return f"concat({status}, '|', if({status} = '{ERROR}', '0', {format_fixed_point(score, 2)}), '|', {cause})"


def verdict_field(verdict: str, position: int) -> str:
    """Return the field at a one-based position in a packed verdict, or null if it is missing or empty."""
    field = (
        f"substring_index({verdict}, '|', 1)"
        if position == 1
        else f"split_part({verdict}, '|', {position})"
    )
    return f"nullif({field}, '')"
