"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from gaugewatch.functions.numbers import parse_decimal

_YEAR_10000_EPOCH_SECONDS = 253_402_300_800
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_index(timestamp: str, duration: timedelta) -> str:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch and negative before it."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {to_micros(duration)}L)) DIV {to_micros(duration)}L)"


def period_start(timestamp: str, duration: timedelta) -> str:
    return f"timestamp_micros({period_index(timestamp, duration)} * {to_micros(duration)}L)"


def shift_timestamp(timestamp: str, offset: timedelta) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + ({to_micros(offset)}L))"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / 1e6)"


def truncate_to_seconds(timestamp: str) -> str:
    return f"timestamp_seconds(unix_seconds({timestamp}))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({period_index(timestamp, timedelta(days=1))}))"


def format_utc_date(timestamp: str) -> str:
    """Format a timestamp's UTC date as ``yyyy-MM-dd``."""
    return f"string({utc_date(timestamp)})"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def parse_clock_text(field: str) -> str:
    """Parse the output of ``format_timestamp``, returning null for an invalid timestamp or any other format."""
    return f"if({field} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast(concat({field}, 'Z') AS timestamp), NULL)"


def parse_epoch_seconds(field: str) -> str:
    """Parse decimal epoch seconds to the nearest millisecond, or null if invalid or outside the years 1970 to 9999.

    Rounding uses the decimal type, which is exact. The double only guards that cast against extreme exponents.
    """
    magnitude = f"abs({parse_decimal(field)})"
    decimal_value = f"try_cast({field} AS decimal(15, 3))"
    seconds = f"CASE WHEN {magnitude} < 1e-4 THEN 0 WHEN {magnitude} < 1e12 THEN {decimal_value} END"
    return f"if({seconds} >= 0 AND {seconds} < {_YEAR_10000_EPOCH_SECONDS}, timestamp_millis(bigint({seconds} * 1000)), NULL)"
