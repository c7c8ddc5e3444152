"""Expressions for missing and non-finite values, and for parsing, formatting and rounding numbers."""

INFINITY = "double('inf')"

# Validate before casting, because Spark's cast also accepts "1d", "0x1p3" and "infinity".
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
INFINITE_PATTERN = r"^[+-]?(?i:inf|infinity)\z"
BOOLEAN_PATTERN = r"(?i)^ *(?:true|false) *\z"


def is_missing(value: str) -> str:
    """Check whether a value is null or NaN."""
    return f"({value} IS NULL OR isnan({value}))"


def is_finite(value: str) -> str:
    """Check whether a value is finite. Returns null for null and false for NaN, which Spark sorts above infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def zero_if_missing(value: str) -> str:
    """Replace null and NaN with 0, without widening floats to double."""
    return f"coalesce(nanvl({value}, NULL), 0F)"


def sample_std(value: str) -> str:
    """Build a sample standard deviation aggregate, which is null for fewer than two values.

    Merging partial aggregates can introduce floating-point error, so constant input is forced to return exactly 0.
    """
    return f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"


def parse_integer(field: str) -> str:
    return f"if({field} RLIKE r'{INTEGER_PATTERN}', try_cast({field} AS int), NULL)"


def parse_decimal(field: str) -> str:
    """Parse a number in decimal or scientific notation, returning null for anything else."""
    return f"if({field} RLIKE r'{DECIMAL_PATTERN}', try_cast({field} AS double), NULL)"


def parse_boolean(field: str) -> str:
    """Parse case-insensitive true or false, returning null for anything else, including ``yes`` and ``1``."""
    return f"if({field} RLIKE r'{BOOLEAN_PATTERN}', try_cast({field} AS boolean), NULL)"


def parse_number(field: str) -> str:
    """Parse a decimal number, or an unpadded ``inf`` or ``infinity`` (case-insensitive, optionally signed)."""
    return f"if({field} RLIKE r'{DECIMAL_PATTERN}|{INFINITE_PATTERN}', try_cast({field} AS double), NULL)"


def parse_measurement(field: str) -> str:
    """Parse a decimal number, or convert the case-insensitive true and false sent by gateways to 1 and 0."""
    return (
        f"CASE WHEN {field} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({field} AS double) "
        f"WHEN {field} RLIKE r'{BOOLEAN_PATTERN}' THEN double(try_cast({field} AS boolean)) END"
    )


def format_round_trip(value: str) -> str:
    """Format a number as a string that parses back to the same value."""
    return f"replace(string({value}), 'Infinity', 'inf')"


def format_fixed_point(value: str, decimals: int) -> str:
    """Format a number with fixed decimal places and no thousands separators. Infinity becomes ``inf``.

    ``format_number`` applies half-even rounding to the exact binary value, whereas ``format_string`` and
    ``round`` use its shortest decimal representation and would turn 2.675 into 2.68.
    """
    return f"if({is_finite(value)}, format_number(double({value}), '0.{'0' * decimals}'), {format_round_trip(value)})"


def round_hundredths(value: str) -> str:
    """Round to match ``format_fixed_point(value, 2)``, avoiding string conversion where possible.

    Only a scaled value ending in exactly .5 can be a false tie caused by rounding, so only that case is formatted.
    """
    scaled = f"({value} * 100)"
    return f"if(abs({scaled} - rint({scaled})) = 0.5D, double({format_fixed_point(value, 2)}), rint({scaled}) / 100)"
