"""Strict string casts that return null for invalid input instead of raising an error.

``try_cast`` alone is too lenient for user-entered data: it trims tabs, parses ``2025`` as a date, ``1d`` as a number.
"""

import re

from jobloom.functions.sql_text import matches_fully

INTEGER_PATTERN = "[+-]?[0-9]++"
FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_integer(text: str, sql_type: str = "INT") -> str:
    """Parse an optional sign and ASCII digits as an integer within the range of ``sql_type``."""
    return _cast_if_matches(text, INTEGER_PATTERN, sql_type)


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal with an optional sign and fractional part, rounding half away from zero."""
    return _cast_if_matches(
        text, rf"{INTEGER_PATTERN}(?:\.[0-9]++)?", f"DECIMAL({precision}, {scale})"
    )


def parse_iso_date(text: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def parse_formatted_date(text: str, fmt: str) -> str:
    """Parse a valid calendar date that exactly matches ``fmt``, a format made of yyyy, MM, dd and separators."""
    parts = (
        f"substr({text}, {fmt.index(part) + 1}, {len(part)})"
        for part in ("yyyy", "MM", "dd")
    )
    iso_date = " || '-' || ".join(parts)
    return f"CASE WHEN {matches_fully(text, re.sub('[yMd]', '[0-9]', re.escape(fmt)))} THEN {parse_iso_date(iso_date)} END"


def parse_boolean(text: str) -> str:
    """Parse common boolean strings, ignoring ASCII case."""
    is_true = matches_fully(text, "(?i)t|true|y|yes|1")
    is_false = matches_fully(text, "(?i)f|false|n|no|0")
    return f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END"


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above all other values."""
    return f"(abs({number}) < double('infinity'))"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN {matches_fully(text, pattern)} THEN try_cast({text} AS {sql_type}) END"
