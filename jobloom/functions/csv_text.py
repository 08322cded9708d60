"""Regex-based parsing of CSV text into records and fields, keeping execution in the JVM.

Unlike these expressions, Spark's CSV reader requires the same header in all files and cannot distinguish empty fields
from missing ones. A field that starts with a double quote may contain commas, line breaks and doubled quotes; all
other quotes and all backslashes are literal. All quantifiers are possessive, so matching runs in linear time.
"""

from jobloom.functions.sql_text import bind_variable, literal, matches_fully

LF_OR_CRLF = r"\r?\n"
# Also matches repeated CRs before a line feed, and trailing CRs at the end of the input.
LENIENT_LINE_END = r"\r*+(?:\n|\z)"

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_QUOTED_PREFIX = f'(?:"{_QUOTED_TEXT}"?+)?+'


def records(text: str, line_terminator: str = LF_OR_CRLF) -> str:
    """Split CSV text into an array of non-empty records, without line terminators."""
    field_pattern = rf"{_QUOTED_PREFIX}(?:[^,\r\n]++|(?!{line_terminator})\r)*+"
    record_pattern = rf"({field_pattern}(?:,{field_pattern})*+)(?:{line_terminator}|\z)"
    return f"array_remove(regexp_extract_all({text}, {literal(record_pattern)}), '')"


def cells(record: str) -> str:
    """Split a record into an array of unquoted, unescaped fields."""
    raw_fields = f"regexp_extract_all(concat(',', {record}), {literal(f',({_QUOTED_PREFIX}[^,]*+)')})"
    quoted_pattern = literal(f'^"({_QUOTED_TEXT})')
    unescaped = (
        """concat(replace(inside, '""', '"'), substr(cell, length(inside) + 3))"""
    )
    unquoted = bind_variable(
        "inside", f"regexp_extract(cell, {quoted_pattern})", unescaped
    )
    parsed_fields = f"""transform({raw_fields}, cell -> if(startswith(cell, '"'), {unquoted}, cell))"""
    return f"""if(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def ends_inside_quotes(line: str) -> str:
    """Check whether the first line of a record ends in an unclosed quoted field."""
    has_unclosed_quote = matches_fully(
        line, f'(?:{_QUOTED_PREFIX}[^,]*+,)*+"{_QUOTED_TEXT}'
    )
    return f"""(contains({line}, '"') AND {has_unclosed_quote})"""


def has_stray_carriage_return(text: str) -> str:
    """Check for an unquoted CR in the middle of a line."""
    field_pattern = rf"{_QUOTED_PREFIX}[^,\r\n]*+"
    is_valid = matches_fully(
        text, rf"{field_pattern}(?:(?:,|\r*+\n){field_pattern})*+\r*+"
    )
    return f"(contains({text}, chr(13)) AND NOT {is_valid})"
