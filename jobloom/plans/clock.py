"""Freeze the current time for an entire run. Spark would otherwise re-evaluate it for each sink it writes."""

import re
from collections.abc import Iterable
from datetime import datetime
from typing import Any

from jobloom.plans.steps import Step

_FIELDS_WITH_SQL = (
    "condition",
    "expression",
    "aggregation",
    "window",
    "percentiles",
    "lists",
    "sessions",
)
_CLOCK_FUNCTION_TYPES = {
    "current_timestamp": "TIMESTAMP_LTZ",
    "now": "TIMESTAMP_LTZ",
    "localtimestamp": "TIMESTAMP_NTZ",
    "current_date": "DATE",
    "curdate": "DATE",
    "unix_timestamp": "BIGINT",
}
_PARENTHESES_OPTIONAL = {"current_timestamp", "current_date"}
# Match quoted text and comments too, so that function names inside them are skipped.
_QUOTED_OR_COMMENT_PATTERN = r"""\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
_CLOCK_FUNCTION_PATTERN = re.compile(
    rf"{_QUOTED_OR_COMMENT_PATTERN}|(?<![\w.])({'|'.join(_CLOCK_FUNCTION_TYPES)})\b(\s*\(\s*\))?",
    re.IGNORECASE | re.DOTALL,
)


def freeze_time(step: Step, now: datetime, input_columns: Iterable[str]) -> Step:
    """Return ``step`` with every current date or time function call replaced by the literal ``now``.

    Names without parentheses that match ``input_columns`` are column references and are left unchanged.
    """
    if not any(name in repr(step).lower() for name in _CLOCK_FUNCTION_TYPES):
        return step
    bare_functions = _PARENTHESES_OPTIONAL - {name.lower() for name in input_columns}

    def replace_clock_call(match: re.Match) -> str:
        name, parens = (match[1] or "").lower(), match[2]
        return (
            f"CAST(TIMESTAMP_LTZ '{now}' AS {_CLOCK_FUNCTION_TYPES[name]})"
            if parens or name in bare_functions
            else match[0]
        )

    def rewrite_sql(value: Any) -> Any:
        if isinstance(value, dict):
            return {name: rewrite_sql(item) for name, item in value.items()}
        if isinstance(value, list):
            return [rewrite_sql(item) for item in value]
        return (
            _CLOCK_FUNCTION_PATTERN.sub(replace_clock_call, value)
            if isinstance(value, str)
            else value
        )

    fields = step.to_dict()
    return Step.from_dict(
        fields
        | {
            name: rewrite_sql(fields[name])
            for name in _FIELDS_WITH_SQL
            if name in fields
        }
    )
