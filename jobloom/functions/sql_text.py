"""Helpers for safely quoting identifiers and literals in Spark SQL."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. ``${`` is also escaped to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Format strings as a list of literals for an ``IN`` clause."""
    return "(" + ", ".join(map(literal, values)) + ")"


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating ``value`` once regardless of how often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def matches_fully(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a Java regex. Anchoring with ``$`` would allow a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"
