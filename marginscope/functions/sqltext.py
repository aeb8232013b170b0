"""Identifier and literal quoting for SQL expression strings.

Per-metric expressions are built as SQL strings because each Column API call is a Py4J round trip
to the JVM, and a wide table would need thousands of them.
"""

from __future__ import annotations

from collections.abc import Iterable


def name(column: str) -> str:
    """Quote a column name with backticks so it can contain spaces, dots or pipes."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(name(column) for column in columns)


def text(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
