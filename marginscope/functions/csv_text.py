"""Strict parsing of CSV lines whose schema varies by row.

``from_csv`` requires a single schema and silently pads, truncates and coerces malformed records,
so it cannot identify which records to quarantine in files with mixed schemas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and stack-safe regardless of field length.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"[^,]*+|(?!")[^,]*+)'

# The only formats accepted for each data type.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]{1,2})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_lines(text: Column, limit: int = -1) -> Column:
    """Split text on LF or CRLF into at most ``limit`` elements."""
    return split(text, "\r?\n", limit)


def quotes_are_closed(line: Column) -> Column:
    """Check whether every quoted field is closed before the end of the line."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def parse_csv_fields(line: Column) -> Column:
    """Parse a line into unquoted, untrimmed fields. An unclosed quote consumes the remainder."""
    pattern = rf'\G({_FIELD_PATTERN}|"(?s:.*)),'
    return transform(regexp_extract_all(concat(line, lit(",")), lit(pattern)), _unquote)


def strict_cast(field: Column, data_type: str) -> Column:
    """Cast the field to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return field
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))


def _unquote(field: Column) -> Column:
    content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
