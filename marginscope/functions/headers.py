"""Convert source system column headers to snake_case names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring,
    trim,
    upper,
    when,
)

# Corrections for misspelt or ambiguous order ledger headers.
MISSPELT_HEADERS = {"GrossProift": "GrossProfit"}
WORD_FIXES = {"Rank": "Rank_", "FTEs": "Ftes"}

# Replacements for symbols that are not allowed in column names.
SYMBOL_WORDS = {"&": "and", "-": "", "+": "plus", "/": "Per", "%": "Pct"}

# Final cleanup of artifacts left by the other rules.
FINAL_FIXES = {"is_is_": "is_", "1st": "first"}

_WORD_BOUNDARY_PATTERN = "(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def snake_case(header: Column) -> Column:
    """Convert a header to snake_case: ``Return?`` to ``is_return``, ``ShipQty`` to ``ship_qty``."""
    for misspelt, corrected in MISSPELT_HEADERS.items():
        header = when(header == misspelt, corrected).otherwise(header)
    header = _normalise_question_header(_replace_all(header, WORD_FIXES))
    words = _replace_all(trim(regexp_replace(header, r"(?U)\s+", " ")), SYMBOL_WORDS)
    joined = _replace_all(
        regexp_replace(words, _WORD_BOUNDARY_PATTERN, " "), {" ": "_", "__": "_"}
    )
    return _replace_all(lower(joined), FINAL_FIXES)


def _normalise_question_header(header: Column) -> Column:
    base_name = _replace_all(header, {"?": ""})
    first_char = substring(base_name, 1, 1)
    rest = substr(base_name, lit(2))
    flag_name = concat(lit("Is"), upper(first_char), rest)
    return when(header.contains("?"), flag_name).otherwise(header)


def _replace_all(column: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        column = replace(column, lit(old), lit(new))
    return column
