"""Helpers for caller-supplied DataFrames with arbitrary column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marginscope.functions.sqltext import name


def column(column_name: str) -> Column:
    """Return a column reference, quoting the name so it can contain dots or spaces."""
    return col(name(column_name))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while base_name.lower() in existing_names:
        base_name = f"_{base_name}"
    return base_name


def unique_column_names(df: DataFrame, other_df: DataFrame) -> Mapping[str, str]:
    """Map each column of ``other_df`` to a name that avoids collisions when joined to ``df``."""
    return {col_name: unique_column_name(df, col_name) for col_name in other_df.columns}
