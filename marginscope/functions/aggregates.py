"""Exact sum aggregations over multiple columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from marginscope.columns import MONEY_TOTAL_TYPE
from marginscope.functions.sqltext import name


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [expr(f"sum({name(column)}) AS {name(column)}") for column in columns]


def sum_total_columns(*columns: str) -> list[Column]:
    """Sum pre-aggregated amounts like :func:`sum_columns`, without widening decimal precision."""
    return [
        expr(f"cast(sum({name(c)}) AS {MONEY_TOTAL_TYPE}) AS {name(c)}")
        for c in columns
    ]
