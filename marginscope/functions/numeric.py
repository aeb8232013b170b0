"""Arithmetic with consistent null and zero handling across reports. Operands are SQL strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPSILON = 1e-9


def ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Return ``numerator / denominator * scale`` as a double, or 0 for a zero or null denominator.

    Adding zero converts -0.0 to 0.0, so equal ratios display identically.
    """
    return expr(_ratio_sql(numerator, denominator, scale))


def percent(numerator: str, denominator: str) -> Column:
    """Return :func:`ratio` as a percentage."""
    return ratio(numerator, denominator, 100)


def percent_sql(numerator: str, denominator: str) -> str:
    """Return :func:`percent` as a SQL string for use inside a larger expression."""
    return _ratio_sql(numerator, denominator, 100)


def _ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    quotient = f"double({numerator}) / double({denominator})"
    if scale != 1:
        quotient += f" * {scale}"
    return f"if({denominator} != 0, {quotient} + 0D, 0D)"


def zero_if_negligible(value: str, tolerance: float = EPSILON) -> Column:
    """Replace values of magnitude below ``tolerance`` with 0 to remove floating-point error."""
    return expr(f"if(abs({value}) < {tolerance}D, 0D, {value})")
