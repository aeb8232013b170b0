"""Derive the metrics of an invoice line from its amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginscope.functions.numeric import percent, ratio
from marginscope.functions.sqltext import name
from marginscope.metrics import (
    COMPOSITE_COSTS,
    METRICS,
    PCT_SALES,
    PER_LB,
    POUNDS,
    SALES,
    base_of,
)


def add_composite_costs(
    lines: DataFrame, composites: Mapping[str, Sequence[str]] = COMPOSITE_COSTS
) -> DataFrame:
    """Add each composite cost as the exact sum of its components, or null if any is null."""
    sums = {
        total: expr(" + ".join(map(name, components)))
        for total, components in composites.items()
    }
    return lines.withColumns(sums)


def add_unit_ratios(
    lines: DataFrame,
    metrics: Sequence[str] = METRICS,
    sales_col: str = SALES,
    weight_col: str = POUNDS,
) -> DataFrame:
    """Add the ``<measure>_pct_sales`` and ``<measure>_per_lb`` columns listed in ``metrics``.

    If a line has no sales or no weight, the ratios with that denominator are 0.
    """
    ratios = {}
    for metric in metrics:
        if metric.endswith(PCT_SALES):
            ratios[metric] = percent(name(base_of(metric)), name(sales_col))
        elif metric.endswith(PER_LB):
            ratios[metric] = ratio(name(base_of(metric)), name(weight_col))
    return lines.withColumns(ratios)


def add_metrics(lines: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Add the composite costs and ratios for ``metrics``, requiring only their source columns."""
    bases = set(map(base_of, metrics))
    composites = {
        total: components
        for total, components in COMPOSITE_COSTS.items()
        if total in bases
    }
    return add_unit_ratios(add_composite_costs(lines, composites), metrics)


def with_metrics(
    lines: DataFrame, keep: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return the ``keep`` columns of each invoice line, followed by its ``metrics`` as doubles."""
    metric_exprs = (f"double({name(metric)}) AS {name(metric)}" for metric in metrics)
    return add_metrics(lines, metrics).selectExpr(*map(name, keep), *metric_exprs)
