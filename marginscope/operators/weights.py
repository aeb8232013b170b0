"""Recency weighting by calendar quarter."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from marginscope.functions.dates import parse_quarter_label
from marginscope.functions.sqltext import name

WEIGHTED_QUARTERS = 8


def add_recency_weights(
    df: DataFrame,
    quarter_col: str = "quarter_number",
    only_quarters: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``weight`` column computed by :func:`recency_weight`."""
    return df.withColumn("weight", recency_weight(df, quarter_col, only_quarters))


def recency_weight(
    df: DataFrame,
    quarter_col: str = "quarter_number",
    only_quarters: Sequence[str] | None = None,
) -> Column:
    """Build a weight expression from ``metric`` and quarter number. ``df`` may be pre-aggregated.

    The latest k quarters in which a metric has rows (at most eight) get weights 1 to k, oldest
    first. Any other quarter, including null, gets weight 1. ``only_quarters`` restricts the
    weighted quarters to a fixed list of labels such as ``Q2'23``.
    """
    metrics_by_quarters = _metrics_by_latest_quarters(df, quarter_col, only_quarters)
    # Metrics almost always share the same quarters, so no per-row metric check is usually needed.
    *other_quarter_sets, default_quarters = sorted(
        metrics_by_quarters, key=lambda quarters: len(metrics_by_quarters[quarters])
    ) or [()]
    weight = expr(_weight(quarter_col, default_quarters))
    for quarters in other_quarter_sets:
        matches_metric = col("metric").isin(metrics_by_quarters[quarters])
        weight = when(matches_metric, expr(_weight(quarter_col, quarters))).otherwise(
            weight
        )
    return weight


def _metrics_by_latest_quarters(
    df: DataFrame, quarter_col: str, only_quarters: Sequence[str] | None
) -> dict[tuple[int, ...], list[str]]:
    """Group metrics by their latest quarters. Collects at most eight numbers per metric."""
    if only_quarters is not None:
        df = df.where(
            col(quarter_col).isin([parse_quarter_label(q) for q in only_quarters])
        )
    latest_quarters_sql = f"slice(sort_array(collect_list({name(quarter_col)}), false), 1, {WEIGHTED_QUARTERS})"
    quarters_by_metric = (
        df.select("metric", quarter_col)
        .distinct()
        .groupBy("metric")
        .agg(expr(latest_quarters_sql))
    )
    metrics_by_quarters = defaultdict(list)
    for metric, quarters in quarters_by_metric.collect():
        metrics_by_quarters[tuple(sorted(quarters))].append(metric)
    return metrics_by_quarters


def _weight(quarter_col: str, sorted_quarters: tuple[int, ...]) -> str:
    if not sorted_quarters:
        return "1"
    when_clauses = (
        f"WHEN {quarter} THEN {weight}"
        for weight, quarter in enumerate(sorted_quarters, 1)
    )
    return f"CASE {name(quarter_col)} {' '.join(when_clauses)} ELSE 1 END"
