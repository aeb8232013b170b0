"""Reshape metrics between wide format (one column each) and long format (one row each)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marginscope.functions.labels import cost_format, cost_metric
from marginscope.functions.sqltext import name, text


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    extra_suffixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot ``metrics`` into rows of ``id_cols``, ``metric`` and ``value``, keeping nulls.

    ``extra_suffixes`` maps additional output columns to per-metric input column suffixes. With
    ``{"limit": "_limit"}``, the row for ``tier_2`` takes its ``limit`` from ``tier_2_limit``.
    """
    suffixes = {"value": "", **(extra_suffixes or {})}
    structs = []
    for metric in metrics:
        fields = (
            f"{name(metric + suffix)} AS {name(field)}"
            for field, suffix in suffixes.items()
        )
        structs.append(f"struct({text(metric)} AS metric, {', '.join(fields)})")
    return df.selectExpr(*map(name, id_cols), f"inline(array({', '.join(structs)}))")


def metric_name_sql(index_col: str, metrics: Sequence[str]) -> str:
    """Build SQL that looks up a name in ``metrics`` by the zero-based index in ``index_col``."""
    return f"array({', '.join(map(text, metrics))})[{name(index_col)}]"


def label_metrics(df: DataFrame, metric_col: str = "metric") -> DataFrame:
    """Add ``cost_metric`` and ``cost_format``, the two labels that identify a metric in reports."""
    return df.withColumns(
        {"cost_metric": cost_metric(metric_col), "cost_format": cost_format(metric_col)}
    )


def replicate_by_weight(df: DataFrame, weight: str = "weight") -> DataFrame:
    """Repeat each row ``weight`` times and drop the weight, for consumers with no weight support."""
    replicated_df = df.selectExpr(
        "*", f"explode(array_repeat(0, int({name(weight)}))) AS _copy"
    )
    return replicated_df.drop("_copy", weight)


def collect_pivot_values(df: DataFrame, column: str) -> list:
    """Collect the sorted, distinct, non-null values of a pivot column.

    Like Spark's built-in pivot, this fails if their count exceeds ``spark.sql.pivotMaxValues``.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.select(name(column)).dropna().distinct().take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{column} has over {limit} values; see spark.sql.pivotMaxValues"
        )
    return sorted(value for (value,) in rows)
