"""Summary statistics and totals for invoice lines at any grain, overall and by fiscal year."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from marginscope.columns import MONEY_TOTAL_TYPE
from marginscope.functions.aggregates import sum_columns
from marginscope.functions.dates import month_start, year_month
from marginscope.functions.numeric import zero_if_negligible
from marginscope.functions.sqltext import name, text
from marginscope.metrics import is_ratio
from marginscope.operators.cleaning import label_flags
from marginscope.operators.quantiles import MEDIAN, Expansion, column_quantiles
from marginscope.operators.running import running_totals
from marginscope.sources.scratch import materialize

ALL_PERIODS = "All"
STATISTICS = ("median", "mean", "min", "max", "count")

# A sketch of 2^13 hashes is exact up to that many distinct values, with about 1% error beyond.
_SKETCH_BITS = 13


def date_range(df: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Return a single row with the ``min_date`` and ``max_date`` of ``date_col``."""
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def with_overall_period(df: DataFrame, period_col: str = "fiscal_year") -> DataFrame:
    """Emit each row twice: once with its period cast to string, and once with period ``All``.

    Grouping the result aggregates both levels in one scan and one shuffle. Rows with a null
    period count towards ``All`` only.
    """
    periods_expr = expr(
        f"explode(array(string({name(period_col)}), {text(ALL_PERIODS)}))"
    )
    return df.withColumn(period_col, periods_expr).where(
        f"{name(period_col)} IS NOT NULL"
    )


def distinct_dimensions(
    lines_df: DataFrame,
    columns: Sequence[str],
    display_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return distinct ``columns`` values as strings, with flags labelled and nulls ``No <name>``."""
    labels = display_names or {}
    fill_exprs = (
        f"nvl(string({name(c)}), {text('No ' + labels.get(c, c))}) {name(c)}"
        for c in columns
    )
    return label_flags(lines_df).selectExpr(*fill_exprs).distinct()


def metric_statistics(
    lines_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    statistics: Sequence[str] = ("median",),
    also: Sequence[Column] = (),
    accuracy: int | None = None,
    expansion: Expansion | None = None,
) -> DataFrame:
    """Compute ``<metric>_<statistic>`` per group, plus ``<metric>_sum`` for non-ratio metrics.

    ``also`` lists extra aggregates to include. Statistics are computed on doubles, while sums use
    the column's original type. The median is an observed value and is exact unless ``accuracy``
    is set. Statistics not in :data:`STATISTICS` are ignored. Without ``keys``, all lines form one
    group. ``expansion`` derives metrics or additional keys as late as possible, so that fewer and
    narrower rows are shuffled.
    """
    valid_stats = [statistic for statistic in statistics if statistic in STATISTICS]
    exact_cols = {
        metric: f"_exact_{i}"
        for i, metric in enumerate(metrics)
        if not is_ratio(metric)
    }
    preserved_keys, expand = expansion or Expansion(keys, lambda df: df)

    def prepare_metrics(df: DataFrame) -> DataFrame:
        return expand(df).withColumns(
            {exact_col: expr(name(metric)) for metric, exact_col in exact_cols.items()}
            | {metric: expr(f"double({name(metric)})") for metric in metrics}
        )

    aggs = [
        _statistic_column(m, s) for m in metrics for s in valid_stats if s != "median"
    ]
    aggs += [
        expr(f"sum({exact_col}) AS {name(m + '_sum')}")
        for m, exact_col in exact_cols.items()
    ]
    aggs += also
    if "median" in valid_stats:
        deferred_expansion = Expansion(preserved_keys, prepare_metrics)
        stats_df = column_quantiles(
            lines_df, keys, metrics, MEDIAN, aggs, accuracy, None, deferred_expansion
        )
    else:
        stats_df = prepare_metrics(lines_df).groupBy(*keys).agg(*aggs)
    leading_cols = [
        *keys,
        *(f"{metric}_{statistic}" for metric in metrics for statistic in valid_stats),
    ]
    return stats_df.selectExpr(
        *map(name, dict.fromkeys([*leading_cols, *stats_df.columns]))
    )


def line_totals(
    lines_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``<column>_sum`` and ``total_records`` (the line count) for each group."""
    sum_exprs = (
        f"sum({name(column)}) AS {name(column + '_sum')}" for column in columns
    )
    return lines_df.groupBy(*keys).agg(
        *map(expr, sum_exprs), expr("count(*) AS total_records")
    )


def estimate_distinct(
    lines_df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    date_col: str = "invoice_date",
) -> DataFrame:
    """Compute ``line_count`` and approximate distinct counts per group and ``period``.

    ``period`` is a month or ``All``, and ``columns`` maps output names to source columns. The
    ``All`` rows merge the monthly sketches, so each line is hashed only once. A theta sketch keeps
    the smallest hashes, so its estimate is unaffected by row order or duplicates.
    """
    monthly_df = lines_df.groupBy(*keys, month_start(date_col).alias("period")).agg(
        expr("count(*) AS line_count"),
        *(
            theta_sketch_agg(source_col, _SKETCH_BITS).alias(alias)
            for alias, source_col in columns.items()
        ),
    )
    periods_df = with_overall_period(
        monthly_df.withColumn("period", year_month("period")), "period"
    )
    return periods_df.groupBy(*keys, "period").agg(
        *sum_columns("line_count"),
        *(
            theta_sketch_estimate(theta_union_agg(c, _SKETCH_BITS)).alias(c)
            for c in columns
        ),
    )


def profit_curve(lines_df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, ranked by profit, with cumulative profit and revenue."""
    totals_df = materialize(
        lines_df.groupBy(key).agg(
            expr("nvl(sum(enterprise_profit), 0) AS enterprise_profit"),
            expr("nvl(sum(net_revenue), 0) AS net_revenue"),
        )
    )
    total_profit = totals_df.agg(F.sum("enterprise_profit")).first()[0] or 0
    running_sums = {
        "profit_rank": "one",
        "cumulative_profit": "enterprise_profit",
        "cumulative_revenue": "net_revenue",
    }
    order = [desc("enterprise_profit"), key]
    return running_totals(
        totals_df.withColumn("one", lit(1)), [], order, running_sums
    ).selectExpr(
        name(key),
        "profit_rank",
        "enterprise_profit",
        "net_revenue",
        f"cast(cumulative_profit AS {MONEY_TOTAL_TYPE})",
        f"cast(cumulative_revenue AS {MONEY_TOTAL_TYPE})",
        f"try_divide(double(cumulative_profit), {total_profit}D) * 100 AS cumulative_profit_pct",
    )


def _statistic_column(metric: str, statistic: str) -> Column:
    agg_sql = f"{statistic}({name(metric)})"
    alias = f"{metric}_{statistic}"
    return (
        zero_if_negligible(agg_sql) if statistic == "mean" else expr(agg_sql)
    ).alias(alias)
