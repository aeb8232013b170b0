"""Monthly trend metrics. Lines are aggregated by month first to keep window partitions small."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginscope.columns import MONEY_TOTAL_TYPE
from marginscope.functions.aggregates import sum_columns
from marginscope.functions.dates import month_label, month_start, year_month
from marginscope.functions.numeric import zero_if_negligible
from marginscope.functions.sqltext import name, names
from marginscope.operators.reshape import unpivot_metrics

TREND_MONTHS = 6
TREND_SUFFIX = "_6m_change"


@dataclass(frozen=True)
class TrendDirection:
    """Defines which changes in absolute total to count and which extreme month to report."""

    trend: str
    size_test: str
    extreme: str
    sign: str


WORSENING = TrendDirection(trend="worsening", size_test=">", extreme="worst", sign="+")
IMPROVING = TrendDirection(trend="improving", size_test="<", extreme="best", sign="-")


def monthly_sums(
    lines: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    date_col: str = "invoice_date",
) -> DataFrame:
    """Sum the measures per group and ``month``, excluding lines with a null date."""
    dated_lines = lines.where(f"{name(date_col)} IS NOT NULL")
    return dated_lines.groupBy(*keys, month_start(date_col).alias("month")).agg(
        *sum_columns(*measures)
    )


def month_trends(
    lines: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    direction: TrendDirection,
    date_col: str = "invoice_date",
) -> DataFrame:
    """Count months that moved in ``direction`` and find the extreme month, per group and measure.

    A month's absolute total is compared with that of the previous month that has lines. The worst
    month has the lowest signed total and the best the highest; ties go to the earliest month.
    """
    window_sql = _monthly_window_sql(keys)
    lag_exprs = (
        f"lag({name(m)}) OVER ({window_sql}) AS _previous_{i}"
        for i, m in enumerate(measures)
    )
    monthly_totals = monthly_sums(lines, keys, measures, date_col).selectExpr(
        "*", *lag_exprs
    )

    agg_exprs, output_cols = [], []
    for i, measure in enumerate(measures):
        total_col = name(measure)
        extreme_col = f"{direction.extreme}_month_{measure}"
        sort_key = (
            f"struct({direction.sign}{total_col} AS rank, month, {total_col} AS total)"
        )
        agg_exprs += [
            f"count_if(abs({total_col}) {direction.size_test} abs(_previous_{i})) AS _moves_{i}",
            f"min(if({total_col} IS NULL, NULL, {sort_key})) AS _extreme_{i}",
        ]
        output_cols += [
            expr(f"_moves_{i} AS {name(f'months_{direction.trend}_perf_{measure}')}"),
            month_label(f"_extreme_{i}.month").alias(extreme_col),
            expr(
                f"cast(_extreme_{i}.total AS {MONEY_TOTAL_TYPE}) AS {name(extreme_col + '_value')}"
            ),
        ]
    return (
        monthly_totals.groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .select(*keys, *output_cols)
    )


def add_rolling_change(
    monthly_totals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add each measure's change and six-month trend. Expects one row per group and ``month``.

    ``<measure>_previous`` is the previous row's total and ``<measure>_change`` is the percent
    change from it, or null if that total is zero. ``<measure>_6m_change`` is the mean change over
    the last six rows. A row with a null month sorts last, so it does not affect other rows, and
    its trend is null.
    """
    window_sql = _monthly_window_sql(keys)
    rolling_window_sql = f"{window_sql} ROWS {TREND_MONTHS - 1} PRECEDING"
    lag_cols, change_cols, trend_cols = {}, {}, {}
    for measure in measures:
        current = name(measure)
        previous = name(f"{measure}_previous")
        lag_cols[f"{measure}_previous"] = expr(f"lag({current}) OVER ({window_sql})")
        change_cols[f"{measure}_change"] = zero_if_negligible(
            f"try_divide(double({current} - {previous}), double({previous})) * 100"
        )
        trend_cols[measure + TREND_SUFFIX] = expr(
            f"avg({name(f'{measure}_change')}) OVER ({rolling_window_sql})"
        )
    masked_trend_cols = {
        column: zero_if_negligible(f"if(month IS NULL, NULL, {name(column)})")
        for column in trend_cols
    }
    with_changes = monthly_totals.withColumns(lag_cols).withColumns(change_cols)
    return with_changes.withColumns(trend_cols).withColumns(masked_trend_cols)


def rolling_change(
    lines: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    date_col: str = "invoice_date",
) -> DataFrame:
    """Unpivot :func:`add_rolling_change` to one row per group, ``metric`` and ``year_month``."""
    monthly_changes = add_rolling_change(
        monthly_sums(lines, keys, measures, date_col), keys, measures
    )
    suffixes = {
        "prev_month_cost": "_previous",
        "mom_change": "_change",
        "change_6m": TREND_SUFFIX,
    }
    labelled = monthly_changes.withColumn("year_month", year_month("month"))
    return unpivot_metrics(
        labelled, [*keys, "year_month"], measures, suffixes
    ).selectExpr(
        *map(name, keys), "metric", "year_month", "value AS month_cost", *suffixes
    )


def _monthly_window_sql(keys: Sequence[str]) -> str:
    return f"PARTITION BY {names(keys)} ORDER BY month NULLS LAST"
