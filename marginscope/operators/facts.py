"""Aggregate order lines into the counts and measures of the root-cause tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, when

from marginscope.functions.aggregates import sum_columns, sum_total_columns
from marginscope.functions.dates import month_start, subtract_months
from marginscope.functions.numeric import zero_if_negligible
from marginscope.operators.cleaning import latest_date, on_or_after
from marginscope.operators.joins import join_lookup
from marginscope.operators.trends import TREND_SUFFIX, add_rolling_change

# A group without returns has a null return_order_count, which reports show as a blank.
ACTIVITY_COUNTS = {
    "order_count": "count(DISTINCT ledger_id)",
    "sku_count": "count(DISTINCT product_id)",
    "commodity_count": "count(DISTINCT commodity_code)",
    "return_order_count": "nullif(count(DISTINCT if(is_return = 1, ledger_id, NULL)), 0)",
}

# Roll-up measures by aggregation type: min/max (with source column), mean, sum and trend.
EXTREME_MEASURES = {
    "min_pricing_pct": ("min", "pricing_pct"),
    "max_pricing_pct": ("max", "pricing_pct"),
    "total_order_quantity": ("min", "total_order_quantity"),
}
MEAN_MEASURES = ("actual_pricing", "system_pricing")
SUM_MEASURES = (
    "weighted_pricing_pct",
    "order_quantity",
    "return_quantity",
    "returns_cost",
    "cogs",
    "return_sales",
    "price_override_cost",
    "tier_1_cost",
    "tier_2_cost",
    "tier_3_cost",
    "tier_4_cost",
    "cost_to_serve",
    "tier_1_cost_less_cogs",
    "return_handling_labor_cost",
    "return_freight_cost",
    "order_handling_cost",
    "net_enterprise_profit",
    "enterprise_profit",
    "gross_profit",
    "net_revenue",
)
TREND_MEASURES = ("returns_cost", "tier_2_cost", "cost_to_serve")

TRAILING_PERIODS = {"L3": 3, "L6": 6, "L12": 12}


def activity_counts(*counts: str) -> list[Column]:
    """Return aggregate expressions for the named :data:`ACTIVITY_COUNTS`.

    Spark deduplicates by group and value before counting, which spreads a hot key across tasks.
    """
    return [expr(f"{ACTIVITY_COUNTS[count]} AS {count}") for count in counts]


def with_activity_counts(
    lines: DataFrame,
    keys: Sequence[str],
    counts: Sequence[str],
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each line's ``keep`` columns, which must include ``keys``, with its group's counts."""
    return join_lookup(
        lines.select(*keep), lines.groupBy(*keys).agg(*activity_counts(*counts)), keys
    )


def roll_up_facts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group with 28 pricing, quantity, cost, profit and trend measures.

    A trend is the mean of each month's six-month change, weighted by line count. Every measure
    can be derived from monthly subtotals, so the lines are scanned once and never joined.
    """
    monthly_totals = lines.groupBy(
        *keys, month_start("invoice_date").alias("month")
    ).agg(
        expr("count(*) AS line_count"),
        *(
            expr(f"{agg_fn}({source}) AS {m}")
            for m, (agg_fn, source) in EXTREME_MEASURES.items()
        ),
        *(expr(f"count({m}) AS {m}_count") for m in MEAN_MEASURES),
        *sum_columns(*MEAN_MEASURES, *SUM_MEASURES),
    )
    trends = [measure + TREND_SUFFIX for measure in TREND_MEASURES]
    return (
        add_rolling_change(monthly_totals, keys, TREND_MEASURES)
        .groupBy(*keys)
        .agg(
            *(
                expr(f"{agg_fn}({m}) AS {m}")
                for m, (agg_fn, _) in EXTREME_MEASURES.items()
            ),
            *(_mean_from_totals(m, total=m, count=f"{m}_count") for m in MEAN_MEASURES),
            *sum_total_columns(*SUM_MEASURES),
            *(
                _mean_from_totals(
                    t, f"{t} * line_count", f"if({t} IS NULL, 0, line_count)"
                )
                for t in trends
            ),
        )
    )


def with_time_periods(lines: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Explode each line into one row per ``time_period`` it falls in: L3, L6, L12 and YTD.

    The periods end at the table's latest date. Older lines are filtered out at the scan.
    """
    # If there are no dates, every comparison is null, so the fallback end date matches no rows.
    end_date = latest_date(lines, date_col) or dt.date.max
    starts = {
        period: subtract_months(end_date, months)
        for period, months in TRAILING_PERIODS.items()
    }
    starts["YTD"] = end_date.replace(month=1, day=1)
    periods = array(
        *(when(on_or_after(lines, date_col, start), p) for p, start in starts.items())
    )
    recent = lines.where(on_or_after(lines, date_col, min(starts.values())))
    return recent.withColumn("time_period", explode(periods)).where(
        "time_period IS NOT NULL"
    )


def _mean_from_totals(measure: str, total: str, count: str) -> Column:
    return zero_if_negligible(f"try_divide(double(sum({total})), sum({count}))").alias(
        measure
    )
