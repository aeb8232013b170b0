"""Business labels derived from codes and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, regexp_replace, when

from marginscope.functions.sqltext import name, text
from marginscope.metrics import COST_FORMATS, PCT_SALES, PER_LB

# Report labels for indicator values 1 and 0, in that order.
INDICATOR_LABELS = {
    "kosher_indicator": ("Kosher", "Non - Kosher"),
    "organic_indicator": ("Organic", "Non - Organic"),
    "gmo_indicator": ("Non - GMO", "GMO"),
    "lactose_indicator": ("Lactose - Free", "Contains Lactose"),
}


def flag_label(flag_col: str, true_label: str, false_label: str) -> Column:
    """Map a 1/0 flag to its label. Any other value, including null, maps to ``Other``."""
    return expr(
        f"CASE {name(flag_col)} WHEN 1 THEN {text(true_label)} WHEN 0 THEN {text(false_label)}"
        " ELSE 'Other' END"
    )


def cohort_key(
    channel_col: str = "distribution_channel", product_col: str = "product_type"
) -> Column:
    """Build a line's cohort key, ``channel | product type``, skipping null components."""
    return concat_ws(" | ", channel_col, product_col)


def cost_metric(metric_col: str = "metric") -> Column:
    """Extract the base measure from a metric name column: ``tier_2`` for ``tier_2_per_lb``."""
    return regexp_replace(metric_col, f"({PCT_SALES}|{PER_LB})$", "")


def cost_format(metric_col: str = "metric") -> Column:
    """Derive the cost format from a metric name column: ``$/lb`` for ``tier_2_per_lb``."""
    column = col(metric_col)
    return (
        when(column.endswith(PCT_SALES), COST_FORMATS[PCT_SALES])
        .when(column.endswith(PER_LB), COST_FORMATS[PER_LB])
        .when(column.isNotNull(), COST_FORMATS[""])
    )


def spend_band(revenue_col: str = "net_revenue") -> Column:
    """Return the spend band for a customer's total revenue, or null if the total is null."""
    total = col(revenue_col)
    return (
        when(total <= 500_000, "$0-$500k")
        .when(total < 1_000_000, "$501k-$999k")
        .when(total <= 2_500_000, "$1M-$2.5M")
        .when(total > 2_500_000, ">$2.5M")
    )


def sales_account_type(
    sales_rep_col: str = "outside_sales_id",
    when_present: str = "Inside Sales",
    when_absent: str = "Outside Sales",
) -> Column:
    """Derive an order line's account type from whether it has a field sales representative.

    The default labels look swapped, but they match the existing reports.
    """
    return when(col(sales_rep_col).isNotNull(), when_present).otherwise(when_absent)
