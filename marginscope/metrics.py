"""The metric catalogue: eight measures, each in dollars, per sales dollar and per pound.

Costs are negative amounts, so a higher value is better for every metric.
"""

from __future__ import annotations

BASE_METRICS = (
    "cost_to_serve",
    "tier_2",
    "tier_3",
    "tier_2_3",
    "enterprise_profit",
    "interplant_logistics",
    "plant_ops",
    "net_revenue",
)

# Derived measures that are not on the invoice line, mapped to the allocation columns they sum.
COMPOSITE_COSTS = {
    "tier_2_3": ("tier_2", "tier_3"),
    "interplant_logistics": ("interplant_freight", "interplant_handling"),
    "plant_ops": (
        "ops_non_value",
        "ops_filling",
        "ops_production",
        "ops_receiving",
        "ops_testing",
    ),
}

SALES = "net_revenue"
POUNDS = "order_qty_lbs"

PCT_SALES = "_pct_sales"
PER_LB = "_per_lb"

# Maps each metric name suffix to the cost format shown in reports.
COST_FORMATS = {"": "Actual $", PCT_SALES: "% Sales", PER_LB: "$/lb"}


def expand_metrics(*base_metrics: str) -> tuple[str, ...]:
    """Return the given measures' metric names in every format, except revenue as % of sales."""
    names = (base + suffix for base in base_metrics for suffix in COST_FORMATS)
    return tuple(name for name in names if name != SALES + PCT_SALES)


METRICS = expand_metrics(*BASE_METRICS)
PCT_SALES_METRICS = tuple(metric for metric in METRICS if metric.endswith(PCT_SALES))
PER_LB_METRICS = tuple(metric for metric in METRICS if metric.endswith(PER_LB))


def base_of(metric: str) -> str:
    """Return a metric's base measure, e.g. ``tier_2`` for ``tier_2_per_lb``."""
    return metric.removesuffix(PCT_SALES).removesuffix(PER_LB)


def get_cost_format(metric: str) -> str:
    """Return a metric's cost format, e.g. ``$/lb`` for ``tier_2_per_lb``."""
    return COST_FORMATS[metric[len(base_of(metric)) :]]


def is_ratio(metric: str) -> bool:
    """Return whether the metric is a ratio, and therefore non-additive."""
    return base_of(metric) != metric


def required_amounts(*metrics: str) -> tuple[str, ...]:
    """Return the measures and denominators the given metrics need (nine for all 23 metrics)."""
    amounts = []
    for metric in metrics:
        amounts.append(base_of(metric))
        if is_ratio(metric):
            amounts.append(POUNDS if metric.endswith(PER_LB) else SALES)
    return tuple(dict.fromkeys(amounts))


def required_columns(*metrics: str) -> tuple[str, ...]:
    """Return the invoice columns needed to compute the given metrics."""
    column_groups = (
        COMPOSITE_COSTS.get(amount, [amount]) for amount in required_amounts(*metrics)
    )
    return tuple(
        dict.fromkeys(column for columns in column_groups for column in columns)
    )
