"""Account profiles: returns, revenue, costs and deviations from peers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from marginscope.columns import ACCOUNT_KEYS, MONEY_TOTAL_TYPE
from marginscope.functions.aggregates import sum_columns, sum_total_columns
from marginscope.functions.dates import month_start
from marginscope.functions.numeric import zero_if_negligible, percent, percent_sql
from marginscope.operators.joins import join_lookup

# Maps each percentage rate to its numerator and denominator columns.
RATES = {
    "return_rate_pct": ("return_qty", "total_qty"),
    "return_transaction_pct": ("return_transactions", "transactions"),
    "cost_to_serve_pct": ("cost_to_serve", "net_revenue"),
    "tier_2_cost_pct": ("tier_2_cost", "net_revenue"),
}

_RATE_TERMS = tuple(dict.fromkeys(term for pair in RATES.values() for term in pair))
_OVERALL_RATES = ("return_rate_pct", "cost_to_serve_pct", "tier_2_cost_pct")

_AMOUNT_AGGS = {
    "return_qty": "sum(if(is_return = 1, order_quantity, 0))",
    "cost_of_return": "sum(if(is_return = 1, returns_cost, 0))",
    "net_revenue": "sum(net_revenue)",
    "tier_1_cost": "sum(tier_1_cost)",
    "tier_2_cost": "sum(tier_2_cost)",
    "cost_to_serve": "sum(cost_to_serve)",
}
_IMPLIED_COST_AGGS = {
    "implied_tier_2_cost": f"cast(sum(cost_to_serve) - sum(tier_1_cost) AS {MONEY_TOTAL_TYPE})"
}
_RETURN_COUNT_SQL = "count_if(is_return = 1)"
_SOLD_QUANTITY_SQL = "sum(if(is_return != 1, order_quantity, 0))"
_MONTHLY_AGGS = {
    "total_qty": "sum(order_quantity)",
    **_AMOUNT_AGGS,
    **_IMPLIED_COST_AGGS,
    "transactions": "count(order_line)",
    "return_transactions": "count(if(is_return = 1, order_line, NULL))",
}


def profile_accounts(lines: DataFrame) -> DataFrame:
    """Aggregate each account's full history into one row. ``total_qty`` excludes returns."""
    measures = _alias_measures(
        return_lines=_RETURN_COUNT_SQL,
        total_qty=_SOLD_QUANTITY_SQL,
        **_AMOUNT_AGGS,
        **_IMPLIED_COST_AGGS,
    )
    return _with_rates(lines.groupBy(*ACCOUNT_KEYS).agg(*measures), _OVERALL_RATES)


def profile_account_months(lines: DataFrame) -> DataFrame:
    """Aggregate lines by ``invoice_month`` and account. ``total_qty`` is net of returns.

    ``lines`` may be a streaming DataFrame.
    """
    return _with_rates(_aggregate_monthly(lines), RATES)


def profile_accounts_with_history(lines: DataFrame) -> DataFrame:
    """Compute :func:`profile_accounts` from monthly subtotals, retaining them as ``months``.

    Both levels share one scan and shuffle of the lines. The array has at most one entry per month.
    """
    monthly = _aggregate_monthly(
        lines, return_lines=_RETURN_COUNT_SQL, sold_qty=_SOLD_QUANTITY_SQL
    )
    history = (
        f"sort_array(collect_list(struct(invoice_month, {', '.join(_RATE_TERMS)})))"
    )
    totals = monthly.groupBy(*ACCOUNT_KEYS).agg(
        *sum_columns("return_lines"),
        *_alias_measures(total_qty=f"cast(sum(sold_qty) AS {MONEY_TOTAL_TYPE})"),
        *sum_total_columns(*_AMOUNT_AGGS),
        *_alias_measures(**_IMPLIED_COST_AGGS, months=history),
    )
    return _with_rates(totals, _OVERALL_RATES)


def select_primary_accounts(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by customer, commodity and category, keeping the highest quantity.

    A rename or a new price class splits an account's history into several profiles. Profiles
    without a known commodity are dropped.
    """
    window = Window.partitionBy(
        "bill_to_customer_id", "commodity_code", "product_category"
    )
    ordered_window = window.orderBy(
        desc("total_qty"),
        "customer_price_class",
        "customer_type",
        "bill_to_customer_name",
    )
    valid_profiles = profiles.where("commodity_code != 'UNKNOWN'")
    ranked = valid_profiles.withColumn("_place", row_number().over(ordered_window))
    return ranked.where("_place = 1").drop("_place")


def add_peer_deviations(
    accounts: DataFrame, peers: DataFrame, rates: Iterable[str] = tuple(RATES)
) -> DataFrame:
    """Replace ``months`` with ``avg_deviation_<rate>`` in ``accounts``, a subset of ``peers``.

    The deviation is the mean monthly difference between the account's rate and the pooled rate of
    all peers in its category. Comparing within each month controls for seasonality. Differences
    are summed chronologically so that identical histories give identical floating-point results,
    which percentile cutoffs rely on.
    """
    rates = list(rates)
    history = peers.selectExpr("product_category", "inline(months)")
    peer_totals = history.groupBy("product_category", "invoice_month").agg(
        *sum_columns(*_RATE_TERMS)
    )
    # Wrap the nullable month in a struct because map keys cannot be null.
    entry = f"struct(struct(invoice_month), struct({', '.join(rates)}))"
    rates_by_month = expr(f"map_from_entries(collect_list({entry})) AS _pooled")
    peer_rates = (
        _with_rates(peer_totals, rates).groupBy("product_category").agg(rates_by_month)
    )

    def build_mean_deviation(rate: str) -> Column:
        account_rate = percent_sql(*(f"month.{term}" for term in RATES[rate]))
        diff = f"{account_rate} - _pooled[named_struct('invoice_month', month.invoice_month)].{rate}"
        diffs = f"array_compact(transform(months, month -> {diff}))"
        return zero_if_negligible(
            f"try_divide(aggregate({diffs}, 0D, (sum, gap) -> sum + gap), size({diffs}))"
        )

    joined = join_lookup(accounts, peer_rates, ["product_category"], "inner")
    deviations = {f"avg_deviation_{rate}": build_mean_deviation(rate) for rate in rates}
    return joined.withColumns(deviations).drop("months", "_pooled")


def _aggregate_monthly(lines: DataFrame, **extra_aggs: str) -> DataFrame:
    month = month_start("invoice_date").alias("invoice_month")
    return lines.groupBy(month, *ACCOUNT_KEYS).agg(
        *_alias_measures(**_MONTHLY_AGGS, **extra_aggs)
    )


def _alias_measures(**measures: str) -> list[Column]:
    return [expr(f"{measure} AS {column}") for column, measure in measures.items()]


def _with_rates(totals: DataFrame, rates: Iterable[str]) -> DataFrame:
    return totals.withColumns({rate: percent(*RATES[rate]) for rate in rates})
