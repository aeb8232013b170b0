"""Root-cause analysis tables: priority accounts and the fact tables used to investigate them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marginscope.columns import CUSTOMER_ID
from marginscope.functions.aggregates import sum_columns
from marginscope.functions.labels import sales_account_type, spend_band
from marginscope.functions.numeric import percent
from marginscope.operators import accounts, facts, priority
from marginscope.operators.joins import null_safe_join, join_lookup
from marginscope.operators.return_reasons import top_return_reason
from marginscope.sources.files import read_parquet, write_parquet
from marginscope.sources.scratch import stage
from marginscope.sources.warehouse import Warehouse, as_warehouse

CUSTOMER_TABLE = "t_customer"
PRODUCT_TABLE = "t_product"

CUSTOMER_ATTRIBUTES = (
    "bill_to_customer_name",
    "customer_segment",
    "market_category",
    "customer_size",
    "customer_city",
    "customer_state",
)

# Columns summed per period. PERIOD_SHARES are also reported as a percentage of revenue.
PERIOD_AMOUNTS = (
    "order_quantity",
    "net_revenue",
    "gross_profit",
    "price_override_cost",
)
PERIOD_SHARES = (
    "cogs",
    "tier_1_cost",
    "cost_to_serve",
    "returns_cost",
    "enterprise_profit",
    "net_enterprise_profit",
)

BRANCH_AMOUNTS = (
    "net_revenue",
    "cost_to_serve",
    "returns_cost",
    "price_override_cost",
    "net_enterprise_profit",
)


class Investigation(NamedTuple):
    """Priority accounts to investigate, and the cost outliers excluded from scoring."""

    cases: DataFrame
    extreme: DataFrame


def investigate(lines: DataFrame, mode: str) -> Investigation:
    """Find the priority accounts for ``mode``: ``return``, ``tier2costs`` or ``costtoserve``."""
    priority.get_mode(mode)
    histories = build_main_account_histories(lines)
    candidates = priority.find_candidates(histories, [mode])
    return Investigation(
        priority.select_cases(candidates.typical, histories, mode), candidates.extreme
    )


def build_main_account_histories(lines: DataFrame) -> DataFrame:
    """Stage the primary accounts with their monthly subtotals, in one pass over the lines."""
    return stage(
        accounts.select_primary_accounts(accounts.profile_accounts_with_history(lines))
    )


def prioritise_customers(
    invoice_lines: DataFrame, peer_keys: Sequence[str] = ()
) -> DataFrame:
    """Score each invoiced customer's cost to serve and tag its investigation priority.

    Customers are aggregated and compared within ``peer_keys``, or company-wide if none are given.
    Customers with a null cost or revenue below the minimum are excluded.
    """
    keys = list(dict.fromkeys([*peer_keys, "l3_customer"]))
    totals = invoice_lines.groupBy(*keys).agg(
        *sum_columns("net_revenue", "cost_to_serve")
    )
    eligible = totals.where(
        f"net_revenue >= {priority.MIN_REVENUE} AND cost_to_serve IS NOT NULL"
    )
    rate = F.abs(percent("cost_to_serve", "net_revenue")).alias("rate")
    costs = eligible.select(
        *keys, "net_revenue", rate, expr("double(-cost_to_serve) AS cost")
    )
    return priority.tag_priorities(stage(costs), peer_keys)


def publish_customer_table(
    lines: DataFrame, customers: DataFrame, target: Warehouse | str
) -> DataFrame:
    """Overwrite the customer table with :func:`build_customer_facts` and read it back."""
    return _publish(build_customer_facts(lines, customers), target, CUSTOMER_TABLE)


def publish_product_table(
    lines: DataFrame,
    products: DataFrame,
    commodities: DataFrame,
    branches: DataFrame,
    target: Warehouse | str,
) -> DataFrame:
    """Overwrite the product table with :func:`build_product_facts` and read it back."""
    return _publish(
        build_product_facts(lines, products, commodities, branches),
        target,
        PRODUCT_TABLE,
    )


def export_customer_periods(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with :func:`customer_periods` and read it back."""
    return _export(customer_periods(lines), path)


def export_branch_periods(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with :func:`branch_periods` and read it back."""
    return _export(branch_periods(lines), path)


def build_customer_facts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return master data, spend band, top return reason and all measures per ordering customer."""
    count_columns = list(facts.ACTIVITY_COUNTS)
    joined = measures = facts.roll_up_facts(lines, [CUSTOMER_ID])
    for right_df in (
        lines.groupBy(CUSTOMER_ID).agg(*facts.activity_counts(*count_columns)),
        top_return_reason(lines, [CUSTOMER_ID]),
        customers.select(CUSTOMER_ID, *CUSTOMER_ATTRIBUTES),
    ):
        joined = null_safe_join(joined, right_df, [CUSTOMER_ID])
    return joined.select(
        CUSTOMER_ID,
        *CUSTOMER_ATTRIBUTES,
        spend_band().alias("net_customer_spend"),
        "top_return_reason",
        *count_columns,
        *measures.drop(CUSTOMER_ID).columns,
    )


def build_product_facts(
    lines: DataFrame, products: DataFrame, commodities: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return names, counts and all measures per product, sales region and account type."""
    keys = ["product_id", "price_branch_region_id", "sales_account_type"]
    count_columns = ["order_count", "return_order_count"]
    regions = branches.select("price_branch_id", "price_branch_region_id")
    lines = join_lookup(lines, regions, ["price_branch_id"])
    lines = lines.withColumn("sales_account_type", sales_account_type())

    measures = facts.roll_up_facts(lines, keys)
    joined = null_safe_join(
        measures, lines.groupBy(*keys).agg(*facts.activity_counts(*count_columns)), keys
    )
    product_lookup = products.select(
        "product_id", "product_name", "commodity_code"
    ).join(
        commodities.select("commodity_code", "commodity_description"),
        "commodity_code",
        "left",
    )
    return joined.join(product_lookup, "product_id", "left").select(
        *keys,
        "product_name",
        "commodity_code",
        "commodity_description",
        *count_columns,
        *measures.drop(*keys).columns,
    )


def customer_periods(lines: DataFrame) -> DataFrame:
    """Sum revenue, costs and profit per customer and trailing period, with percentages of revenue."""
    per_period = facts.with_time_periods(lines).groupBy(CUSTOMER_ID, "time_period")
    pct_columns = {
        f"{amount}_pct": percent(amount, "net_revenue") for amount in PERIOD_SHARES
    }
    return per_period.agg(*sum_columns(*PERIOD_AMOUNTS, *PERIOD_SHARES)).withColumns(
        pct_columns
    )


def branch_periods(lines: DataFrame) -> DataFrame:
    """Aggregate branch activity and costs per trailing period.

    Each branch is broken down by product category, customer, account type and channel.
    """
    grouped = facts.with_time_periods(lines).groupBy(
        "price_branch_id",
        "product_category",
        CUSTOMER_ID,
        sales_account_type().alias("sales_account_type"),
        "order_channel",
        "time_period",
    )
    return grouped.agg(
        expr("count(*) AS line_count"),
        expr("count_if(is_return = 1) AS return_lines"),
        expr("count_if(is_price_override = 1) AS override_lines"),
        *facts.activity_counts("order_count", "sku_count"),
        *sum_columns(*BRANCH_AMOUNTS),
    )


def _publish(df: DataFrame, target: Warehouse | str, table: str) -> DataFrame:
    warehouse = as_warehouse(df.sparkSession, target)
    warehouse.overwrite(table, df)
    return warehouse.read(table)


def _export(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path, "overwrite")
    return read_parquet(df.sparkSession, path)
