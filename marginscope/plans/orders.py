"""Counts, roll-ups and trends of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginscope.columns import CUSTOMER_ID
from marginscope.functions.aggregates import sum_columns
from marginscope.functions.labels import sales_account_type, spend_band
from marginscope.jobs import root_cause
from marginscope.operators import facts, return_reasons, rfm
from marginscope.operators.hierarchy import roll_up_tree
from marginscope.operators.pricing import overrides_by_version
from marginscope.operators.summaries import estimate_distinct
from marginscope.operators.trends import rolling_change
from marginscope.plans.common import order_lines
from marginscope.sources.files import read_table
from marginscope.sources.scratch import new_scratch_path

_LINE_KEY = ("ledger_id", "order_line")


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) and assign a segment."""
    measures = rfm.rfm_measures(
        order_lines(spark, data_dir), [CUSTOMER_ID], amount="net_revenue"
    )
    score_columns = ("r_score", "f_score", "rf_score", "rf_segment")
    return rfm.score_segments(measures).select(*measures.columns, *score_columns)


def customer_spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net revenue per customer and assign a spend band."""
    totals = (
        order_lines(spark, data_dir)
        .groupBy(CUSTOMER_ID)
        .agg(*sum_columns("net_revenue"))
    )
    return totals.withColumn("net_customer_spend", spend_band())


def rolling_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly change and six-month trend of three costs per customer and category."""
    lines = order_lines(spark, data_dir)
    return rolling_change(
        lines, [CUSTOMER_ID, "product_category"], facts.TREND_MEASURES
    )


def return_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each return reason's share of returned quantity per customer."""
    return return_reasons.reason_shares(order_lines(spark, data_dir), [CUSTOMER_ID])


def return_reason_mix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot return reason shares to one row per customer and one column per reason."""
    return return_reasons.reason_shares_wide(
        order_lines(spark, data_dir), [CUSTOMER_ID]
    )


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with order, SKU and return counts for its commodity and account type."""
    lines = order_lines(spark, data_dir).withColumn(
        "sales_account_type", sales_account_type()
    )
    keys = ["product_category", "commodity_code", "sales_account_type"]
    count_columns = ["order_count", "sku_count", "return_order_count"]
    return facts.with_activity_counts(
        lines, keys, count_columns, keep=[*_LINE_KEY, "product_id", *keys]
    )


def customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its customer's order, SKU, commodity and return counts."""
    lines = order_lines(spark, data_dir)
    passthrough_columns = [*_LINE_KEY, CUSTOMER_ID, "product_id"]
    return facts.with_activity_counts(
        lines, [CUSTOMER_ID], list(facts.ACTIVITY_COUNTS), passthrough_columns
    )


def customer_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with order and return counts for its customer and commodity."""
    keys = [CUSTOMER_ID, "commodity_code", "product_category"]
    count_columns = ["order_count", "return_order_count"]
    return facts.with_activity_counts(
        order_lines(spark, data_dir), keys, count_columns, [*_LINE_KEY, *keys]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per category, by month and overall."""
    columns_by_alias = {
        "order_count": "ledger_id",
        "customer_count": CUSTOMER_ID,
        "sku_count": "product_id",
    }
    return estimate_distinct(
        order_lines(spark, data_dir), ["product_category"], columns_by_alias
    )


def fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by branch, customer and commodity.

    Computes the 28 pricing, quantity, cost, profit and trend measures.
    """
    keys = ["price_branch_id", CUSTOMER_ID, "commodity_code"]
    return facts.roll_up_facts(order_lines(spark, data_dir), keys)


def customer_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer fact table for root-cause analysis."""
    customers = read_table(spark, data_dir, "bill_to_accounts")
    lines = order_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "warehouse")
    return root_cause.publish_customer_table(lines, customers, output_path)


def product_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product fact table for root-cause analysis, by sales region and account type."""
    master_names = ("product_catalog", "commodity_codes", "price_branches")
    master_tables = (read_table(spark, data_dir, name) for name in master_names)
    lines = order_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "warehouse")
    return root_cause.publish_product_table(lines, *master_tables, output_path)


def customer_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each customer's totals for the last 3, 6 and 12 months and the year to date."""
    output_path = new_scratch_path(spark, "customer-periods")
    return root_cause.export_customer_periods(order_lines(spark, data_dir), output_path)


def branch_period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each branch's activity for the last 3, 6 and 12 months and the year to date."""
    output_path = new_scratch_path(spark, "branch-periods")
    return root_cause.export_branch_periods(order_lines(spark, data_dir), output_path)


def price_override_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and cost of price overrides per price rule version."""
    price_matrix = read_table(spark, data_dir, "price_matrix")
    return overrides_by_version(order_lines(spark, data_dir), price_matrix)


def commodity_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue, cost to serve and returns cost over each commodity code and its descendants."""
    hierarchy = read_table(spark, data_dir, "commodity_codes")
    amount_columns = ["net_revenue", "cost_to_serve", "returns_cost"]
    return roll_up_tree(order_lines(spark, data_dir), hierarchy, amount_columns)
