"""Customer similarity, clustering, cost and return risk models for order and invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginscope.jobs import backtests
from marginscope.models import costs, similarity
from marginscope.models.peer_groups import PeerGroups, category_revenue
from marginscope.plans.common import invoice_lines, order_lines
from marginscope.sources.files import read_table
from marginscope.sources.scratch import new_scratch_path


def product_mix_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbours by commodity revenue mix."""
    return similarity.neighbours_by_product_mix(order_lines(spark, data_dir))


def customer_similarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbours using nine weighted similarity scores."""
    branches = read_table(spark, data_dir, "price_branches")
    return similarity.find_similar_customers(order_lines(spark, data_dir), branches)


def customer_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six peer clusters and assign each customer to one using the saved centroids."""
    revenue = category_revenue(order_lines(spark, data_dir))
    model_path = new_scratch_path(spark, "peer-groups")
    PeerGroups.learn(revenue).save(model_path)
    return PeerGroups.load(spark, model_path).assign(revenue)


def expected_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the tier 2 cost model on the latest quarter's lines, training on earlier ones."""
    model_path = new_scratch_path(spark, "cost-model")
    predictions, _ = backtests.backtest_costs(
        invoice_lines(spark, data_dir), model_path
    )
    return predictions.select(
        "invoice_line_id",
        "invoice_date",
        "order_qty_lbs",
        "tier_2",
        "expected_tier_2",
        "excess_cost",
    )


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return risk for the latest six months of order lines, training on earlier ones."""
    model_path = new_scratch_path(spark, "return-model")
    predictions, _ = backtests.backtest_returns(
        order_lines(spark, data_dir), model_path
    )
    return predictions.select(
        "ledger_id",
        "order_line",
        "bill_to_customer_id",
        "commodity_code",
        "is_return",
        "return_probability",
    )


def fixed_variable_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tier 2 cost as a fixed cost per line plus a rate per pound, by warehouse and distance."""
    keys = ["fulfillment_warehouse", "product_distance"]
    return costs.fit_fixed_and_variable_costs(invoice_lines(spark, data_dir), keys)
