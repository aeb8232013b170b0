"""Reports that profile accounts and prioritise them for investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginscope.columns import ACCOUNT_KEYS
from marginscope.jobs.root_cause import (
    prioritise_customers,
    investigate,
    build_main_account_histories,
)
from marginscope.operators import accounts, priority
from marginscope.plans.common import invoice_lines, order_lines
from marginscope.sources.scratch import stage


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, revenue, tier costs and their rates per account."""
    return accounts.profile_accounts(order_lines(spark, data_dir))


def monthly_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, transactions, revenue, costs and their rates per account and month."""
    return accounts.profile_account_months(order_lines(spark, data_dir))


def main_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the profile with the highest quantity for each customer, commodity and category."""
    return accounts.select_primary_accounts(account_profile(spark, data_dir))


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main account's mean deviation from its category's monthly rates."""
    histories = build_main_account_histories(order_lines(spark, data_dir))
    return accounts.add_peer_deviations(
        histories.select(*ACCOUNT_KEYS, "months"), histories
    )


def priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each non-outlier account against its category, in all three modes."""
    candidates = priority.find_candidates(stage(main_accounts(spark, data_dir)))
    scored = priority.score_candidates(candidates.typical, apart=["mode"])
    return scored.select("mode", *priority.CASE, *priority.SCORE_COLUMNS)


def extreme_cost_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-cost outlier accounts in all modes. They are not scored but still need review."""
    return priority.find_candidates(stage(main_accounts(spark, data_dir))).extreme


def priority_cases_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-priority accounts to investigate for returns."""
    return investigate(order_lines(spark, data_dir), "return").cases


def priority_cases_tier_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-priority accounts to investigate for tier 2 costs."""
    return investigate(order_lines(spark, data_dir), "tier2costs").cases


def priority_cases_cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-priority accounts to investigate for cost to serve."""
    return investigate(order_lines(spark, data_dir), "costtoserve").cases


def company_wide_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each invoiced customer's cost to serve company-wide and assign a priority."""
    return prioritise_customers(invoice_lines(spark, data_dir))
