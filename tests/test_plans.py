"""Tests that physical plans prune scans, limit shuffles and avoid unscalable operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from marginscope.jobs.invoice_reports import InvoiceReports
from marginscope.metrics import METRICS
from marginscope.operators import facts
from marginscope.operators.breaches import BreachSide
from marginscope.operators.cleaning import filter_trailing_months
from marginscope.plans import (
    accounts,
    distributions,
    invoices,
    orders,
    quality,
    reporting,
    watchlists,
)
from marginscope.plans.common import invoice_lines, order_lines
from marginscope.session import SMALL_GROUP_ROWS
from tests.comparison import physical_plan

# SinglePartition is allowed only after a partial aggregate reduces each partition to one row.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
    r"|SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
)


@pytest.fixture
def plans_behind(monkeypatch, configure):
    """Return a function that captures the physical plans involved in building a DataFrame.

    Each action's plan is prefixed with its method name. The result's own plan comes last.
    """
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []

    def spy_on(cls, method, get_df=lambda df: df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            plans.append(f"{method}\n{physical_plan(get_df(self))}")
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    def capture_plans(build) -> list[str]:
        plans.clear()
        result = build()
        return [*plans, physical_plan(result)]

    for method in ("checkpoint", "collect", "count", "isEmpty"):
        spy_on(DataFrame, method)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return capture_plans


def count_file_scans(plans: list[str], pattern: str) -> int:
    return len(re.findall(f"FileScan .*{pattern}", "\n".join(plans)))


def test_date_filters_are_pushed_down(spark, tiny_dir):
    trailing_df = filter_trailing_months(invoice_lines(spark, tiny_dir))
    periods_df = facts.with_time_periods(order_lines(spark, tiny_dir))
    for df in (trailing_df, periods_df):
        plan = physical_plan(df, "formatted")
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(invoice_date,", plan)


def test_scan_prunes_unused_columns(spark, tiny_dir):
    plan = physical_plan(orders.customer_spend_bands(spark, tiny_dir), "formatted")
    assert (
        "ReadSchema: struct<bill_to_customer_id:bigint,net_revenue:decimal(18,2)>"
        in plan
    )


def test_more_metrics_add_no_scans_joins_or_shuffles(spark, tiny_dir, plans_behind):
    def count_operators(metrics):
        lines = invoice_lines(spark, tiny_dir)
        plans = "\n".join(
            plans_behind(InvoiceReports(lines, metrics=metrics).benchmarks)
        )
        assert not UNSCALABLE_PLAN_PATTERN.search(plans)
        return [plans.count(operator) for operator in ("FileScan", "Join", "Exchange")]

    assert count_operators(METRICS) == count_operators(METRICS[:2])


@pytest.mark.parametrize("small_group_rows, passes", [("20000", 4), ("10", 6)])
def test_segments_scan_source_four_times_without_extra_size_or_quarter_scans(
    spark, tiny_dir, plans_behind, configure, small_group_rows, passes
):
    configure({SMALL_GROUP_ROWS: small_group_rows})
    plans = plans_behind(lambda: reporting.bad_outlier_segments(spark, tiny_dir))
    assert count_file_scans(plans, "invoice_lines.parquet") == 4
    assert count_file_scans(plans, "staged-.*cohort:string") == passes
    checkpoints = [plan for plan in plans if plan.startswith("checkpoint")]
    assert all("Aggregate" in plan for plan in checkpoints)


def test_metrics_aggregate_on_numeric_keys_and_cast_amounts_once(
    spark, tiny_dir, plans_behind
):
    reports = InvoiceReports(invoice_lines(spark, tiny_dir), metrics=METRICS[:3])
    plans = plans_behind(
        lambda: reports.breach_counts(reports.benchmarks(), BreachSide.BELOW)
    )
    plan_text = "\n".join(plans)
    assert re.search(r"ReadSchema: struct<metric:int,order_type:bigint,", plan_text)
    assert re.search(
        r"HashAggregate\(keys=\[cohort#\d+L, order_type#\d+L, metric#", plan_text
    )
    (breach_count_plan,) = (plan for plan in plans if "cost_to_serve_benchmark" in plan)
    assert (
        len(re.findall(r"cast\(cost_to_serve#\d+ as double\)", breach_count_plan)) == 1
    )


def test_foreign_key_checks_share_one_scan(spark, tiny_dir, plans_behind):
    plans = plans_behind(lambda: quality.check_foreign_keys(spark, tiny_dir))
    row_count_scans = count_file_scans(
        plans, r"order_lines.parquet.*ReadSchema: struct<>"
    )
    assert (
        count_file_scans(plans, "order_lines.parquet") - row_count_scans,
        row_count_scans,
    ) == (1, 1)


def test_sales_metrics_shuffle_each_line_once_before_deriving_ratios(spark, tiny_dir):
    plan = physical_plan(InvoiceReports(invoice_lines(spark, tiny_dir)).sales_metrics())
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert (
        "Generate" in post_shuffle
        and "Generate" not in pre_shuffle
        and "_per_lb" not in pre_shuffle
    )


def test_priority_cases_scan_source_once_and_limit_materialization(
    spark, sample_dir, plans_behind
):
    plans = plans_behind(lambda: accounts.priority_cases_returns(spark, sample_dir))
    assert count_file_scans(plans, "order_lines.parquet") == 1
    assert sum(plan.startswith(("checkpoint", "parquet")) for plan in plans) <= 6


@pytest.mark.parametrize(
    "report, scans, shuffles",
    [
        (distributions.attach_cohort_limits, 1, 0),
        (invoices.worsening_months, 1, 2),
        (orders.fact_rollup, 1, 2),
        (orders.price_override_leakage, 2, 3),
    ],
)
def test_reports_have_expected_scan_and_shuffle_counts(
    spark, tiny_dir, report, scans, shuffles
):
    plan = physical_plan(report(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir):
    plan = physical_plan(accounts.main_accounts(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "report",
    [
        invoices.group_stats,
        invoices.customer_profit_curve,
        distributions.trim_global_iqr,
        accounts.priority_cases_returns,
        orders.return_reason_mix,
        orders.commodity_tree_rollup,
        watchlists.watchlist_alerts,
    ],
)
def test_reports_avoid_unscalable_operators(spark, tiny_dir, plans_behind, report):
    for plan in plans_behind(lambda: report(spark, tiny_dir)):
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)
