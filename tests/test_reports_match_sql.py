"""Check each report's schema and, where reference SQL exists, compare its rows with DuckDB."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marginscope.plans import (
    accounts,
    accounts_sql,
    distributions,
    distributions_sql,
    invoices,
    invoices_sql,
    models,
    models_sql,
    orders,
    orders_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
    watchlists,
    watchlists_sql,
)
from marginscope.plans.catalog import all_reports
from tests.comparison import assert_matches_sql, run_sql
from tests.datasets import LARGE_DATA_SETTINGS

_LAYOUT_SPECS = tomllib.loads(
    Path(__file__).with_name("report_layouts.toml").read_text()
)["layout"]
LAYOUTS = {
    report: layout["columns"]
    for layout in _LAYOUT_SPECS
    for report in layout["reports"]
}

SQL_BY_REPORT = {
    reporting.dimensions: reporting_sql.DIMENSIONS,
    reporting.sales_metrics: reporting_sql.SALES_METRICS,
    reporting.cohort_benchmarks: reporting_sql.COHORT_BENCHMARKS,
    reporting.breach_recency_frequency: reporting_sql.BREACH_RECENCY_FREQUENCY,
    reporting.bad_outlier_segments: reporting_sql.BAD_OUTLIER_SEGMENTS,
    reporting.good_outlier_segments: reporting_sql.GOOD_OUTLIER_SEGMENTS,
    reporting.full_refresh: reporting_sql.FULL_REFRESH,
    reporting.combination_scorecard: reporting_sql.COMBINATION_SCORECARD,
    reporting.savings_opportunity: reporting_sql.SAVINGS_OPPORTUNITY,
    reporting.benchmark_drift: reporting_sql.BENCHMARK_DRIFT,
    reporting.lane_cost_review: reporting_sql.LANE_COST_REVIEW,
    invoices.prepared_invoice_lines: invoices_sql.PREPARED_INVOICE_LINES,
    invoices.line_metrics: invoices_sql.LINE_METRICS,
    invoices.invoice_date_range: invoices_sql.INVOICE_DATE_RANGE,
    invoices.channel_counts: invoices_sql.CHANNEL_COUNTS,
    invoices.channel_conflicts: invoices_sql.CHANNEL_CONFLICTS,
    invoices.dominant_channel: invoices_sql.DOMINANT_CHANNEL,
    invoices.group_stats: invoices_sql.GROUP_STATS,
    invoices.group_stats_by_year: invoices_sql.GROUP_STATS_BY_YEAR,
    invoices.group_totals: invoices_sql.GROUP_TOTALS,
    invoices.group_totals_by_year: invoices_sql.GROUP_TOTALS_BY_YEAR,
    invoices.worsening_months: invoices_sql.WORSENING_MONTHS,
    invoices.improving_months: invoices_sql.IMPROVING_MONTHS,
    invoices.customer_profit_curve: invoices_sql.CUSTOMER_PROFIT_CURVE,
    distributions.trim_global_iqr: distributions_sql.TRIM_GLOBAL_IQR,
    distributions.trim_global_percentile: distributions_sql.TRIM_GLOBAL_PERCENTILE,
    distributions.trim_cohort_iqr: distributions_sql.TRIM_COHORT_IQR,
    distributions.trim_cohort_percentile: distributions_sql.TRIM_COHORT_PERCENTILE,
    distributions.weighted_cohort_values: distributions_sql.WEIGHTED_COHORT_VALUES,
    distributions.replicated_cohort_values: distributions_sql.REPLICATED_COHORT_VALUES,
    distributions.overall_quantile_grid: distributions_sql.OVERALL_QUANTILE_GRID,
    distributions.cohort_quantile_grid: distributions_sql.COHORT_QUANTILE_GRID,
    distributions.snap_to_grid_bad: distributions_sql.SNAP_TO_GRID_BAD,
    distributions.snap_to_grid_p90: distributions_sql.SNAP_TO_GRID_P90,
    distributions.attach_cohort_limits: distributions_sql.ATTACH_COHORT_LIMITS,
    distributions.limit_breaches_below: distributions_sql.LIMIT_BREACHES_BELOW,
    distributions.limit_breaches_above: distributions_sql.LIMIT_BREACHES_ABOVE,
    accounts.account_profile: accounts_sql.ACCOUNT_PROFILE,
    accounts.monthly_account_profile: accounts_sql.MONTHLY_ACCOUNT_PROFILE,
    accounts.main_accounts: accounts_sql.MAIN_ACCOUNTS,
    accounts.peer_deviation: accounts_sql.PEER_DEVIATION,
    accounts.priority_scores: accounts_sql.PRIORITY_SCORES,
    accounts.extreme_cost_accounts: accounts_sql.EXTREME_COST_ACCOUNTS,
    accounts.priority_cases_returns: accounts_sql.PRIORITY_CASES_RETURNS,
    accounts.priority_cases_tier_2: accounts_sql.PRIORITY_CASES_TIER_2,
    accounts.priority_cases_cost_to_serve: accounts_sql.PRIORITY_CASES_COST_TO_SERVE,
    accounts.company_wide_priority: accounts_sql.COMPANY_WIDE_PRIORITY,
    orders.customer_rfm_segments: orders_sql.CUSTOMER_RFM_SEGMENTS,
    orders.customer_spend_bands: orders_sql.CUSTOMER_SPEND_BANDS,
    orders.rolling_cost_change: orders_sql.ROLLING_COST_CHANGE,
    orders.return_reason_mix: orders_sql.RETURN_REASON_MIX,
    orders.product_counts: orders_sql.PRODUCT_COUNTS,
    orders.customer_counts: orders_sql.CUSTOMER_COUNTS,
    orders.customer_product_counts: orders_sql.CUSTOMER_PRODUCT_COUNTS,
    orders.fact_rollup: orders_sql.FACT_ROLLUP,
    orders.customer_fact_table: orders_sql.CUSTOMER_FACT_TABLE,
    orders.product_fact_table: orders_sql.PRODUCT_FACT_TABLE,
    orders.customer_period_totals: orders_sql.CUSTOMER_PERIOD_TOTALS,
    orders.branch_period_activity: orders_sql.BRANCH_PERIOD_ACTIVITY,
    orders.price_override_leakage: orders_sql.PRICE_OVERRIDE_LEAKAGE,
    orders.commodity_tree_rollup: orders_sql.COMMODITY_TREE_ROLLUP,
    watchlists.watchlist_csv_export: watchlists_sql.WATCHLIST_CSV_EXPORT,
    watchlists.watchlist_replace_by_owner: watchlists_sql.WATCHLIST_REPLACE_BY_OWNER,
    watchlists.watchlist_update_by_owner: watchlists_sql.WATCHLIST_UPDATE_BY_OWNER,
    watchlists.split_benchmark_key: watchlists_sql.SPLIT_BENCHMARK_KEY,
    watchlists.watchlist_alerts: watchlists_sql.WATCHLIST_ALERTS,
    streams.stream_invoice_landing: streams_sql.STREAM_INVOICE_LANDING,
    streams.stream_limit_alerts: streams_sql.STREAM_LIMIT_ALERTS,
    streams.stream_breach_counters: streams_sql.STREAM_BREACH_COUNTERS,
    streams.stream_monthly_account_profile: streams_sql.STREAM_MONTHLY_ACCOUNT_PROFILE,
    streams.stream_daily_quality: streams_sql.STREAM_DAILY_QUALITY,
    streams.stream_watchlist_uploads: streams_sql.STREAM_WATCHLIST_UPLOADS,
    models.fixed_variable_cost_fit: models_sql.FIXED_VARIABLE_COST_FIT,
}

# Each of these reports recomputes the benchmarks. For the edge-case dataset, a single refresh in
# test_reporting_jobs covers them all.
BENCHMARK_DEPENDENT_REPORTS = {
    reporting.cohort_benchmarks,
    reporting.breach_recency_frequency,
    reporting.bad_outlier_segments,
    reporting.good_outlier_segments,
    reporting.full_refresh,
    reporting.combination_scorecard,
    reporting.savings_opportunity,
    reporting.benchmark_drift,
    distributions.replicated_cohort_values,
    distributions.overall_quantile_grid,
    distributions.cohort_quantile_grid,
    distributions.snap_to_grid_bad,
    distributions.snap_to_grid_p90,
}

# Reports that eagerly compute statistics and use them to build the rest of their query plan.
STATS_DEPENDENT_REPORTS = [
    invoices.customer_profit_curve,
    distributions.limit_breaches_below,
    accounts.priority_cases_returns,
    accounts.company_wide_priority,
    orders.customer_rfm_segments,
    orders.return_reason_mix,
    orders.customer_period_totals,
    orders.commodity_tree_rollup,
    streams.stream_invoice_landing,
    streams.stream_limit_alerts,
]


def parametrize_reports(reports):
    return pytest.mark.parametrize(
        "report", reports, ids=lambda report: report.__name__
    )


def run_reports_concurrently(request, spark, data_dir):
    """Run the report of every selected test that uses the requesting fixture.

    On small tables a report leaves most cores idle, so running them concurrently saves minutes.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            report: pool.submit(
                lambda report: report(spark, data_dir).toArrow(), report
            )
            for report in dict.fromkeys(
                test.callspec.params["report"] for test in tests
            )
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_reports_concurrently(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    return run_reports_concurrently(request, large_data_session, awkward_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_reports_concurrently(request, spark, empty_dir)


@parametrize_reports(list(all_reports().values()))
def test_schema_matches_declared_layout(sample_runs, report):
    actual = from_arrow_schema(
        sample_runs[report].result().schema, prefer_timestamp_ntz=True
    )
    assert (
        actual.simpleString()
        == StructType.fromDDL(LAYOUTS[report.__name__]).simpleString()
    )


@parametrize_reports([invoices.channel_counts])
def test_channel_counts_are_sorted_with_nulls_first(sample_runs, sample_dir, report):
    expected = run_sql(
        f"FROM ({SQL_BY_REPORT[report]}) ORDER BY ALL NULLS FIRST", sample_dir
    )
    assert sample_runs[report].result().to_pylist() == expected.to_pylist()


@parametrize_reports(list(SQL_BY_REPORT))
def test_matches_sql_on_sample_data(sample_runs, sample_dir, report):
    expected = assert_matches_sql(
        sample_runs[report].result(), SQL_BY_REPORT[report], sample_dir
    )
    assert expected.num_rows > 0


@parametrize_reports(
    [report for report in SQL_BY_REPORT if report not in BENCHMARK_DEPENDENT_REPORTS]
)
def test_matches_sql_on_edge_cases_with_large_data_settings(
    awkward_runs, awkward_dir, report
):
    assert_matches_sql(
        awkward_runs[report].result(), SQL_BY_REPORT[report], awkward_dir
    )


@parametrize_reports(STATS_DEPENDENT_REPORTS)
def test_matches_sql_on_empty_tables(empty_runs, empty_dir, report):
    assert_matches_sql(empty_runs[report].result(), SQL_BY_REPORT[report], empty_dir)
