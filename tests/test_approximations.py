"""Test that approximate reports match the exact results within their stated error bounds."""

from collections import defaultdict

import numpy as np

from marginscope.columns import COMBINATION_KEYS
from marginscope.jobs.invoice_reports import BenchmarkMethod, InvoiceReports
from marginscope.operators.benchmarks import benchmark_table
from marginscope.operators.measures import with_metrics
from marginscope.operators.outliers import Fences
from marginscope.plans import (
    distributions,
    distributions_sql,
    invoices,
    invoices_sql,
    orders,
    orders_sql,
    reporting,
    reporting_sql,
)
from marginscope.plans.common import invoice_lines
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql


def assert_rank(value, sorted_array, probability, rank_error):
    left_rank, right_rank = (
        np.searchsorted(sorted_array, value, side) for side in ("left", "right")
    )
    assert left_rank < right_rank, "not an observed value"
    assert left_rank <= (probability + rank_error) * len(sorted_array) + 1
    assert right_rank >= (probability - rank_error) * len(sorted_array) - 1


def sorted_values(sql, data_dir):
    """Return a sorted array per group from a query whose last column lists the group's values."""
    table = run_sql(sql, data_dir)
    keys = zip(*(column.to_pylist() for column in table.columns[:-1]))
    return {key: np.sort(values.values) for key, values in zip(keys, table.columns[-1])}


def test_quantile_grid_within_rank_error(spark, large_dir):
    exact = sorted_values(distributions_sql.VALUES_PER_LADDER, large_dir)
    rows = collect_sorted_rows(distributions.approx_quantile_grid(spark, large_dir))
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for metric, order_type, total_weight, *quantiles in rows:
        assert total_weight == len(exact[metric, order_type])
        assert quantiles == sorted(quantiles)
        for position, quantile in enumerate(quantiles, 1):
            assert_rank(quantile, exact[metric, order_type], position / 20, 0.0001)


def test_medians_within_rank_error(spark, large_dir):
    exact = sorted_values(invoices_sql.VALUES_PER_PLANT, large_dir)
    rows = collect_sorted_rows(invoices.approx_group_medians(spark, large_dir))
    assert len(rows) == len(exact)
    for *key, value_count, median in rows:
        assert value_count == len(exact[tuple(key)])
        assert_rank(median, exact[tuple(key)], 0.5, 0.0001)


def test_benchmarks_within_tolerance(spark, sample_dir):
    exact = collect_sorted_rows(run_sql(reporting_sql.COHORT_BENCHMARKS, sample_dir))
    approx = collect_sorted_rows(reporting.approx_cohort_benchmarks(spark, sample_dir))
    assert [row[:4] for row in approx] == [row[:4] for row in exact]
    assert all(row[4] <= row[5] for row in approx)
    approx_pairs, exact_pairs = (
        np.array([row[4:6] for row in rows]) for rows in (approx, exact)
    )
    assert np.isclose(approx_pairs, exact_pairs, rtol=0.01).mean() > 0.98


def test_benchmark_fences_and_quantiles_within_rank_error(spark, large_dir):
    def collect_sorted_groups(df, key_col, value_col, weight_col=None):
        groups = df.toPandas().groupby(key_col)
        return {
            k: np.sort(g[value_col].repeat(g[weight_col] if weight_col else 1))
            for k, g in groups
        }

    # With no IQR margin on the fences, the min and max retained values are the two quartiles.
    method = BenchmarkMethod(fences=Fences(25, 75), accuracy=50)
    metric = "tier_2"
    reports = InvoiceReports(invoice_lines(spark, large_dir), metrics=[metric])
    benchmark_data = reports.evidence(["order_type"], method)
    lines = with_metrics(reports.prepared.lines, ["cohort"], [metric]).dropna()
    cohorts = collect_sorted_groups(lines, "cohort", metric)
    inexact_count = 0
    for cohort, inliers in collect_sorted_groups(
        benchmark_data.values, "cohort", "value"
    ).items():
        assert_rank(inliers[0], cohorts[cohort], 0.25, 1 / 50)
        assert_rank(inliers[-1], cohorts[cohort], 0.75, 1 / 50)
        inexact_count += inliers[0] != np.quantile(
            cohorts[cohort], 0.25, method="inverted_cdf"
        )
    assert inexact_count

    weighted = collect_sorted_groups(
        benchmark_data.values, "order_type", "value", "weight"
    )
    grid = benchmark_data.where("order_type IS NOT NULL").grid(
        ["order_type"], accuracy=50
    )
    quantiles_by_type = {row[1]: row[3:] for row in collect_sorted_rows(grid)}
    for order_type, quantiles in quantiles_by_type.items():
        for position, quantile in enumerate(quantiles, 1):
            assert_rank(quantile, weighted[order_type], position / 20, 1 / 50)
    for row in benchmark_table(
        benchmark_data.values, accuracy=50, cells=benchmark_data.cells
    ).collect():
        for benchmark in (row.bad_benchmark, row.good_benchmark):
            assert np.isclose(
                benchmark, quantiles_by_type[row.order_type], atol=1e-4
            ).any()


def test_rf_segments_within_rank_error(spark, large_dir):
    table = invoices.approx_rf_segments(spark, large_dir).toArrow()
    measures = table.select([*COMBINATION_KEYS, "recency", "frequency"])
    assert_matches_sql(measures, invoices_sql.COMBINATION_RECENCY_FREQUENCY, large_dir)
    buckets = defaultdict(int)
    for measure in ("recency", "frequency"):
        for position in (1, 2):
            [cutoff] = table[f"{measure}_cut_{position}"].unique().to_pylist()
            assert_rank(cutoff, np.sort(table[measure]), position / 3, 0.01)
            buckets[measure] += table[measure].to_numpy() > cutoff
    scores = [
        f"{3 - r}{1 + f}" for r, f in zip(buckets["recency"], buckets["frequency"])
    ]
    assert table["rf_score"].to_pylist() == scores


def test_distinct_counts_within_tolerance(spark, large_dir):
    exact = collect_sorted_rows(run_sql(orders_sql.EXACT_DISTINCT_COUNTS, large_dir))
    approx = collect_sorted_rows(orders.approx_distinct_counts(spark, large_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    estimates, exact_counts = (
        np.array([row[3:] for row in rows]) for rows in (approx, exact)
    )
    assert (abs(estimates - exact_counts) <= 0.03 * exact_counts).all()
