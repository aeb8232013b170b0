"""Test statistics, segments, breaches and trends against hand-calculated results."""

import datetime as dt
from decimal import Decimal

from marginscope.operators import breaches, rfm, summaries, trends
from marginscope.operators.cleaning import fill_by_suffix
from tests.comparison import assert_rows, collect_sorted_rows

TODAY = dt.date(2025, 3, 31)


def days_ago(days):
    return TODAY - dt.timedelta(days=days)


def test_median_is_an_observed_value_and_ratios_are_not_summed(frame):
    rows = [("a", Decimal(n), float(n)) for n in (1, 2, 3, 4)] + [(None, None, None)]
    lines_df = frame("key string, cost decimal(18,2), cost_per_lb double", rows)
    requested_stats = ["median", "mean", "no such statistic", "count"]
    result_df = summaries.metric_statistics(
        lines_df, ["key"], ["cost", "cost_per_lb"], requested_stats
    )
    assert result_df.columns[-2:] == ["cost_per_lb_count", "cost_sum"]
    null_group_row = (None, None, None, 0, None, None, 0, None)
    assert_rows(result_df, [("a", 2.0, 2.5, 4, 2.0, 2.5, 4, 10), null_group_row])


def test_null_fiscal_year_counts_only_towards_overall_period(frame):
    lines_df = frame("fiscal_year int, amount int", [(2024, 1), (2025, 2), (None, 4)])
    by_year_df = summaries.with_overall_period(lines_df)
    totals_df = summaries.line_totals(by_year_df, ["fiscal_year"], ["amount"])
    assert_rows(totals_df, [("2024", 1, 1), ("2025", 2, 1), ("All", 7, 3)])


def test_dimensions_are_distinct_after_labelling(frame):
    lines_df = frame(
        "gmo_indicator int, fiscal_year int", [(9, None), (None, None), (1, 2024)]
    )
    result_df = summaries.distinct_dimensions(
        lines_df, lines_df.columns, {"fiscal_year": "Fiscal Year"}
    )
    assert_rows(result_df, [("Other", "No Fiscal Year"), ("Non - GMO", "2024")])


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    lines_df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "'a' AS key",
        "id",
        "bigint(NULL) AS never",
        "make_date(2024, id % 2 + 1, 1) invoice_date",
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            summaries.estimate_distinct(df, ["key"], {"ids": "id", "none": "never"})
        )
        for df in (lines_df, lines_df.union(lines_df).repartition(7))
    )
    assert len(baseline) == 3 and [row[3:] for row in baseline] == [
        row[3:] for row in with_duplicates
    ]
    assert all(
        abs(id_estimate / count - 1) < 0.03 and null_estimate == 0
        for *_, count, id_estimate, null_estimate in baseline
    )


def test_profit_curve_percentage_is_null_when_total_profit_is_zero(frame):
    rows = [("b", 5, 1), (None, 5, None), ("a", 5, 2), ("loss", -15, 4)]
    lines_df = frame(
        "name string, enterprise_profit decimal(18,2), net_revenue decimal(18,2)", rows
    )
    curve_df = summaries.profit_curve(lines_df, "name").drop(
        "enterprise_profit", "net_revenue"
    )
    expected = [(None, 1, 5, 0), ("a", 2, 10, 2), ("b", 3, 15, 3), ("loss", 4, 0, 7)]
    assert_rows(curve_df, [(*row, None) for row in expected])


def test_each_rf_score_maps_to_expected_segment(frame):
    recency_by_score = {3: 1, 2: 10, 1: 30}
    frequency_by_score = {1: 1, 2: 5, 3: 9}
    scores_by_segment = {
        "Champions": ["33"],
        "Loyal Customers": ["32", "23", "22"],
        "Potential Loyalist": ["31", "21"],
        "At Risk": ["13", "12"],
        "Hibernating": ["11"],
    }
    expected = [
        (
            recency_by_score[int(score[0])],
            frequency_by_score[int(score[1])],
            score,
            segment,
        )
        for segment, scores in scores_by_segment.items()
        for score in scores
    ]
    scored_df = rfm.score_segments(
        frame("recency int, frequency long", [row[:2] for row in expected])
    )
    assert_rows(
        scored_df.select("recency", "frequency", "rf_score", "rf_segment"), expected
    )


def test_rfm_aggregates_globally_without_grouping_keys(frame):
    lines_df = frame(
        "invoice_date date, amount int", [(days_ago(3), 5), (days_ago(9), 1), (None, 2)]
    )
    scored_df = rfm.score_segments(
        rfm.rfm_measures(lines_df, [], amount="amount", as_of=TODAY)
    )
    result_df = scored_df.select(
        "recency", "frequency", "monetary", "rf_score", "rf_segment"
    )
    assert_rows(result_df, [(3, 2, 8, "31", "Potential Loyalist")])


def test_breaches_use_strict_inequality_and_handle_metrics_without_breaches(frame):
    rows = [
        ("x", days_ago(2), -9.0, -5.0, 1.0, 1.0),
        ("x", days_ago(7), -9.0, -5.0, None, 1.0),
        (None, days_ago(0), -9.0, None, 1.0, 1.0),
    ]
    schema = "key string, invoice_date date, a double, a_benchmark double, b double"
    lines_df = frame(f"{schema}, b_benchmark double", rows)
    counts_df = breaches.count_breaches(lines_df, ["key"], ["a", "b"], as_of=TODAY)
    segments_df = breaches.segment_breaches(counts_df, ["key"], ["a", "b"])
    no_breach_values = ("00", "NA", 0, 0)
    expected = [
        ("x", "31", "Potential Loyalist", 2, 2, *no_breach_values),
        (None, *no_breach_values, *no_breach_values),
    ]
    assert_rows(fill_by_suffix(segments_df, breaches.NO_BREACH_DEFAULTS), expected)

    as_of_latest_breach_df = breaches.count_breaches(lines_df, ["key"], ["a"])
    assert_rows(as_of_latest_breach_df, [("x", 0, 2), (None, None, None)])


def test_month_trends_compare_across_gaps_and_break_ties_by_earliest_month(frame):
    monthly_totals = {1: -10, 2: -20, 4: -5, 5: None, 6: -20, 7: -20}
    rows = [
        (None, dt.date(2024, month, 9), total)
        for month, total in monthly_totals.items()
    ]
    lines_df = frame(
        "key string, invoice_date date, cost int", [*rows, (None, None, -99)]
    )
    worsening_df = trends.month_trends(lines_df, ["key"], ["cost"], trends.WORSENING)
    improving_df = trends.month_trends(lines_df, ["key"], ["cost"], trends.IMPROVING)
    assert_rows(worsening_df, [(None, 1, "Feb '24", -20)])
    assert_rows(improving_df, [(None, 1, "Apr '24", -5)])


def test_percent_change_from_zero_is_null_and_excluded_from_trend(frame):
    amounts = [(1, 60), (1, 40), (2, 110), (3, 0), (4, 50)]
    rows = [("a", dt.date(2024, month, 1), amount) for month, amount in amounts]
    lines_df = frame("key string, invoice_date date, cost int", rows)
    expected = [
        ("2024-01", 100, None, None, None),
        ("2024-02", 110, 100, 10.0, 10.0),
        ("2024-03", 0, 110, -100.0, -45.0),
        ("2024-04", 50, 0, None, -45.0),
    ]
    assert_rows(
        trends.rolling_change(lines_df, ["key"], ["cost"]).drop("key", "metric"),
        expected,
    )
