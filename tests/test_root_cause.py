"""Hand-computed tests for account profiles, scores, return reasons, price rules and hierarchies."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from marginscope.columns import ORDER_LINES_SCHEMA
from marginscope.jobs.root_cause import prioritise_customers, investigate
from marginscope.operators import accounts, facts, return_reasons, scoring, summaries
from marginscope.operators.hierarchy import build_closure_table
from marginscope.operators.pricing import overrides_by_version
from marginscope.plans import accounts_sql, orders, orders_sql
from marginscope.plans.common import invoice_lines, order_lines
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows

CUSTOMER = ["bill_to_customer_id"]


@pytest.fixture
def lines_of(spark, frame):
    """Return a factory that builds order lines from dicts; omitted columns default to null."""
    columns = StructType.fromDDL(ORDER_LINES_SCHEMA).names
    return lambda *rows: frame(
        ORDER_LINES_SCHEMA, [[row.get(c) for c in columns] for row in rows]
    )


def test_monthly_quantity_is_net_of_returns_and_overall_quantity_is_gross(lines_of):
    lines = lines_of(
        {"is_return": 0, "order_quantity": 10}, {"is_return": 1, "order_quantity": -2}
    )
    columns = ["total_qty", "return_rate_pct", "cost_to_serve_pct"]
    assert_rows(accounts.profile_accounts(lines).select(columns), [(10, -20.0, 0.0)])
    assert_rows(
        accounts.profile_account_months(lines).select(columns), [(8, -25.0, 0.0)]
    )


def test_primary_account_has_highest_quantity_then_lowest_price_class(lines_of):
    profiles = [
        ("C1", "PC2", 5),
        ("C1", "PC3", 5),
        ("C1", "PC1", None),
        ("UNKNOWN", "PC1", 9),
    ]
    lines = lines_of(
        *(
            dict(
                commodity_code=code,
                customer_price_class=pc,
                order_quantity=qty,
                is_return=0,
            )
            for code, pc, qty in [*profiles, (None, "PC1", 9)]
        )
    )
    actual = accounts.select_primary_accounts(accounts.profile_accounts(lines))
    assert_rows(
        actual.select("commodity_code", "customer_price_class", "total_qty"),
        [profiles[0]],
    )


def test_identical_account_histories_have_identical_peer_deviations(spark, sample_dir):
    lines = order_lines(spark, sample_dir).where("bill_to_customer_id > 0")
    copied_lines = lines.withColumn("bill_to_customer_id", -lines.bill_to_customer_id)
    histories = accounts.profile_accounts_with_history(
        lines.union(copied_lines).repartition(7)
    )
    actual = accounts.add_peer_deviations(histories, histories)
    originals, copies = (
        sorted(
            map(
                repr,
                collect_sorted_rows(
                    actual.where(f"bill_to_customer_id {op} 0").drop(*CUSTOMER)
                ),
            )
        )
        for op in "><"
    )
    assert originals == copies


def test_group_without_returns_has_null_return_count(lines_of):
    lines = lines_of(
        {"ledger_id": 1}, {"ledger_id": 1}, {"ledger_id": 2, "is_return": 2}
    )
    count_columns = ["order_count", "return_order_count"]
    actual = facts.with_activity_counts(lines, CUSTOMER, count_columns, keep=CUSTOMER)
    assert_rows(actual, [(None, 2, None)] * 3)


def test_constant_values_have_zero_zscore_despite_rounding_error(frame):
    expected = [("a", 1.0, -1.0), ("a", 2.0, 0.0), ("a", 3.0, 1.0), ("a", None, 0.0)]
    expected += [(None, 0.1, 0.0)] * 3 + [("single", 7.0, 0.0)]
    df = frame("key string, x double", [row[:2] for row in expected])
    assert_rows(scoring.add_zscores(df, ["key"], {"z": "x"}), expected)


def test_higher_variance_score_gets_lower_weight(frame):
    expected = [
        ("a", -1.0, -3.0, 0.0625),
        ("a", 0.0, 0.0, 1.0),
        ("a", 1.0, 3.0, 3.0625),
    ]
    expected.append(("single", 2.0, 2.0, 1.0))
    scores = frame("key string, x double, y double", [row[:3] for row in expected])
    assert_rows(scoring.add_composite_score(scores, ["key"], "x", "y"), expected)


def test_top_percentile_includes_ties_at_threshold(frame):
    rows = [("a", float(score)) for score in (1, 2, 3, 3, 3)]
    scores = frame("key string, score double", rows)
    actual = scoring.keep_top_percentile(scores, ["key"], "score", 90)
    assert_rows(actual, rows[2:])


def test_scores_that_differ_only_by_floating_point_error_are_tied(frame):
    rows = [("a", 0.1 + 0.2), ("a", 0.3)]
    scores = frame("key string, score double", rows)
    assert_rows(scoring.keep_top_percentile(scores, ["key"], "score", 85), rows)
    assert_rows(
        scoring.add_zscores(scores, ["key"], {"z": "score"}).select("z"), [(0.0,)] * 2
    )


def test_priority_cases_match_sql_for_category_with_two_symmetric_accounts(
    spark, large_dir
):
    actual = investigate(order_lines(spark, large_dir), "return")
    assert_matches_sql(actual.cases, accounts_sql.PRIORITY_CASES_RETURNS, large_dir)


def test_weighted_means_apply_weights(frame):
    df = frame(
        "key string, x double, w int", [("a", 1.0, 3), ("a", 5.0, 1), ("b", 1.0, 0)]
    )
    means = df.groupBy("key").agg(*scoring.weighted_means({"m": "x"}, "w"))
    assert_rows(means, [("a", 2.0), ("b", None)])


def test_empty_grouping_keys_aggregate_globally(frame, at_any_size):
    scores = frame("x double, y double", [(float(n), 3.0 * n) for n in range(-10, 11)])
    assert_rows(
        scoring.keep_top_percentile(scores, [], "x", 95), [(9.0, 27.0), (10.0, 30.0)]
    )
    composite = scoring.add_composite_score(scores, [], "x", "y")
    assert_rows(composite.where("x = 1"), [(1.0, 3.0, 3.0625)])
    statistics = summaries.metric_statistics(scores, [], ["x"], ["median", "max"])
    assert_rows(statistics, [(0.0, 10.0, 0.0)])


def test_customers_can_be_scored_within_peer_groups(spark, sample_dir):
    scored = prioritise_customers(invoice_lines(spark, sample_dir), ["order_type"])
    grouped = scored.where("order_type IS NOT NULL").groupBy("order_type")
    moments = grouped.agg({"z_cost": "avg", "z_rate": "stddev"})
    actual = moments.select("order_type", "avg(z_cost)", "stddev(z_rate)")
    assert_rows(actual, [("Cheese", 0.0, 1.0), ("Dairy Foods", 0.0, 1.0)])


def test_long_format_reason_mix_is_not_limited_by_pivot_max_values(
    spark, tiny_dir, configure
):
    configure({"spark.sql.pivotMaxValues": "2"})
    actual = orders.return_reason_mix(spark, tiny_dir)
    assert_matches_sql(actual, orders_sql.RETURN_REASON_MIX, tiny_dir)


def test_investigate_returns_extreme_cost_accounts(spark, sample_dir):
    actual = investigate(order_lines(spark, sample_dir), "tier2costs")
    sql = f"FROM ({accounts_sql.EXTREME_COST_ACCOUNTS}) WHERE mode = 'tier2costs'"
    assert assert_matches_sql(actual.extreme, sql, sample_dir).num_rows > 0


def test_rejects_unknown_mode(lines_of):
    with pytest.raises(ValueError, match="Unknown mode 'margin'"):
        investigate(lines_of(), "margin")


def test_reasons_group_by_normalised_name_and_positive_sums_clamp_to_zero(lines_of):
    returns = [
        (1, "Damaged", -2),
        (1, "damaged", -1),
        (1, "Late/Lost", -1),
        (1, None, 2),
    ]
    lines = lines_of(
        *(
            {
                "bill_to_customer_id": customer,
                "return_reason_code": reason,
                "return_quantity": qty,
            }
            for customer, reason, qty in [*returns, (None, "UNKNOWN", 0)]
        )
    )
    wide_df = return_reasons.reason_shares_wide(lines, CUSTOMER)
    assert wide_df.columns == [*CUSTOMER, "damaged_pct", "late_lost_pct", "unknown_pct"]
    assert_rows(wide_df, [(1, 0.75, 0.25, 0.0), (None, None, None, None)])
    assert_rows(return_reasons.top_return_reason(lines, CUSTOMER), [(1, "damaged_pct")])


def test_wide_reason_mix_matches_pivoted_long_format(spark, awkward_dir):
    wide_df = orders.return_reason_mix_wide(spark, awkward_dir)
    assert_matches_sql(wide_df, orders_sql.REASON_SHARES_PIVOTED, awkward_dir)


def test_lines_join_to_price_version_as_of_invoice_date(frame, lines_of):
    first = dt.date(2024, 1, 10)
    second = dt.date(2024, 2, 1)
    versions = frame(
        "price_class_matrix_id long, effective_date date, matrix_adj_id long, price_formula string",
        [
            (1, first, 1, "old"),
            (1, second, None, "z"),
            (1, second, 2, None),
            (None, first, 1, "x"),
        ],
    )
    invoices = [
        (1, dt.date(2024, 1, 9)),
        (1, first),
        (1, second),
        (1, None),
        (None, second),
    ]
    lines = lines_of(
        *(
            {"price_class_matrix_id": rule_id, "invoice_date": day}
            for rule_id, day in invoices
        )
    )
    actual = overrides_by_version(lines, versions)
    expected = [(1, first, "old", 1), (1, second, None, 1)]
    expected += [(1, None, None, 2), (None, None, None, 1)]
    assert_rows(actual.select(actual.columns[:4]), expected)


def test_closure_table_handles_deep_hierarchies_and_cycles(frame):
    parents = {f"n{i}": f"n{i - 1}" for i in range(1, 20)} | {
        "n0": None,
        "orphan": "unlisted",
    }
    parents |= {"self": "self", "x": "y", "y": "z", "z": "x", "tail": "x"}
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    edges = frame("code string, parent string", parents.items())
    assert_rows(build_closure_table(edges, "code", "parent").table, list(expected))
