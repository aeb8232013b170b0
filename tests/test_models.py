"""Tests for the models against brute-force reference results and holdout data."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from marginscope.jobs import backtests
from marginscope.models import costs, returns, similarity
from marginscope.models.peer_groups import PeerGroups, category_revenue
from marginscope.plans import models
from marginscope.plans.common import invoice_lines, order_lines
from tests.comparison import assert_rows, collect_sorted_rows, run_sql

CUSTOMER = "bill_to_customer_id"
PURCHASES = """(FROM order_lines LEFT JOIN price_branches USING (price_branch_id)
    WHERE bill_to_customer_id IS NOT NULL AND net_revenue > 0 AND commodity_code <> 'UNKNOWN')"""


def pivot_by_customer(data_dir, code, measure, source=PURCHASES):
    sql = f"""SELECT {CUSTOMER}, coalesce({code}, 'UNKNOWN') AS code, ({measure})::DOUBLE AS amount
        FROM {source} GROUP BY ALL"""
    amounts = run_sql(sql, data_dir).to_pandas()
    return amounts.pivot(index=CUSTOMER, columns="code", values="amount").fillna(0)


def cosine_similarities(vectors):
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0).fillna(0)
    return unit_vectors @ unit_vectors.T


def size_ratios(sizes):
    values = sizes.to_numpy()
    smaller = np.minimum(values, values.T)
    larger = np.maximum(values, values.T)
    return (pd.DataFrame(smaller, sizes.index, sizes.index) / larger).fillna(1)


def check_neighbour_score_ratio(actual, scores, has_shared_code):
    """Validate neighbours against all-pairs scores and return total similarity / optimal total."""
    candidate_scores = scores.where(has_shared_code & ~np.eye(len(scores), dtype=bool))
    actual = actual.toPandas().sort_values([CUSTOMER, "neighbour_rank"])
    row_idx, col_idx = (
        scores.index.get_indexer(actual[c]) for c in (CUSTOMER, "neighbour_id")
    )
    assert np.allclose(
        actual.similarity, candidate_scores.to_numpy()[row_idx, col_idx], rtol=1e-9
    )
    assert not actual.duplicated([CUSTOMER, "neighbour_id"]).any()
    by_customer = actual.groupby(CUSTOMER)
    assert (actual.neighbour_rank == by_customer.cumcount() + 1).all()
    assert not (by_customer.similarity.diff() > 0).any()
    expected_counts = candidate_scores.count(axis=1).clip(upper=5)
    assert (
        by_customer.size().to_dict() == expected_counts[expected_counts > 0].to_dict()
    )
    return (
        actual.similarity.sum()
        / np.sort(candidate_scores.fillna(0), axis=1)[:, -5:].sum()
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_product_mix_neighbours_approximate_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = cosine_similarities(
        pivot_by_customer(data_dir, "commodity_code", "sum(net_revenue)")
    )
    assert (
        check_neighbour_score_ratio(
            models.product_mix_neighbours(spark, data_dir), exact, exact > 0
        )
        > 0.99
    )


def test_neighbour_accuracy_when_customers_per_code_far_exceed_block_size(
    spark, large_dir
):
    exact = cosine_similarities(
        pivot_by_customer(large_dir, "commodity_code", "sum(net_revenue)")
    )
    actual = similarity.neighbours_by_product_mix(
        order_lines(spark, large_dir), block_size=16
    )
    assert check_neighbour_score_ratio(actual, exact, exact > 0) > 0.95


def test_neighbour_accuracy_for_broad_product_mixes(frame):
    rng = np.random.default_rng(5)
    revenue = rng.integers(100, 1000, (1000, 170)) * (
        rng.random((1000, 170)).argsort(axis=1) < 20
    )
    rows = [(int(c), f"code {k}", int(revenue[c, k])) for c, k in np.argwhere(revenue)]
    lines = frame(
        f"{CUSTOMER} long, commodity_code string, net_revenue decimal(18,2)", rows
    )
    exact = cosine_similarities(pd.DataFrame(revenue))
    actual = similarity.neighbours_by_product_mix(lines, block_size=12)
    assert check_neighbour_score_ratio(actual, exact, exact > 0) > 0.98


def test_finds_neighbours_sharing_only_lowest_revenue_code(frame):
    rows = [(0, f"own {n}", 100) for n in range(20)] + [
        (n, "shared", 1) for n in range(40)
    ]
    rows += [
        (50, "alone", 5),
        (51, "UNKNOWN", 5),
        (51, "shared", -5),
        (None, "shared", 5),
    ]
    lines = frame(
        f"{CUSTOMER} long, commodity_code string, net_revenue decimal(18,2)", rows
    )
    actual = similarity.neighbours_by_product_mix(lines, block_size=10)
    assert_rows(actual.groupBy(CUSTOMER).count(), [(n, 5) for n in range(40)])


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_customer_similarity_approximates_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    units = "sum(greatest(order_quantity, 0))"
    orders = "count(DISTINCT ledger_id)"
    days_per_order = f"(max(invoice_date) - min(invoice_date) + 1) / {orders}"
    mix_measures = ("count(*)", units, "sum(net_revenue)")
    size_measures = (units, "sum(net_revenue)", days_per_order, orders)
    components = [
        *(
            cosine_similarities(pivot_by_customer(data_dir, "commodity_code", m))
            for m in mix_measures
        ),
        *(size_ratios(pivot_by_customer(data_dir, "'all'", m)) for m in size_measures),
        cosine_similarities(pivot_by_customer(data_dir, "order_channel", "count(*)")),
        cosine_similarities(
            pivot_by_customer(data_dir, "price_branch_type", "count(*)")
        ),
    ]
    weights = similarity.BLEND_WEIGHTS.values()
    exact = sum(
        weight * component
        for weight, component in zip(weights, components, strict=True)
    )
    actual = models.customer_similarity_model(spark, data_dir)
    assert check_neighbour_score_ratio(actual, exact, components[0] > 0) > 0.99


def test_peer_clusters_are_compact_and_report_distance_to_centroid(
    spark, sample_dir, configure
):
    configure({"spark.sql.pivotMaxValues": "2"})
    sales = f"""(FROM order_lines
        WHERE {CUSTOMER} IS NOT NULL AND product_category IS NOT NULL AND net_revenue > 0)"""
    revenue = pivot_by_customer(
        sample_dir, "product_category", "sum(net_revenue)", sales
    )
    shares = revenue.div(revenue.sum(axis=1), axis=0)
    actual = (
        models.customer_peer_clusters(spark, sample_dir).toPandas().set_index(CUSTOMER)
    )
    actual = actual.sort_index()
    assert actual.index.equals(shares.index) and set(actual.cluster) == set(range(6))
    assert np.allclose(actual.net_revenue.astype(float), revenue.sum(axis=1))

    centroids = shares.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster]
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (actual.distance**2).sum() < 0.55 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("distinct_mixes", [1, 3, 6])
def test_rare_product_mixes_form_separate_clusters_in_imbalanced_data(
    frame, distinct_mixes
):
    rows = [(customer, "a", 1_000_000) for customer in range(300)]
    rows += [(customer, "b", customer) for customer in range(1, distinct_mixes)]
    lines = frame(
        f"{CUSTOMER} long, product_category string, net_revenue decimal(18,2)", rows
    )
    revenue = category_revenue(lines)
    clusters = PeerGroups.learn(revenue).assign(revenue).select("cluster").distinct()
    assert_rows(clusters, [(cluster,) for cluster in range(distinct_mixes)])


def test_cost_model_beats_flat_rate_baseline_on_holdout(spark, sample_dir, tmp_path):
    sql = """SELECT sum(tier_2) / sum(order_qty_lbs) FROM invoice_lines
        WHERE invoice_date < '2025-01-01' AND order_qty_lbs > 0 AND tier_2 < 0"""
    [(rate,)] = collect_sorted_rows(run_sql(sql, sample_dir))
    scored, metrics = backtests.backtest_costs(
        invoice_lines(spark, sample_dir), str(tmp_path)
    )
    pdf = scored.toPandas()
    cost = pdf.tier_2.astype(float)
    pounds = pdf.order_qty_lbs.astype(float)
    assert pdf.invoice_date.min() >= dt.date(2025, 1, 1)
    assert np.allclose(pdf.excess_cost, pdf.expected_tier_2 - cost)
    model_error, baseline_error = (
        np.median(abs(pred / cost - 1)) for pred in (pdf.expected_tier_2, pounds * rate)
    )
    assert model_error < 0.7 * baseline_error
    assert metrics == pytest.approx(
        {"model_error": model_error, "baseline_error": baseline_error}, rel=0.01
    )
    assert backtests.read_backtest_metrics(spark, str(tmp_path)) == metrics


def test_return_model_auc_and_calibration_on_holdout(spark, sample_dir, tmp_path):
    scored, metrics = backtests.backtest_returns(
        order_lines(spark, sample_dir), str(tmp_path)
    )
    pdf = scored.toPandas()
    positives, negatives = (
        pdf.return_probability[pdf.is_return == n].to_numpy() for n in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() > 0.6
    assert abs(pdf.return_probability.mean() - pdf.is_return.mean()) < 0.04
    assert metrics == pytest.approx(
        {"area_under_roc": (positives[:, None] > negatives).mean()}, abs=0.01
    )
    assert backtests.read_backtest_metrics(spark, str(tmp_path)) == metrics


def test_return_model_fits_one_coefficient_per_customer(spark, tmp_path):
    constants = (f"'same' AS {factor}" for factor in returns.RISK_FACTORS)
    lines = spark.range(200_000).selectExpr(
        f"id AS {CUSTOMER}", "int(id % 2) is_return", *constants
    )
    returns.train_return_model(lines, str(tmp_path))
    assert returns.customer_effects(spark, str(tmp_path)).count() == 200_000
    scored = returns.add_return_probability(lines, str(tmp_path))
    predictions = scored.selectExpr(
        "is_return", "sign(return_probability - 0.5)"
    ).distinct()
    assert_rows(predictions, [(0, -1.0), (1, 1.0)])


def test_holdout_costs_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    lines = invoice_lines(spark, awkward_dir)
    tripled = expr(
        "cast(tier_2 * if(invoice_date >= '2025-01-01', 3, 1) AS decimal(18,2))"
    )
    lines.withColumn("tier_2", tripled).write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    before, after = (
        models.expected_cost_model(spark, data_dir).select(
            "invoice_line_id", "expected_tier_2"
        )
        for data_dir in (awkward_dir, str(tmp_path))
    )
    assert np.isfinite(
        [prediction for _, prediction in collect_sorted_rows(before)]
    ).all()
    assert_rows(after, collect_sorted_rows(before))


def test_holdout_labels_do_not_leak_into_probabilities(spark, awkward_dir, tmp_path):
    lines = order_lines(spark, awkward_dir)
    flipped = expr("if(invoice_date >= '2024-10-01', 1 - is_return, is_return)")
    lines.withColumn("is_return", flipped).write.parquet(
        str(tmp_path / "order_lines.parquet")
    )
    before, after = (
        models.return_risk_model(spark, data_dir).select(
            "ledger_id", "return_probability"
        )
        for data_dir in (awkward_dir, str(tmp_path))
    )
    assert all(0 <= probability <= 1 for _, probability in collect_sorted_rows(before))
    assert_rows(after, collect_sorted_rows(before))


def test_models_train_on_single_row(spark, tiny_dir, tmp_path):
    invoices = costs.filter_costed_lines(invoice_lines(spark, tiny_dir))
    costs.train_cost_model(invoices.limit(1), str(tmp_path / "costs"))
    predicted = costs.add_expected_cost(invoices, str(tmp_path / "costs")).select(
        "expected_tier_2"
    )
    assert_rows(predicted.distinct(), [(float(invoices.first().tier_2),)])

    orders = returns.filter_labelled_lines(order_lines(spark, tiny_dir))
    for label in (0, 1):
        path = str(tmp_path / f"returns-{label}")
        returns.train_return_model(orders.where(f"is_return = {label}").limit(1), path)
        scored = returns.add_return_probability(orders, path)
        assert_rows(scored.select("return_probability").distinct(), [(float(label),)])
