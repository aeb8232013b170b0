"""Test the outlier trimming, recency weighting and grid snapping used to compute benchmarks."""

import math
import random
from collections import defaultdict

import pytest

from marginscope.functions.dates import parse_quarter_label
from marginscope.operators import benchmarks
from marginscope.operators.outliers import PERCENTILE_FENCES, trim_metrics, trim_values
from marginscope.operators.repeated_trim import trim_until_stable
from marginscope.operators.reshape import unpivot_metrics
from marginscope.operators.weights import add_recency_weights
from marginscope.plans import distributions, distributions_sql
from tests.comparison import assert_rows, collect_sorted_rows, run_sql

LIMIT_SCHEMA = "cohort string, cost_metric string, cost_format string, bad_limit double"


def test_trims_outliers_independently_per_metric(frame):
    rows = [(i, None, float(a), float(i)) for i, a in enumerate([1, 2, 3, 4, 100], 1)]
    lines = frame(
        "id int, cohort string, a double, b double", [*rows, (6, None, None, None)]
    )
    expected = [(i, None, "a", float(i), -1.0, 7.0) for i in range(1, 5)]
    expected += [(i, None, "b", float(i), -1.0, 7.0) for i in range(1, 6)]
    assert_rows(trim_metrics(lines, ["id", "cohort"], ["cohort"], ["a", "b"]), expected)
    values = unpivot_metrics(lines, ["id", "cohort"], ["a", "b"])
    assert_rows(trim_values(values, ["cohort"]), expected)


def test_percentile_fences_are_inclusive(spark):
    values = spark.range(1, 101).selectExpr("'m' AS metric", "double(id) AS value")
    inliers = trim_values(values, fences=PERCENTILE_FENCES).select("value")
    assert_rows(inliers, [(float(value),) for value in range(5, 96)])


def test_recency_weights_use_latest_eight_quarters_per_metric(frame):
    weights = {
        "nine": dict(zip(range(1, 10), [1, 1, 2, 3, 4, 5, 6, 7, 8])),
        "gaps": {2: 1, 5: 2, 9: 3, None: 1},
        "undated": {None: 1},
    }
    expected = [
        (m, quarter, w)
        for m, by_quarter in weights.items()
        for quarter, w in by_quarter.items()
    ]
    values = frame("metric string, quarter_number int", [row[:2] for row in expected])
    assert_rows(add_recency_weights(values), expected)


def test_quarters_after_explicit_list_get_default_weight(frame):
    weights = {"Q4'24": 1, "Q1'25": 2, "Q2'25": 1}
    expected = [
        ("m", parse_quarter_label(label), weight) for label, weight in weights.items()
    ]
    values = frame("metric string, quarter_number int", [row[:2] for row in expected])
    assert_rows(
        add_recency_weights(values, only_quarters=["Q3'24", "Q4'24", "Q1'25"]), expected
    )


def test_snap_to_grid_prefers_lower_percentile_on_ties_and_ignores_nulls(frame):
    grid_rows = [("m", -10.0, -6.0, -6.0), ("gappy", None, 50.0, None)]
    grid = frame("metric string, p5 double, p10 double, p15 double", grid_rows)
    expected = [
        ("m", -8.0, "p5", -10.0),
        ("m", 0.0, "p10", -6.0),
        ("m", None, None, None),
        ("gappy", 0.0, "p10", 50.0),
        ("no grid", 1.0, None, None),
    ]
    targets = frame("metric string, target double", [row[:2] for row in expected])
    assert_rows(
        benchmarks.snap_to_grid(targets, grid, ["metric"], "target", [5, 10, 15]),
        expected,
    )


def test_benchmarks_snap_to_overall_quantile_grid(frame):
    rows = [
        ("low" if value <= 40 else "high", order_type, "tier_2_per_lb", float(value), 1)
        for order_type in ("Cheese", "Dairy Foods", None)
        for value in range(1, 101)
    ]
    schema = "cohort string, order_type string, metric string, value double, weight int"
    values = frame(schema, rows)
    expected = [
        ("low", "Cheese", "$/lb", "tier_2", 5.0, 40.0),
        ("low", "Dairy Foods", "$/lb", "tier_2", 5.0, 35.0),
        ("high", "Cheese", "$/lb", "tier_2", 45.0, 95.0),
        ("high", "Dairy Foods", "$/lb", "tier_2", 45.0, 95.0),
    ]
    assert_rows(benchmarks.benchmark_table(values), expected)
    with pytest.raises(ValueError, match="p12 is not on the grid"):
        benchmarks.benchmark_table(values, bad=benchmarks.Target(10, {"Cheese": 12}))


def test_attaches_benchmarks_after_metric_columns_and_skips_missing_metrics(frame):
    lines = frame(
        "cohort string, tier_2 double, note string", [("a", None, "x"), ("b", 1.0, "y")]
    )
    limits = frame(
        LIMIT_SCHEMA, [("a", "tier_2", "Actual $", -5.0), ("a", "tier_2", "$/lb", -1.0)]
    )
    result = benchmarks.attach_benchmarks(lines, limits, "bad_limit")
    assert result.columns == ["cohort", "tier_2", "tier_2_benchmark", "note"]
    assert_rows(result, [("a", None, -5.0, "x"), ("b", 1.0, None, "y")])


def test_duplicate_benchmark_key_raises(frame):
    limits = frame(
        LIMIT_SCHEMA, [("a", "tier_3", "$/lb", -5.0), ("a", "tier_3", "$/lb", None)]
    )
    with pytest.raises(ValueError, match="repeats a key"):
        benchmarks.attach_benchmarks(
            frame("cohort string, tier_2 double", []), limits, "bad_limit"
        )


def test_parses_benchmark_key_by_longest_metric_prefix_and_last_underscore(frame):
    all_nulls = (None,) * 4
    expected = {
        "tier_2_3_per_lb_Retail | Butter_Cheese": (
            "tier_2_3",
            "$/lb",
            "Retail | Butter",
            "Cheese",
        ),
        "tier_2_a_b_Cheese": ("tier_2", "Actual $", "a_b", "Cheese"),
        "net_revenue_pct_sales_a\n_b\n": ("net_revenue", "% Sales", "a\n", "b\n"),
        "tier_2_3_Cheese": all_nulls,
        "tier_2__Cheese": all_nulls,
        "tier_2_a_b_": all_nulls,
        "Tier_2_a_Cheese": all_nulls,
        None: all_nulls,
    }
    unpacked = benchmarks.unpack_benchmark_key(
        frame("benchmark_key string", zip(expected))
    )
    result = unpacked.select(
        "benchmark_key", "cost_metric", "cost_format", "cohort", "order_type"
    )
    assert_rows(result, [(key, *parts) for key, parts in expected.items()])


def reference_trim_outliers(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        if value is not None:
            groups[tuple(key)].append(value)
    for key, values in groups.items():
        retained, num_passes = sorted(values), 0
        while True:
            q1, q3 = (retained[math.ceil(len(retained) * p) - 1] for p in (0.25, 0.75))
            lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            inliers = [value for value in retained if lower <= value <= upper]
            if len(inliers) == len(retained):
                break
            retained, num_passes = inliers, num_passes + 1
        yield (*key, len(values), len(retained), num_passes, lower, upper)


def test_iterative_trimming_matches_reference(frame, at_any_size):
    rng = random.Random(5)
    samplers = {
        "heavy tail": lambda: -rng.paretovariate(0.8),
        "one cell": lambda: 5 + rng.lognormvariate(0, 2) * 1e-9,
        "mostly ties": lambda: rng.choice([0.0, 0.0, 0.0, 0.0, rng.gauss(0, 1)]),
        None: lambda: rng.choice([None, round(rng.gauss(0, 3))]),
    }
    rows = [
        (key, sample()) for key, sample in samplers.items() for _ in range(3000)
    ] + [("single", 2.0)]
    result = trim_until_stable(frame("key string, value double", rows), ["key"])
    assert set(collect_sorted_rows(result)) == set(reference_trim_outliers(rows))


def test_repeated_iqr_trim_report_matches_reference(spark, sample_dir):
    values = run_sql(distributions_sql.PER_POUND_COSTS, sample_dir)
    expected = list(reference_trim_outliers(collect_sorted_rows(values)))
    assert_rows(distributions.repeated_iqr_trim(spark, sample_dir), expected)
