"""Test exact and approximate quantiles against a sort-based reference implementation."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import count, xxhash64

from marginscope.operators.quantiles import (
    MEDIAN,
    column_quantiles,
    percentile_points,
    quantiles,
)
from tests.comparison import assert_rows, collect_sorted_rows

VALUE_SCHEMA = "key string, value double, weight int"
QUANTILE_LEVELS = {**percentile_points([1, 25, 55, 99, 100]), "third": Fraction(1, 3)}


def reference_quantile(sorted_values, probability):
    return (
        sorted_values[math.ceil(len(sorted_values) * probability) - 1]
        if sorted_values
        else None
    )


def make_edge_case_distributions():
    rng = random.Random(1)
    samplers = {
        "spread": lambda: rng.gauss(0, 100),
        "one cell": lambda: 1 + rng.random() * 1e-9,
        "adjacent doubles": lambda: 1 + rng.randrange(40) * 2.0**-52,
        "mostly ties": lambda: rng.choice([7.0, 7.0, 7.0, 7 + rng.random() * 1e-4]),
        "around zero": lambda: rng.choice(
            [0.0, -0.0, 5e-324, -1e-300, rng.gauss(0, 1e-12)]
        ),
        "extremes": lambda: rng.choice(
            [math.inf, -math.inf, 1.7e308 * rng.uniform(-1, 1)]
        ),
        None: lambda: rng.choice([None, -3.0]),
    }
    rows = [
        (key, sample(), rng.randint(1, 8))
        for key, sample in samplers.items()
        for _ in range(300)
    ]
    return [*rows, ("single", 4.0, 2), ("only nulls", None, 1)]


def test_weighted_quantiles_match_replicated_rows(frame, at_any_size):
    rows = make_edge_case_distributions()
    replicated_values = defaultdict(list)
    for key, value, weight in rows:
        if value is not None:
            replicated_values[key] += [value] * weight
    expected = {
        key: (
            len(values),
            *(reference_quantile(sorted(values), p) for p in QUANTILE_LEVELS.values()),
        )
        for key, values in replicated_values.items()
    }
    actual = quantiles(
        frame(VALUE_SCHEMA, rows).repartition(5),
        ["key"],
        QUANTILE_LEVELS,
        weight="weight",
    )
    assert {key: tuple(rest) for key, *rest in collect_sorted_rows(actual)} == expected


def test_high_weight_value_spans_multiple_percentiles(frame):
    df = frame(VALUE_SCHEMA, [("a", 10.0, 1), ("a", 20.0, 1), ("a", 30.0, 8)])
    actual = quantiles(df, ["key"], percentile_points([10, 15, 50]), weight="weight")
    assert_rows(actual, [("a", 10, 10.0, 20.0, 30.0)])


def test_ranks_use_integer_arithmetic(spark):
    df = spark.range(1, 101).selectExpr("'a' AS key", "id AS value")
    assert_rows(quantiles(df, ["key"], percentile_points([7, 55])), [("a", 100, 7, 55)])


def test_nan_is_the_largest_value(frame):
    df = frame(
        VALUE_SCHEMA,
        [("a", math.nan, 1), ("a", math.inf, 1), ("a", 1.0, 1), ("a", 2.0, 1)],
    )
    actual = quantiles(df, ["key"], percentile_points([50, 75, 100]))
    assert_rows(actual, [("a", 4, 2.0, math.inf, math.nan)])


def test_column_quantiles_match_reference_for_small_and_large_groups(
    frame, at_any_size
):
    rng = random.Random(2)
    group_sizes = {"hot": 400, None: 60, "ten": 10, "eleven": 11, "one": 1}
    rows = [
        (key, rng.random(), rng.choice([None, float(rng.randrange(5))]))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    rows += [("large but empty", None, None)] * 30
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        columns = (
            sorted(row[i] for row in group if row[i] is not None) for i in (1, 2)
        )
        expected.append(
            (key, len(group), *(reference_quantile(c, 0.5) for c in columns))
        )
    df = frame("key string, a double, b double", rows)
    assert_rows(
        column_quantiles(df, ["key"], ["a", "b"], MEDIAN, [count("*")]), expected
    )


def test_hash_collision_does_not_merge_large_groups(frame, as_if_large):
    expected = [("x", None, 1.0), (None, "x", 2.0)]
    df = frame("first string, second string, a double", expected * 20)
    assert df.select(xxhash64("first", "second")).distinct().count() == 1
    assert_rows(column_quantiles(df, ["first", "second"], ["a"], MEDIAN), expected)


def test_approximate_quantiles_stay_within_rank_error_bound(frame, at_any_size):
    rng = random.Random(3)
    rows = [("a", rng.expovariate(1), rng.randint(1, 8)) for _ in range(20_000)]
    sorted_values = sorted(value for _, value, weight in rows for _ in range(weight))
    points = percentile_points(range(5, 100, 5))
    df = frame(VALUE_SCHEMA, rows).repartition(7)
    actual = quantiles(df, ["key"], points, weight="weight", accuracy=200).first()
    assert actual.total_weight == len(sorted_values)
    for point, probability in points.items():
        assert bisect_left(sorted_values, actual[point]) <= (
            probability + 1 / 200
        ) * len(sorted_values)
        assert bisect_right(sorted_values, actual[point]) >= (
            probability - 1 / 200
        ) * len(sorted_values)


@pytest.mark.parametrize("keys, levels", [([], [50]), (["key"], [0]), (["key"], [101])])
def test_rejects_empty_keys_and_out_of_range_percentiles(frame, keys, levels):
    with pytest.raises(ValueError):
        quantiles(frame(VALUE_SCHEMA, []), keys, percentile_points(levels))
