"""Predict an invoice line's expected tier 2 cost from its weight and shipping attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from marginscope.functions.numeric import zero_if_negligible
from marginscope.models.factors import build_factor_pipeline

# Categorical features known before cost allocation. Each value scales the expected cost.
COST_FACTORS = (
    "product_distance",
    "packaging",
    "distribution_channel",
    "fulfillment_warehouse",
    "production_plant",
    "product_type",
    "order_type",
)

_LOG_WEIGHT_SQL = "ln(double(order_qty_lbs) / 1000)"


def filter_costed_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with an invoice date, a weight and a tier 2 cost, excluding credits and samples."""
    return lines.where("invoice_date IS NOT NULL AND order_qty_lbs > 0 AND tier_2 < 0")


def train_cost_model(lines: DataFrame, path: str) -> None:
    """Fit a log-cost regression on lines from :func:`filter_costed_lines` and save it to ``path``.

    The log transform makes factors multiplicative and errors relative, and dampens cost outliers.
    """
    regression = LinearRegression(regParam=1e-6, standardization=False)
    pipeline = build_factor_pipeline(
        regression, COST_FACTORS, [_LOG_WEIGHT_SQL, f"pow({_LOG_WEIGHT_SQL}, 2)"]
    )
    training_df = lines.selectExpr(
        *COST_FACTORS, "order_qty_lbs", "ln(-double(tier_2)) AS label"
    )
    pipeline.fit(training_df).write().overwrite().save(path)


def add_expected_cost(lines: DataFrame, path: str) -> DataFrame:
    """Score lines with the model at ``path``, adding ``expected_tier_2`` and ``excess_cost``."""
    scored_df = PipelineModel.load(path).transform(lines)
    # Amount columns hold at most about e^37, so this cap never clips a valid value.
    return with_excess_cost(scored_df, "-exp(least(prediction, 37D))").select(
        *lines.columns, "expected_tier_2", "excess_cost"
    )


def with_excess_cost(lines: DataFrame, expected: str) -> DataFrame:
    """Add ``expected_tier_2`` from the SQL ``expected``, and the cost above it as ``excess_cost``."""
    return lines.selectExpr("*", f"{expected} AS expected_tier_2").selectExpr(
        "*", "expected_tier_2 - double(tier_2) AS excess_cost"
    )


def median_errors(
    scored_df: DataFrame, training_df: DataFrame
) -> dict[str, float | None]:
    """Return the median relative error of the model and of a flat per-pound rate baseline."""
    rate_per_lb = training_df.selectExpr(
        "double(sum(tier_2)) / double(sum(order_qty_lbs))"
    ).first()[0]
    predictions = {
        "model": col("expected_tier_2"),
        "baseline": col("order_qty_lbs") * rate_per_lb,
    }
    errors = {
        name: F.abs(prediction / col("tier_2") - 1)
        for name, prediction in predictions.items()
    }
    medians = (
        percentile_approx(e, 0.5).alias(f"{name}_error") for name, e in errors.items()
    )
    return scored_df.agg(*medians).first().asDict()


def fit_fixed_and_variable_costs(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of tier 2 cost on weight per group, with its ``r_squared``.

    The fit needs two distinct weights, and ``r_squared`` also needs two distinct costs. Both are
    checked on the exact amounts, since a floating-point variance is rarely exactly zero.
    """
    regr_args = "double(tier_2), double(order_qty_lbs)"
    has_slope = "min(order_qty_lbs) < max(order_qty_lbs)"
    fit_exprs = {
        "fixed_cost": f"if({has_slope}, regr_intercept({regr_args}), NULL)",
        "cost_per_lb": f"if({has_slope}, regr_slope({regr_args}), NULL)",
        "r_squared": f"if({has_slope} AND min(tier_2) < max(tier_2), regr_r2({regr_args}), NULL)",
    }
    return (
        lines.where("order_qty_lbs > 0 AND tier_2 IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS line_count"),
            *(
                zero_if_negligible(expr, 1e-6).alias(column)
                for column, expr in fit_exprs.items()
            ),
        )
    )
