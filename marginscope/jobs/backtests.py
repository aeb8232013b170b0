"""Backtest models: train on historical lines, score a recent holdout set and report metrics."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marginscope.functions.dates import subtract_months, quarter_start
from marginscope.models import costs, returns
from marginscope.operators.cleaning import latest_date, on_or_after
from marginscope.sources.files import create_literal_df, read_parquet, write_parquet
from marginscope.sources.filesystem import join_path

log = logging.getLogger(__name__)


class Backtest(NamedTuple):
    """Scored holdout lines and evaluation metrics. The metrics are also saved next to the model."""

    scored: DataFrame
    figures: dict[str, float | None]


def backtest_costs(lines: DataFrame, output_dir: str) -> Backtest:
    """Predict tier 2 costs for the latest quarter; report ``model_error`` and ``baseline_error``.

    If there is no training data, the expected cost is 0 and no metrics are reported.
    """
    max_date = latest_date(lines)
    model_path = join_path(output_dir, "model")
    is_holdout = on_or_after(
        lines, "invoice_date", max_date and quarter_start(max_date)
    )
    costed_df = costs.filter_costed_lines(lines)
    train_df = costed_df.where(~is_holdout)
    holdout_df = costed_df.where(is_holdout)
    if train_df.isEmpty():
        return _save_backtest(
            costs.with_excess_cost(holdout_df, expected="0D"), {}, output_dir
        )
    costs.train_cost_model(train_df, model_path)
    scored_df = costs.add_expected_cost(holdout_df, model_path)
    return _save_backtest(
        scored_df, costs.median_errors(scored_df, train_df), output_dir
    )


def backtest_returns(lines: DataFrame, output_dir: str) -> Backtest:
    """Predict return probabilities for the latest six months; report ``area_under_roc``.

    If there is no training data, every line gets a probability of 0.5 and no metrics are reported.
    """
    max_date = latest_date(lines)
    model_path = join_path(output_dir, "model")
    is_holdout = on_or_after(
        lines, "invoice_date", max_date and subtract_months(max_date, 6)
    )
    labelled_df = returns.filter_labelled_lines(lines)
    train_df = labelled_df.where(~is_holdout)
    holdout_df = labelled_df.where(is_holdout)
    if train_df.isEmpty():
        return _save_backtest(
            holdout_df.withColumn("return_probability", lit(0.5)), {}, output_dir
        )
    returns.train_return_model(train_df, model_path)
    scored_df = returns.add_return_probability(holdout_df, model_path)
    return _save_backtest(
        scored_df, {"area_under_roc": returns.area_under_roc(scored_df)}, output_dir
    )


def read_backtest_metrics(
    spark: SparkSession, output_dir: str
) -> dict[str, float | None]:
    """Read the metrics of the latest backtest in ``output_dir``."""
    return dict(read_parquet(spark, "figures", output_dir).collect())


def _save_backtest(
    scored_df: DataFrame, metrics: dict[str, float | None], output_dir: str
) -> Backtest:
    metrics_df = create_literal_df(
        scored_df.sparkSession, metrics.items(), "figure string, value double"
    )
    write_parquet(metrics_df, join_path(output_dir, "figures"))
    log.info("Backtest in %s: %s", output_dir, metrics)
    return Backtest(scored_df, metrics)
