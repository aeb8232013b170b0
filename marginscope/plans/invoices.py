"""Prepared invoice lines and their summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marginscope.columns import COMBINATION_KEYS, CUSTOMER_PRODUCT_KEYS
from marginscope.functions.dates import quarter_label
from marginscope.jobs.invoice_reports import InvoiceReports
from marginscope.metrics import (
    BASE_METRICS,
    METRICS,
    POUNDS,
    SALES,
    required_columns,
    expand_metrics,
)
from marginscope.operators import channels, rfm, summaries, trends
from marginscope.operators.measures import (
    add_composite_costs,
    add_unit_ratios,
    with_metrics,
)
from marginscope.operators.quantiles import FINE_ACCURACY
from marginscope.operators.reshape import unpivot_metrics
from marginscope.plans.common import invoice_lines
from marginscope.sources.scratch import materialize

_HEADLINE_METRICS = expand_metrics("cost_to_serve", "enterprise_profit")

# Approximate quantile accuracy: a relative rank error of at most 1%.
_CUT_ACCURACY = 100


def prepared_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 24 months of sales lines with dominant channel, cohort and quarter."""
    lines = InvoiceReports(
        invoice_lines(spark, data_dir).drop("loaded_at")
    ).prepared.lines
    columns = lines.drop("cohort").columns
    insert_index = columns.index("order_type") + 1
    quarter = quarter_label("calendar_date").alias("quarter_label")
    return lines.select(
        *columns[:insert_index], "cohort", quarter, *columns[insert_index:]
    )


def line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 23 metrics for each invoice line."""
    return with_metrics(invoice_lines(spark, data_dir), ["invoice_line_id"])


def invoice_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest invoice dates."""
    return summaries.date_range(invoice_lines(spark, data_dir))


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per customer, product type and booked channel, sorted by those keys."""
    counts = channels.count_channels(invoice_lines(spark, data_dir))
    return counts.orderBy(*CUSTOMER_PRODUCT_KEYS, channels.CHANNEL)


def channel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (customer, product type) pairs booked under multiple channels.

    Raises ``RuntimeError`` if the dominant channel mapping leaves conflicts unresolved or
    changes the line count.
    """
    counts = materialize(channels.count_channels(invoice_lines(spark, data_dir)))
    audit = channels.DominantChannelMapping(counts).audit(counts).first()
    lines_before = counts.agg(F.sum("record_count")).first()[0] or 0
    if audit.conflicts_after or audit.lines_after != lines_before:
        raise RuntimeError(
            f"The channel fix went wrong on {lines_before} lines: {audit}"
        )
    return channels.find_conflicts(counts)


def dominant_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's dominant channel alongside its originally booked channel."""
    lines = invoice_lines(
        spark, data_dir, ["invoice_line_id", *CUSTOMER_PRODUCT_KEYS, channels.CHANNEL]
    )
    booked_lines = lines.withColumn("booked_channel", col(channels.CHANNEL))
    return channels.apply_dominant_channel(booked_lines)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and profit statistics per customer and product type.

    Includes the median, mean, min, max, count and sum.
    """
    lines = add_unit_ratios(invoice_lines(spark, data_dir), _HEADLINE_METRICS)
    return summaries.metric_statistics(
        lines, CUSTOMER_PRODUCT_KEYS, _HEADLINE_METRICS, summaries.STATISTICS
    )


def group_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cost and profit per customer and product type, by fiscal year and overall."""
    lines = add_unit_ratios(invoice_lines(spark, data_dir), _HEADLINE_METRICS)
    return summaries.metric_statistics(
        summaries.with_overall_period(lines),
        [*CUSTOMER_PRODUCT_KEYS, "fiscal_year"],
        _HEADLINE_METRICS,
        summaries.STATISTICS,
    )


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time revenue, weight and line count per combination and order type."""
    lines = invoice_lines(spark, data_dir)
    return summaries.line_totals(
        lines, [*COMBINATION_KEYS, "order_type"], [SALES, POUNDS]
    )


def group_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same aggregates as :func:`group_totals`, by fiscal year and overall."""
    lines = summaries.with_overall_period(invoice_lines(spark, data_dir))
    keys = [*COMBINATION_KEYS, "order_type", "fiscal_year"]
    return summaries.line_totals(lines, keys, [SALES, POUNDS])


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's median per plant, by fiscal year and overall, with low rank error."""
    keys = ["production_plant", "fiscal_year"]
    statistics = ["median", "count"]
    lines = invoice_lines(spark, data_dir, [*keys, *required_columns(*METRICS)])
    lines = summaries.with_overall_period(with_metrics(lines, keys))
    wide_df = summaries.metric_statistics(
        lines, keys, METRICS, statistics, accuracy=FINE_ACCURACY
    )
    wide_df = wide_df.withColumnsRenamed(
        {f"{metric}_median": metric for metric in METRICS}
    )
    medians = unpivot_metrics(wide_df, keys, METRICS, {"value_count": "_count"}).where(
        "value_count > 0"
    )
    return medians.selectExpr(*keys, "metric", "value_count", "value AS median")


def worsening_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per combination and measure, count monthly rises in magnitude and find the worst month."""
    lines = add_composite_costs(invoice_lines(spark, data_dir))
    return trends.month_trends(lines, COMBINATION_KEYS, BASE_METRICS, trends.WORSENING)


def improving_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per combination and measure, count monthly drops in magnitude and find the best month."""
    lines = add_composite_costs(invoice_lines(spark, data_dir))
    return trends.month_trends(lines, COMBINATION_KEYS, BASE_METRICS, trends.IMPROVING)


def approx_rf_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment combinations by invoice recency and frequency using approximate quantiles."""
    dated_lines = invoice_lines(spark, data_dir).where("invoice_date IS NOT NULL")
    scored_df = rfm.score_segments(
        rfm.rfm_measures(dated_lines, COMBINATION_KEYS), accuracy=_CUT_ACCURACY
    )
    return scored_df.drop("r_score", "f_score")


def customer_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by profit and compute cumulative profit and revenue."""
    return summaries.profit_curve(invoice_lines(spark, data_dir), "l3_customer")
