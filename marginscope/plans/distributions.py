"""Reports for intermediate benchmark steps: outlier trimming, quantile grids and stored limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginscope.columns import CUSTOMER_PRODUCT_KEYS
from marginscope.functions.labels import cohort_key
from marginscope.jobs.invoice_reports import (
    BENCHMARK_INPUTS,
    BenchmarkObservations,
    InvoiceReports,
)
from marginscope.metrics import expand_metrics
from marginscope.operators import benchmarks, breaches
from marginscope.operators.benchmarks import BAD_TARGET, BENCHMARKED_METRICS
from marginscope.operators.measures import with_metrics
from marginscope.operators.outliers import (
    IQR_FENCES,
    PERCENTILE_FENCES,
    Fences,
    trim_metrics,
    trim_values,
)
from marginscope.operators.quantiles import FINE_ACCURACY
from marginscope.operators.repeated_trim import trim_until_stable
from marginscope.operators.reshape import unpivot_metrics, replicate_by_weight
from marginscope.plans.common import invoice_lines
from marginscope.sources.files import read_table


def trim_global_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost-to-serve values within the global IQR bounds."""
    return _trim_overall(spark, data_dir, expand_metrics("cost_to_serve"), IQR_FENCES)


def trim_global_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier 2 values between the global 5th and 95th percentiles."""
    return _trim_overall(spark, data_dir, expand_metrics("tier_2"), PERCENTILE_FENCES)


def trim_cohort_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier 3 values within their cohort's IQR bounds."""
    return _trim_by_cohort(spark, data_dir, expand_metrics("tier_3"), IQR_FENCES)


def trim_cohort_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit values between their cohort's 5th and 95th percentiles."""
    return _trim_by_cohort(
        spark, data_dir, expand_metrics("enterprise_profit"), PERCENTILE_FENCES
    )


def repeated_iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim each cohort's per-pound costs until no outliers remain."""
    metrics = ["cost_to_serve_per_lb", "tier_2_per_lb", "tier_3_per_lb"]
    values = unpivot_metrics(
        _read_booked_metrics(spark, data_dir, metrics), ["cohort"], metrics
    )
    return trim_until_stable(values, ["cohort", "metric"])


def weighted_cohort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark observations: each non-outlier metric value and its recency weight."""
    values = _reports(spark, data_dir).cohort_values(
        also=["invoice_line_id", "quarter_label"]
    )
    return values.select(
        "invoice_line_id",
        "cohort",
        "order_type",
        "quarter_label",
        "metric",
        "value",
        "weight",
    )


def replicated_cohort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate cost-to-serve observations by weight, for tools that do not support weights."""
    lines = invoice_lines(spark, data_dir, BENCHMARK_INPUTS)
    return replicate_by_weight(
        InvoiceReports(lines, metrics=["cost_to_serve"]).cohort_values()
    )


def overall_quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted percentiles p5 to p95 per metric and order type."""
    return _evidence_with_order_type(spark, data_dir).grid(["order_type"])


def approx_quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the percentiles per metric and order type, within a rank error of 1 in 10,000."""
    return _evidence_with_order_type(spark, data_dir).grid(
        ["order_type"], accuracy=FINE_ACCURACY
    )


def cohort_quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted percentiles p5 to p95 per metric, cohort and order type."""
    return _evidence_with_order_type(spark, data_dir, "cohort").grid(
        ["cohort", "order_type"]
    )


def snap_to_grid_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive bad benchmarks by matching each cohort's low percentile to the nearest overall one."""
    observations = _evidence_with_order_type(spark, data_dir, "cohort")
    keys = ["metric", "order_type"]
    cohort_targets = observations.grid(["order_type", "cohort"], BAD_TARGET.levels)
    cohort_targets = cohort_targets.selectExpr(
        *keys, "cohort", f"{BAD_TARGET.choose('p{}')} AS cohort_target"
    )
    overall_grid = observations.grid(["order_type"])
    return benchmarks.snap_to_grid(cohort_targets, overall_grid, keys, "cohort_target")


def snap_to_grid_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cohort's p90 to the nearest company-wide percentile, across all order types."""
    observations = _reports(spark, data_dir).evidence(["cohort"])
    cohort_targets = observations.grid(["cohort"], levels=[90])
    cohort_targets = cohort_targets.selectExpr("metric", "cohort", "p90 AS cohort_p90")
    return benchmarks.snap_to_grid(
        cohort_targets, observations.grid([]), ["metric"], "cohort_p90"
    )


def attach_cohort_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line's metrics to the bad limits that planners set for its cohort."""
    lines = _read_booked_metrics(
        spark, data_dir, BENCHMARKED_METRICS, ["invoice_line_id"]
    )
    limits = read_table(spark, data_dir, "cohort_limits")
    return benchmarks.attach_benchmarks(lines, limits, "bad_limit")


def limit_breaches_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer and product type on breaches below the planners' bad limits."""
    return _segment_limit_breaches(
        spark, data_dir, "bad_limit", breaches.BreachSide.BELOW
    )


def limit_breaches_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer and product type on breaches above the planners' good limits."""
    return _segment_limit_breaches(
        spark, data_dir, "good_limit", breaches.BreachSide.ABOVE
    )


def _read_booked_metrics(
    spark: SparkSession, data_dir: str, metrics: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics for all invoice lines, deriving each cohort from the line's booked channel."""
    lines = invoice_lines(spark, data_dir).withColumn("cohort", cohort_key())
    return with_metrics(lines, [*ids, "cohort"], metrics)


def _trim_overall(
    spark: SparkSession, data_dir: str, metrics: Sequence[str], fences: Fences
) -> DataFrame:
    lines = with_metrics(invoice_lines(spark, data_dir), ["invoice_line_id"], metrics)
    return trim_values(
        unpivot_metrics(lines, ["invoice_line_id"], metrics), fences=fences
    )


def _trim_by_cohort(
    spark: SparkSession, data_dir: str, metrics: Sequence[str], fences: Fences
) -> DataFrame:
    lines = _read_booked_metrics(spark, data_dir, metrics, ["invoice_line_id"])
    return trim_metrics(
        lines, ["invoice_line_id", "cohort"], ["cohort"], metrics, fences
    )


def _reports(spark: SparkSession, data_dir: str) -> InvoiceReports:
    return InvoiceReports(
        invoice_lines(spark, data_dir, ["invoice_line_id", *BENCHMARK_INPUTS])
    )


def _evidence_with_order_type(
    spark: SparkSession, data_dir: str, *by: str
) -> BenchmarkObservations:
    return (
        _reports(spark, data_dir)
        .evidence([*by, "order_type"])
        .where("order_type IS NOT NULL")
    )


def _segment_limit_breaches(
    spark: SparkSession, data_dir: str, limit: str, side: breaches.BreachSide
) -> DataFrame:
    limits = read_table(spark, data_dir, "cohort_limits").where(f"NOT isnan({limit})")
    lines = _read_booked_metrics(
        spark, data_dir, BENCHMARKED_METRICS, [*CUSTOMER_PRODUCT_KEYS, "invoice_date"]
    )
    lines = benchmarks.attach_benchmarks(lines, limits, limit)
    counts = breaches.count_breaches(
        lines, CUSTOMER_PRODUCT_KEYS, BENCHMARKED_METRICS, side
    )
    return breaches.segment_breaches(counts, CUSTOMER_PRODUCT_KEYS, BENCHMARKED_METRICS)
