"""The six invoice reporting tables and their downstream reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from marginscope.columns import CUSTOMER_PRODUCT_KEYS
from marginscope.functions.dates import quarter_start
from marginscope.jobs import invoice_reports, reporting
from marginscope.jobs.grain_review import review_grain
from marginscope.jobs.invoice_reports import (
    BENCHMARK_INPUTS,
    BenchmarkMethod,
    InvoiceReports,
)
from marginscope.metrics import PER_LB_METRICS, POUNDS
from marginscope.operators.benchmarks import attach_benchmarks, compare_benchmarks
from marginscope.operators.breaches import BreachSide, per_pound_savings
from marginscope.operators.cleaning import latest_date, on_or_after
from marginscope.operators.measures import with_metrics
from marginscope.operators.quantiles import FINE_ACCURACY
from marginscope.plans.common import (
    RUN_TIMESTAMP,
    invoice_lines,
    invoice_lines_path,
    create_scratch_warehouse,
)
from marginscope.sources.scratch import materialize


def dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, product, channel and year combinations that reports can filter on."""
    return _publish_and_read(spark, data_dir, reporting.DIMENSIONS)


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and total costs, profit and revenue per combination.

    Results are aggregated both by fiscal year and across all years.
    """
    return _publish_and_read(spark, data_dir, reporting.SALES_METRICS)


def cohort_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad and good outlier thresholds for each metric and cohort."""
    return _publish_and_read(spark, data_dir, reporting.BENCHMARKS)


def approx_cohort_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort benchmarks with approximate percentiles to reduce scans of large inputs."""
    settings = reporting.Settings(method=BenchmarkMethod(accuracy=FINE_ACCURACY))
    return _publish_and_read(spark, data_dir, reporting.BENCHMARKS, settings=settings)


def breach_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency and frequency of bad-benchmark breaches per combination and metric."""
    return _publish_and_read(
        spark, data_dir, reporting.BENCHMARKS, reporting.RECENCY_FREQUENCY
    )


def bad_outlier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment combinations by breaches below each metric's bad benchmark."""
    return _publish_and_read(
        spark, data_dir, reporting.BENCHMARKS, reporting.BAD_SEGMENTS
    )


def good_outlier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment combinations by breaches above each metric's good benchmark."""
    return _publish_and_read(
        spark, data_dir, reporting.BENCHMARKS, reporting.GOOD_SEGMENTS
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial refresh, resume it to complete all six tables, and summarize each table."""
    warehouse = create_scratch_warehouse(spark)
    job_args = (spark, invoice_lines_path(data_dir), warehouse, RUN_TIMESTAMP)
    reporting.refresh(*job_args, tables=[reporting.BENCHMARKS, reporting.DIMENSIONS])
    reporting.refresh(*job_args)

    def summarize_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            F.max("load_date").alias("load_date"),
        )

    return reduce(DataFrame.union, map(summarize_table, reporting.TABLES))


def combination_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination's sales totals with its bad and good breach counts."""
    reports = InvoiceReports(invoice_lines(spark, data_dir))
    benchmarks = materialize(reports.benchmarks())
    bad_segments, good_segments = (
        invoice_reports.build_segment_table(reports.breach_counts(benchmarks, side))
        for side in (BreachSide.BELOW, BreachSide.ABOVE)
    )
    return invoice_reports.build_scorecard(
        reports.sales_metrics(), bad_segments, good_segments
    )


def savings_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dollars saved per customer and product type by meeting bad per-pound benchmarks."""
    source = invoice_lines(spark, data_dir, BENCHMARK_INPUTS)
    reports = InvoiceReports(source, metrics=PER_LB_METRICS)
    join_keys = ["cohort", "order_type"]
    passthrough_columns = [*CUSTOMER_PRODUCT_KEYS, *join_keys, POUNDS]
    lines = with_metrics(reports.prepared.lines, passthrough_columns, PER_LB_METRICS)
    lines = attach_benchmarks(lines, reports.benchmarks(), "bad_benchmark", join_keys)
    return per_pound_savings(lines, CUSTOMER_PRODUCT_KEYS)


def benchmark_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current benchmarks with those from lines loaded before the current quarter."""
    lines = invoice_lines(spark, data_dir, [*BENCHMARK_INPUTS, "loaded_at"])
    reports = InvoiceReports(lines)
    new = reports.benchmarks()
    prior_lines = lines.where(
        ~on_or_after(lines, "loaded_at", quarter_start(reports.latest_date))
    )
    old = (
        InvoiceReports(prior_lines).benchmarks()
        if latest_date(prior_lines)
        else new.where("false")
    )
    return compare_benchmarks(old, new)


def lane_cost_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark logistics costs and profit for each lane (plant, warehouse and distance)."""
    lane_keys = ["production_plant", "fulfillment_warehouse", "product_distance"]
    metrics = ["interplant_logistics", "tier_2_per_lb", "enterprise_profit_pct_sales"]
    job_args = (
        spark,
        invoice_lines_path(data_dir),
        create_scratch_warehouse(spark),
        RUN_TIMESTAMP,
    )
    return review_grain(*job_args, lane_keys, metrics)


def _publish_and_read(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    settings: reporting.Settings = reporting.Settings(),
) -> DataFrame:
    """Publish ``tables`` to a scratch warehouse in one run and read back the last table."""
    job_args = (
        spark,
        invoice_lines_path(data_dir),
        create_scratch_warehouse(spark),
        RUN_TIMESTAMP,
    )
    return reporting.publish_tables(*job_args, tables, settings).read(tables[-1])
