"""Streaming jobs run as backfills: each replays a full table and returns the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marginscope.columns import (
    INVOICE_LINES_SCHEMA,
    INVOICE_HEADER_MAPPING,
    ORDER_LINES_SCHEMA,
    ORDER_HEADER_MAPPING,
    WATCHLIST_UPLOADS_SCHEMA,
)
from marginscope.functions.aggregates import sum_columns
from marginscope.functions.dates import month_start
from marginscope.plans.common import invoice_lines_path
from marginscope.sources.files import read_parquet, read_table, table_path
from marginscope.sources.scratch import new_scratch_path
from marginscope.streaming import landing, limits, load_quality, profiles, uploads
from marginscope.streaming.feeds import run_available_batches, replay_as_stream


def stream_invoice_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated invoice rows and return reconciliation totals by invoice month."""
    lines, (target, checkpoint) = _invoice_stream(spark, data_dir), _folders(spark)
    run_available_batches(landing.land_invoice_lines(lines, target, checkpoint))
    landed_lines = landing.read_landed(spark, target, lines.schema)
    return landed_lines.groupBy(month_start("invoice_date").alias("invoice_month")).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT invoice_line_id) AS line_ids"),
        *sum_columns("net_revenue", "cost_to_serve"),
    )


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each line and percent-of-sales metric below its cohort's stored limit."""
    target, checkpoint = _folders(spark)
    cohort_limits = read_table(spark, data_dir, "cohort_limits")
    run_available_batches(
        limits.raise_alerts(
            _invoice_stream(spark, data_dir), cohort_limits, target, checkpoint
        )
    )
    return read_parquet(spark, target)


def stream_breach_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency and recency of per-pound limit breaches by customer and product type."""
    lines, (target, checkpoint) = _invoice_stream(spark, data_dir), _folders(spark)
    cohort_limits = read_table(spark, data_dir, "cohort_limits")
    run_available_batches(
        limits.maintain_breach_counters(lines, cohort_limits, target, checkpoint)
    )
    return limits.read_breach_counters(spark, target)


def stream_monthly_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly account profiles incrementally from micro-batches."""
    target, checkpoint = _folders(spark)
    source = table_path(data_dir, "order_lines")
    lines = replay_as_stream(
        spark, source, ORDER_LINES_SCHEMA, headers=ORDER_HEADER_MAPPING
    )
    run_available_batches(profiles.maintain_monthly_profiles(lines, target, checkpoint))
    return profiles.read_monthly_profiles(spark, target)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid row counts and a quality score for each day's invoice loads."""
    target, checkpoint = _folders(spark)
    run_available_batches(
        load_quality.maintain_daily_quality(
            _invoice_stream(spark, data_dir), target, checkpoint
        )
    )
    return load_quality.read_daily_quality(spark, target)


def stream_watchlist_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all uploads in micro-batches and return the resulting watchlist."""
    target, checkpoint = _folders(spark)
    source = table_path(data_dir, "watchlist_uploads")
    upload_stream = replay_as_stream(spark, source, WATCHLIST_UPLOADS_SCHEMA)
    initial_watchlist = read_table(spark, data_dir, "watchlist")
    run_available_batches(
        uploads.merge_uploads(upload_stream, initial_watchlist, target, checkpoint)
    )
    return uploads.read_watchlist(spark, target)


def _invoice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source = invoice_lines_path(data_dir)
    return replay_as_stream(
        spark, source, INVOICE_LINES_SCHEMA, headers=INVOICE_HEADER_MAPPING
    )


def _folders(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "stream-table"), new_scratch_path(
        spark, "stream-checkpoint"
    )
