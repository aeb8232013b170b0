"""Incremental table updates for late-arriving and restated invoice lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from marginscope.columns import CUSTOMER_PRODUCT_KEYS
from marginscope.functions.aggregates import sum_columns
from marginscope.functions.dates import month_number, month_start
from marginscope.functions.sqltext import name
from marginscope.operators.cleaning import on_or_after
from marginscope.sources.versioned import VersionedTable

LINE_ID = "invoice_line_id"

# A line's current version is the first row when sorted by these columns in descending order.
VERSION_ORDER = (
    "loaded_at",
    "enterprise_profit",
    "cost_to_serve",
    "net_revenue",
    "invoice_date",
    "l3_customer",
)

# Ids increase with each load, so late and restated lines fall in the last few million-id ranges.
_ID_SHARD = f"pmod({LINE_ID} DIV 1000000, 256)"

MONTHLY_AMOUNTS = ("net_revenue", "order_qty_lbs", "cost_to_serve", "enterprise_profit")


def current_versions(lines: DataFrame) -> DataFrame:
    """Return the latest version per line id, breaking ties deterministically on all other columns.

    Spark keeps only the top-ranked row per id in each task before the shuffle, so ids with many
    versions do not cause skew.
    """
    sort_columns = dict.fromkeys([*VERSION_ORDER, *lines.drop(LINE_ID).columns])
    version_window = Window.partitionBy(LINE_ID).orderBy(
        *(desc(name(c)) for c in sort_columns)
    )
    ranked_df = lines.withColumn("_place", row_number().over(version_window))
    return ranked_df.where("_place = 1").drop("_place")


def current_lines_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the current-version table that :func:`merge_invoice_lines` maintains at ``target``."""
    return VersionedTable(spark, target, shard=_ID_SHARD, settle=current_versions)


def merge_invoice_lines(lines: DataFrame, target: str) -> VersionedTable:
    """Upsert ``lines`` into the current-version table at ``target``, creating it if needed.

    Only the ids in ``lines`` are written, and existing rows are not read. Versions are resolved at
    read time (merge-on-read), so the merge is idempotent and stale rows have no effect.
    """
    table = current_lines_table(lines.sparkSession, target)
    table.merge(lines)
    return table


def refresh_monthly_totals(lines: DataFrame, target: str) -> VersionedTable:
    """Incrementally refresh the monthly totals at ``target`` from the append-only ``lines``.

    Scans only the invoice dates to find months whose line count differs from the stored count,
    then reads, re-aggregates and overwrites just those months. The result does not depend on load
    order or batching, and rerunning or restarting a refresh never double-counts.
    """
    table = VersionedTable(
        lines.sparkSession, target, shard=month_number("invoice_month")
    )
    lines = lines.withColumn("invoice_month", month_start("invoice_date"))
    if table.exists():
        stored_counts = table.read().groupBy("invoice_month").agg(F.sum("line_count"))
        changed_months = (
            lines.groupBy("invoice_month").count().subtract(stored_counts).collect()
        )
        if not changed_months:
            return table
        lines = lines.where(
            _month_filter(lines, [row.invoice_month for row in changed_months])
        )
    grouped = lines.groupBy("invoice_month", *CUSTOMER_PRODUCT_KEYS)
    table.replace_shards(
        grouped.agg(expr("count(*) AS line_count"), *sum_columns(*MONTHLY_AMOUNTS))
    )
    return table


def _month_filter(lines: DataFrame, months: list[dt.date | None]) -> Column:
    """Build a filter for ``months``, with a lower bound on the raw date for predicate pushdown."""
    non_null_months = list(filter(None, months))
    in_date_range = on_or_after(
        lines, "invoice_date", min(non_null_months, default=None)
    )
    in_months = in_date_range & col("invoice_month").isin(non_null_months)
    return in_months | col("invoice_date").isNull() if None in months else in_months
