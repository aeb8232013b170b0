"""Evaluate analyst-defined thresholds against the invoice lines of watchlisted customers.

Many analysts watch the largest customers, so joining thresholds directly to lines would cause a
many-to-many row explosion. Instead, alert levels and metric values are sorted together, and each
level takes the running count and latest date of the values that precede it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from marginscope.functions.sqltext import names
from marginscope.metrics import METRICS
from marginscope.operators.benchmarks import unpack_benchmark_key
from marginscope.operators.joins import join_lookup
from marginscope.operators.running import running_totals
from marginscope.sources.scratch import materialize

_THRESHOLD_KEY = ("user_cred", "l3_customer", "benchmark_key", "alert_level")
_SUBJECT_KEY = ("l3_customer", "cohort", "order_type")
_SERIES_KEY = (*_SUBJECT_KEY, "metric")
_SERIES_VALUE_KEY = (*_SERIES_KEY, "value")


def evaluate_thresholds(watchlist_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compute ``line_count``, ``breach_count`` and ``last_breach_date`` per distinct threshold.

    ``lines_df`` must contain the customer, cohort, order type, invoice date and all metrics. A
    line breaches a threshold when its metric is strictly below the alert level.
    """
    valid_df = watchlist_df.where("l3_customer IS NOT NULL AND alert_level IS NOT NULL")
    unpacked_df = unpack_benchmark_key(valid_df.select(*_THRESHOLD_KEY).distinct())
    thresholds_df = materialize(
        unpacked_df.where("metric IS NOT NULL").withColumn(
            "value", expr("double(alert_level)")
        )
    )
    values_df = materialize(_aggregate_watched_values(thresholds_df, lines_df))
    line_counts_df = values_df.groupBy(*_SERIES_KEY).agg(
        expr("sum(lines) AS line_count")
    )
    breaches_df = join_lookup(
        thresholds_df, _count_values_below(thresholds_df, values_df), _SERIES_VALUE_KEY
    )
    return join_lookup(breaches_df, line_counts_df, _SERIES_KEY).selectExpr(
        *_THRESHOLD_KEY,
        "nvl(line_count, 0) AS line_count",
        "breach_count",
        "last_breach_date",
    )


def _aggregate_watched_values(
    thresholds_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Compute the number of ``lines`` and their ``latest`` date per watched series and value.

    Values that breach all of a series' alert levels are collapsed into one row before the shuffle,
    as are those that breach none (including nulls). Only values between the levels stay distinct.
    """
    bounds_df = thresholds_df.groupBy(*_SERIES_KEY).agg(
        expr("min(value) low"), expr("max(value) high")
    )
    bounds_df = bounds_df.withColumn(
        "position", array_position(lit(list(METRICS)), col("metric"))
    )
    # The collected list is bounded: each subject has at most one entry per known metric.
    subject_bounds_df = bounds_df.groupBy(*_SUBJECT_KEY).agg(
        expr("collect_list(struct(metric, position, low, high)) AS spans")
    )
    projected_df = lines_df.selectExpr(
        *_SUBJECT_KEY, "invoice_date", f"array({names(METRICS)}) AS metrics"
    )
    collapsed_value_sql = """CASE WHEN exact < low THEN double('-inf') WHEN exact < high THEN exact
        ELSE double('inf') END AS value"""
    return (
        join_lookup(projected_df, subject_bounds_df, _SUBJECT_KEY, "inner")
        .selectExpr("*", "inline(spans)")
        .withColumn("exact", expr("get(metrics, int(position) - 1)"))
        .groupBy(*_SERIES_KEY, expr(collapsed_value_sql))
        .agg(expr("count(*) AS lines"), expr("max(invoice_date) AS latest"))
    )


def _count_values_below(thresholds_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Compute the count and latest date of values below each distinct alert level in a series."""
    levels_df = (
        thresholds_df.select(*_SERIES_VALUE_KEY).distinct().withColumn("lines", lit(0))
    )
    # Level rows have lines = 0, so they sort before equal values and exclude them from the count.
    cumulative_df = running_totals(
        values_df.unionByName(levels_df, allowMissingColumns=True),
        _SERIES_KEY,
        order=["value", "lines"],
        sums={"breach_count": "lines"},
        maxima={"last_breach_date": "latest"},
    )
    return cumulative_df.where("lines = 0").select(
        *_SERIES_VALUE_KEY, "breach_count", "last_breach_date"
    )
