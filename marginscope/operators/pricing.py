"""As-of joins from order lines to the price rule version in effect on the invoice date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from marginscope.functions.aggregates import sum_columns, sum_total_columns
from marginscope.operators.joins import join_lookup

RULE_KEY = "price_class_matrix_id"
VERSION_COLUMNS = ("effective_date", "matrix_adj_id", "price_formula")

_AMOUNTS = ("net_revenue", "price_override_cost")


def add_price_version(lines: DataFrame, price_matrix: DataFrame) -> DataFrame:
    """Add :data:`VERSION_COLUMNS` to each line, matching as in :func:`overrides_by_version`.

    Each line is returned exactly once. A rule's versions, at most one per day, are joined as a
    single array, so ``lines`` may be a streaming DataFrame.
    """
    per_rule = _latest_version_per_day(price_matrix).groupBy(RULE_KEY)
    version_history = per_rule.agg(expr("collect_list(version) AS _all"))
    effective_version = expr(
        "array_max(filter(_all, v -> v.effective_date <= date(invoice_date)))"
    )
    matched = join_lookup(lines, version_history, [RULE_KEY]).withColumn(
        "_version", effective_version
    )
    return matched.select("*", "_version.*").drop("_all", "_version")


def overrides_by_version(lines: DataFrame, price_matrix: DataFrame) -> DataFrame:
    """Aggregate line counts, override counts and amounts by price rule and ``effective_date``.

    A line matches its rule's latest version on or before its invoice date; unmatched lines get a
    null date. Ties between same-day versions go to the highest adjustment ID, then formula.

    Both sides are pre-aggregated to one row per rule and day, then unioned and forward-filled. This
    avoids joining each line to every version, and bounds a skewed rule's rows by the number of days.
    """
    daily_totals = lines.groupBy(RULE_KEY, expr("date(invoice_date) AS day")).agg(
        expr("count(*) AS line_count"),
        expr("count_if(is_price_override = 1) AS override_lines"),
        *sum_columns(*_AMOUNTS),
    )
    window = f"PARTITION BY {RULE_KEY} ORDER BY day, version IS NULL ROWS UNBOUNDED PRECEDING"
    return (
        daily_totals.unionByName(
            _latest_version_per_day(price_matrix), allowMissingColumns=True
        )
        .withColumn("version", expr(f"last(version, true) OVER ({window})"))
        .where("line_count IS NOT NULL")
        .groupBy(RULE_KEY, "version.effective_date", "version.price_formula")
        .agg(
            *sum_columns("line_count", "override_lines"),
            *sum_total_columns(*_AMOUNTS),
        )
    )


def _latest_version_per_day(price_matrix: DataFrame) -> DataFrame:
    return (
        price_matrix.where(f"{RULE_KEY} IS NOT NULL AND effective_date IS NOT NULL")
        .groupBy(RULE_KEY, expr("date(effective_date) AS day"))
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("version"))
    )
