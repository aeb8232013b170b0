"""Daily data quality report for invoice loads, updated as lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from marginscope.columns import INDICATOR_COLUMNS
from marginscope.sources.versioned import VersionedTable
from marginscope.streaming.feeds import upsert_into

# Check name -> (failure predicate, maximum percentage of a day's rows allowed to fail).
DAILY_CHECKS = {
    "null_customers": ("l3_customer IS NULL", 0),
    "null_costs": ("cost_to_serve IS NULL", 5),
    "bad_flags": (
        " OR ".join(f"{flag} NOT IN (0, 1)" for flag in INDICATOR_COLUMNS),
        0,
    ),
    "broken_totals": ("cost_to_serve != tier_1 + tier_2", 0),
    "stale_rows": ("datediff(date(loaded_at), invoice_date) > 7", 0),
}


def daily_quality(lines: DataFrame) -> DataFrame:
    """Compute each check's failure count and the percentage of checks passed per ``load_day``."""
    failure_exprs = (
        f"count_if({predicate}) AS {check}"
        for check, (predicate, _) in DAILY_CHECKS.items()
    )
    pass_exprs = (
        f"int({check} * 100 <= row_count * {max_pct})"
        for check, (_, max_pct) in DAILY_CHECKS.items()
    )
    return (
        lines.groupBy(expr("date(loaded_at) AS load_day"))
        .agg(expr("count(*) AS row_count"), *map(expr, failure_exprs))
        .withColumn(
            "score", expr(f"100 * ({' + '.join(pass_exprs)}) / {len(DAILY_CHECKS)}")
        )
    )


def maintain_daily_quality(
    lines: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Upsert the days affected by each batch. The state is one row per day."""
    table = VersionedTable(lines.sparkSession, target, ["load_day"])
    return upsert_into(daily_quality(lines), table, checkpoint)


def read_daily_quality(spark: SparkSession, target: str) -> DataFrame:
    """Read the daily report as of the last completed batch."""
    return VersionedTable(spark, target, ["load_day"]).read()
