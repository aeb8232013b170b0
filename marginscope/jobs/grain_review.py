"""Run the reporting jobs at a custom grain to find underperforming and outperforming groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginscope.jobs import reporting
from marginscope.jobs.invoice_reports import Grain
from marginscope.operators.joins import null_safe_join
from marginscope.operators.reshape import unpivot_metrics
from marginscope.operators.summaries import ALL_PERIODS
from marginscope.sources.warehouse import Warehouse

_SEGMENT_TABLE_BY_SIDE = {
    "bad": reporting.BAD_SEGMENTS,
    "good": reporting.GOOD_SEGMENTS,
}
_BREACH_FIELDS = ("segment", "recency", "frequency")


def review_grain(
    spark: SparkSession,
    source: str,
    target: Warehouse | str,
    run_timestamp: str,
    grain: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Overwrite the benchmark, sales and segment tables for ``grain`` and ``metrics``.

    Reads the tables back and returns one row per group and metric, with the line count, median,
    and bad-side and good-side segment, recency and frequency. Nulls in grain columns are filled
    with ``UNKNOWN``. Lines are compared with the same cohort benchmarks as in the standard tables.
    """
    custom_grain = Grain(grain, sales_also=(), fill_nulls=True)
    settings = reporting.Settings(grain=custom_grain, metrics=metrics)
    tables = [
        reporting.BENCHMARKS,
        reporting.SALES_METRICS,
        *_SEGMENT_TABLE_BY_SIDE.values(),
    ]
    warehouse = reporting.publish_tables(
        spark, source, target, run_timestamp, tables, settings
    )

    all_periods_df = warehouse.read(reporting.SALES_METRICS).where(
        col("fiscal_year") == ALL_PERIODS
    )
    wide_df = all_periods_df.selectExpr(
        *grain, "order_frequency", *(f"{m}_median AS {m}" for m in metrics)
    )
    for side, table in _SEGMENT_TABLE_BY_SIDE.items():
        breach_exprs = (
            f"{m}_{field} AS {m}_{side}_{field}"
            for m in metrics
            for field in _BREACH_FIELDS
        )
        wide_df = null_safe_join(
            wide_df, warehouse.read(table).selectExpr(*grain, *breach_exprs), grain
        )
    suffix_by_column = {
        f"{side}_{field}": f"_{side}_{field}"
        for side in _SEGMENT_TABLE_BY_SIDE
        for field in _BREACH_FIELDS
    }
    recency_casts = {
        f"{side}_recency": col(f"{side}_recency").cast("int")
        for side in _SEGMENT_TABLE_BY_SIDE
    }
    long_df = unpivot_metrics(
        wide_df, [*grain, "order_frequency"], metrics, suffix_by_column
    ).withColumns(recency_casts)
    return long_df.selectExpr(
        *grain, "metric", "order_frequency", "value AS median_value", *suffix_by_column
    )
