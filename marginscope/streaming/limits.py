"""Check incoming invoice lines against their cohort's stored limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from marginscope.columns import CUSTOMER_PRODUCT_KEYS
from marginscope.functions.labels import cohort_key
from marginscope.metrics import PCT_SALES_METRICS, PER_LB_METRICS
from marginscope.operators.benchmarks import attach_benchmarks
from marginscope.operators.breaches import list_breaches
from marginscope.operators.cleaning import latest_date
from marginscope.operators.measures import with_metrics
from marginscope.sources.versioned import VersionedTable
from marginscope.streaming.feeds import upsert_into

_COUNTER_KEY = (*CUSTOMER_PRODUCT_KEYS, "cost_metric")
_COUNTER_SHARD = "pmod(hash(l3_customer), 16)"


def raise_alerts(
    lines: DataFrame, limits: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Append one alert per line and percent-of-sales metric that falls below its ``bad_limit``.

    The job is stateless, and Spark's file sink writes each batch exactly once.
    """
    id_cols = ["invoice_line_id", "invoice_date", "l3_customer", "cohort"]
    enriched_df = _attach_limits(lines, limits, id_cols, PCT_SALES_METRICS)
    alerts = list_breaches(enriched_df, id_cols, PCT_SALES_METRICS)
    writer = alerts.withColumnRenamed("benchmark", "bad_limit").writeStream.format(
        "parquet"
    )
    return writer.options(path=target, checkpointLocation=checkpoint)


def maintain_breach_counters(
    lines: DataFrame, limits: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Track the count and latest date of per-pound breaches by customer, product type and metric.

    Lines without a breach are counted under a null metric, so the table also records the latest
    date in the whole stream. Recency can then be derived at read time instead of being rewritten
    for every counter each day.
    """
    id_cols = [*CUSTOMER_PRODUCT_KEYS, "cohort", "invoice_date"]
    enriched_df = _attach_limits(
        lines.where("invoice_date IS NOT NULL"), limits, id_cols, PER_LB_METRICS
    )
    counters = (
        list_breaches(enriched_df, id_cols, PER_LB_METRICS, keep_clean_lines=True)
        .groupBy(*_COUNTER_KEY)
        .agg(
            expr("count(*) AS frequency"), expr("max(invoice_date) AS last_breach_date")
        )
    )
    table = VersionedTable(lines.sparkSession, target, _COUNTER_KEY, _COUNTER_SHARD)
    return upsert_into(counters, table, checkpoint)


def read_breach_counters(spark: SparkSession, target: str) -> DataFrame:
    """Read the counters and add ``recency``, in days before the stream's latest invoice."""
    counters = VersionedTable(spark, target, _COUNTER_KEY).read()
    as_of_date = lit(latest_date(counters, "last_breach_date")).cast("date")
    breach_counters = counters.where("cost_metric IS NOT NULL")
    return breach_counters.withColumn(
        "recency", datediff(as_of_date, "last_breach_date")
    )


def _attach_limits(
    lines: DataFrame, limits: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    # Spark orders NaN above every number, so every line would breach a NaN limit.
    valid_limits = limits.where("NOT isnan(bad_limit)")
    metrics_df = with_metrics(
        lines.withColumn("cohort", cohort_key()), id_cols, metrics
    )
    return attach_benchmarks(metrics_df, valid_limits, "bad_limit", metrics=metrics)
