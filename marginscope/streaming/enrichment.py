"""Enrich streaming order lines with branch attributes and the effective price rule version."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from marginscope.columns import MONEY_TYPE
from marginscope.jobs.inputs import read_export
from marginscope.operators.joins import join_lookup
from marginscope.operators.pricing import RULE_KEY, VERSION_COLUMNS, add_price_version
from marginscope.streaming.feeds import FILES_PER_BATCH, read_file_stream

BRANCH = "price_branch_id"
BRANCH_ATTRIBUTES = ("price_branch_region_id", "price_branch_type")

LINE_SCHEMA = f"""
    ledger_id bigint, order_line int, invoice_date date, net_revenue {MONEY_TYPE},
    {BRANCH} bigint, {RULE_KEY} bigint"""


class ParquetSource(NamedTuple):
    """A Parquet path and a mapping from its source column names to the standard names."""

    path: str
    headers: Mapping[str, str]


def land_enriched_orders(
    spark: SparkSession,
    orders: ParquetSource,
    branches: ParquetSource,
    prices: ParquetSource,
    target_path: str,
    checkpoint_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Return a writer that applies :func:`enrich` to new orders and appends to ``target_path``.

    Raises if a source is missing a required column. The query is stateless, and Spark's file sink
    writes each micro-batch exactly once. The branch and price tables are read when the job starts.
    """
    enriched_df = enrich(
        read_file_stream(
            spark, orders.path, LINE_SCHEMA, files_per_batch, orders.headers
        ),
        read_export(spark, *branches, [BRANCH, *BRANCH_ATTRIBUTES]),
        read_export(spark, *prices, [RULE_KEY, *VERSION_COLUMNS]),
    )
    writer = enriched_df.writeStream.format("parquet")
    return writer.options(path=target_path, checkpointLocation=checkpoint_path)


def enrich(
    order_lines: DataFrame, branches: DataFrame, price_matrix: DataFrame
) -> DataFrame:
    """Add the branch region, branch type and price version to each order line.

    Returns exactly one row per order line, with nulls where a lookup has no match.
    """
    grouped_branches = branches.where(f"{BRANCH} IS NOT NULL").groupBy(BRANCH)
    deduplicated_branches = grouped_branches.agg(
        F.max(struct(*BRANCH_ATTRIBUTES)).alias("branch")
    )
    lines_with_branch = join_lookup(
        order_lines, deduplicated_branches.select(BRANCH, "branch.*"), [BRANCH]
    )
    return add_price_version(lines_with_branch, price_matrix)
