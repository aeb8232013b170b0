"""Shared helpers for the built-in reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marginscope.jobs.inputs import read_invoice_lines, read_order_lines
from marginscope.sources.files import table_path
from marginscope.sources.scratch import new_scratch_path
from marginscope.sources.warehouse import ParquetWarehouse

# Built-in reports use a fixed timestamp so that their output is deterministic.
RUN_TIMESTAMP = "2025-11-17 10:00:00"


def invoice_lines_path(data_dir: str) -> str:
    """Return the path to the invoice lines table."""
    return table_path(data_dir, "invoice_lines")


def invoice_lines(
    spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read the invoice lines, optionally selecting only ``columns``."""
    return read_invoice_lines(spark, invoice_lines_path(data_dir), columns)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines."""
    return read_order_lines(spark, table_path(data_dir, "order_lines"))


def create_scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return ParquetWarehouse(spark, new_scratch_path(spark, "warehouse"))
