"""Readers for tables that use either source system headers or standard column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marginscope.columns import INVOICE_HEADER_MAPPING, ORDER_HEADER_MAPPING
from marginscope.operators.cleaning import rename_columns, select_required
from marginscope.sources.files import read_parquet


def read_export(
    spark: SparkSession,
    source: str,
    header_mapping: Mapping[str, str],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read the table at ``source``, renaming columns to standard names using ``header_mapping``.

    If ``columns`` is given, select only those columns and raise an error if any are missing.
    """
    df = rename_columns(read_parquet(spark, source), header_mapping)
    return df if columns is None else select_required(df, columns)


def read_invoice_lines(
    spark: SparkSession,
    source: str,
    columns: Iterable[str] | None = None,
    header_mapping: Mapping[str, str] = INVOICE_HEADER_MAPPING,
) -> DataFrame:
    """Read the invoice lines at ``source`` using :func:`read_export`."""
    return read_export(spark, source, header_mapping, columns)


def read_order_lines(
    spark: SparkSession,
    source: str,
    header_mapping: Mapping[str, str] = ORDER_HEADER_MAPPING,
) -> DataFrame:
    """Read the order lines at ``source`` using :func:`read_export`."""
    return read_export(spark, source, header_mapping)
