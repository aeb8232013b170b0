"""Incrementally update monthly account profiles as order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marginscope.columns import ACCOUNT_KEYS
from marginscope.functions.dates import month_number
from marginscope.operators.accounts import profile_account_months
from marginscope.sources.versioned import VersionedTable
from marginscope.streaming.feeds import upsert_into


def maintain_monthly_profiles(
    lines: DataFrame, target: str, checkpoint: str
) -> DataStreamWriter:
    """Upsert the profiles affected by each batch.

    There is no watermark, because a late-arriving line must update its month regardless of age. The
    state is one row of sums per profile; on a cluster, use the RocksDB state store.
    """
    table = _profiles_table(lines.sparkSession, target)
    return upsert_into(profile_account_months(lines), table, checkpoint)


def read_monthly_profiles(spark: SparkSession, target: str) -> DataFrame:
    """Read the profiles as of the last completed batch."""
    return _profiles_table(spark, target).read()


def _profiles_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(
        spark, target, ["invoice_month", *ACCOUNT_KEYS], month_number("invoice_month")
    )
