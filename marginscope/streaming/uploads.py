"""Merge streaming watchlist uploads, including those that span batches or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marginscope.operators import watchlists
from marginscope.sources.versioned import VersionedTable
from marginscope.streaming.feeds import merge_exactly_once

_OWNER_SHARD = f"pmod(hash({watchlists.OWNER}), 16)"


def merge_uploads(
    uploads: DataFrame,
    initial: DataFrame,
    target: str,
    checkpoint: str,
    take_over: bool = False,
) -> DataStreamWriter:
    """Merge each batch into the table at ``target``, seeding it from ``initial`` if it is missing.

    A batch only appends to the table's journal, however many entries its owners already have. The
    table is tied to one checkpoint; pass ``take_over`` to continue writing from a new source.
    """
    table = _watchlist_table(uploads.sparkSession, target)
    if not table.exists():
        table.replace(watchlists.open_journal(initial, uploads))
    return merge_exactly_once(
        watchlists.to_journal(uploads), table, checkpoint, take_over
    )


def read_watchlist(spark: SparkSession, target: str) -> DataFrame:
    """Read the watchlist as of the last completed batch."""
    return watchlists.journal_to_watchlist(_watchlist_table(spark, target).read())


def _watchlist_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, target, shard=_OWNER_SHARD, settle=watchlists.settle)
