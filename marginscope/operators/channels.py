"""Resolve each customer and product type pair to a single distribution channel.

A pair's lines are sometimes booked under several channels, which would split them across peer
cohorts. Conflicts are resolved by assigning the pair's most frequent channel to all its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from marginscope.columns import CUSTOMER_PRODUCT_KEYS
from marginscope.operators.joins import Lookup

CHANNEL = "distribution_channel"

# Null counts as a channel. Ties are broken by ascending channel name, nulls first.
_DOMINANT_CHANNEL_EXPR = (
    f"min(struct(-record_count, {CHANNEL})).{CHANNEL} AS dominant_channel"
)


def count_channels(
    lines: DataFrame, also: Sequence[Column] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``record_count`` and the ``also`` aggregates per pair, channel and ``by`` columns."""
    grouped = lines.groupBy(*CUSTOMER_PRODUCT_KEYS, CHANNEL, *by)
    return grouped.agg(expr("count(*) AS record_count"), *also)


def find_conflicts(counts: DataFrame) -> DataFrame:
    """Find multi-channel pairs in :func:`count_channels` output and count the lines to reassign."""
    pairs = counts.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
        expr(f"count({CHANNEL}) AS num_channels"),
        expr("sum(record_count) AS line_count"),
        expr(_DOMINANT_CHANNEL_EXPR),
        expr("sum(record_count) - max(record_count) AS changed_lines"),
    )
    return pairs.where("num_channels > 1")


class DominantChannelMapping:
    """Lookup of each multi-channel pair's dominant channel, built from :func:`count_channels`."""

    def __init__(self, counts: DataFrame) -> None:
        pairs = counts.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
            expr(_DOMINANT_CHANNEL_EXPR), expr("count(*) > 1 AS is_mixed")
        )
        self._mixed_pairs = Lookup(pairs.where("is_mixed"), CUSTOMER_PRODUCT_KEYS)

    def apply(self, lines: DataFrame) -> DataFrame:
        """Replace each pair's channel with its dominant one, preserving all rows and columns."""
        channel = expr(f"if(is_mixed, dominant_channel, {CHANNEL})")
        resolved = self._mixed_pairs.onto(lines).withColumn(CHANNEL, channel)
        return resolved.drop("is_mixed", "dominant_channel")

    def audit(self, counts: DataFrame) -> DataFrame:
        """Return a summary row of ``conflicts_before``, ``conflicts_after`` and ``lines_after``.

        The mapping is applied to the aggregated counts to avoid rescanning the lines.
        """
        resolved = self.apply(counts.withColumn("booked", col(CHANNEL)))
        pairs = resolved.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
            expr("min(booked) < max(booked) AS had_conflict"),
            expr(f"min({CHANNEL}) < max({CHANNEL}) AS has_conflict"),
            expr("sum(record_count) AS line_count"),
        )
        return pairs.selectExpr(
            "count_if(had_conflict) AS conflicts_before",
            "count_if(has_conflict) AS conflicts_after",
            "nvl(sum(line_count), 0) AS lines_after",
        )


def apply_dominant_channel(lines: DataFrame) -> DataFrame:
    """Assign each line the most frequent channel for its customer and product type."""
    return DominantChannelMapping(count_channels(lines)).apply(lines)
