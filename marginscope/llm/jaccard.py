"""Shared helpers for exact set-similarity joins: integer overlap bounds and set digests."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, call_function, lit

from marginscope.llm.arrays import mix, reduce_rows

DIGEST_COLUMNS = ("digest_0", "digest_1")


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction (0.8 to 4/5) so that exact boundary values are included."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def prefix_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix filter length. Any similar set must contain a token from the prefix."""
    required_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.minimum(sizes - required_overlap + 1, sizes)


def min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    """Return the minimum intersection size for sets of these sizes to meet the threshold."""
    divisor = threshold.numerator + threshold.denominator
    dividend = (size.cast("long") + other_size) * threshold.numerator
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def digests(tokens: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Compute an order-independent 128-bit digest per set, split across :data:`DIGEST_COLUMNS`."""
    token_hashes = mix(tokens)
    halves = (
        reduce_rows(np.add, hashes, sizes).view(np.int64)
        for hashes in (token_hashes, mix(token_hashes))
    )
    return dict(zip(DIGEST_COLUMNS, halves))


def with_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column name with ``other_`` for the right side of a self-join."""
    return df.toDF(*(f"other_{name}" for name in df.columns))


def verified(
    pairs: DataFrame, sets: DataFrame, key: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Filter candidate ``pairs`` to those whose Jaccard similarity meets the threshold.

    Each side's ``tokens`` are joined from ``sets`` on ``key`` or its ``other_``-prefixed columns.
    """
    joined = pairs.join(sets, list(key)).join(
        with_other_prefix(sets), [f"other_{name}" for name in key]
    )
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    required_overlap = min_overlap(F.size("tokens"), F.size("other_tokens"), threshold)
    return joined.where(overlap >= required_overlap).select(pairs.columns)
