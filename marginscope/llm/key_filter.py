"""Pre-filter scanned rows by key to avoid shuffling text that is not needed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BITS_PER_KEY = 32

# 64 MB cap. Keys beyond its capacity raise the false positive rate, which only affects runtime.
MAX_BITS = 2**29

_STRIDE = 1_000_003


@dataclass(frozen=True)
class KeyFilter:
    """A bounded-size bitmap filter with no false negatives and about 3% false positives.

    Each key combines an id and a small integer, such as a document id and a line number.
    """

    words: Broadcast
    bits: int

    def might_hold(self, ids: np.ndarray, parts: np.ndarray | int = 0) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        bit_indices = (ids % self.bits * _STRIDE + parts) % self.bits
        return (self.words.value[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(
            bool
        )


def build_key_filter(keys: DataFrame, max_keys: int) -> KeyFilter:
    """Build a filter on the ``id`` and ``part`` columns of ``keys``, for up to ``max_keys`` rows."""
    num_bits = min(BITS_PER_KEY * max_keys, MAX_BITS) + 63
    bit_indices = keys.selectExpr(
        f"pmod(pmod(id, {num_bits}L) * {_STRIDE} + part, {num_bits}L) AS slot"
    )
    bitmask = expr("bit_or(shiftleft(1L, int(slot % 64))) AS flags")
    nonzero_words = (
        bit_indices.groupBy(expr("slot DIV 64 AS word")).agg(bitmask).toArrow()
    )
    words = np.zeros(num_bits // 64 + 1, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["flags"].to_numpy()
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(words), num_bits)
