"""Approximate corpus token frequencies in a fixed-size sketch that is small enough to broadcast.

Every token occurrence is counted in a hash bucket. Collisions overestimate a token's frequency.
Prefix filtering is exact under any consistent token ordering, so collisions can hurt performance
but never cause a missed match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from marginscope.llm.arrays import split_text_batches

# Each of the 2 ** bits buckets takes 8 bytes in a counting task and one byte when broadcast.
DEFAULT_BITS = 22
MAX_BITS = 28

_PAGE_BITS = 16
_PAGE_SCHEMA = "page long, counts binary"
_TASKS_PER_LANE = 256
_LEVELS_PER_DOUBLING = 5
_LEVEL_SHIFT = np.uint64(56)


@dataclass(frozen=True)
class TokenFrequencySketch:
    """Token counts per hash bucket, quantised to one-byte levels on a log scale."""

    levels: Broadcast
    bits: int

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return token hashes with the frequency level in the top byte, so the rarest sort first."""
        levels = self.levels.value[_bucket_indices(tokens, self.bits)].astype(np.uint64)
        return (levels << _LEVEL_SHIFT) | (tokens & np.uint64((1 << 56) - 1))


def estimate_occurrences(keys: np.ndarray) -> np.ndarray:
    """Estimate token counts from :meth:`TokenFrequencySketch.keys`. Never underestimates."""
    return np.exp2((keys >> _LEVEL_SHIFT) / _LEVELS_PER_DOUBLING)


def count_tokens(
    texts: DataFrame,
    tokenise: Callable[[pa.Array], np.ndarray],
    bits: int = DEFAULT_BITS,
) -> TokenFrequencySketch:
    """Count the 64-bit token hashes that ``tokenise`` extracts from the ``text`` column."""
    if not _PAGE_BITS <= bits <= MAX_BITS:
        raise ValueError(
            f"The table of counts takes from {_PAGE_BITS} to {MAX_BITS} bits"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in split_text_batches(batches):
            np.add.at(counts, _bucket_indices(tokenise(batch["text"]), bits), 1)
        for page, page_counts in enumerate(counts.reshape(-1, 1 << _PAGE_BITS)):
            if page_counts.any():
                yield _encode_page(page, page_counts)

    # Aggregate pages in two stages so that no reducer reads a page from every scan task.
    partition_group = floor(spark_partition_id() / _TASKS_PER_LANE)
    pages_df = (
        texts.select("text")
        .mapInArrow(count_partition, _PAGE_SCHEMA)
        .withColumn("lane", partition_group)
    )
    partial_sums_df = pages_df.groupBy("page", "lane").applyInArrow(
        _sum_pages, _PAGE_SCHEMA
    )
    levels = np.zeros((1 << bits - _PAGE_BITS, 1 << _PAGE_BITS), np.uint8)
    for page, counts in (
        partial_sums_df.groupBy("page").applyInArrow(_sum_pages, _PAGE_SCHEMA).collect()
    ):
        levels[page] = np.ceil(
            np.log2(np.maximum(_counts(counts), 1)) * _LEVELS_PER_DOUBLING
        )
    return TokenFrequencySketch(
        texts.sparkSession.sparkContext.broadcast(levels.ravel()), bits
    )


def _bucket_indices(tokens: np.ndarray, bits: int) -> np.ndarray:
    return (tokens >> np.uint64(64 - bits)).view(np.int64)


def _sum_pages(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (_counts(page.as_py()) for batch in batches for page in batch["counts"])
    yield _encode_page(key[0].as_py(), sum(pages))


def _encode_page(page_index: int, counts: np.ndarray) -> pa.RecordBatch:
    """Encode a page as one row, using the smallest unsigned integer type that fits its counts."""
    packed = counts.astype(f"<u{np.min_scalar_type(counts.max()).itemsize}").tobytes()
    return pa.record_batch({"page": [page_index], "counts": [packed]})


def _counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) >> _PAGE_BITS}").astype(np.int64)
