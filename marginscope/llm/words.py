"""Word, line and shingle tokenisation shared by Spark expressions and Arrow batches.

A word is a run of characters other than ASCII whitespace. In batches, words and shingles are
represented as 64-bit hashes, so two distinct values collide with probability 2 ** -64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from marginscope.llm.arrays import mix, row_offsets, concat_ranges, reduce_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class TokenisedBatch:
    """A batch of texts split into words with vectorised operations. Nulls are treated as empty.

    ``data`` holds the texts' UTF-8 bytes, with a newline after each text. ``text_bounds``,
    ``starts`` and ``ends`` are byte offsets into it.
    """

    def __init__(self, texts: pa.Array, lower: bool = True) -> None:
        texts = texts.cast(pa.large_string()).fill_null("")
        empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        terminated = pc.binary_join_element_wise(texts, empty, newline)
        # Lowercase only after the copy above: in pyarrow 23, ascii_lower misreads a cast slice.
        _, offsets, data = (
            pc.ascii_lower(terminated) if lower else terminated
        ).buffers()
        self.text_bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.data = np.frombuffer(data, np.uint8, self.text_bounds[-1])
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2]

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_bounds))

    def per_line(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of words in each line and the number of lines in each text."""
        newline_offsets = np.flatnonzero(self.data == 0x0A)
        word_counts = np.diff(np.searchsorted(self.starts, newline_offsets), prepend=0)
        return word_counts, np.diff(np.searchsorted(newline_offsets, self.text_bounds))

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty byte span, in 8-byte blocks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    blocks = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = concat_ranges(1, tail_counts) * 8
    tail_blocks = blocks[np.repeat(starts[long_spans], tail_counts) + offsets]
    tail_blocks &= _BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], tail_counts) - offsets, 8)
    ]
    hashes[long_spans] += reduce_rows(
        np.add,
        mix(tail_blocks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
        tail_counts,
    )
    return mix(hashes)


def hash_shingles(
    word_hashes: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each row's ``width``-word shingles, and the shingle count per row.

    A row shorter than ``width`` yields one shingle of all its words, and an empty row yields none.
    """
    shingle_counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    padded_offsets = row_offsets(sizes + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], sizes)] = word_hashes
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift - width]
    return (
        mix(hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        shingle_counts,
    )
