"""Ragged NumPy array utilities, including conversion to and from Spark's Arrow batches.

A ragged array is a flat array of values together with the length of each row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spark sizes its batches for transfer. Processing this much text at a time keeps the temporary
# arrays, which are many times larger, within the CPU cache.
MAX_TEXT_BATCH_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def row_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the last row's end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each row."""
    offsets = row_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning 0 for empty rows."""
    result = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    result[non_empty] = ufunc.reduceat(values, row_offsets(lengths)[:-1][non_empty])
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each one that differs from the previous in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose weight, excluding their last row, is at most ``limit``."""
    starts = np.flatnonzero(run_start_mask(row_offsets(weights)[:-1] // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about :data:`MAX_TEXT_BATCH_BYTES` each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, MAX_TEXT_BATCH_BYTES
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(row_offsets(lengths).astype(np.int32), values)


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary column of each row's raw bytes."""
    offsets = pa.array(row_offsets(lengths) * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(values.view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def from_lists(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a numeric Arrow list column."""
    return (
        list_array.flatten().to_numpy(),
        pc.list_value_length(list_array).fill_null(0).to_numpy(),
    )


def sort_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a copy with each row sorted in ascending order."""
    values = values.copy()
    for start, end in pairwise(row_offsets(lengths).tolist()):
        values[start:end].sort()
    return values


def sorted_unique_per_row(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the values and the new row lengths."""
    values = sort_rows(values, lengths)
    row_ids = row_indices(lengths)
    is_first = run_start_mask(values, row_ids)
    return values[is_first], np.bincount(row_ids[is_first], minlength=len(lengths))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group sizes. Input must be sorted by ``keys``."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            run_start_mask(*(batch[key].to_numpy() for key in keys))
        )
        if len(starts) > 1:
            yield batch[: starts[-1]], np.diff(starts)
        pending = [batch[starts[-1] :]]
    yield from ((last_group, np.array([last_group.num_rows])) for last_group in pending)
