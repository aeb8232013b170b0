"""Document-level features that separate prose from junk text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from marginscope.llm.arrays import (
    reduce_rows,
    row_indices,
    run_start_mask,
    sort_rows,
    text_slices,
)
from marginscope.llm.words import TokenisedBatch, hash_shingles

FEATURES = (
    "words",
    "word_length",
    "short_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "words_starting_in_symbol",
    "words_ending_in_symbol",
    "capitalised_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
)

# Character classes, assigned per byte. Non-ASCII bytes are treated as lowercase letters.
_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SPACE, _SYMBOL = _KINDS = range(6)
_CHARACTER_CLASSES = {
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _PUNCTUATION: ".,;:?'\"()-",
    _SPACE: string.whitespace,
}


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text, with all zeros for null or empty text."""
    chunks = [_extract_features(texts[text_slice]) for text_slice in text_slices(texts)]
    return np.concatenate([np.empty((0, len(FEATURES))), *chunks])


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = TokenisedBatch(texts, lower=False)
    word_counts = words.per_text()
    word_lengths = words.ends - words.starts
    char_classes = np.frombuffer(
        words.data.tobytes().translate(_build_character_class_table()), np.uint8
    )
    word_bytes = reduce_rows(np.add, word_lengths, word_counts)

    def byte_ratio(char_class: int) -> np.ndarray:
        class_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(char_classes == char_class), words.text_bounds
            )
        )
        return class_counts / np.maximum(word_bytes, 1)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, mask.astype(np.int64), word_counts) / np.maximum(
            word_counts, 1
        )

    hashes = words.hashes()
    repeated_word_ratio, top_word_ratio = _repetition_ratios(hashes, word_counts)
    repeated_trigram_ratio, _ = _repetition_ratios(
        *hash_shingles(hashes, word_counts, 3)
    )
    first_class = char_classes[words.starts]
    last_class = char_classes[words.ends - 1]
    ratios = (
        word_ratio(word_lengths <= 3),
        *map(byte_ratio, (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)),
        word_ratio(first_class == _SYMBOL),
        word_ratio(last_class == _SYMBOL),
        word_ratio(first_class == _CAPITAL),
        top_word_ratio,
        repeated_word_ratio,
        repeated_trigram_ratio,
    )
    length_features = np.log1p(word_counts), np.log1p(
        word_bytes / np.maximum(word_counts, 1)
    )
    return np.column_stack((*length_features, *ratios))


def _repetition_ratios(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each row that repeat any earlier value and its most frequent value."""
    row_ids = row_indices(sizes)
    run_starts = np.flatnonzero(run_start_mask(sort_rows(values, sizes), row_ids))
    distinct_counts = np.bincount(row_ids[run_starts], minlength=len(sizes))
    max_repeats = reduce_rows(
        np.maximum, np.diff(run_starts, append=len(values)) - 1, distinct_counts
    )
    return (sizes - distinct_counts) / np.maximum(sizes, 1), max_repeats / np.maximum(
        sizes, 1
    )


def _build_character_class_table() -> bytes:
    class_by_code = {
        ord(char): char_class
        for char_class, chars in _CHARACTER_CLASSES.items()
        for char in chars
    }
    return bytes(
        class_by_code.get(code, _SYMBOL if code < 128 else _SMALL)
        for code in range(256)
    )
