"""Lempel-Ziv phrase fingerprints, with a similarity measure analogous to compression distance.

Each text is parsed into LZ78 dictionary phrases, and its fingerprint is a bottom-k sketch of the
phrase hashes (Raff and Nicholas, "An Alternative to NCD for Large Sequences", 2017).
Fingerprinting and comparison are row-wise column expressions that need no shuffle, so they are
unaffected by duplicate rows, null ids, empty tables or the names of other columns.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from marginscope.llm import arrays
from marginscope.llm.words import hash_spans

# The standard error of the similarity estimate is at most 0.5 / sqrt(SIGNATURE_SIZE).
SIGNATURE_SIZE = 128

_HASH_DTYPE = np.dtype("<u4")


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest phrase hashes of the full text, Base64-encoded.

    Identical texts have identical fingerprints. Null or empty text returns an empty string.
    Invalid UTF-8 bytes are treated as replacement characters.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signature_chunks = (
            _signatures(texts[chunk], size) for chunk in arrays.text_slices(texts)
        )
        return pa.array(chain.from_iterable(signature_chunks), pa.string())

    return arrow_udf(compute_signatures, "string")(make_valid_utf8(text))


def fingerprint_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Return the Jaccard similarity of two phrase sets from fingerprints built with ``size``.

    The result is exact if the union has at most ``size`` phrases, and estimated otherwise. Null is
    treated as empty. Two empty fingerprints score 1; an empty and a non-empty one score 0.
    """

    def compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.fill_null("").to_pylist(), right_batch.fill_null("").to_pylist()
        )
        return pa.array((_estimate_jaccard(a, b, size) for a, b in pairs), pa.float64())

    return arrow_udf(compute_similarities, "double")(left, right)


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly consuming the shortest prefix not already in it."""
    phrases: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _signatures(texts: pa.Array, size: int) -> list[str]:
    """Compute signatures by parsing each text, then hashing all phrases in one vectorised pass."""
    phrase_arrays = [
        pa.array(list(lz78_phrases(text or "")), pa.large_string())
        for text in texts.to_pylist()
    ]
    counts = np.array([len(phrases) for phrases in phrase_arrays])
    _, offsets, data = pa.concat_arrays(phrase_arrays).buffers()
    offsets = np.frombuffer(offsets, np.int64, counts.sum() + 1)
    hashes = hash_spans(
        np.frombuffer(data, np.uint8), offsets[:-1], offsets[1:]
    ).astype(_HASH_DTYPE)
    hashes, counts = arrays.sorted_unique_per_row(hashes, counts)
    hashes_per_text = np.split(hashes, arrays.row_offsets(counts)[1:-1])
    return [
        b64encode(sorted_hashes[:size].tobytes()).decode()
        for sorted_hashes in hashes_per_text
    ]


def _estimate_jaccard(left: str, right: str, size: int) -> float:
    """Return the fraction of the union's ``size`` smallest hashes present in both fingerprints."""
    if left == right:
        return 1.0
    merged = np.sort(np.frombuffer(b64decode(left) + b64decode(right), _HASH_DTYPE))
    duplicate_indices = np.flatnonzero(merged[1:] == merged[:-1])
    ranks_in_union = duplicate_indices - np.arange(len(duplicate_indices))
    return np.count_nonzero(ranks_in_union < size) / min(
        size, len(merged) - len(duplicate_indices)
    )
