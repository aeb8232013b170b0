"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXT_SCHEMA = "doc_id long, text string"
TEXT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sché",
    "or",
    "ba",
    "nes",
    "di",
    "pa",
    "ül",
]
VOCABULARY = [
    "".join(word) for n in (1, 2, 3) for word in itertools.product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "version",
    "line",
    "lines",
    "removed",
    "draw",
    "threshold",
    "node",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS`` to ``df``, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def words_of(text: str | None) -> list[str]:
    """Tokenise ``text`` on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold: float
) -> bool:
    """Return whether two sets overlap and have a Jaccard similarity of at least ``threshold``."""
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= round(100 * threshold) * (
        len(left) + len(right) - overlap
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
