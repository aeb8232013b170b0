"""Licence notice detection using the Dice coefficient of word bigrams.

A passage is any contiguous span of sentences or lines, so notices are detected in long documents
regardless of line wrapping. A passage of ``p`` bigrams can reach Dice ``d`` against a template of
``t`` bigrams only if ``t * d / (2 - d) <= p <= t * (2 - d) / d``. These bounds prune the candidate
templates. The same upper bound caps a passage's word count, so repeated text cannot pad it.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, get, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marginscope.llm.frames import column
from marginscope.llm.license_templates import RIGHTS_RESERVED, STANDARD_NOTICES

# Templates are serialised with every task, so cap their total length.
MAX_TEMPLATE_CHARACTERS = 16_000_000

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s")
# Matches a copyright statement to the end of its sentence. Stripped because years and holders vary.
_COPYRIGHT_PATTERN = re.compile(
    r"(?:copyright|\(c\)|©)(?: \(c\)| ©)? \d{4}(?:(?!all rights)[^.\n])*"
)
_SPELLING_REPLACEMENTS = {"licenc": "licens", "https:": "http:"}
_MATCHES_SCHEMA = (
    "array<struct<license string, dice double, first_line int, last_line int>>"
)
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = STANDARD_NOTICES,
    min_dice: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Annotate ``docs`` by matching each full text against (licence, text) ``templates``.

    ``matches`` lists non-overlapping notices, best first, with ``license``, ``dice`` and zero-based
    ``first_line`` and ``last_line``. The ``license`` and ``dice`` columns hold the best match. Case,
    punctuation, British spelling and copyright statements are ignored. Ties are broken by longer
    template, earlier passage, shorter passage, then licence name. "All rights reserved" ranks last
    because it also appears in the headers of many open licences.

    Text that is null, empty or contains no notice gets no matches and a null licence. Rows are
    scanned independently, so duplicates are preserved and empty input returns no rows. Existing
    ``matches``, ``license`` and ``dice`` columns are overwritten.
    """
    templates = list(templates)
    if not 0 < min_dice <= 1:
        raise ValueError("The Dice coefficient must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may hold {MAX_TEMPLATE_CHARACTERS:,} characters in all"
        )
    catalogue = _TemplateCatalogue(templates, min_dice)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [catalogue.matches(text.as_py() or "") for text in texts], arrow_type
        )

    utf8_text = make_valid_utf8(column(text_col))
    scanned = docs.withColumn(
        "matches", arrow_udf(scan_batch, _MATCHES_SCHEMA)(utf8_text)
    )
    best_match = get("matches", 0)
    return scanned.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


def normalise(text: str) -> str:
    """Normalise Unicode, case and spelling and strip copyright statements, preserving line numbers."""
    text = unicodedata.normalize("NFKC", text).lower()
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, canonical)
    return _COPYRIGHT_PATTERN.sub("", text)


class _Template(NamedTuple):
    license: str
    bigrams: frozenset[tuple[str, str]]
    words: int

    @classmethod
    def of(cls, license: str, text: str) -> _Template:
        words = _WORD_PATTERN.findall(normalise(text))
        return cls(license, frozenset(pairwise(words)), len(words))


class _Match(NamedTuple):
    license: str
    dice: float
    first: int
    last: int
    template_size: int


class _TemplateCatalogue:
    """Licence templates sorted by bigram count."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float) -> None:
        parsed = (_Template.of(name, text) for name, text in templates)
        self.templates = sorted(
            (template for template in parsed if template.bigrams), key=_size
        )
        self.vocabulary = frozenset().union(
            *(template.bigrams for template in self.templates)
        )
        self.min_dice = min_dice - _EPSILON
        self.size_ratio = self.min_dice / (2 - self.min_dice)

    def matches(self, text: str) -> list[tuple]:
        """Return the best non-overlapping matches in the text."""
        text = normalise(text)
        shared_bigrams = self.vocabulary.intersection(
            pairwise(_WORD_PATTERN.findall(text))
        )
        end = bisect_right(
            self.templates, len(shared_bigrams) / self.size_ratio, key=_size
        )
        candidates = [
            template
            for template in self.templates[:end]
            if len(template.bigrams & shared_bigrams)
            >= self.size_ratio * _size(template)
        ]
        if not candidates:
            return []
        sentences = [
            (line_number, words)
            for line_number, line in enumerate(text.split("\n"))
            for words in filter(
                None, map(_WORD_PATTERN.findall, _SENTENCE_END_PATTERN.split(line))
            )
        ]
        line_numbers, sentence_words = zip(*sentences)
        results, matched_indices = [], set()
        for match in sorted(
            self._passages(sentence_words, candidates), key=_match_sort_key
        ):
            sentence_indices = range(match.first, match.last + 1)
            if matched_indices.isdisjoint(sentence_indices):
                matched_indices.update(sentence_indices)
                line_span = line_numbers[match.first], line_numbers[match.last]
                results.append((match.license, match.dice, *line_span))
        return sorted(results, key=lambda result: result[0] == RIGHTS_RESERVED)

    def _passages(
        self, sentences: Sequence[list[str]], templates: Sequence[_Template]
    ) -> Iterator[_Match]:
        """Yield matches by extending a passage from each sentence until it exceeds the word limit."""
        max_words = max(template.words for template in templates) / self.size_ratio
        for first in range(len(sentences)):
            passage_bigrams = set()
            previous_tail = []
            word_count = 0
            for last in range(first, len(sentences)):
                words = sentences[last]
                passage_bigrams.update(pairwise(previous_tail + words))
                previous_tail = words[-1:]
                word_count = word_count + len(words)
                for template, dice in self._compare(passage_bigrams, templates):
                    yield _Match(template.license, dice, first, last, _size(template))
                if word_count > max_words:
                    break

    def _compare(
        self, passage_bigrams: set, templates: Sequence[_Template]
    ) -> Iterator[tuple[_Template, float]]:
        start = bisect_left(
            templates, len(passage_bigrams) * self.size_ratio, key=_size
        )
        end = bisect_right(templates, len(passage_bigrams) / self.size_ratio, key=_size)
        for template in templates[start:end]:
            dice = (
                2
                * len(template.bigrams & passage_bigrams)
                / (_size(template) + len(passage_bigrams))
            )
            if dice >= self.min_dice:
                yield template, dice


def _match_sort_key(match: _Match) -> tuple:
    return -match.dice, -match.template_size, match.first, match.last, match.license


def _size(template: _Template) -> int:
    return len(template.bigrams)
