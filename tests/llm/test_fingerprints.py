"""Test fingerprint similarity against the exact Jaccard similarity of LZ78 phrase sets."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit

from marginscope.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    lz78_phrases,
)
from tests.comparison import assert_rows
from tests.llm.corpora import edited, generate_text, with_conflicting_columns

PAIR_SCHEMA = "number int, one string, other string"


def compute_similarities(frame, pairs, size=128):
    df = with_conflicting_columns(
        frame(PAIR_SCHEMA, [(n, *pair) for n, pair in enumerate(pairs)])
    )
    fingerprints = (fingerprint(col(column), size) for column in ("one", "other"))
    return [
        value
        for _, value in sorted(
            df.select("number", fingerprint_similarity(*fingerprints, size)).collect()
        )
    ]


def exact(left, right):
    return len(lz78_phrases(left) & lz78_phrases(right)) / len(
        lz78_phrases(left) | lz78_phrases(right)
    )


def test_lz78_phrases_are_shortest_unseen_substrings():
    assert lz78_phrases("abababab😀a") == {"a", "b", "ab", "aba", "b😀"}


def test_similarity_is_exact_when_all_phrases_fit_and_approximate_otherwise(frame):
    rng = random.Random(9)
    texts = [generate_text(rng, 600) for _ in range(20)]
    pairs = [(text, edited(rng, text, 2**n)) for n in range(8) for text in texts[:3]]
    pairs += zip(texts, texts[1:])
    expected = [exact(*pair) for pair in pairs]
    assert compute_similarities(frame, pairs, size=10_000) == pytest.approx(expected)
    assert compute_similarities(frame, pairs) == pytest.approx(expected, abs=0.15)


def test_handles_null_empty_duplicate_and_long_texts(frame):
    rng = random.Random(2)
    prefix = generate_text(rng, 50_000)
    pairs = [
        (None, ""),
        (None, "a"),
        ("a", "a"),
        ("a", "a"),
        (prefix, prefix + prefix.upper()),
    ]
    assert compute_similarities(frame, pairs) == [
        1,
        0,
        1,
        1,
        pytest.approx(0.5, abs=0.15),
    ]


def test_null_has_empty_fingerprint_and_empty_input_returns_no_rows(frame):
    nulls_df = frame(PAIR_SCHEMA, [(1, None, None)])
    columns = fingerprint(col("one")).alias("print"), fingerprint_similarity(
        col("one"), col("other")
    )
    assert_rows(nulls_df.select(*columns), [("", 1.0)])
    assert compute_similarities(frame, []) == []


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    actual, expected = (
        fingerprint(text) for text in (expr("string(X'61FF')"), lit("a\ufffd"))
    )
    assert_rows(spark.range(1).select(actual == expected), [(True,)])
