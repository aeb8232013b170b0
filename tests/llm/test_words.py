"""Test the vectorised word, line and shingle helpers against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marginscope.llm import arrays
from marginscope.llm.key_filter import build_key_filter
from marginscope.llm.rarity import count_tokens, estimate_occurrences
from marginscope.llm.words import TokenisedBatch, hash_shingles
from tests.llm.corpora import TEXT_SCHEMA, words_of

texts = st.lists(
    st.none() | st.text("abAÉé😀\0\xa0\x1c \t\r\n", max_size=60), max_size=6
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@hypothesis_settings
@given(texts)
def test_words_map_one_to_one_to_hashes(batch):
    words = TokenisedBatch(pa.array(["skipped", *batch], pa.string())[1:])
    assert words.per_text().tolist() == [len(words_of(text)) for text in batch]
    assert_one_to_one(
        [word for text in batch for word in words_of(text)], words.hashes()
    )


@hypothesis_settings
@given(texts)
def test_words_are_counted_per_line(batch):
    lines = [(text or "").split("\n") for text in batch]
    per_line, per_text = TokenisedBatch(pa.array(batch, pa.string())).per_line()
    assert per_text.tolist() == [len(text_lines) for text_lines in lines]
    assert per_line.tolist() == [
        len(words_of(line)) for text_lines in lines for line in text_lines
    ]


@hypothesis_settings
@given(texts, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(batch, width):
    words = TokenisedBatch(pa.array(batch, pa.string()))
    expected = [
        tuple(sequence[start : start + width])
        for sequence in filter(None, map(words_of, batch))
        for start in range(max(len(sequence) - width + 1, 1))
    ]
    assert_one_to_one(
        expected, hash_shingles(words.hashes(), words.per_text(), width)[0]
    )


def test_long_words_are_hashed_without_truncation():
    variants = [
        "x" * 999,
        *("x" * index + "y" + "x" * (998 - index) for index in range(999)),
    ]
    assert len(set(TokenisedBatch(pa.array(variants)).hashes())) == len(variants)


def test_rebatch_merges_groups_split_across_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=3)
    groups = [
        group.tolist()
        for batch, sizes in arrays.rebatch_by_group(batches, ["key"])
        for group in np.split(batch["key"].to_numpy(), sizes.cumsum()[:-1])
    ]
    assert groups == [[1, 1], [2] * 5, [3], [4, 4]]


def test_token_counts_are_aggregated_across_partitions(frame):
    docs = frame(
        TEXT_SCHEMA,
        [(n, "often " * 300 + "seldom" + " once" * (n == 0)) for n in range(9)],
    )
    token_counts = count_tokens(
        docs.repartition(4), lambda batch: TokenisedBatch(batch).hashes(), bits=16
    )
    keys = token_counts.keys(TokenisedBatch(pa.array(["once seldom often"])).hashes())
    assert keys.tolist() == sorted(keys.tolist())
    assert np.allclose(estimate_occurrences(keys), [1, 9, 2700], rtol=0.15)


def test_key_filter_has_no_false_negatives_and_few_false_positives(frame):
    ids = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 4000)
    key_filter = build_key_filter(
        frame("id long, part int", [(n, -1) for n in ids[:2000].tolist()]), 2000
    )
    assert key_filter.might_hold(ids[:2000], -1).all()
    assert (
        key_filter.might_hold(ids[2000:], -1).mean()
        < 0.05
        > key_filter.might_hold(ids, 3).mean()
    )
