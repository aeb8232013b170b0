"""Test the shingle similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from marginscope.llm import ngram_join
from marginscope.llm.ngram_join import (
    choose_prefix_match_counts,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from marginscope.llm.queries import shingle_components
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    edited,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(rows, width, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = corpora.words_of(text)
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingles[doc_id] = frozenset(
            tuple(words[start : start + width]) for start in starts
        )
    pairs = itertools.combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if corpora.meets_jaccard_threshold(shingles[a], shingles[b], threshold)
    ]
    component_by_id = corpora.reference_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), component_by_id[doc_id]) for doc_id in shingles
    ]


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.6)])
def test_matches_brute_force(frame, as_if_large, width, threshold):
    rng = random.Random(width)
    texts = [
        generate_text(rng, rng.choice([1, 2, 4, 12, 40, 150, 600])) for _ in range(40)
    ]
    for _ in range(260):
        texts.append(edited(rng, rng.choice(texts), rng.choice([0, 1, 2, 3, 5, 12])))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_clusters(rows, width, threshold)
    assert 30 < len({component for *_, component in expected}) < 270
    assert_rows(
        find_near_duplicate_groups(frame(TEXT_SCHEMA, rows), width, threshold), expected
    )


def test_groups_short_documents_when_multiple_prefix_matches_are_required(
    frame, as_if_large
):
    rows = [
        (2 * pair + side, " ".join(f"p{pair}w{n}" for n in range(21)) + f" end{side}")
        for pair in range(400)
        for side in range(2)
    ]
    expected = brute_force_clusters(rows, 3, 0.9)
    assert len({component for *_, component in expected}) == 400
    # Saturate the frequency table so that no shingle appears unique, forcing longer prefixes.
    filler = (-1, " ".join(f"f{n}" for n in range(400_002)))
    docs = frame(TEXT_SCHEMA, [*rows, filler]).repartition(5)
    groups = find_near_duplicate_groups(docs, 3, 0.9, rarity_bits=16)
    assert groups.where("doc_id <> component_id").count() == 400
    assert_rows(groups, [*expected, (-1, 400_000, -1)])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    result = shingle_components(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint>"
    )
    rows = collect_sorted_rows(
        run_sql("SELECT doc_id, text FROM documents", sample_dir)
    )
    assert_rows(result, brute_force_clusters(rows, 3, 0.9))


def test_handles_edge_cases(frame):
    def make_text(num_words):
        return " ".join(f"w{n}" for n in range(num_words))

    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two words", 1, 4),
        (5, "two\tWORDS ", 1, 4),
        (5, "two\tWORDS ", 1, 4),
        (None, "two words", 1, None),
        (6, make_text(12), 10, 6),
        (7, make_text(11), 9, 6),  # Jaccard 9/10, exactly at the threshold
        (8, make_text(10), 8, 8),  # Jaccard 8/9, below the threshold
        (9, make_text(80_000), 79_998, 9),
        (10, make_text(79_000), 78_998, 9),
        (10, "another text", 1, 9),
        (11, "another text", 1, 9),
    ]
    docs = with_conflicting_columns(frame(TEXT_SCHEMA, [case[:2] for case in cases]))
    assert_rows(
        find_near_duplicate_groups(docs, 3, 0.9),
        [(case[0], *case[2:]) for case in cases],
    )


def test_drop_near_duplicates_keeps_smallest_id_and_all_columns(frame):
    rows = [(2, "a b"), (1, "A b"), (None, "a b"), (3, None), (4, None)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    )
    assert_rows(deduplicated, [(*row, *CONFLICTING_COLUMNS) for row in rows[1:]])


def test_empty_input_returns_no_rows(frame):
    assert_rows(find_near_duplicate_groups(frame(TEXT_SCHEMA, [])), [])


def test_extends_prefixes_only_when_cost_effective():
    unique = [0] * 500
    frequent = [40] * 500
    shared_passage = [0] * 10 + [5000] * 490
    frequencies = np.array(unique + frequent + shared_passage + [40])
    match_counts = choose_prefix_match_counts(
        frequencies, np.array([500, 500, 500, 1, 0]), Fraction(4, 5), 10**6
    )
    assert match_counts.tolist() == [1, 3, 1, 1, 1]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(frame, monkeypatch):
    pair_counts = []
    original_candidates = ngram_join._candidates

    def candidates_spy(*args):
        pairs = original_candidates(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(ngram_join, "_candidates", candidates_spy)
    prefix = " ".join(f"w{n}" for n in range(80))
    groups = find_near_duplicate_groups(
        frame(TEXT_SCHEMA, [(n, f"{prefix} own{n}") for n in range(2000)])
    )
    assert_rows(groups.select("component_id").distinct(), [(0,)])
    assert sum(pair_counts) == 1999


def test_word_counts_and_passthrough_columns_align_with_input_rows(frame):
    rows = [
        (1, "a a a", "x", 7),
        (1, "b", None, 8),
        (2, "A", "y", None),
        (None, None, "z", 9),
    ]
    docs = frame("doc_id long, text string, size string, node int", rows)
    groups = find_near_duplicate_groups(
        docs, 1, keep=["size", "node"], count_words=True
    )
    assert groups.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "n_words",
        "size",
        "node",
    ]
    component_rows = [
        (1, 1, 1, 3, "x", 7),
        (1, 1, 1, 1, None, 8),
        (2, 1, 1, 1, "y", None),
    ]
    assert_rows(groups, [*component_rows, (None, 0, None, 0, "z", 9)])
    with pytest.raises(ValueError, match="Rename doc_id"):
        find_near_duplicate_groups(docs, keep=["doc_id"])
