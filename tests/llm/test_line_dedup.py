"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from marginscope.llm import jaccard, line_dedup
from marginscope.llm.line_dedup import dedup_lines
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    edited,
    generate_text,
    meets_jaccard_threshold,
    with_conflicting_columns,
    words_of,
)


def brute_force_dedup(rows, threshold):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        kept_lines, removed_lines = [], []
        for line_number, line in enumerate(text.split("\n")):
            words = frozenset(words_of(line))
            if any(meets_jaccard_threshold(words, other, threshold) for other in seen):
                removed_lines.append(line_number)
            else:
                kept_lines.append(line)
            seen.add(words)
        result.append((doc_id, "\n".join(kept_lines), removed_lines))
    return result


@pytest.mark.parametrize("threshold, lists", [(0.5, None), (0.8, None), (0.8, (3, 40))])
def test_matches_brute_force(frame, as_if_large, monkeypatch, threshold, lists):
    for limit_name, value in zip(("_SCREENED_LINES", "_LONGEST_LIST"), lists or ()):
        monkeypatch.setattr(line_dedup, limit_name, value)
    rng = random.Random(threshold)
    lines = [
        generate_text(rng, rng.choice([1, 3, 5, 9, 20, 60, 400])) for _ in range(60)
    ]
    for _ in range(500):
        lines.append(edited(rng, rng.choice(lines), rng.randrange(7)))
    rng.shuffle(lines)
    ids = rng.sample(range(-500, 500), 112)
    rows = [
        (doc_id, "\n".join(lines[5 * n : 5 * n + 5])) for n, doc_id in enumerate(ids)
    ]
    expected = brute_force_dedup(rows, threshold)
    assert 100 < sum(len(removed) for *_, removed in expected) < 520
    assert_rows(
        dedup_lines(frame(TEXT_SCHEMA, rows).repartition(3), threshold), expected
    )


def test_handles_edge_cases_and_conflicting_column_names(frame):
    long_line = " ".join(f"w{n}" for n in range(60_000))
    cases = [
        (1, "a b c d\n\nA  B\tC D\r\n \n", "a b c d\n\n \n", [2]),
        (
            2,
            "a b c d e\na b c x",
            "a b c x",
            [0],
        ),  # Jaccard 4/5 meets the threshold; 3/5 does not
        (3, "a b c d e f", "", [0]),  # Only matches a line that was itself removed
        (4, None, None, []),
        (5, "", "", []),
        (None, "a b c d", "a b c d", []),
        (6, "twice over\ntwice over", "twice over", [1]),
        (6, "twice over\ntwice over", "twice over", [1]),
        (7, "É\né", "É\né", []),
        (7, "other text\nd c b a", "other text", [1]),
        (8, long_line, long_line, []),
        (9, f"new\n{long_line} more", "new", [1]),
    ]
    docs = with_conflicting_columns(frame(TEXT_SCHEMA, [case[:2] for case in cases]))
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert_rows(
        result,
        [
            (doc_id, text, *CONFLICTING_COLUMNS, removed)
            for doc_id, _, text, removed in cases
        ],
    )


def test_empty_input_returns_no_rows(frame):
    docs = frame("key int, body string", [])
    assert_rows(dedup_lines(docs, id_col="key", text_col="body"), [])


def test_large_near_duplicate_group_avoids_all_pairs_comparison(frame, monkeypatch):
    pair_counts = []
    original_verified = jaccard.verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "verified", verified_spy)
    prefix = " ".join(f"w{n}" for n in range(30))
    result = dedup_lines(
        frame(TEXT_SCHEMA, [(n, f"{prefix} own{n}") for n in range(2000)])
    )
    assert [row.doc_id for row in result.where("text <> ''").collect()] == [0]
    assert sum(pair_counts) < 4 * 2000
