"""Test hash-threshold mixing against a per-source sort, and targets against a Python reference."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from marginscope.llm.mixing import cyclic_weights, plan_mix
from marginscope.llm.queries import source_mix
from tests.comparison import assert_rows, physical_plan, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TEXT_WITH_SOURCE_SCHEMA,
    with_conflicting_columns,
    words_of,
)

WEIGHT_SCHEMA = "source string, weight double"


def reference_budget_allocation(sizes, weights, budget):
    targets, remaining = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        rate = remaining / sum(weights[source] for source in unallocated)
        capped = {
            s: 2 * sizes[s] for s in unallocated if rate * weights[s] > 2 * sizes[s]
        }
        targets |= capped or {source: rate * weights[source] for source in unallocated}
        remaining -= sum(capped.values())
    return targets


def test_selection_matches_hash_order_and_is_monotonic_in_budget(frame, as_if_large):
    rng = random.Random(5)
    sources = rng.choices(["hot", "warm", "tiny", None], [70, 20, 1, 9], k=9000)
    docs = frame(
        TEXT_WITH_SOURCE_SCHEMA,
        [(n, "w " * rng.randrange(1, 30), s) for n, s in enumerate(sources)],
    )
    weights = {"hot": 3.0, "warm": 1.0, "tiny": 2.0, None: 0.5}
    mix = plan_mix(docs, frame(WEIGHT_SCHEMA, weights.items()), [0.3, 1.5])
    hash_expr = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    hash_by_id = dict(docs.select("doc_id", hash_expr).collect())
    copies = {}
    for budget in mix.budgets:
        by_source = defaultdict(list)
        for row in sorted(
            mix.ledger(budget).collect(), key=lambda row: hash_by_id[row.doc_id]
        ):
            by_source[row.source].append(row)
            copies[budget, row.doc_id] = row.copies
        sizes = {
            source: sum(row.size for row in rows) for source, rows in by_source.items()
        }
        for source, target in reference_budget_allocation(
            sizes, weights, budget
        ).items():
            assert by_source[source][0].target == pytest.approx(target)
            remaining, expected = round(target), Counter()
            for row in by_source[source] * 2:
                if 2 * remaining < row.size:
                    break
                remaining -= row.size
                expected[row.doc_id] += 1
            assert all(row.copies == expected[row.doc_id] for row in by_source[source])
    assert all(copies[0.3, doc_id] <= copies[1.5, doc_id] for doc_id in hash_by_id)


def test_sample_corpus_meets_targets_without_python_udfs(spark, tiny_dir):
    result = source_mix(spark, tiny_dir)
    assert result.schema.simpleString().startswith(
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    )
    assert not any(
        operator in physical_plan(result) for operator in ("Python", "Arrow", "Sort")
    )
    sizes = Counter()
    for source, text in collect_sorted_rows(
        run_sql("SELECT source, text FROM documents", tiny_dir)
    ):
        sizes[source] += len(words_of(text))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    rows = result.collect()
    for source, target in reference_budget_allocation(sizes, weights, 1.5).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)


def test_handles_edge_cases_and_conflicting_column_names(frame):
    included = [
        (1, "w " * 200_000, "a"),
        *[(2, "x", None)] * 2,
        (None, "y", "a"),
        (3, "", "a"),
    ]
    excluded = [(4, None, "wordless"), (5, "z", "unweighted"), (6, "z", "zero")]
    weights = frame(
        WEIGHT_SCHEMA, [("a", 1.0), (None, 1.0), ("wordless", 1.0), ("zero", 0.0)]
    )
    docs = with_conflicting_columns(frame(TEXT_WITH_SOURCE_SCHEMA, included + excluded))
    mixed = plan_mix(docs, weights, [5]).documents(5)
    assert mixed.columns == docs.columns
    assert_rows(mixed, [(*row, *CONFLICTING_COLUMNS) for row in included * 2])


def test_weights_cycle_in_code_point_order_with_null_last(frame):
    docs = frame(
        TEXT_WITH_SOURCE_SCHEMA,
        [(0, "", source) for source in [None, "😀", "￮", "a", "B", "a"]],
    )
    expected = [("B", 3.0), ("a", 1.0), ("￮", 2.0), ("😀", 3.0), (None, 1.0)]
    assert_rows(cyclic_weights(docs, [3, 1, 2]), expected)


def test_empty_input_returns_empty_mix(frame):
    docs = frame(TEXT_WITH_SOURCE_SCHEMA, [])
    mix = plan_mix(docs, cyclic_weights(docs, [1]))
    assert_rows(mix.documents(1), [])
    with pytest.raises(ValueError, match="planned for"):
        mix.ledger(2)
