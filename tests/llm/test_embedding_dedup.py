"""Test NN-descent deduplication against brute-force pairwise comparison."""

import itertools

import numpy as np
import pytest

from marginscope.llm import embedding_dedup
from marginscope.llm.embedding_dedup import SearchConfig, find_embedding_duplicates
from marginscope.sources.scratch import StagingArea
from tests.comparison import assert_rows
from tests.llm.corpora import reference_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INFINITY = float("nan"), float("inf")


def make_vectors_with_duplicates():
    """Generate vectors with similar pairs, exact duplicates, tight and loose clusters and a chain."""
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((700, 32))
    parts = [
        base_vectors,
        base_vectors[:80] + 0.15 * rng.standard_normal((80, 32)),
        np.repeat(base_vectors[80:82], 30, axis=0),
        base_vectors[82] + 0.05 * rng.standard_normal((200, 32)),
        base_vectors[83] + 0.13 * rng.standard_normal((100, 32)),
        base_vectors[84] + np.cumsum(0.12 * rng.standard_normal((12, 32)), axis=0),
    ]
    vectors = np.concatenate(parts).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    return rng.permutation(len(vectors)), vectors, labels


def brute_force_dedup(ids, vectors, labels):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [
        (node, degree, component_ids[node], component_ids[node] == node)
        for node, degree in degrees
    ]


def make_vectors_df(frame, ids, vectors, labels):
    return frame(VECTOR_SCHEMA, zip(ids.tolist(), vectors.tolist(), labels.tolist()))


def test_finds_all_edges_in_clusters_larger_than_neighbour_list(frame, as_if_large):
    config = SearchConfig(block_rows=64, projections=12)
    result = find_embedding_duplicates(
        make_vectors_df(frame, *make_vectors_with_duplicates()),
        0.98,
        config,
        group_col="label",
    )
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean,"
        "audited_recall:double>"
    )
    assert_rows(
        result,
        [(*row, 1.0) for row in brute_force_dedup(*make_vectors_with_duplicates())],
    )


def test_audit_expands_search_when_recall_is_low(frame):
    low_recall_config = SearchConfig(
        neighbours=2, projections=1, block_rows=32, min_gain=0.5
    )
    result = find_embedding_duplicates(
        make_vectors_df(frame, *make_vectors_with_duplicates()),
        0.98,
        low_recall_config,
        group_col="label",
    )
    expected_degrees = {
        row[0]: row[1] for row in brute_force_dedup(*make_vectors_with_duplicates())
    }
    rows = result.collect()
    assert all(row.n_links <= expected_degrees[row.vec_id] for row in rows)
    recall = np.mean(
        [
            row.n_links / expected_degrees[row.vec_id]
            for row in rows
            if expected_degrees[row.vec_id]
        ]
    )
    assert 0.98 <= rows[0].audited_recall <= recall + 1e-9


def test_audit_sample_grows_when_it_has_no_edges(frame):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((300, 32))
    ids = np.arange(302)
    # Give the only duplicate pair the IDs that the audit samples last.
    hashed_ids = frame("id long", [(n,) for n in range(302)]).selectExpr(
        "id", "xxhash64(id) AS hash"
    )
    last_sampled = (
        hashed_ids.where("pmod(hash, 3) = 2 AND hash < 0").orderBy("hash").tail(2)
    )
    vectors = np.concatenate([base_vectors, -base_vectors[:2]]).astype(np.float32)
    vectors[last_sampled[0].id] = vectors[last_sampled[1].id] + 0.01
    dataset = ids, vectors, np.zeros(302, int)
    result = find_embedding_duplicates(
        make_vectors_df(frame, *dataset), 0.98, SearchConfig(audit_rows=101)
    )
    assert result.first().audited_recall == 1.0
    assert_rows(result, [(*row, 1.0) for row in brute_force_dedup(*dataset)])


def test_large_cluster_does_not_mask_missed_pair_in_recall(frame):
    rng = np.random.default_rng(6)
    centres = np.repeat(rng.standard_normal((3, 32)), [200, 2, 2], axis=0)
    vectors = centres + 0.01 * rng.standard_normal(centres.shape)
    rows = [(node, 0, vector) for node, vector in enumerate(vectors.tolist())]
    nodes = frame("node long, space long, vector array<double>", rows)
    detected_edges = [*itertools.permutations(range(200), 2), (200, 201), (201, 200)]
    with StagingArea() as staging:
        audit = embedding_dedup._RecallAudit(
            nodes, 0.98, SearchConfig(audit_rows=102, audit_share=1), staging
        )
        assert audit.truth.count() == 204
        assert audit.recall(frame("node long, neighbour long", detected_edges)) == 0.5


def test_raises_on_insufficient_recall(frame):
    minimal_config = SearchConfig(
        neighbours=1, projections=1, block_rows=4, max_steps=1
    )
    with pytest.raises(RuntimeError, match="Recall"):
        find_embedding_duplicates(
            make_vectors_df(frame, *make_vectors_with_duplicates()),
            0.98,
            minimal_config,
        )


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 0.0],
    ] * 2
    cases = [
        (1, [1.0, 0.0], 0, 3, 1),
        (2, [1e200, 1e198], 0, 3, 1),
        (3, [1e-200, 0.0], 0, 3, 1),
        (4, [1.0, 0.0], 0, 3, 1),
        (4, [1.0, 0.0], 0, 3, 1),
        (5, [1.0, 0.0], 1, 0, 5),
        (6, [1.0, 0.0], None, 0, 6),
        (7, [1.0, 0.0], None, 0, 7),
        (8, [1.0, 0.0, 0.0], 0, 0, 8),
        (9, [-1.0, 0.0], 0, 0, 9),
        (None, [1.0, 0.0], 0, 0, None),
        *((10 + n, vector, 0, 0, 10 + n) for n, vector in enumerate(invalid_vectors)),
    ]
    df = frame(VECTOR_SCHEMA.replace("float", "double"), [case[:3] for case in cases])
    result = find_embedding_duplicates(with_conflicting_columns(df), group_col="label")
    assert_rows(
        result, [(case[0], *case[3:], case[0] == case[4], 1.0) for case in cases]
    )


def test_empty_input_returns_no_rows(frame):
    assert_rows(find_embedding_duplicates(frame(VECTOR_SCHEMA, [])), [])
