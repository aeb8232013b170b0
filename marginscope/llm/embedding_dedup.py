"""Near-duplicate embedding detection using NN-descent, with a recall audit.

Each vector keeps a list of its nearest known neighbours, initialised by random projections. Each
iteration runs a local join that compares a node's neighbours and reverse neighbours pairwise (Dong,
Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction", 2011).

A *link* is an edge whose cosine similarity meets the threshold. A neighbour list that fills up with
links is *saturated* and grows so that no link is evicted. Saturated lists overlap almost entirely,
so they are merged and compared once, in tiles of bounded size. A brute-force audit measures recall,
and the search expands until it reaches the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    expr,
    forall,
    inline,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from marginscope.llm import arrays
from marginscope.llm.components import connected_components
from marginscope.llm.frames import column
from marginscope.sources.scratch import StagingArea, stage

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "node long, neighbour long, cosine double"
_TILE_KEYS = ("host", "low_block", "high_block")
_CODE_BITS = 48


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for NN-descent and its recall audit.

    ``neighbours`` is the base neighbour list size, and ``projections`` is the number of random
    projection orderings used to initialise the lists. Both double whenever the search stalls below
    ``min_recall``, meaning an iteration adds at most a ``min_gain`` fraction of the links. Vectors
    are compared in blocks of about ``block_rows``.

    The audit compares at least an ``audit_share`` fraction of the vectors against all others, in
    batches of about ``audit_rows``. The sample grows until it has ``audit_linked`` linked vectors
    and as many unsaturated ones, or as many of each as the search found in the whole table.
    """

    neighbours: int = 6
    projections: int = 6
    block_rows: int = 256
    audit_rows: int = 2000
    min_recall: float = 0.98
    min_gain: float = 0.01
    max_steps: int = 16
    audit_share: float = 0.01
    audit_linked: int = 50


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    search: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other vectors directly
    linked), ``component_id`` (smallest integer id in the connected component), ``kept`` (whether
    the row has that id) and ``audited_recall`` (null if neither the search nor the audit found a
    link). There are no false positives. Raises ``RuntimeError`` if ``search.min_recall`` is not
    reached within ``search.max_steps`` iterations.

    Vectors are compared only within the same dimension and, if ``group_col`` is set, the same
    non-null group. Null, empty and zero vectors, and those with null or non-finite elements, have
    no links. Rows with a null id also have no links and are kept with a null component. Rows with
    the same id are deduplicated to one vector, chosen by content. Empty input returns no rows.
    Other columns are ignored.
    """
    if not -1 < threshold <= 1:
        raise ValueError("A cosine threshold must be above -1 and at most 1")
    vec_id = column(id_col).cast("long").alias("vec_id")
    with StagingArea() as scratch:
        prepared = scratch.store(
            _prepare_vectors(vectors, vec_id, vector_col, group_col)
        )
        representative = F.min(
            struct(col("vec_id").alias("node"), "space", "vector")
        ).alias("first")
        deduplicated = prepared.groupBy("digest").agg(
            representative, count("*").alias("copies")
        )
        nodes = scratch.store(deduplicated.select("digest", "first.*", "copies"))
        node_vectors = nodes.select("node", "space", "vector")
        links, recall = _run_nn_descent(node_vectors, threshold, search, scratch)

        weighted_links = links.join(
            nodes.selectExpr("node AS neighbour", "copies"), "neighbour"
        )
        degrees = weighted_links.groupBy("node").agg(F.sum("copies").alias("linked"))
        components = connected_components(
            links.where("node > neighbour").drop("cosine"), scratch
        )
        enriched_nodes = nodes.join(degrees, "node", "left").join(
            components, "node", "left"
        )
        results_by_digest = enriched_nodes.selectExpr(
            "digest",
            "copies - 1 + nvl(linked, 0) AS links",
            "nvl(component, node) AS component",
        )
        results_by_id = prepared.select("vec_id", "digest").join(
            scratch.store(results_by_digest), "digest"
        )
        component = coalesce("component", "vec_id")
        return stage(
            vectors.select(vec_id)
            .join(results_by_id, "vec_id", "left")
            .select(
                "vec_id",
                coalesce("links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
                lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _prepare_vectors(
    vectors: DataFrame, vec_id: Column, vector_col: str, group_col: str | None
) -> DataFrame:
    """Return one valid vector per id, with its blocking key (``space``) and a digest of both."""
    vector = column(vector_col)
    group = column(group_col) if group_col else lit(0)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = group.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    content = struct(
        xxhash64(group, size(vector)).alias("space"), vector.alias("vector")
    )
    valid_rows = (
        vectors.where(is_valid)
        .select(vec_id, content.alias("content"))
        .where("vec_id IS NOT NULL")
    )
    deduplicated = valid_rows.groupBy("vec_id").agg(F.min("content").alias("content"))
    digest = struct(*(xxhash64(lit(salt), "content") for salt in range(2)))
    return deduplicated.select("vec_id", "content.*", digest.alias("digest"))


def _run_nn_descent(
    nodes: DataFrame, threshold: float, search: SearchConfig, scratch: StagingArea
) -> tuple[DataFrame, float | None]:
    """Run NN-descent and return the links in both directions, with their audited recall."""
    is_link = col("cosine") >= threshold
    audit = _RecallAudit(nodes, threshold, search, scratch)
    initial_edges = _seed_edges(nodes, threshold, search, seed=0)
    graph, link_count = scratch.store_counting(
        _build_neighbour_lists(initial_edges, threshold, search), is_link
    )
    memberships = None
    for step in range(1, search.max_steps + 1):
        node_hosts = scratch.store(_assign_hosts(graph, nodes, threshold, search))
        memberships = scratch.store(
            _build_host_memberships(graph, node_hosts, memberships, threshold, search)
        )
        candidate_edges = _local_joins(
            memberships, node_hosts, threshold, search, scratch
        )
        previous_graph = graph
        previous_link_count = link_count
        updated_graph = _build_neighbour_lists(
            graph.union(candidate_edges), threshold, search
        )
        graph, link_count = scratch.store_counting(updated_graph, is_link)
        scratch.release(previous_graph, node_hosts)
        if (
            link_count - previous_link_count > search.min_gain * link_count
            and step < search.max_steps
        ):
            continue
        recall = audit.recall(graph.where(is_link))
        log.info("Step %d: %d links, audited recall %s", step, link_count // 2, recall)
        if recall is None or recall >= search.min_recall:
            return graph.where(is_link), recall
        search = replace(
            search, neighbours=2 * search.neighbours, projections=2 * search.projections
        )
        reseeded = graph.union(_seed_edges(nodes, threshold, search, seed=step))
        graph, link_count = scratch.store_counting(
            _build_neighbour_lists(reseeded, threshold, search), is_link
        )
    raise RuntimeError(
        f"Recall stayed below {search.min_recall} for {search.max_steps} steps"
    )


def _seed_edges(
    nodes: DataFrame, threshold: float, search: SearchConfig, seed: int
) -> DataFrame:
    """Generate seed edges by sorting vectors on random projection signs and comparing nearby rows."""

    def add_projection_codes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            unit_vectors = _normalised_matrix(batch)
            for projection_id in range(search.projections):
                rng = np.random.default_rng([seed, projection_id])
                sign_bits = (
                    unit_vectors
                    @ rng.standard_normal((unit_vectors.shape[1], _CODE_BITS))
                    > 0
                )
                codes = sign_bits @ (1 << np.arange(_CODE_BITS)) + (
                    projection_id << _CODE_BITS
                )
                yield batch.append_column("code", pa.array(codes))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projection_ids = batch["code"].to_numpy() >> _CODE_BITS
            block_ids = np.arange(batch.num_rows) // search.block_rows
            starts = np.flatnonzero(
                arrays.run_start_mask(
                    batch["space"].to_numpy(), projection_ids, block_ids
                )
            )
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                ids = batch["node"][start:end].to_numpy()
                unit_vectors = _normalised_matrix(batch[start:end])
                cosines = unit_vectors @ unit_vectors.T
                np.fill_diagonal(cosines, -np.inf)
                yield _edge_batch(
                    [
                        _propose_edges(
                            ids, cosines, -np.inf, threshold, search.neighbours
                        )
                    ]
                )

    schema = nodes.withColumn("code", lit(None).cast("long")).schema
    sort_keys = ("space", "code", "node")
    partitioned = nodes.mapInArrow(add_projection_codes, schema).repartitionByRange(
        *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        compare_blocks, _EDGE_SCHEMA
    )


def _build_neighbour_lists(
    edges: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Keep all of each node's links, plus its nearest neighbours below the threshold."""
    forward_edge = struct("node", "neighbour")
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    is_link = col("cosine") >= threshold
    endpoints = inline(
        when(is_link, array(forward_edge, reverse_edge)).otherwise(array(forward_edge))
    )
    grouped_edges = edges.select(endpoints, "cosine").groupBy("node", "neighbour")
    unique_edges = grouped_edges.agg(F.max("cosine").alias("cosine"))
    return unique_edges.where(is_link).union(
        _nearest(unique_edges.where(~is_link), search.neighbours)
    )


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "neighbour")
    )
    return edges.withColumn("rank", rank).where(col("rank") <= k).drop("rank")


def _assign_hosts(
    graph: DataFrame, nodes: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Return each node's vector, cosine cutoff for new neighbours, and local join key (``host``).

    The host is the node itself or, if its list is saturated, the smallest id among the node and
    its linked neighbours.
    """
    is_link = col("cosine") >= threshold
    is_saturated = count_if(is_link) >= search.neighbours
    min_node_id = least(F.min(when(is_link, col("neighbour"))), col("node"))
    is_full = count_if(~is_link) >= search.neighbours
    node_hosts = graph.groupBy("node").agg(
        when(is_saturated, min_node_id).otherwise(col("node")).alias("host"),
        when(is_full, F.min("cosine")).otherwise(float("-inf")).alias("floor"),
    )
    return node_hosts.join(nodes.select("node", "vector"), "node")


def _build_host_memberships(
    graph: DataFrame,
    node_hosts: DataFrame,
    previous: DataFrame | None,
    threshold: float,
    search: SearchConfig,
) -> DataFrame:
    """Return (host, node) memberships, flagging those added since the previous iteration."""
    reverse_edges = graph.where(col("cosine") < threshold).toDF(
        "neighbour", "node", "cosine"
    )
    edges = graph.unionByName(_nearest(reverse_edges, search.neighbours))
    host_neighbours = edges.join(node_hosts, "node").selectExpr(
        "host", "neighbour AS node"
    )
    memberships = host_neighbours.union(node_hosts.select("host", "node")).withColumn(
        "now", lit(True)
    )
    if previous is not None:
        memberships = memberships.union(previous.select("host", "node", lit(False)))
    flagged = memberships.groupBy("host", "node").agg(
        expr("max(now) seated"), expr("min(now) new")
    )
    return flagged.where("seated").drop("seated")


def _local_joins(
    memberships: DataFrame,
    node_hosts: DataFrame,
    threshold: float,
    search: SearchConfig,
    scratch: StagingArea,
) -> DataFrame:
    """Compare nodes that share a host and return candidate edges that improve a neighbour list."""
    hosts = memberships.groupBy("host").agg(
        ceil(count("*") / search.block_rows).alias("blocks"),
        F.max("new").alias("active"),
    )
    active_hosts = scratch.store(hosts.where("active").drop("active"))
    active_members = memberships.join(active_hosts, "host").join(
        node_hosts.drop("host"), "node"
    )
    tiles = active_members.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    ).selectExpr(
        "host",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "tinyint(sign(block - other)) AS side",
        *("node", "new", "floor", "vector"),
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes in arrays.rebatch_by_group(batches, _TILE_KEYS):
            ids, cutoffs, sides = (
                batch[name].to_numpy() for name in ("node", "floor", "side")
            )
            is_old = ~batch["new"].to_numpy(zero_copy_only=False)
            values, offsets = _normalised_values(batch)
            candidate_edges = []
            for tile in starmap(slice, pairwise(arrays.row_offsets(sizes).tolist())):
                unit_vectors = values[offsets[tile.start] : offsets[tile.stop]].reshape(
                    len(ids[tile]), -1
                )
                cosines = unit_vectors @ unit_vectors.T
                # Skip old-old pairs (already compared); leave same-block pairs to the diagonal tile.
                skip_mask = (is_old[tile, None] & is_old[tile]) | (
                    sides[tile, None] * sides[tile] > 0
                )
                np.fill_diagonal(skip_mask, True)
                cosines[skip_mask] = -np.inf
                candidate_edges.append(
                    _propose_edges(
                        ids[tile],
                        cosines,
                        cutoffs[tile, None],
                        threshold,
                        search.neighbours,
                    )
                )
            yield _edge_batch(candidate_edges)

    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(compare_tiles, _EDGE_SCHEMA)
    )


def _propose_edges(
    ids: np.ndarray,
    cosines: np.ndarray,
    cutoffs: np.ndarray | float,
    threshold: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each link once, plus each row's top ``k`` non-link edges above its cutoff."""
    is_link = cosines >= threshold
    non_link_cosines = np.where(is_link, -np.inf, cosines)
    is_candidate = non_link_cosines > cutoffs
    if len(ids) > k:
        np.put_along_axis(
            is_candidate, non_link_cosines.argpartition(-k)[:, :-k], False, axis=1
        )
    rows, columns = np.nonzero(is_candidate | (is_link & (ids[:, None] < ids)))
    return ids[rows], ids[columns], cosines[rows, columns]


def _edge_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(values) for values in zip(*parts)]
    return pa.record_batch(columns, ["node", "neighbour", "cosine"])


class _RecallAudit:
    """Estimates recall from exact link counts for the first ``audited`` of ``blocks`` hash buckets."""

    def __init__(
        self,
        nodes: DataFrame,
        threshold: float,
        search: SearchConfig,
        scratch: StagingArea,
    ) -> None:
        self.nodes = nodes
        self.threshold = threshold
        self.search = search
        self.scratch = scratch
        self.blocks = max(math.ceil(nodes.count() / search.audit_rows), 1)
        self.truth = scratch.store(self._count_block(0))
        self.audited = 1
        self._extend(math.ceil(search.audit_share * self.blocks))

    def recall(self, links: DataFrame) -> float | None:
        """Return the minimum of overall, mean per-node and mean per-unsaturated-node recall.

        The last metric prevents a large near-duplicate cluster from masking missed pairs. The
        sample is doubled first if it has too few linked nodes to validate ``links``.
        """
        is_unsaturated = col("links") < self.search.neighbours
        count_exprs = count("*"), count_if(is_unsaturated)
        node_recall = col("found") / col("links")
        lowest_recall = least(
            F.sum("found") / F.sum("links"),
            avg(node_recall),
            avg(when(is_unsaturated, node_recall)),
        )
        degrees = self.scratch.store(
            links.groupBy("node").agg(count("*").alias("links"))
        )
        required_counts = np.minimum(
            degrees.select(*count_exprs).first(), self.search.audit_linked
        )
        while True:
            comparison = self.truth.join(
                degrees.toDF("node", "found"), "node", "left"
            ).fillna(0)
            recall, *sample_counts = comparison.select(
                lowest_recall, *count_exprs
            ).first()
            below_target = recall is not None and recall < self.search.min_recall
            if (
                below_target
                or self.audited == self.blocks
                or all(required_counts <= sample_counts)
            ):
                self.scratch.release(degrees)
                return recall
            self._extend(2 * self.audited)

    def _extend(self, target_blocks: int) -> None:
        while self.audited < min(target_blocks, self.blocks):
            previous_truth = self.truth
            self.truth = self.scratch.store(
                previous_truth.union(self._count_block(self.audited))
            )
            self.scratch.release(previous_truth)
            self.audited += 1

    def _count_block(self, block_id: int) -> DataFrame:
        sampled_nodes = self.nodes.where(
            pmod(xxhash64("node"), lit(self.blocks)) == block_id
        )
        return _exact_link_counts(sampled_nodes, self.nodes, self.threshold)


def _exact_link_counts(
    sampled_nodes: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Count each sampled node's links by brute-force comparison against all nodes."""
    sample = sampled_nodes.toArrow().combine_chunks()
    queries = {}
    for batch in _split_by_dimension(sample.to_batches()):
        unit_vectors = _normalised_matrix(batch)
        queries[unit_vectors.shape[1]] = (
            batch["node"].to_numpy(),
            batch["space"].to_numpy(),
            unit_vectors,
        )
    broadcast_queries = nodes.sparkSession.sparkContext.broadcast(queries)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            unit_vectors = _normalised_matrix(batch)
            if unit_vectors.shape[1] not in broadcast_queries.value:
                continue
            query_ids, query_spaces, query_vectors = broadcast_queries.value[
                unit_vectors.shape[1]
            ]
            ids = batch["node"].to_numpy()
            spaces = batch["space"].to_numpy()
            link_counts = np.zeros(len(query_ids), np.int64)
            for block in arrays.slice_by_weight(
                np.full(len(ids), len(query_ids)), 1 << 20
            ):
                comparable = (query_spaces[:, None] == spaces[block]) & (
                    query_ids[:, None] != ids[block]
                )
                link_counts += (
                    comparable & (query_vectors @ unit_vectors[block].T >= threshold)
                ).sum(axis=1)
            yield pa.record_batch({"node": query_ids, "links": link_counts}).filter(
                link_counts > 0
            )

    partial_counts = nodes.mapInArrow(count_links, "node long, links long")
    return partial_counts.groupBy("node").agg(F.sum("links").alias("links"))


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by vector dimension."""
    for batch in batches:
        lengths = arrays.from_lists(batch["vector"])[1]
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def _normalised_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return _normalised_values(batch)[0].reshape(batch.num_rows, -1)


def _normalised_values(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened L2-normalised vectors and their offsets. Pre-scaling avoids overflow."""
    values, sizes = arrays.from_lists(batch["vector"])
    values = values.astype(np.float64)
    values /= np.repeat(arrays.reduce_rows(np.maximum, np.abs(values), sizes), sizes)
    values /= np.repeat(
        np.sqrt(arrays.reduce_rows(np.add, values * values, sizes)), sizes
    )
    return values, arrays.row_offsets(sizes)
