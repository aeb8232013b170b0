"""Find each item's approximate nearest neighbours without an all-pairs comparison.

Similar items share a code, such as a commodity that both buy, which serves as the blocking key.
Each item is indexed under all of its codes, and the entries are sorted by code and a similarity
proxy, then split into blocks. Each block is scored as one small matrix and emits only its top
matches. Items with a common neighbour are then iteratively regrouped into blocks until the total
similarity converges. Each iteration scales linearly, regardless of code skew. Scores are exact;
neighbour selection is approximate. The result is therefore validated against a brute-force search
for a sample of items, and the candidate lists are expanded while it falls short of that baseline.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from marginscope.functions.sqltext import name, names
from marginscope.operators.running import running_totals
from marginscope.operators.sampling import hash_sample
from marginscope.session import shuffle_partitions
from marginscope.sources.scratch import materialize_with_metrics

BLOCK_SIZE = 1024

# The search has converged once an iteration improves total similarity by at most this fraction.
MIN_GAIN = 0.005

# It then stops if the audit sample reaches this fraction of its exact baseline similarity.
MIN_SHARE = 0.97
AUDIT_SAMPLE_SIZE = 512
MAX_ITERATIONS = 50

_CODES_PER_MATRIX = 4096


def nearest_neighbours(
    profiles: DataFrame,
    entries: DataFrame,
    weights: Mapping[str, float],
    sort_cols: Sequence[str],
    k: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each ``item``.

    Each row has ``neighbour_rank``, ``neighbour_id``, ``similarity`` and its component scores.

    ``profiles`` has one row per bigint ``item`` and a column for each of the ``weights``. Map
    columns are compared by cosine similarity and numeric columns by min/max ratio;
    ``similarity`` is the weighted sum. The first column must be a map keyed by code: only items
    that share a code can be neighbours, and an item with fewer than ``k`` such candidates gets all
    of them. Raises ``RuntimeError`` if the audit does not pass within :data:`MAX_ITERATIONS`.

    ``entries`` has one row per ``item`` and ``code``, with the code's ``strength`` for that item
    and the ``sort_cols`` that order a code's items so that similar ones are close together.
    """
    if block_size < 2 * k:
        raise ValueError("A block must hold at least twice the number of neighbours")
    max_candidates = 2 * k
    score_cols = ["similarity", *weights]
    schema = ", ".join(
        ["item long", "neighbour_id long", *(f"{name(c)} double" for c in score_cols)]
    )
    metrics = f"nvl(sum(if(neighbour_rank <= {k}, similarity, 0)), 0)", "count(1)"

    def score_blocks(blocks: DataFrame, limit: int) -> DataFrame:
        return (
            blocks.join(profiles.select("item", *weights), "item")
            .repartition(shuffle_partitions(profiles.sparkSession), "block")
            .groupBy("block")
            .applyInArrow(
                lambda block: _top_k_in_block(block, dict(weights), limit), schema
            )
        )

    initial = score_blocks(_blocks_by_code(entries, sort_cols, k, block_size), k)
    candidates, (total, num_rows) = materialize_with_metrics(
        _rank_neighbours(initial, score_cols, max_candidates), *metrics
    )
    sample_ids, baseline = _compute_exact_baseline(
        profiles.select("item", *weights), dict(weights), k
    )
    for iteration in range(MAX_ITERATIONS):
        blocks = _blocks_by_neighbourhood(
            candidates, max_candidates, 2 * num_rows // block_size + 1, iteration
        )
        merged = candidates.drop("neighbour_rank").union(
            score_blocks(blocks, max_candidates)
        )
        previous_total = total
        candidates, (total, num_rows) = materialize_with_metrics(
            _rank_neighbours(merged, score_cols, max_candidates), *metrics
        )
        if total - previous_total > MIN_GAIN * total:
            continue
        sample_total = (
            candidates.where(col("item").isin(sample_ids))
            .selectExpr(metrics[0])
            .first()[0]
        )
        if sample_total >= MIN_SHARE * baseline:
            return candidates.where(f"neighbour_rank <= {k}")
        max_candidates = max(min(2 * max_candidates, BLOCK_SIZE // 2), max_candidates)
    raise RuntimeError(
        f"The neighbours stayed below {MIN_SHARE:.0%} of the best possible ones"
    )


def _compute_exact_baseline(
    profiles: DataFrame, weights: dict[str, float], k: int
) -> tuple[list[int], float]:
    """Return sampled item IDs and the total similarity of their exact ``k`` nearest neighbours."""
    sample = hash_sample(profiles, AUDIT_SAMPLE_SIZE, ["item"]).toArrow()
    sample_ids = sample["item"].to_numpy()

    def top_k_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.zeros((len(sample_ids), k))
        for batch in batches:
            for start in range(0, batch.num_rows, AUDIT_SAMPLE_SIZE):
                candidates = pa.table(batch.slice(start, AUDIT_SAMPLE_SIZE))
                block = pa.concat_tables([sample.cast(candidates.schema), candidates])
                components, similarity = _pairwise_similarities(block, weights)
                similarity[next(iter(components.values())) <= 0] = 0
                scores = similarity[: len(sample_ids), len(sample_ids) :]
                scores[sample_ids[:, None] == candidates["item"].to_numpy()] = 0
                top_scores = np.partition(np.hstack([top_scores, scores]), -k)[:, -k:]
        yield pa.record_batch(
            {"item": sample_ids.repeat(k), "similarity": top_scores.ravel()}
        )

    partial_top_k = profiles.mapInArrow(
        top_k_in_partition, "item long, similarity double"
    )
    exact_top_k = _top_k_per_item(partial_top_k.withColumn("neighbour_id", lit(0)), k)
    return sample_ids.tolist(), exact_top_k.agg(F.sum("similarity")).first()[0] or 0.0


def _blocks_by_code(
    entries: DataFrame, sort_cols: Sequence[str], k: int, block_size: int
) -> DataFrame:
    """Build blocks overlapping by ``k`` entries, so an item is compared with ``k`` others per code."""
    with_ones = entries.withColumn("one", lit(1).cast("long"))
    numbered = running_totals(
        with_ones, [], ["code", *sort_cols, "item"], {"place": "one"}
    )
    block_expr = f"explode(array(place DIV {block_size}, (place + {k}) DIV {block_size})) AS block"
    return numbered.selectExpr("item", block_expr, "0D AS floor").distinct()


def _blocks_by_neighbourhood(
    candidates: DataFrame, max_candidates: int, num_blocks: int, iteration: int
) -> DataFrame:
    """Assign each item to a block with its candidates and its closest reverse neighbours.

    Each iteration hashes neighbourhoods to blocks differently, which also yields new candidate pairs.
    An item's ``floor`` is the similarity that a match must exceed to enter its candidate list.
    """
    edges = candidates.select("item", "neighbour_id", "similarity")
    reverse_edges = _top_k_per_item(
        edges.toDF("neighbour_id", "item", "similarity"), max_candidates
    )
    neighbourhoods = edges.unionByName(reverse_edges.drop("neighbour_rank")).select(
        pmod(xxhash64("item", lit(iteration)), lit(num_blocks)).alias("block"),
        explode(array("item", "neighbour_id")).alias("item"),
    )
    thresholds = candidates.where(f"neighbour_rank = {max_candidates}").selectExpr(
        "item", "similarity AS floor"
    )
    return (
        neighbourhoods.distinct()
        .join(thresholds, "item", "left")
        .fillna(0.0, ["floor"])
    )


def _rank_neighbours(
    matches: DataFrame, score_cols: Sequence[str], max_candidates: int
) -> DataFrame:
    best_scores = expr(f"max(struct({names(score_cols)})) AS best")
    pairs = matches.groupBy("item", "neighbour_id").agg(best_scores)
    ranked = _top_k_per_item(
        pairs.select("item", "neighbour_id", "best.*"), max_candidates
    )
    return ranked.select(
        "item", "neighbour_rank", "neighbour_id", *map(name, score_cols)
    )


def _top_k_per_item(edges: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar neighbours of each item.

    Spark also applies the window limit before the shuffle, so a popular item does not cause skew.
    """
    window = Window.partitionBy("item").orderBy(desc("similarity"), "neighbour_id")
    ranked = edges.withColumn("neighbour_rank", row_number().over(window))
    return ranked.where(f"neighbour_rank <= {k}")


def _top_k_in_block(block: pa.Table, weights: dict[str, float], k: int) -> pa.Table:
    # Sort so that tie-breaking is deterministic across task retries.
    block = block.sort_by("item")
    items = block["item"].to_numpy()
    components, similarity = _pairwise_similarities(block, weights)
    eligible = (next(iter(components.values())) > 0) & (
        similarity > block["floor"].to_numpy()[:, None]
    )
    np.fill_diagonal(eligible, False)
    limit = min(k, len(items))
    top_indices = np.argpartition(
        np.where(eligible, -similarity, np.inf), limit - 1, axis=1
    )[:, :limit]
    rows, cols = np.repeat(np.arange(len(items)), limit), top_indices.ravel()
    rows, cols = rows[eligible[rows, cols]], cols[eligible[rows, cols]]

    matrices = {"similarity": similarity, **components}
    scores = {column: matrix[rows, cols] for column, matrix in matrices.items()}
    return pa.table({"item": items[rows], "neighbour_id": items[cols], **scores})


def _pairwise_similarities(
    block: pa.Table, weights: dict[str, float]
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return a block's pairwise similarity matrix for each component, and their weighted sum."""
    components = {
        column: _compare(block[column].combine_chunks()) for column in weights
    }
    return components, sum(
        weight * components[column] for column, weight in weights.items()
    )


def _compare(column: pa.Array) -> np.ndarray:
    return (
        _cosine_similarities(column)
        if pa.types.is_map(column.type)
        else _min_max_ratios(column)
    )


def _cosine_similarities(vectors: pa.MapArray) -> np.ndarray:
    size = len(vectors)
    rows = np.repeat(np.arange(size), np.diff(vectors.offsets.to_numpy()))
    codes = vectors.keys.dictionary_encode().indices.to_numpy()
    values = vectors.items.to_numpy(zero_copy_only=False)
    norms = np.sqrt(np.bincount(rows, values**2, minlength=size))[rows]
    values = np.divide(values, norms, out=np.zeros(len(values)), where=norms > 0)

    dot_products = np.zeros((size, size))
    chunks, cols = np.divmod(codes, _CODES_PER_MATRIX)
    for chunk in np.unique(chunks):
        in_chunk = chunks == chunk
        dense = np.zeros((size, cols[in_chunk].max() + 1))
        dense[rows[in_chunk], cols[in_chunk]] = values[in_chunk]
        dot_products += dense @ dense.T
    return np.minimum(dot_products, 1.0, out=dot_products)


def _min_max_ratios(column: pa.Array) -> np.ndarray:
    values = column.fill_null(0).to_numpy().astype(float)
    smaller = np.minimum.outer(values, values)
    larger = np.maximum.outer(values, values)
    return np.divide(smaller, larger, out=np.ones_like(larger), where=larger > 0)
