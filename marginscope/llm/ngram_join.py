"""Near-duplicate document grouping using an exact Jaccard join on word shingles.

Each document's shingles are sorted rarest first. Two similar sets share at least one prefix
shingle, and at least ``m`` if both prefixes are extended by ``m - 1`` (Wang, Li and Feng, "Can We
Beat the Prefix Filtering?", 2012). Each document uses the ``m`` with the lowest estimated cost, and
a pair is verified only if its prefix overlap is at least the smaller of its two ``m`` values.

Duplicate groups are not expanded into all pairs. Identical sets are deduplicated by aggregation.
Near duplicates are first compared with a representative document for each prefix shingle. A second
pass compares only pairs that are not yet connected, so no edge that could change a group is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from marginscope.llm import arrays, jaccard
from marginscope.llm.components import connected_components
from marginscope.llm.frames import column, unique_column_name
from marginscope.llm.key_filter import build_key_filter
from marginscope.llm.rarity import (
    DEFAULT_BITS,
    TokenFrequencySketch,
    count_tokens,
    estimate_occurrences,
)
from marginscope.llm.words import TokenisedBatch, hash_shingles
from marginscope.sources.scratch import StagingArea, stage

MAX_MATCHES = 6

# Verifying this many shingles costs about as much as joining one pair of prefix entries.
_SHINGLES_PER_POSTING = 10


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    rarity_bits: int = DEFAULT_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
    count_words: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document is represented by its distinct shingles of ``width`` words, with A-Z lower-cased; a
    shorter document forms a single shingle. Documents are linked if their Jaccard similarity is at
    least ``threshold``, and ``component_id`` is the smallest integer id in the connected component.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing and
    get a null component. Rows with the same id count as one document, with the edges of all its
    texts. Long texts are not truncated. Empty input produces no rows.

    ``count_words`` adds each row's ``n_words`` without an extra pass over the texts. The columns
    in ``keep`` are appended unchanged, and other columns are ignored.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    output_cols = [
        "doc_id",
        "n_shingles",
        "component_id",
        *(["n_words"] if count_words else []),
    ]
    if collisions := [name for name in keep if name.lower() in output_cols]:
        raise ValueError(
            f"Rename {', '.join(collisions)} to keep it: the result has that column"
        )
    passthrough = {f"carried_{i}": column(name) for i, name in enumerate(keep)}
    min_similarity = jaccard.as_fraction(threshold)
    inputs = {
        "doc_id": column(id_col).cast("long"),
        "text": column(text_col),
        **passthrough,
    }
    input_df = docs.select(*(value.alias(name) for name, value in inputs.items()))
    texts = input_df.select("doc_id", "text")
    sketch = count_tokens(texts, lambda batch: _shingles(batch, width)[0], rarity_bits)
    with StagingArea() as staging:
        signatures = staging.store(_signatures(input_df, sketch, width, min_similarity))
        valid_signatures = signatures.where("doc_id IS NOT NULL AND size > 0")
        first = F.min(struct("doc_id", "size", "matches", "prefix")).alias("first")
        by_digest = valid_signatures.groupBy(*jaccard.DIGEST_COLUMNS).agg(
            first, F.count("*").alias("copies")
        )
        distinct_signatures = staging.store(
            by_digest.select(*jaccard.DIGEST_COLUMNS, "first.*", "copies")
        )
        canonical_docs = distinct_signatures.where("copies > 1").selectExpr(
            *jaccard.DIGEST_COLUMNS, "doc_id AS original"
        )
        exact_edges = valid_signatures.join(
            canonical_docs, list(jaccard.DIGEST_COLUMNS)
        ).select("doc_id", "original")

        def verify_candidates(candidates: DataFrame) -> DataFrame:
            pairs, count = staging.store_counting(candidates)
            if not count:
                return pairs
            shingle_sets = staging.store(_shingle_sets(texts, pairs, count, width))
            edges = staging.store(
                jaccard.verified(pairs, shingle_sets, ["doc_id"], min_similarity)
            )
            staging.release(pairs, shingle_sets)
            return edges

        postings = _shared_postings(distinct_signatures, staging)
        first_pass_candidates = _candidates(
            postings.where("NOT leads"), postings.where("leads"), min_similarity
        )
        cores = connected_components(verify_candidates(first_pass_candidates), staging)
        cross_core_edges = verify_candidates(
            _cross_core_candidates(cores, postings, min_similarity, staging)
        )
        components = connected_components(
            cores.union(cross_core_edges).union(exact_edges), staging
        )
        with_components = signatures.join(
            components, col("doc_id") == col("node"), "left"
        )
        derived_columns = {
            "n_shingles": col("size"),
            "component_id": coalesce("component", "doc_id"),
        }
        return stage(
            with_components.withColumns(derived_columns).select(
                *output_cols, *passthrough
            )
        ).toDF(*output_cols, *keep)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    rarity_bits: int = DEFAULT_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose id is null or the smallest in their group."""
    groups = find_near_duplicate_groups(
        docs, width, threshold, rarity_bits, id_col, text_col
    )
    duplicate_id_col = unique_column_name(docs, "later_copy")
    duplicates = groups.where("doc_id <> component_id").select(
        col("doc_id").alias(duplicate_id_col)
    )
    # Duplicates grow with the corpus, so don't broadcast. A shuffle hash join avoids sorting texts.
    return docs.join(
        duplicates.hint("shuffle_hash"),
        column(id_col) == col(duplicate_id_col),
        "left_anti",
    )


def choose_prefix_match_counts(
    doc_freqs: np.ndarray, sizes: np.ndarray, threshold: Fraction, num_docs: int
) -> np.ndarray:
    """Choose the required number of prefix matches that minimises each set's estimated cost.

    ``doc_freqs`` is a ragged array: the number of other documents containing each of the set's
    tokens, rarest first. A longer prefix joins more postings but leaves fewer false positives to
    verify. The cost model assumes every token occurs independently in as many unrelated documents
    as the rarest token. Any additional documents are assumed to share whole passages, so a longer
    prefix would not filter them out.
    """
    match_counts = np.arange(1, MAX_MATCHES + 1)
    starts = arrays.row_offsets(sizes)[:-1, None]
    prefix_sizes = jaccard.prefix_sizes(sizes, threshold)[:, None] + match_counts - 1
    is_feasible = prefix_sizes <= sizes[:, None]
    prefix_sizes = np.minimum(prefix_sizes, sizes[:, None])
    cumulative_freqs = arrays.row_offsets(doc_freqs)
    join_cost = cumulative_freqs[starts + prefix_sizes] - cumulative_freqs[starts]
    match_rate = np.append(doc_freqs, 0)[starts] * prefix_sizes / num_docs
    false_positives = num_docs * np.minimum(
        match_rate**match_counts / np.cumprod(match_counts), 1
    )
    cost = join_cost + false_positives * sizes[:, None] / _SHINGLES_PER_POSTING
    return match_counts[np.where(is_feasible, cost, np.inf).argmin(axis=1)]


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenisedBatch(texts)
    return hash_shingles(words.hashes(), words.per_text(), width)


def _signatures(
    texts: DataFrame, sketch: TokenFrequencySketch, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's shingle set size, digest, required prefix match count and prefix.

    These columns and ``n_words`` replace the text column. Other columns pass through unchanged.
    """
    num_docs = max(texts.count(), 1)
    passthrough_schema = texts.drop("text").schema

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            words = TokenisedBatch(batch["text"])
            word_counts = words.per_text()
            tokens, shingle_counts = hash_shingles(words.hashes(), word_counts, width)
            keys, sizes = arrays.sorted_unique_per_row(
                sketch.keys(tokens), shingle_counts
            )
            doc_freqs = (
                np.minimum(estimate_occurrences(keys), num_docs).astype(np.int64) - 1
            )
            match_counts = choose_prefix_match_counts(
                doc_freqs, sizes, threshold, num_docs
            )
            prefix_sizes = jaccard.prefix_sizes(sizes, threshold) + match_counts - 1
            prefixes = keys[
                arrays.concat_ranges(arrays.row_offsets(sizes)[:-1], prefix_sizes)
            ]
            columns = {name: batch[name] for name in passthrough_schema.names}
            columns |= {"n_words": word_counts, "size": sizes, "matches": match_counts}
            prefix = arrays.to_lists(prefixes.view(np.int64), prefix_sizes)
            yield pa.record_batch(
                {**columns, **jaccard.digests(keys, sizes), "prefix": prefix}
            )

    long_fields = ", ".join(
        f"{name} long"
        for name in ("n_words", "size", "matches", *jaccard.DIGEST_COLUMNS)
    )
    signature_schema = StructType.fromDDL(f"{long_fields}, prefix array<long>")
    return texts.mapInArrow(
        compute_signatures, StructType([*passthrough_schema, *signature_schema])
    )


def _shared_postings(distinct_signatures: DataFrame, staging: StagingArea) -> DataFrame:
    """Return the postings for tokens that occur in more than one prefix.

    ``leads`` marks each token's representative: the document with the fewest rarer tokens. In a
    group of near duplicates, this is the document with the fewest unique edits.
    """
    entry = posexplode("prefix").alias("position", "token")
    postings = distinct_signatures.select(
        "doc_id", "size", "matches", entry
    ).withColumn(
        "rank",
        expr(
            "shiftleft(bigint(position), 36) + shiftrightunsigned(xxhash64(doc_id), 28)"
        ),
    )
    token_stats = postings.groupBy("token").agg(
        expr("min(rank) best"), expr("count(*) holders")
    )
    shared = postings.join(
        staging.store(token_stats.where("holders > 1").drop("holders")), "token"
    )
    return staging.store(
        shared.withColumn("leads", expr("rank = best")).drop("rank", "best")
    )


def _candidates(
    probes: DataFrame, index: DataFrame, threshold: Fraction, *conditions: Column
) -> DataFrame:
    """Return pairs with enough prefix overlap, using prefix lengths based on both set sizes.

    The document on the probe side can vary by token, so matches in both directions are counted
    together. Each pair is returned once, in a direction produced by the join.
    """
    size = col("size")
    other_size = col("other_size")
    min_overlap = jaccard.min_overlap(size, other_size, threshold)
    min_matches = least("matches", "other_matches", min_overlap)
    remaining = least(size - col("position"), other_size - col("other_position"))
    filters = [
        least(size, other_size) >= min_overlap,
        remaining + min_matches > min_overlap,
        *conditions,
    ]
    joined = probes.join(
        jaccard.with_other_prefix(index), [col("token") == col("other_token"), *filters]
    )
    has_min_matches = (F.count("*") >= F.min(min_matches)).alias("enough")
    id_cols = ("doc_id", "other_doc_id")
    pair_ids = F.min("doc_id").alias("doc_id"), F.max("other_doc_id").alias(
        "other_doc_id"
    )
    pairs = joined.groupBy(least(*id_cols), greatest(*id_cols)).agg(
        *pair_ids, has_min_matches
    )
    return pairs.where("enough").select(*id_cols)


def _cross_core_candidates(
    cores: DataFrame, postings: DataFrame, threshold: Fraction, staging: StagingArea
) -> DataFrame:
    """Return all candidate pairs that span two ``cores`` (first-pass connected components).

    At least one document in each such pair is outside the token's most frequent core. Only those
    documents are on the probe side, which avoids self-joining a large core. Postings are skipped
    if they fail the positional filter against even the smallest set containing the token.
    """
    joined = postings.join(cores, col("doc_id") == col("node"), "left")
    with_cores = staging.store(
        joined.selectExpr(*postings.columns, "nvl(component, doc_id) AS core")
    )
    core_stats = with_cores.groupBy("token", "core").agg(
        expr("count(*) n"), expr("min(size) size")
    )
    agg_exprs = (
        "max_by(core, n) AS main_core",
        "count(*) AS cores",
        "min(size) AS smallest",
    )
    token_stats = core_stats.groupBy("token").agg(*map(expr, agg_exprs))
    cross_core_postings = staging.store(
        with_cores.join(staging.store(token_stats.where("cores > 1")), "token")
    )
    min_overlap = jaccard.min_overlap(col("size"), col("smallest"), threshold)
    eligible_postings = cross_core_postings.where(
        expr("size - position + matches") > min_overlap
    )
    pair_order_filter = expr("other_core = main_core OR other_core < core")
    return _candidates(
        eligible_postings.where("core <> main_core"),
        eligible_postings,
        threshold,
        pair_order_filter,
    )


def _shingle_sets(
    texts: DataFrame, pairs: DataFrame, count: int, width: int
) -> DataFrame:
    """Return full shingle sets for documents in the ``count`` pairs, plus key filter false positives."""
    keys = pairs.selectExpr("explode(array(doc_id, other_doc_id)) AS id", "0 AS part")
    key_filter = build_key_filter(keys, 2 * count)

    def extract_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filtered_batches = (
            batch.filter(key_filter.might_hold(batch["doc_id"].to_numpy()))
            for batch in batches
        )
        for batch in arrays.split_text_batches(filtered_batches):
            tokens, sizes = arrays.sorted_unique_per_row(
                *_shingles(batch["text"], width)
            )
            shingle_sets = arrays.to_lists(tokens.view(np.int64), sizes)
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": shingle_sets})

    return (
        texts.dropna()
        .mapInArrow(extract_shingle_sets, "doc_id long, tokens array<long>")
        .distinct()
    )
