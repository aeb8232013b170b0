"""Corpus-wide removal of exact and near-duplicate lines.

This is an exact set-similarity join (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Each line's words are sorted rarest first, and only lines that share a prefix
token become candidate pairs. Length, positional and bitmap filters prune the candidates, and the
remaining pairs are verified on their full word sets.

Duplicate groups are not expanded into all pairs. Identical sets are deduplicated by aggregation. In
each posting list, a line is first verified against the earliest line that passes the filters. Only
lines that remain unmatched and have further candidates are joined with all earlier lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marginscope.llm import arrays, jaccard
from marginscope.llm.frames import column, unique_column_name, unique_column_names
from marginscope.llm.key_filter import build_key_filter
from marginscope.llm.rarity import (
    DEFAULT_BITS,
    TokenFrequencySketch,
    count_tokens,
    estimate_occurrences,
)
from marginscope.llm.words import TokenisedBatch
from marginscope.session import shuffle_partitions
from marginscope.sources.scratch import StagingArea, stage

# Composite key of a line. Sorting by these columns determines which of two lines is earlier.
_LINE_KEYS = ["doc_id", "version", "line"]
_OTHER_LINE_KEYS = [f"other_{name}" for name in _LINE_KEYS]
_LINE_KEY_SCHEMA = "doc_id long, version int, line int"
_BITMAP_COLUMNS = ("bitmap_0", "bitmap_1")

# First-pass limits: the maximum comparisons per line within a posting list, and the maximum
# lines per token sent to one task. The second pass handles anything beyond these limits.
_SCREENED_LINES = 2048
_LONGEST_LIST = 1 << 19

# One entry per line and prefix token. Entries for a bucket are shuffled as one binary value.
_ENTRY_FIELDS = {
    **dict.fromkeys(("token", "doc_id", *_BITMAP_COLUMNS), "long"),
    **dict.fromkeys(("version", "line", "size", "position"), "int"),
}
_ENTRY_DTYPE = np.dtype(
    [
        (name, "<i8" if sql_type == "long" else "<i4")
        for name, sql_type in _ENTRY_FIELDS.items()
    ]
)
_LINES_PER_BUCKET = 1 << 16

_WHOLE_DOCUMENT = -1


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_bits: int = DEFAULT_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str = "removed_lines",
) -> DataFrame:
    """Remove lines whose Jaccard similarity to an earlier line is at least ``threshold``.

    Texts are split on line feeds, and lines of any length are compared as full word sets with A-Z
    lower-cased. Lines are ordered by integer id, then line number, and an earlier line counts as a
    match even if it is removed itself. Every row is returned, with the zero-based numbers of its
    removed lines in ``removed_col``.

    Lines without words are always kept, and null and empty texts are unchanged. Rows with a null
    id are not compared and pass through unchanged. Duplicate rows count as one document and get
    the same result; different texts with the same id are ordered by hash. Empty input produces
    empty output. Other columns are unchanged, except that an existing ``removed_col`` is replaced.
    """
    min_similarity = jaccard.as_fraction(threshold)
    doc_id = column(id_col).cast("long")
    text = column(text_col)
    texts = docs.select(
        doc_id.alias("doc_id"), F.hash(text).alias("version"), text.alias("text")
    )
    texts = texts.dropna()
    sketch = count_tokens(
        texts, lambda batch: TokenisedBatch(batch).hashes(), rarity_bits
    )
    with StagingArea() as staging:
        lines = staging.store(_signatures(texts, sketch, min_similarity))
        distinct_lines, count = staging.store_counting(_dedup_by_digest(lines))
        exact_duplicates = staging.store(
            lines.select(_LINE_KEYS).join(distinct_lines, _LINE_KEYS, "left_anti")
        )
        staging.release(lines)
        prefiltered = staging.store(
            _prefilter_entries(distinct_lines, count, min_similarity)
        )
        staging.release(distinct_lines)

        def verify_candidates(candidates: DataFrame) -> DataFrame:
            pairs, count = staging.store_counting(
                candidates.select(_LINE_KEYS + _OTHER_LINE_KEYS).distinct()
            )
            if count:
                word_sets = staging.store(_word_sets(texts, pairs, count))
                pairs = staging.store(
                    jaccard.verified(pairs, word_sets, _LINE_KEYS, min_similarity)
                )
            return pairs.select(_LINE_KEYS)

        first_pass_matches = verify_candidates(
            prefiltered.where("other_line IS NOT NULL")
        )
        postings = _filter_by_position(
            prefiltered.drop(*_OTHER_LINE_KEYS), min_similarity, staging
        )
        unresolved = postings.where("has_more").join(
            first_pass_matches, _LINE_KEYS, "left_anti"
        )
        second_pass_matches = verify_candidates(
            _all_candidates(unresolved, postings, min_similarity)
        )
        duplicates_by_doc = (
            exact_duplicates.union(first_pass_matches)
            .union(second_pass_matches)
            .groupBy("doc_id", "version")
        )
        removals = stage(
            duplicates_by_doc.agg(sort_array(collect_set("line")).alias("removed"))
        )
    return _apply_removals(docs, removals, doc_id, text_col, removed_col)


def _signatures(
    texts: DataFrame, sketch: TokenFrequencySketch, threshold: Fraction
) -> DataFrame:
    """Compute the set size, digest, parity bitmap and prefix of each line that contains words."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            words = TokenisedBatch(batch["text"])
            word_counts, line_counts = words.per_line()
            keys, sizes = arrays.sorted_unique_per_row(
                sketch.keys(words.hashes()), word_counts
            )
            prefix_sizes = jaccard.prefix_sizes(sizes, threshold)
            prefixes = keys[
                arrays.concat_ranges(arrays.row_offsets(sizes)[:-1], prefix_sizes)
            ]
            columns = {
                **_line_keys(
                    batch,
                    arrays.row_indices(line_counts),
                    arrays.concat_ranges(0, line_counts),
                ),
                "size": sizes.astype(np.int32),
                **jaccard.digests(keys, sizes),
                **_parity_bitmaps(keys, sizes),
                "prefix": arrays.to_lists(prefixes.view(np.int64), prefix_sizes),
            }
            yield pa.record_batch(columns).filter(sizes > 0)

    long_fields = ", ".join(
        f"{name} long" for name in (*jaccard.DIGEST_COLUMNS, *_BITMAP_COLUMNS)
    )
    return texts.mapInArrow(
        compute_signatures,
        f"{_LINE_KEY_SCHEMA}, size int, {long_fields}, prefix array<long>",
    )


def _line_keys(batch: pa.RecordBatch, rows: np.ndarray, numbers: np.ndarray) -> dict:
    return {
        "doc_id": batch["doc_id"].take(rows),
        "version": batch["version"].take(rows),
        "line": numbers.astype(np.int32),
    }


def _parity_bitmaps(keys: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Build XOR bitmaps whose Hamming distance is a lower bound on the number of differing words."""
    bits = np.uint64(1) << (keys & np.uint64(63))
    bitmap_indices = (keys >> np.uint64(6)) & np.uint64(len(_BITMAP_COLUMNS) - 1)
    return {
        name: arrays.reduce_rows(
            np.bitwise_xor, bits * (bitmap_indices == i), sizes
        ).view(np.int64)
        for i, name in enumerate(_BITMAP_COLUMNS)
    }


def _dedup_by_digest(lines: DataFrame) -> DataFrame:
    first = F.min(struct(*_LINE_KEYS, "size", *_BITMAP_COLUMNS, "prefix")).alias(
        "first"
    )
    return lines.groupBy(*jaccard.DIGEST_COLUMNS).agg(first).select("first.*")


def _prefilter_entries(lines: DataFrame, count: int, threshold: Fraction) -> DataFrame:
    """Prune prefix entries that cannot match, using a single shuffle.

    Each entry references the earliest line in its posting list that passes the filters, if any.
    ``has_more`` is true unless all other earlier lines are ruled out. Entries in no candidate pair
    are dropped, unless their posting list is split or too long to scan in full.
    """
    num_partitions = shuffle_partitions(lines.sparkSession)
    max_list_size = min(
        max(count // num_partitions, _SCREENED_LINES // 8), _LONGEST_LIST
    )
    num_buckets = max(2 * num_partitions, count // _LINES_PER_BUCKET)

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in map(_prefix_entries, batches):
            bucket_ids = (
                _posting_list_keys(entries, max_list_size) % np.uint64(num_buckets)
            ).view(np.int64)
            unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
            payloads = arrays.to_binaries(entries.take(bucket_ids.argsort()), sizes)
            yield pa.record_batch({"bucket": unique_buckets, "parcel": payloads})

    def prefilter_bucket(payloads: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(payloads["parcel"].to_pylist()), _ENTRY_DTYPE)
        list_keys = _posting_list_keys(entries, max_list_size)
        line_sort_keys = (entries["version"].astype(np.int64) << 32) + entries["line"]
        order = np.lexsort((line_sort_keys, entries["doc_id"], list_keys))
        entries, sizes = (
            entries.take(order),
            np.unique(list_keys, return_counts=True)[1],
        )
        first_candidate, has_more, is_candidate = _first_candidates(
            entries, sizes, threshold
        )
        is_split = _posting_split_counts(entries, max_list_size) > 1
        keep_mask = (
            (first_candidate >= 0)
            | is_candidate
            | is_split
            | np.repeat(sizes > _SCREENED_LINES, sizes)
        )
        retained_entries, first_candidate = (
            entries[keep_mask],
            first_candidate[keep_mask],
        )
        candidate_keys = (
            pa.array(entries[key][first_candidate], mask=first_candidate < 0)
            for key in _LINE_KEYS
        )
        candidate_columns = dict(zip(_OTHER_LINE_KEYS, candidate_keys))
        flags = {"has_more": (has_more | is_split)[keep_mask]}
        return pa.table(
            {name: retained_entries[name] for name in _ENTRY_FIELDS}
            | candidate_columns
            | flags
        )

    fields = _ENTRY_FIELDS | {f"other_{key}": _ENTRY_FIELDS[key] for key in _LINE_KEYS}
    schema = ", ".join([*map(" ".join, fields.items()), "has_more boolean"])
    bucketed = lines.mapInArrow(bucket_entries, "bucket long, parcel binary")
    return bucketed.groupBy("bucket").applyInArrow(prefilter_bucket, schema)


def _prefix_entries(lines: pa.RecordBatch) -> np.ndarray:
    """Build one entry per prefix token, skipping tokens that occur only once in the corpus."""
    tokens, counts = arrays.from_lists(lines["prefix"])
    line_entries = np.zeros(lines.num_rows, _ENTRY_DTYPE)
    for name in (*_LINE_KEYS, "size", *_BITMAP_COLUMNS):
        line_entries[name] = lines[name].to_numpy()
    is_shared = estimate_occurrences(tokens.view(np.uint64)) > 1
    entries = line_entries.take(arrays.row_indices(counts)[is_shared])
    entries["token"], entries["position"] = (
        tokens[is_shared],
        arrays.concat_ranges(0, counts)[is_shared],
    )
    return entries


def _posting_split_counts(entries: np.ndarray, max_list_size: int) -> np.ndarray:
    """Return the number of splits for each entry's posting list."""
    return np.ceil(
        estimate_occurrences(entries["token"].view(np.uint64)) / max_list_size
    ).astype(np.uint64)


def _posting_list_keys(entries: np.ndarray, max_list_size: int) -> np.ndarray:
    """Hash each entry's token, salting it by line if the posting list is split."""
    line_hashes = arrays.mix(
        arrays.mix(entries["doc_id"].view(np.uint64)) + entries["line"].astype("u8")
    )
    return arrays.mix(
        entries["token"].view(np.uint64)
        + line_hashes % _posting_split_counts(entries, max_list_size)
    )


def _first_candidates(
    entries: np.ndarray, list_sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each entry with the earlier entries in its posting list.

    Returns the index of the first candidate that passes the filters (or -1), whether more may
    pass, and whether the entry is itself a candidate for a later entry. The length and positional
    filters reduce to a single bound: the maximum set size that an entry can match.
    """
    sizes, positions = (entries[name].astype(np.int64) for name in ("size", "position"))
    bitmaps = [entries[name].astype(np.uint64) for name in _BITMAP_COLUMNS]
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator
    max_sizes = (sizes - positions) * overlap_denom // overlap_num - sizes
    ranks = arrays.concat_ranges(0, list_sizes)
    first_candidate = np.full(len(ranks), -1)
    has_more = ranks > _SCREENED_LINES
    is_candidate = np.zeros(len(ranks), bool)

    # Sort by descending rank so that entries with predecessors left to check form a leading slice.
    order = np.argsort(-ranks)
    list_starts = order - ranks[order]
    probe_sizes = sizes[order]
    probe_max_sizes = max_sizes[order]
    active_counts = len(ranks) - np.bincount(ranks).cumsum()
    for step, count in enumerate(active_counts[:_SCREENED_LINES]):
        earlier = list_starts[:count] + step
        size_mask = (sizes[earlier] <= probe_max_sizes[:count]) & (
            probe_sizes[:count] <= max_sizes[earlier]
        )
        later, earlier = order[:count][size_mask], earlier[size_mask]
        hamming_distance = sum(
            np.bitwise_count(b[later] ^ b[earlier]).astype(np.int64) for b in bitmaps
        )
        bitmap_mask = hamming_distance * overlap_denom <= (
            sizes[later] + sizes[earlier]
        ) * (overlap_denom - 2 * overlap_num)
        later, earlier = later[bitmap_mask], earlier[bitmap_mask]
        is_candidate[earlier] = True
        has_candidate = first_candidate[later] >= 0
        has_more[later[has_candidate]] = True
        first_candidate[later[~has_candidate]] = earlier[~has_candidate]
    return first_candidate, has_more, is_candidate


def _filter_by_position(
    entries: DataFrame, threshold: Fraction, staging: StagingArea
) -> DataFrame:
    """Keep entries that pass the positional filter against the shortest line with their token.

    Otherwise, each heavily edited line in a large group would be compared with the entire group.
    """
    min_sizes = staging.store(
        entries.groupBy("token").agg(F.min("size").alias("shortest"))
    )
    min_overlap = jaccard.min_overlap(col("size"), col("shortest"), threshold)
    eligible_entries = entries.join(min_sizes, "token").where(
        expr("size - position") >= min_overlap
    )
    return staging.store(eligible_entries.drop("shortest"))


def _all_candidates(
    later: DataFrame, earlier: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join entries to earlier entries on token and return all pairs that pass the filters."""
    size = col("size")
    other_size = col("other_size")
    min_overlap = jaccard.min_overlap(size, other_size, threshold)
    length_filter = least(size, other_size) >= min_overlap
    position_filter = (
        least(size - col("position"), other_size - col("other_position")) >= min_overlap
    )
    hamming_distance = sum(
        expr(f"bit_count({name} ^ other_{name})") for name in _BITMAP_COLUMNS
    )
    bitmap_filter = hamming_distance <= size + other_size - 2 * min_overlap
    joined = later.join(
        jaccard.with_other_prefix(earlier), col("token") == col("other_token")
    )
    return joined.where(
        length_filter
        & position_filter
        & bitmap_filter
        & (_place(_OTHER_LINE_KEYS) < _place(_LINE_KEYS))
    )


def _place(key: list[str]) -> Column:
    return struct(*(col(key_col).alias(name) for key_col, name in zip(key, _LINE_KEYS)))


def _word_sets(texts: DataFrame, pairs: DataFrame, count: int) -> DataFrame:
    """Return full word sets for the lines in the ``count`` pairs, plus key filter false positives."""
    candidate_lines = pairs.select(_LINE_KEYS).union(pairs.select(_OTHER_LINE_KEYS))
    keys = candidate_lines.selectExpr(
        "doc_id AS id", f"explode(array(line, {_WHOLE_DOCUMENT})) AS part"
    )
    key_filter = build_key_filter(keys, 4 * count)

    def filter_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(
            key_filter.might_hold(batch["doc_id"].to_numpy(), _WHOLE_DOCUMENT)
        )

    def extract_word_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(map(filter_documents, batches)):
            words = TokenisedBatch(batch["text"])
            word_counts, line_counts = words.per_line()
            row_indices = arrays.row_indices(line_counts)
            line_numbers = arrays.concat_ranges(0, line_counts)
            line_mask = key_filter.might_hold(
                batch["doc_id"].to_numpy()[row_indices], line_numbers
            )
            hashes = words.hashes()[np.repeat(line_mask, word_counts)]
            tokens, sizes = arrays.sorted_unique_per_row(hashes, word_counts[line_mask])
            columns = _line_keys(batch, row_indices[line_mask], line_numbers[line_mask])
            word_sets = arrays.to_lists(tokens.view(np.int64), sizes)
            yield pa.record_batch(columns | {"tokens": word_sets})

    return texts.mapInArrow(
        extract_word_sets, f"{_LINE_KEY_SCHEMA}, tokens array<long>"
    ).dropDuplicates(_LINE_KEYS)


def _apply_removals(
    docs: DataFrame,
    removals: DataFrame,
    doc_id: Column,
    text_col: str,
    removed_col: str,
) -> DataFrame:
    docs = docs.withColumn(removed_col, array().cast("array<int>"))
    aliases = unique_column_names(docs, removals)
    text = column(text_col)
    removed = col(aliases["removed"])
    join_condition = (doc_id == col(aliases["doc_id"])) & (
        F.hash(text) == col(aliases["version"])
    )
    # Removals grow with the corpus, so don't broadcast. A shuffle hash join avoids sorting texts.
    joined = docs.join(
        removals.withColumnsRenamed(aliases).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    lines_col = unique_column_name(joined, "lines")
    lines = col(lines_col)
    retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), removed)
    deduped_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    output_columns = {
        text_col: when(removed.isNull(), text).otherwise(deduped_text),
        removed_col: coalesce(removed, column(removed_col)),
    }
    with_lines = joined.withColumn(
        lines_col, when(removed.isNotNull(), split(text, "\n"))
    )
    return with_lines.withColumns(output_columns).drop(lines_col, *aliases.values())
