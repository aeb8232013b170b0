"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Documents are split into pieces that fit in a bin, and the pieces are hash-partitioned into shards
of bounded size, so a skewed source or a large duplicate cluster is spread across all tasks. Within
a shard, open bins are sorted by remaining capacity and track their sources and duplicate clusters
in bitmaps. Pieces are processed in descending size order, and each is assigned to the best-fitting
bin without a conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from marginscope.llm.frames import column
from marginscope.llm.words import WORD_PATTERN, word_count
from marginscope.operators.joins import null_safe_join
from marginscope.sources.scratch import stage

_PIECE_KEY = ("doc_id", "source", "cluster", "copy", "start")
_BINS_PER_SHARD = 1 << 24


@dataclass(frozen=True)
class SourceConflicts:
    """Rules for sources that must not share a bin. Pieces in a duplicate cluster always conflict."""

    same_source: bool = True
    source_pairs: tuple[tuple[str, str], ...] = ()


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    conflicts: SourceConflicts = SourceConflicts(),
    shard_pieces: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Pack all documents into bins of at most ``capacity`` words, without truncation.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``copy``, ``start`` and ``size``
    (its span in the document), ``bin_id`` and ``bin_offset``. Only documents longer than a bin are
    split. ``size_col`` can supply sizes in another unit, such as tokens. Without ``cluster_col``,
    identical texts form a duplicate cluster. The result is independent of row order and partitioning.

    A null source or cluster never conflicts, and null ids are passed through. A null or empty text
    produces one row of size 0 with no bin. Duplicate rows are all packed, with a zero-based
    ``copy`` index. Ties in size are broken by id, and ties between bins by earliest creation.
    Empty input produces no rows. Other columns are ignored.
    """
    if capacity < 1 or not 1 <= shard_pieces <= _BINS_PER_SHARD // 2:
        raise ValueError(
            "The capacity must be positive, and a shard hold 1 to 8 million pieces"
        )
    text = column(text_col)
    size = (
        greatest(column(size_col).cast("long"), lit(0))
        if size_col
        else word_count(text)
    )
    doc_metadata = docs.select(
        column(id_col).alias("doc_id"),
        column(source_col).alias("source"),
        (column(cluster_col) if cluster_col else xxhash64(text)).alias("cluster"),
        size.alias("length"),
    )
    doc_counts = doc_metadata.groupBy(*doc_metadata.columns).agg(
        count("*").alias("copies")
    )
    pieces = stage(_split_into_pieces(doc_counts, capacity, shard_pieces))
    num_shards = pieces.count() // shard_pieces + 1

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, key[0].as_py() * _BINS_PER_SHARD, capacity, conflicts)

    schema = (
        StructType(list(pieces.schema))
        .add("bin_id", LongType())
        .add("bin_offset", LongType())
    )
    shard_id = pmod(xxhash64(*_PIECE_KEY, "size"), lit(num_shards))
    return pieces.groupBy(shard_id.alias("shard")).applyInArrow(pack_shard, schema)


def pack_texts(
    docs: DataFrame,
    capacity: int = 1024,
    conflicts: SourceConflicts = SourceConflicts(),
    separator: str = "\n",
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``bin_id``, ``doc_ids`` and packed ``text`` for each bin from :func:`pack_documents`.

    Words within a piece are joined by spaces, and pieces are joined by ``separator``. Texts are
    split before the shuffle to avoid copying a long text for each of its pieces.
    """
    column_kwargs = {"id_col": id_col, "text_col": text_col, "source_col": source_col}
    pieces = pack_documents(docs, capacity, conflicts, **column_kwargs).where(
        "bin_id IS NOT NULL"
    )
    text = column(text_col)
    tokenised = docs.select(
        column(id_col).alias("doc_id"),
        xxhash64(text).alias("cluster"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
    )
    starts_sql = f"sequence(0, greatest(size(words) - 1, 0), {capacity})"
    piece_sql = (
        f"struct(start, array_join(slice(words, start + 1, {capacity}), ' ') AS text)"
    )
    piece_texts = tokenised.selectExpr(
        "doc_id", "cluster", f"inline(transform({starts_sql}, start -> {piece_sql}))"
    )
    joined = null_safe_join(
        pieces, piece_texts.distinct(), ["doc_id", "cluster", "start"], "inner"
    )
    sorted_pieces = sort_array(collect_list(struct("bin_offset", "doc_id", "text")))
    return joined.groupBy("bin_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        array_join(sorted_pieces["text"], separator).alias("text"),
    )


def _split_into_pieces(
    doc_counts: DataFrame, capacity: int, batch_size: int
) -> DataFrame:
    """Explode into one row per copy and piece, numbering copies in batches to limit array size."""
    return (
        doc_counts.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {batch_size})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {batch_size}, copies) - 1)) AS copy",
        )
        .selectExpr(
            "*", f"explode(sequence(0L, greatest(length - 1, 0), {capacity})) AS start"
        )
        .selectExpr(*_PIECE_KEY, f"least(length - start, {capacity}) AS size")
    )


def _pack_shard(
    shard: pa.Table, first_bin_id: int, capacity: int, conflicts: SourceConflicts
) -> pa.Table:
    shard = shard.sort_by(
        [("size", "descending"), *((key, "ascending") for key in _PIECE_KEY)]
    )
    sources = shard["source"].to_pylist()
    clusters = shard["cluster"].to_pylist()
    source_bits = _bits(sources)
    cluster_bits = _bits(clusters)
    conflict_masks = _conflict_masks(source_bits, conflicts)
    bins = _OpenBins(capacity)
    bin_ids, offsets = [], []
    for size, source, cluster in zip(shard["size"].to_pylist(), sources, clusters):
        if size == 0:
            break
        bin_index, offset = bins.place(
            size, source_bits[source], conflict_masks[source], cluster_bits[cluster]
        )
        bin_ids.append(first_bin_id + bin_index)
        offsets.append(offset)
    null_padding = [None] * (shard.num_rows - len(bin_ids))
    shard = shard.append_column("bin_id", pa.array(bin_ids + null_padding, pa.int64()))
    return shard.append_column(
        "bin_offset", pa.array(offsets + null_padding, pa.int64())
    )


def _bits(values: Iterable[Hashable]) -> dict[Hashable, int]:
    """Map each distinct value in the shard to a unique bit, and null to 0."""
    return {value: 1 << i for i, value in enumerate(dict.fromkeys(values))} | {None: 0}


def _conflict_masks(
    source_bits: dict[Hashable, int], conflicts: SourceConflicts
) -> dict[Hashable, int]:
    """Map each source to a bitmask of the sources it conflicts with."""
    masks = defaultdict(int, source_bits if conflicts.same_source else {})
    for left, right in conflicts.source_pairs:
        masks[left] |= source_bits.get(right, 0)
        masks[right] |= source_bits.get(left, 0)
    return masks


class _OpenBins:
    """A shard's open bins as sorted (remaining capacity, index, source bitmap, cluster bitmap) tuples."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open: list[Sequence[int]] = []
        self.made = 0

    def place(
        self, size: int, source_bit: int, conflict_mask: int, cluster_bit: int
    ) -> tuple[int, int]:
        """Assign a piece to the best-fitting compatible bin and return the bin index and offset."""
        for position in range(bisect_left(self.open, (size,)), len(self.open)):
            remaining, bin_index, source_mask, cluster_mask = self.open[position]
            if not (source_mask & conflict_mask or cluster_mask & cluster_bit):
                del self.open[position]
                break
        else:
            remaining = self.capacity
            bin_index = self.made
            source_mask = 0
            cluster_mask = 0
            self.made += 1
        if remaining > size:
            insort(
                self.open,
                (
                    remaining - size,
                    bin_index,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        return bin_index, self.capacity - remaining
