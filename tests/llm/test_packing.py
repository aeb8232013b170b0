"""Test that packing assigns each word once, separates conflicts, and selects the best-fit bin."""

import itertools
import random
from collections import defaultdict

from pyspark.sql import DataFrameWriter

from marginscope.llm.packing import SourceConflicts, pack_documents, pack_texts
from marginscope.llm.queries import packed_sequences
from marginscope.sources.files import table_path
from tests.comparison import assert_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import TEXT_WITH_SOURCE_SCHEMA, with_conflicting_columns

SIZED_DOC_SCHEMA = "doc_id long, source string, family int, tokens int"


def pack_sized_docs(docs, **options):
    return pack_documents(docs, 100, cluster_col="family", size_col="tokens", **options)


def make_skewed_rows(num_rows, size_limit):
    rng = random.Random(num_rows)
    sources = rng.choices(
        ["hot", "a", "b", "c", "d", None], [35, 15, 15, 15, 10, 10], k=num_rows
    )
    clusters = rng.choices([None, *range(30)], [20, 20] + [2] * 29, k=num_rows)
    return list(
        zip(
            range(num_rows),
            sources,
            clusters,
            rng.choices(range(1, size_limit), k=num_rows),
        )
    )


def test_single_shard_matches_brute_force_best_fit(frame):
    rows = make_skewed_rows(400, 90)

    def has_conflict(left, right):
        shares_key = any(left[i] is not None and left[i] == right[i] for i in (1, 2))
        return shares_key or {left[1], right[1]} == {"a", "b"}

    bins, expected = [], []
    for row in sorted(rows, key=lambda row: (-row[3], row[0])):
        bin_loads = [sum(other[3] for other in members) for members in bins]
        eligible_bins = [
            bin_id
            for bin_id, members in enumerate(bins)
            if bin_loads[bin_id] + row[3] <= 100
            and not any(has_conflict(row, other) for other in members)
        ]
        bin_id = max(eligible_bins, key=bin_loads.__getitem__, default=len(bins))
        bins += [[]] * (bin_id == len(bins))
        expected.append((row[0], bin_id, sum(other[3] for other in bins[bin_id])))
        bins[bin_id].append(row)
    packed = pack_sized_docs(
        frame(SIZED_DOC_SCHEMA, rows),
        conflicts=SourceConflicts(source_pairs=(("a", "b"),)),
    )
    assert_rows(packed.select("doc_id", "bin_id", "bin_offset"), expected)


def test_multi_shard_packing_is_complete_and_order_independent(frame):
    rows = make_skewed_rows(1500, 260)
    packed = pack_sized_docs(frame(SIZED_DOC_SCHEMA, rows), shard_pieces=300)
    bins, spans = defaultdict(list), defaultdict(list)
    for chunk in packed.orderBy("bin_offset").collect():
        bins[chunk.bin_id].append(chunk)
        spans[chunk.doc_id] += range(chunk.start, chunk.start + chunk.size)
    assert all(sorted(spans[doc_id]) == list(range(size)) for doc_id, *_, size in rows)
    for chunks in bins.values():
        *offsets, total = itertools.accumulate(
            (chunk.size for chunk in chunks), initial=0
        )
        assert total <= 100 and offsets == [chunk.bin_offset for chunk in chunks]
        for field in ("source", "cluster"):
            values = [chunk[field] for chunk in chunks if chunk[field] is not None]
            assert len(values) == len(set(values))
    repacked = pack_sized_docs(
        frame(SIZED_DOC_SCHEMA, rows[::-1]).repartition(5), shard_pieces=300
    )
    assert_rows(repacked, collect_sorted_rows(packed))


def test_handles_edge_cases(frame):
    rows = [
        (1, None, "a"),
        (2, " ", None),
        (3, "x y", None),
        (3, "x y", None),
        (None, "z", None),
    ]
    docs = with_conflicting_columns(
        frame(TEXT_WITH_SOURCE_SCHEMA, [*rows, (4, "w " * 300_000, "a")])
    )
    packed = pack_documents(docs, 100_000).select(
        "doc_id", "copy", "start", "size", "bin_id"
    )
    assert_rows(
        packed,
        [
            *((4, 0, 100_000 * n, 100_000, n) for n in range(3)),
            (3, 0, 0, 2, 3),
            (3, 1, 0, 2, 4),
            (None, 0, 0, 1, 3),
            (1, 0, 0, 0, None),
            (2, 0, 0, 0, None),
        ],
    )


def test_same_source_documents_share_bin_when_allowed(frame):
    docs = frame(TEXT_WITH_SOURCE_SCHEMA, [(1, "a", "web"), (2, "b", "web")])
    packed = pack_documents(docs, conflicts=SourceConflicts(same_source=False))
    assert_rows(packed.select("bin_id"), [(0,), (0,)])


def test_sequences_contain_packed_words(frame):
    rows = [
        (1, "a b\tc d\ne", "x"),
        *[(None, " f g", "y")] * 2,
        (1, "h", None),
        (3, None, None),
    ]
    packed = pack_texts(
        with_conflicting_columns(frame(TEXT_WITH_SOURCE_SCHEMA, rows)), 4, separator="|"
    )
    expected = [(0, [1], "a b c d"), (1, [None, 1, 1], "f g|e|h"), (2, [None], "f g")]
    assert_rows(packed, expected)


def test_empty_input_returns_no_rows(frame):
    assert_rows(pack_documents(frame(TEXT_WITH_SOURCE_SCHEMA, [])), [])


def test_near_duplicates_never_share_a_sequence(spark, frame, tmp_path):
    text = " ".join(f"w{n}" for n in range(60))
    duplicates = [
        (1, text),
        (2, text.upper()),
        (3, f"{text} more"),
        (None, f" {text}"),
        (None, text),
    ]
    rows = [(*row, None) for row in [*duplicates, (4, "something else")]]
    docs = frame("doc_id long, text string, source string", rows)
    docs.write.parquet(table_path(tmp_path, "documents"))
    packed = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(row.size for row in packed) == [2, 60, 60, 60, 60, 61]
    assert len({row.bin_id for row in packed if row.doc_id != 4}) == len(duplicates)
    assert len({row.bin_id for row in packed}) == len(duplicates)


def test_computes_sizes_and_signatures_in_single_text_scan(
    spark, frame, tmp_path, monkeypatch
):
    rows = [
        (1, "a b\tc", "x"),
        (1, "d\xa0e", None),
        (None, " f\r\ng ", "y"),
        (2, None, "x"),
    ]
    docs = frame("doc_id long, text string, source string", rows)
    docs.write.parquet(table_path(tmp_path, "documents"))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df, "formatted"))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    packed = packed_sequences(spark, str(tmp_path)).select("doc_id", "source", "size")
    assert_rows(packed, [(1, "x", 3), (1, None, 1), (None, "y", 2), (2, "x", 0)])
    assert sum("text:string" in plan for plan in plans) == 1


def test_sample_corpus_has_high_bin_utilisation(spark, sample_dir):
    packed = packed_sequences(spark, sample_dir)
    assert (
        packed.selectExpr("sum(size) / count(DISTINCT bin_id) / 1024").first()[0] > 0.97
    )
