"""Tests for file and JDBC I/O, versioned tables and scratch storage."""

import datetime as dt
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name

from marginscope.sources import files, scratch
from marginscope.sources.jdbc import Database, ReadPartitioning, get_session_database
from marginscope.sources.versioned import VersionedTable
from marginscope.sources.warehouse import (
    DatabaseWarehouse,
    FolderWarehouse,
    ParquetWarehouse,
)
from tests.comparison import assert_rows
from tests.datasets import EDGE_CASE_STRINGS

PAIR_SCHEMA = "key string, n int"


def test_parquet_write_modes(spark, frame, tmp_path):
    target = str(tmp_path / "table")
    for mode, key in [
        ("error", "a"),
        ("overwrite", "b"),
        ("append", "c"),
        ("ignore", "d"),
    ]:
        files.write_parquet(frame(PAIR_SCHEMA, [(key, 1)]), target, mode)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.write_parquet(frame(PAIR_SCHEMA, [("e", 1)]), target, "error")
    assert_rows(
        files.read_parquet(spark, "table", folder=str(tmp_path)), [("b", 1), ("c", 1)]
    )


def test_rejects_missing_paths_and_unknown_write_modes(spark, frame, tmp_path):
    with pytest.raises(ValueError, match="source path"):
        files.read_parquet(spark, "")
    with pytest.raises(ValueError, match="target path"):
        files.write_parquet(frame(PAIR_SCHEMA, []), None)
    with pytest.raises(ValueError, match="write mode"):
        files.write_csv(frame(PAIR_SCHEMA, []), str(tmp_path), "replace")


def test_csv_round_trip_preserves_values_except_empty_strings(spark, frame, tmp_path):
    strings = [
        *EDGE_CASE_STRINGS,
        None,
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "#x",
        "\t",
        "long " * 30_000,
    ]
    strings += ["\n", "a\r\nb", "a\rb", "\r\n", "\ufeffmark", "\\N"]
    rows = [(text, Decimal("-0.10"), dt.date(2024, 2, 29), text) for text in strings]
    rows += [(None, None, None, None)] * 2
    df = frame("first string, amount decimal(18,2), day date, last string", rows)
    files.write_csv(df.repartition(9), str(tmp_path))
    expected = [
        (first or None, amount, day, last or None) for first, amount, day, last in rows
    ]
    assert_rows(files.read_csv(spark, str(tmp_path), df.schema), expected)
    inferred_types = [dtype for _, dtype in files.read_csv(spark, str(tmp_path)).dtypes]
    assert inferred_types == ["string", "double", "date", "string"]


@pytest.fixture
def database(spark):
    return get_session_database(spark, or_in_memory=True)


def test_database_write_modes_preserve_values(spark, frame, database):
    rows = [
        (text, n) for n, text in enumerate([*EDGE_CASE_STRINGS, None, "long " * 10_000])
    ]
    database.write(frame(PAIR_SCHEMA, [("old", 0)]), "modes", "overwrite")
    database.write(frame(PAIR_SCHEMA, rows[:3]), "modes", "overwrite")
    database.write(frame(PAIR_SCHEMA, rows[3:]), "modes", "append")
    database.write(frame(PAIR_SCHEMA, rows), "modes", "ignore")
    with pytest.raises(AnalysisException, match="already exists"):
        database.write(frame(PAIR_SCHEMA, rows), "modes", "error")
    assert_rows(database.read(spark, "modes"), rows)


def test_replace_retries_after_duplicate_commit(spark, frame, database, monkeypatch):
    input_df = frame(PAIR_SCHEMA, [("a", 1), ("a", 1)])
    write = Database.write
    replay_modes = ["append"]

    def write_and_replay_once(self, df, table, mode):
        write(self, df, table, mode)
        if replay_modes:
            write(self, df, table, replay_modes.pop())

    monkeypatch.setattr(Database, "write", write_and_replay_once)
    database.replace("retried", input_df)
    assert_rows(database.read(spark, "retried"), [("a", 1), ("a", 1)])


def test_failed_replace_preserves_existing_table(spark, frame, database, monkeypatch):
    database.replace("kept", frame(PAIR_SCHEMA, [("old", 1)]))
    write = Database.write

    def fail_on_append(self, df, table, mode):
        if mode == "append":
            raise OSError("connection lost")
        write(self, df, table, mode)

    monkeypatch.setattr(Database, "write", fail_on_append)
    with pytest.raises(OSError, match="connection lost"):
        database.replace(
            "kept", frame(PAIR_SCHEMA, [("new", 2)]), frame(PAIR_SCHEMA, [("new", 3)])
        )
    assert_rows(database.read(spark, "kept"), [("old", 1)])
    remaining_tables_query = (
        "SELECT tablename FROM sys.systables WHERE tablename LIKE 'KEPT%'"
    )
    assert_rows(database.read(spark, query=remaining_tables_query), [("KEPT",)])


def test_database_warehouse_reads_one_partition_per_connection(spark, frame, database):
    rows = [(f"key {n}", n) for n in range(200)]
    warehouse = DatabaseWarehouse(spark, database)
    warehouse.overwrite("spread", frame(PAIR_SCHEMA, rows))
    actual = warehouse.read("spread")
    assert_rows(actual, rows)
    assert (
        actual.selectExpr("spark_partition_id()").distinct().count()
        == database.max_connections
    )


def test_published_tables_can_be_read_as_plain_parquet(spark, frame, tmp_path):
    versioned = ParquetWarehouse(spark, tmp_path / "v")
    plain = FolderWarehouse(spark, tmp_path)
    for warehouse in (versioned, plain):
        for key in ("old", "new"):
            warehouse.overwrite("t", frame(PAIR_SCHEMA, [(key, 1)]))
    for paths in (versioned.table("t").current_paths(), [str(tmp_path / "t")]):
        assert_rows(spark.read.parquet(*paths), [("new", 1)])


def test_partitioned_read_includes_rows_outside_bounds(spark, frame, database):
    database.write(
        frame(PAIR_SCHEMA, [("a", n) for n in (-50, 1, 3, 4, 99, None)]),
        "split",
        "overwrite",
    )
    query = 'SELECT "n" FROM split WHERE "n" IS NULL OR "n" <> 3'
    actual = database.read(
        spark, query=query, split=ReadPartitioning("n", 0, 8, parts=4)
    )
    assert actual.rdd.getNumPartitions() == 4
    assert_rows(actual, [(-50,), (1,), (4,), (99,), (None,)])


def test_database_raises_on_invalid_usage_and_connection_failure(
    spark, frame, database
):
    for kwargs in ({}, {"table": "t", "query": "SELECT 1"}):
        with pytest.raises(ValueError, match="either a table name or a query"):
            database.read(spark, **kwargs)
    with pytest.raises(ValueError, match="table name"):
        database.write(frame(PAIR_SCHEMA, []), "")
    with pytest.raises(ValueError, match="jdbc.url"):
        get_session_database(spark)
    with pytest.raises(Py4JJavaError, match="not found"):
        Database("jdbc:derby:memory:absent").write(frame(PAIR_SCHEMA, []), "t")


def test_database_repr_hides_password():
    # These are dummy credentials for this test.
    assert "sesame" not in repr(
        Database("jdbc:x://host?password=sesame", "analyst", "sesame")
    )


def test_merge_replaces_all_rows_with_matching_keys(
    spark, frame, tmp_path, at_any_size
):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.merge(frame(PAIR_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)]))
    initial_snapshot = table.read()
    table.merge(frame(PAIR_SCHEMA, [("a", 5), (None, 6)]))
    table.merge(frame(PAIR_SCHEMA, [("a", 7), ("a", 7), ("c", 8)]), "third")
    assert_rows(table.read(), [("a", 7), ("a", 7), ("b", 3), (None, 6), ("c", 8)])
    assert_rows(initial_snapshot, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    assert table.last_label() == "third"


def test_merge_compacts_when_max_parts_is_exceeded(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), max_parts=2)
    for n in range(4):
        table.merge(frame(PAIR_SCHEMA, [("a", n)]))
    assert_rows(table.read(), [("a", n) for n in range(4)])
    assert len(table.superseded()) == 3
    assert not any(
        old in file for old in table.superseded() for file in table.read().inputFiles()
    )


def test_merges_neither_read_nor_rewrite_untouched_shards(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], shard="length(key)")
    table.replace(frame(PAIR_SCHEMA, [("a", 0), ("b", 0), ("quiet", 0), (None, 0)]))
    # Temporarily corrupt the untouched shard's file so that any attempt to read it fails.
    [untouched_file] = tmp_path.glob("*/*=5/*.parquet")
    original_bytes = untouched_file.read_bytes()
    untouched_file.write_bytes(b"made-up damage")
    for n in range(1, 19):
        table.merge(frame(PAIR_SCHEMA, [("a", n)]))
    untouched_file.write_bytes(original_bytes)
    assert list(tmp_path.glob("*/*=5/*.parquet")) == [untouched_file]
    assert len(table.current_paths()) == 5
    assert_rows(table.read(), [("a", 18), ("b", 0), ("quiet", 0), (None, 0)])


def test_failed_write_preserves_previous_version(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(PAIR_SCHEMA, [("kept", 1)]))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(8).selectExpr("'lost' AS key", "int(1 / (id - 7)) AS n")
        )
    assert_rows(table.read(), [("kept", 1)])
    table.replace(table.read().union(frame(PAIR_SCHEMA, [("next", 2)])))
    assert_rows(table.read(), [("kept", 1), ("next", 2)])


def test_context_exit_deletes_scratch_tables_but_keeps_staged_results(spark):
    original_conf = spark.conf.getAll
    with scratch.StagingArea() as staging:
        numbers_df, odd_count = staging.store_counting(
            spark.range(9), expr("id % 2 = 1")
        )
        scratch_files = [
            Path(file.removeprefix("file:")) for file in numbers_df.inputFiles()
        ]
        total_df = scratch.stage(numbers_df.groupBy().sum())
    assert (
        odd_count == 4
        and scratch_files
        and not any(file.exists() for file in scratch_files)
    )
    assert_rows(total_df, [(36,)])
    assert spark.conf.getAll == original_conf


def test_materialised_join_splits_skewed_partition(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    facts = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "id", "if(id % 4 > 0, 0, id) key"
    )
    with scratch.StagingArea() as staging:
        joined = staging.store(
            facts.join(staging.store(facts.groupBy("key").count()), "key")
        )
        rows_per_task = joined.groupBy(input_file_name()).count()
        assert rows_per_task.agg(F.max("count")).first()[0] < 0.25 * 200_000


def fake_cluster_session(settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    session = fake_cluster_session({scratch.CHECKPOINT_SETTING: "hdfs:///scratch"})
    assert scratch.new_scratch_path(session, "feed").startswith("hdfs:///scratch/feed-")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_app_scratch_dir(fake_cluster_session({}))
