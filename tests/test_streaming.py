"""Test that streaming jobs recover from a crash between a batch write and its checkpoint commit."""

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginscope.columns import (
    INVOICE_LINES_SCHEMA,
    INVOICE_HEADER_MAPPING,
    ORDER_LINES_SCHEMA,
    WATCHLIST_UPLOADS_SCHEMA,
)
from marginscope.plans import streams_sql
from marginscope.sources.files import read_parquet, read_table
from marginscope.streaming import landing, limits, load_quality, profiles, uploads
from marginscope.streaming.enrichment import (
    LINE_SCHEMA,
    ParquetSource,
    land_enriched_orders,
)
from marginscope.streaming.feeds import (
    run_available_batches,
    read_file_stream,
    replay_as_stream,
)
from tests.comparison import assert_matches_sql, assert_rows

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "watchlist_uploads": WATCHLIST_UPLOADS_SCHEMA,
}


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Return a runner that streams a shuffled table as three files, replaying the second."""

    def run(table_name: str, job, *static_tables: str) -> str:
        source_dir, target, checkpoint = (
            tmp_path / name for name in ("feed", "target", "checkpoint")
        )
        source_dir.mkdir()
        rows = pq.read_table(Path(awkward_dir) / f"{table_name}.parquet")
        shuffled_indices = random.Random(8).sample(range(len(rows)), len(rows))
        static_dfs = [read_table(spark, awkward_dir, name) for name in static_tables]

        def write_and_process_batches(*batch_ids: int) -> None:
            for batch_id in batch_ids:
                pq.write_table(
                    rows.take(shuffled_indices[batch_id::3]),
                    source_dir / f"{batch_id}.parquet",
                )
            stream = read_file_stream(
                spark, str(source_dir), SCHEMAS[table_name], files_per_batch=1
            )
            run_available_batches(
                job(stream, *static_dfs, str(target), str(checkpoint))
            )

        write_and_process_batches(0, 1)
        for commit_file in ("1", ".1.crc"):
            (checkpoint / "commits" / commit_file).unlink()
        write_and_process_batches(2)
        return str(target)

    return run


def test_landing(spark, awkward_dir, run_with_a_stop):
    target = run_with_a_stop("invoice_lines", landing.land_invoice_lines)
    landed_df = read_parquet(spark, target).drop(landing.PARTITION)
    assert_matches_sql(landed_df, "SELECT DISTINCT * FROM invoice_lines", awkward_dir)


def test_landing_does_not_commit_orphaned_task_files(spark, tiny_dir, tmp_path):
    lines_df = read_table(spark, tiny_dir, "invoice_lines")
    # Hadoop's output committer stages completed task output here until the job commits.
    landing.land_batch(
        lines_df, str(tmp_path / "_temporary" / "0" / "task_0_0000_m_000000")
    )
    landing.land_batch(lines_df, str(tmp_path))
    landed_df = read_parquet(spark, str(tmp_path)).drop(landing.PARTITION)
    assert_matches_sql(landed_df, "SELECT DISTINCT * FROM invoice_lines", tiny_dir)


def test_alerts(spark, awkward_dir, run_with_a_stop):
    target = run_with_a_stop("invoice_lines", limits.raise_alerts, "cohort_limits")
    assert_matches_sql(
        read_parquet(spark, target), streams_sql.STREAM_LIMIT_ALERTS, awkward_dir
    )


def test_breach_counters(spark, awkward_dir, run_with_a_stop):
    target = run_with_a_stop(
        "invoice_lines", limits.maintain_breach_counters, "cohort_limits"
    )
    counters_df = limits.read_breach_counters(spark, target)
    assert_matches_sql(counters_df, streams_sql.STREAM_BREACH_COUNTERS, awkward_dir)


def test_monthly_profiles(spark, awkward_dir, run_with_a_stop):
    target = run_with_a_stop("order_lines", profiles.maintain_monthly_profiles)
    stored_df = profiles.read_monthly_profiles(spark, target)
    assert_matches_sql(
        stored_df, streams_sql.STREAM_MONTHLY_ACCOUNT_PROFILE, awkward_dir
    )


def test_daily_quality(spark, awkward_dir, run_with_a_stop):
    target = run_with_a_stop("invoice_lines", load_quality.maintain_daily_quality)
    stored_df = load_quality.read_daily_quality(spark, target)
    assert_matches_sql(stored_df, streams_sql.STREAM_DAILY_QUALITY, awkward_dir)


def test_uploads(spark, awkward_dir, run_with_a_stop):
    target = run_with_a_stop("watchlist_uploads", uploads.merge_uploads, "watchlist")
    stored_df = uploads.read_watchlist(spark, target)
    assert_matches_sql(stored_df, streams_sql.STREAM_WATCHLIST_UPLOADS, awkward_dir)


def test_nan_limit_raises_no_alert(spark, tiny_dir, tmp_path):
    stream = replay_as_stream(
        spark, f"{tiny_dir}/invoice_lines.parquet", INVOICE_LINES_SCHEMA
    )
    keys_df = read_table(spark, tiny_dir, "cohort_limits").drop("bad_limit")
    nan_limits_df = keys_df.selectExpr("*", "double('NaN') AS bad_limit")
    target = str(tmp_path / "target")
    checkpoint = tmp_path / "checkpoint"
    run_available_batches(
        limits.raise_alerts(stream, nan_limits_df, target, str(checkpoint))
    )
    assert read_parquet(spark, target).count() == 0
    assert (checkpoint / "commits" / "2").exists()


def test_new_checkpoint_is_rejected_without_take_over(spark, tiny_dir, tmp_path):
    rows = pq.read_table(Path(tiny_dir) / "watchlist_uploads.parquet")
    initial_df = read_table(spark, tiny_dir, "watchlist")
    target = str(tmp_path / "target")

    def run_with_new_checkpoint(batch, name, **options):
        (tmp_path / name).mkdir()
        pq.write_table(batch, tmp_path / name / "rows.parquet")
        stream = read_file_stream(spark, str(tmp_path / name), WATCHLIST_UPLOADS_SCHEMA)
        checkpoint = str(tmp_path / f"{name}-checkpoint")
        run_available_batches(
            uploads.merge_uploads(stream, initial_df, target, checkpoint, **options)
        )

    run_with_new_checkpoint(rows[:15], "first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_with_new_checkpoint(rows[15:], "refused")
    run_with_new_checkpoint(rows[15:], "second", take_over=True)
    stored_df = uploads.read_watchlist(spark, target)
    assert_matches_sql(stored_df, streams_sql.STREAM_WATCHLIST_UPLOADS, tiny_dir)


def test_file_stream_maps_source_headers_and_rejects_missing_columns(
    spark, awkward_dir, tmp_path
):
    rows = pq.read_table(Path(awkward_dir) / "invoice_lines.parquet")
    source_dir = tmp_path / "feed"
    column_to_header = {
        column: header for header, column in INVOICE_HEADER_MAPPING.items()
    }
    exported_rows = rows.rename_columns(
        [column_to_header.get(column, column) for column in rows.column_names]
    )
    source_dir.mkdir()
    pq.write_table(rows[:500], source_dir / "standard.parquet")
    pq.write_table(exported_rows[500:], source_dir / "exported.parquet")
    target = str(tmp_path / "target")
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        stream = read_file_stream(
            spark, str(source_dir), INVOICE_LINES_SCHEMA, headers=INVOICE_HEADER_MAPPING
        )
        run_available_batches(
            load_quality.maintain_daily_quality(stream, target, checkpoint)
        )

    run()
    pq.write_table(rows.drop_columns("cost_to_serve"), source_dir / "later.parquet")
    with pytest.raises(
        StreamingQueryException, match="lacks the required column cost_to_serve"
    ):
        run()
    stored_df = load_quality.read_daily_quality(spark, target)
    assert_matches_sql(stored_df, streams_sql.STREAM_DAILY_QUALITY, awkward_dir)


def test_order_enrichment_matches_each_line_once_across_restart(
    spark, frame, tmp_path, at_any_size
):
    def jan_date(day):
        return dt.date(2025, 1, day)

    def write_source(name, schema, rows, key_column):
        path = str(tmp_path / name)
        frame(schema, rows).withColumnRenamed(key_column, "Source Key").write.parquet(
            path, "append"
        )
        return ParquetSource(path, {"Source Key": key_column})

    branch_schema = (
        "price_branch_id long, price_branch_region_id long, price_branch_type string"
    )
    branch_rows = [(1, 10, "hub"), (1, 10, "hub"), (None, 99, "none")]
    branches = write_source("branches", branch_schema, branch_rows, "price_branch_id")
    price_versions = [
        (jan_date(2), 1, "a"),
        (jan_date(2), 2, None),
        (jan_date(9), 3, "c"),
        (None, 4, "d"),
    ]
    prices = write_source(
        "prices",
        "rule long, effective_date date, matrix_adj_id long, price_formula string",
        [(rule, *version) for rule in (7, None) for version in price_versions],
        "rule",
    )._replace(headers={"Source Key": "price_class_matrix_id"})
    expected = [
        (1, 1, jan_date(1), 5, 1, 7, 10, "hub", None, None, None),
        (2, 1, jan_date(2), 5, 2, 7, None, None, jan_date(2), 2, None),
        (3, 1, jan_date(9), 5, None, None, None, None, None, None, None),
        (4, 1, None, 5, 1, 7, 10, "hub", None, None, None),
        *[(5, 1, jan_date(20), 5, 1, 7, 10, "hub", jan_date(9), 3, "c")] * 2,
    ]
    target = str(tmp_path / "target")
    checkpoint = tmp_path / "checkpoint"
    for batch in (expected[:3], expected[3:]):
        for commit_file in checkpoint.glob("commits/*0*"):
            commit_file.unlink()
        orders = write_source(
            "orders", LINE_SCHEMA, [row[:6] for row in batch], "ledger_id"
        )
        run_available_batches(
            land_enriched_orders(
                spark, orders, branches, prices, target, str(checkpoint)
            )
        )
    assert_rows(read_parquet(spark, target), expected)
    with pytest.raises(ValueError, match="missing: price_branch_id"):
        land_enriched_orders(
            spark, orders, ParquetSource(branches.path, {}), prices, target, "unused"
        )
