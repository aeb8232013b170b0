"""Plans that maintain and evaluate the analysts' watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginscope.jobs.invoice_reports import BENCHMARK_INPUTS, InvoiceReports
from marginscope.jobs.watchlist_store import store_edits, store_uploads
from marginscope.operators.benchmarks import unpack_benchmark_key
from marginscope.operators.measures import with_metrics
from marginscope.operators.thresholds import evaluate_thresholds
from marginscope.plans.common import invoice_lines
from marginscope.sources.files import read_csv, read_table, write_csv
from marginscope.sources.scratch import new_scratch_path


def watchlist_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the watchlist to CSV and read it back."""
    watchlist = read_table(spark, data_dir, "watchlist")
    csv_dir = new_scratch_path(spark, "watchlist-csv")
    write_csv(watchlist, csv_dir)
    return read_csv(spark, csv_dir, watchlist.schema)


def watchlist_replace_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all uploads and return the resulting watchlist.

    An upload with an owner replaces that owner's entries; other uploads are appended.
    """
    uploads = read_table(spark, data_dir, "watchlist_uploads")
    watchlist = read_table(spark, data_dir, "watchlist")
    return store_uploads(
        uploads, new_scratch_path(spark, "watchlist"), initial=watchlist
    )


def watchlist_update_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all edits and return the resulting watchlist.

    Each edit updates one column on all of an owner's entries.
    """
    edits = read_table(spark, data_dir, "watchlist_edits")
    watchlist = read_table(spark, data_dir, "watchlist")
    return store_edits(edits, new_scratch_path(spark, "watchlist"), initial=watchlist)


def split_benchmark_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's benchmark key into metric, cost format, cohort and order type."""
    return unpack_benchmark_key(read_table(spark, data_dir, "watchlist")).select(
        "entry_id",
        "benchmark_key",
        "cost_metric",
        "cost_format",
        "cohort",
        "order_type",
    )


def watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often and how recently each watched customer fell below an analyst's threshold."""
    lines = InvoiceReports(
        invoice_lines(spark, data_dir, BENCHMARK_INPUTS)
    ).prepared.lines
    lines = with_metrics(lines, ["l3_customer", "cohort", "order_type", "invoice_date"])
    return evaluate_thresholds(read_table(spark, data_dir, "watchlist"), lines)
