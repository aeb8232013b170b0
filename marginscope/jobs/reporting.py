"""Publish the invoice reporting tables, individually or all six in one resumable run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marginscope.columns import INVOICE_HEADER_MAPPING
from marginscope.jobs import invoice_reports as reports
from marginscope.jobs.inputs import read_invoice_lines
from marginscope.metrics import METRICS, POUNDS, required_columns
from marginscope.operators.breaches import BreachSide
from marginscope.operators.cleaning import add_load_date
from marginscope.operators.summaries import date_range
from marginscope.quality import rule_sets
from marginscope.quality.gate import validate_and_publish
from marginscope.quality.rules import RuleSet
from marginscope.sources.files import create_literal_df, require_value
from marginscope.sources.scratch import materialize
from marginscope.sources.warehouse import Warehouse, as_warehouse

log = logging.getLogger(__name__)

BENCHMARKS = "t_benchmark"
DIMENSIONS = "t_dimensions"
RECENCY_FREQUENCY = "t_recency_frequency"
SALES_METRICS = "t_sales_metric"
BAD_SEGMENTS = "t_recency_frequency_bad"
GOOD_SEGMENTS = "t_recency_frequency_good"

PROGRESS_TABLE = "refresh_progress"


@dataclass(frozen=True)
class Settings:
    """Configuration for a reporting run.

    With ``validate``, each table is validated before publishing against its entry in ``rule_sets``,
    falling back to its default rules. ``grain`` and ``metrics`` determine the tables' keys and
    measures, and ``headers`` maps source column names to the standard ones.
    """

    validate: bool = False
    rule_sets: Mapping[str, RuleSet] | None = None
    months: int = reports.WINDOW_MONTHS
    method: reports.BenchmarkMethod = reports.BenchmarkMethod()
    grain: reports.Grain = reports.Grain()
    metrics: Sequence[str] = METRICS
    headers: Mapping[str, str] = field(default_factory=INVOICE_HEADER_MAPPING.copy)

    def __post_init__(self) -> None:
        reports.validate_choices("metrics", self.metrics, METRICS)


class _ReportingRun:
    """Builds tables from a shared source DataFrame and logs data cleaning statistics."""

    def __init__(
        self, lines: DataFrame, warehouse: Warehouse, settings: Settings
    ) -> None:
        self._reports = reports.InvoiceReports(
            lines, settings.months, settings.metrics, settings.grain
        )
        self._warehouse = warehouse
        self._settings = settings
        self._breach_counts: dict[BreachSide, DataFrame] = {}

    def publish(self, table: str, run_timestamp: str) -> None:
        df = add_load_date(TABLES[table].build(self), run_timestamp)
        if self._settings.validate:
            rules = (self._settings.rule_sets or {}).get(
                table, TABLES[table].rules(self._settings)
            )
            validate_and_publish(
                materialize(df), rules, self._warehouse, table, run_timestamp
            )
        else:
            self._warehouse.overwrite(table, df)
        log.info("Published %s", table)

    def benchmarks(self) -> DataFrame:
        self._log_preparation(self._reports.prepared)
        return self._reports.benchmarks(self._settings.method)

    def dimensions(self) -> DataFrame:
        self._log_preparation(self._reports.prepared)
        return self._reports.dimensions()

    def sales_metrics(self) -> DataFrame:
        log.info(
            "The window runs from %s to %s", *date_range(self._reports.window).first()
        )
        return self._reports.sales_metrics()

    def breach_counts(self, side: BreachSide) -> DataFrame:
        if side not in self._breach_counts:
            stored_benchmarks = self._warehouse.read(BENCHMARKS)
            self._breach_counts[side] = self._reports.breach_counts(
                stored_benchmarks, side
            )
        return self._breach_counts[side]

    def segments(self, side: BreachSide) -> DataFrame:
        keys_and_metrics = self._settings.grain.columns, self._settings.metrics
        return reports.build_segment_table(self.breach_counts(side), *keys_and_metrics)

    @staticmethod
    def _log_preparation(prepared: reports.PreparedLines) -> None:
        log.info("The kept lines run from %s to %s", *prepared.date_range)
        before, after, _ = prepared.channel_audit
        log.info("Channel conflicts: %s before the fix, %s after", before, after)


@dataclass(frozen=True)
class _TableSpec:
    inputs: Callable[[Settings], Sequence[str]]
    rules: Callable[[Settings], RuleSet]
    build: Callable[[_ReportingRun], DataFrame]


def _sales_inputs(settings: Settings) -> Sequence[str]:
    amounts = required_columns(*settings.metrics, POUNDS)
    return (
        *settings.grain.sales_columns,
        "fiscal_year",
        "invoice_date",
        "product_type",
        *amounts,
    )


def _breach_inputs(settings: Settings) -> Sequence[str]:
    return (
        *settings.grain.columns,
        *reports.PREPARATION_INPUTS,
        *required_columns(*settings.metrics),
    )


def _segment_rules(settings: Settings) -> RuleSet:
    return rule_sets.breach_segment_rules(settings.grain.columns, settings.metrics)


# Listed in dependency order: the three breach tables read the stored benchmarks.
TABLES = {
    BENCHMARKS: _TableSpec(
        lambda settings: (
            *reports.PREPARATION_INPUTS,
            "calendar_date",
            *required_columns(*settings.metrics),
        ),
        lambda _: rule_sets.BENCHMARK_RULES,
        _ReportingRun.benchmarks,
    ),
    DIMENSIONS: _TableSpec(
        lambda _: reports.DIMENSION_INPUTS,
        lambda _: rule_sets.DIMENSION_RULES,
        _ReportingRun.dimensions,
    ),
    RECENCY_FREQUENCY: _TableSpec(
        _breach_inputs,
        lambda settings: rule_sets.breach_count_rules(
            settings.grain.columns, settings.metrics
        ),
        lambda run: reports.build_recency_frequency_table(
            run.breach_counts(BreachSide.BELOW)
        ),
    ),
    SALES_METRICS: _TableSpec(
        _sales_inputs,
        lambda settings: rule_sets.sales_metric_rules(
            settings.grain.sales_columns, settings.metrics
        ),
        _ReportingRun.sales_metrics,
    ),
    BAD_SEGMENTS: _TableSpec(
        _breach_inputs, _segment_rules, lambda run: run.segments(BreachSide.BELOW)
    ),
    GOOD_SEGMENTS: _TableSpec(
        _breach_inputs, _segment_rules, lambda run: run.segments(BreachSide.ABOVE)
    ),
}


def publish_table(
    spark: SparkSession,
    source: str,
    target: Warehouse | str,
    run_timestamp: str,
    table: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build one of :data:`TABLES` from the invoice lines at ``source`` and overwrite it.

    Returns the stored table. The write is idempotent for the same arguments.
    """
    return publish_tables(spark, source, target, run_timestamp, [table], settings).read(
        table
    )


def publish_tables(
    spark: SparkSession,
    source: str,
    target: Warehouse | str,
    run_timestamp: str,
    tables: Sequence[str],
    settings: Settings = Settings(),
) -> Warehouse:
    """Overwrite ``tables`` in dependency order, sharing common steps, and return the warehouse."""
    warehouse = as_warehouse(spark, target)
    run_timestamp = require_value(run_timestamp, "run timestamp")
    run = _create_run(spark, source, warehouse, tables, settings)
    for table in _in_dependency_order(tables):
        run.publish(table, run_timestamp)
    return warehouse


def refresh(
    spark: SparkSession,
    source: str,
    target: Warehouse | str,
    run_timestamp: str,
    tables: Sequence[str] = tuple(TABLES),
    settings: Settings = Settings(),
) -> list[str]:
    """Publish ``tables`` in dependency order and return the names of the tables built.

    The run stops at the first error. Completed tables are recorded in the target, so a rerun with
    the same ``run_timestamp`` builds only the remaining ones, including any that was interrupted.
    """
    warehouse = as_warehouse(spark, target)
    progress = _RefreshProgress(
        spark, warehouse, require_value(run_timestamp, "run timestamp")
    )
    pending = [
        table
        for table in _in_dependency_order(tables)
        if table not in progress.finished
    ]
    log.info(
        "Refresh %s has to build: %s", run_timestamp, ", ".join(pending) or "nothing"
    )
    if pending:
        run = _create_run(spark, source, warehouse, pending, settings)
        for table in pending:
            run.publish(table, progress.run_timestamp)
            progress.note(table)
    return pending


class _RefreshProgress:
    """Tracks the tables completed by the latest refresh of a warehouse."""

    def __init__(
        self, spark: SparkSession, warehouse: Warehouse, run_timestamp: str
    ) -> None:
        self._spark = spark
        self._warehouse = warehouse
        self.run_timestamp = run_timestamp
        self.finished: list[str] = []
        # An empty append creates the table on the first run, on any warehouse backend.
        warehouse.append(PROGRESS_TABLE, self._rows())
        progress_rows = warehouse.read(PROGRESS_TABLE).collect()
        self.finished = [
            row.table_name for row in progress_rows if row.load_date == run_timestamp
        ]
        if progress_rows and not self.finished:
            warehouse.overwrite(PROGRESS_TABLE, self._rows())

    def note(self, table: str) -> None:
        self.finished.append(table)
        self._warehouse.overwrite(PROGRESS_TABLE, self._rows())

    def _rows(self) -> DataFrame:
        rows = [(table, self.run_timestamp) for table in self.finished]
        return create_literal_df(
            self._spark, rows, "table_name string, load_date string"
        )


def _in_dependency_order(tables: Sequence[str]) -> list[str]:
    unknown = [table for table in tables if table not in TABLES]
    if unknown:
        raise ValueError(
            f"Unknown tables {', '.join(unknown)}; use any of {', '.join(TABLES)}"
        )
    return [table for table in TABLES if table in tables]


def _create_run(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    tables: Sequence[str],
    settings: Settings,
) -> _ReportingRun:
    columns = [
        column
        for table in _in_dependency_order(tables)
        for column in TABLES[table].inputs(settings)
    ]
    return _ReportingRun(
        read_invoice_lines(spark, source, columns, settings.headers),
        warehouse,
        settings,
    )
