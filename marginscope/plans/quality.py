"""Data quality checks for the order lines and the dimension table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from marginscope.jobs.invoice_reports import DIMENSION_INPUTS, InvoiceReports
from marginscope.jobs.reporting import DIMENSIONS
from marginscope.operators.cleaning import add_load_date
from marginscope.plans.common import (
    RUN_TIMESTAMP,
    invoice_lines,
    order_lines,
    create_scratch_warehouse,
)
from marginscope.plans.order_line_rules import (
    ORDER_LINE_RULES,
    ORDER_LINE_STRUCTURE_RULES,
)
from marginscope.quality import rules
from marginscope.quality.checks import FAILED, PASSED, SKIPPED
from marginscope.quality.gate import QualityGateError, log_report, validate_and_publish
from marginscope.quality.report import RESULT_COLUMNS, QualityReport, run_checks
from marginscope.quality.rule_sets import DIMENSION_RULES
from marginscope.sources.files import create_literal_df, read_table
from marginscope.sources.scratch import materialize
from marginscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the order lines have the expected columns and types."""
    return _run_order_line_checks(
        spark, data_dir, rules.COLUMN_EXISTENCE, rules.TYPES
    ).select(
        "validation_type", "rule_no", "column_name", "found_type", "status", "message"
    )


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column's null rate against its threshold."""
    return _run_order_line_checks(spark, data_dir, rules.NULLS).select(*RESULT_COLUMNS)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values below each minimum and above each maximum."""
    return _run_order_line_checks(spark, data_dir, rules.MINIMUM, rules.MAXIMUM).select(
        *RESULT_COLUMNS
    )


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flag and category values outside their allowed set."""
    return _run_order_line_checks(spark, data_dir, rules.ALLOWED_VALUES).select(
        *RESULT_COLUMNS
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated values of each candidate key."""
    return _run_order_line_checks(spark, data_dir, rules.PRIMARY_KEY).select(
        *RESULT_COLUMNS
    )


def check_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string values that do not match their column's regex."""
    return _run_order_line_checks(spark, data_dir, rules.FORMAT).select(*RESULT_COLUMNS)


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate each cross-column business rule."""
    return _run_order_line_checks(spark, data_dir, rules.BUSINESS_RULE).select(
        *RESULT_COLUMNS
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates and load timestamps outside the expected period and report the observed range."""
    return _run_order_line_checks(spark, data_dir, rules.FRESHNESS).select(
        *RESULT_COLUMNS, "earliest", "latest"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines whose foreign keys have no match in the referenced master table."""
    return _run_order_line_checks(spark, data_dir, rules.FOREIGN_KEY).select(
        *RESULT_COLUMNS
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all order line checks, append the results to the validation log and return them."""
    report = run_checks(
        order_lines(spark, data_dir),
        ORDER_LINE_RULES,
        _read_master_tables(spark, data_dir),
    )
    return log_report(
        report, create_scratch_warehouse(spark), "Order Lines", RUN_TIMESTAMP
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines to two tables, each gated by its own rule set, and report outcomes."""
    lines = order_lines(spark, data_dir)
    masters = _read_master_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    outcomes = []
    rule_sets = {"structure": ORDER_LINE_STRUCTURE_RULES, "full": ORDER_LINE_RULES}
    for label, rule_set in rule_sets.items():
        table = f"order_lines_{label}"
        report = _try_publish(lines, rule_set, warehouse, table, masters)
        published_count = (
            warehouse.read(table).count() if warehouse.table(table).exists() else 0
        )
        status_counts = (report.tally[status] for status in (PASSED, FAILED, SKIPPED))
        outcomes.append(
            (label, *status_counts, report.score, report.is_acceptable, published_count)
        )
    schema = (
        "rule_set string, passed bigint, failed bigint, skipped bigint, score double,"
        " published boolean, published_rows bigint"
    )
    return create_literal_df(spark, outcomes, schema)


def gated_dimensions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension table if it passes the quality gate, and return the check results."""
    dimensions_df = InvoiceReports(
        invoice_lines(spark, data_dir, DIMENSION_INPUTS)
    ).dimensions()
    dimensions_df = materialize(add_load_date(dimensions_df, RUN_TIMESTAMP))
    report = _try_publish(
        dimensions_df, DIMENSION_RULES, create_scratch_warehouse(spark), DIMENSIONS
    )
    return report.to_frame().select(
        "validation_type",
        "column_name",
        when(col("status") == SKIPPED, 0.0)
        .otherwise(col("observed"))
        .alias("observed"),
        "status",
        "message",
        lit(report.score).alias("score"),
        lit(report.is_acceptable).alias("published"),
    )


def _run_order_line_checks(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    masters = (
        _read_master_tables(spark, data_dir) if rules.FOREIGN_KEY in kinds else None
    )
    return run_checks(
        order_lines(spark, data_dir), ORDER_LINE_RULES, masters, kinds
    ).to_frame()


def _read_master_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = ORDER_LINE_RULES[rules.FOREIGN_KEY].values()
    return {table: read_table(spark, data_dir, table) for table in tables}


def _try_publish(
    rows: DataFrame,
    rule_set: rules.RuleSet,
    warehouse: Warehouse,
    table: str,
    masters: Mapping[str, DataFrame] | None = None,
) -> QualityReport:
    """Validate and publish rows, returning the report instead of raising if the gate fails."""
    try:
        return validate_and_publish(
            rows, rule_set, warehouse, table, RUN_TIMESTAMP, masters
        )
    except QualityGateError as error:
        log.warning("%s", error)
        return error.report
