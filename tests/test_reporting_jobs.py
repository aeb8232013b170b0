"""Tests for publishing the reporting tables: inputs, validation, restarts and the CLI."""

import json
import logging
from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import expr

from marginscope.cli import main
from marginscope.columns import INVOICE_HEADER_MAPPING
from marginscope.jobs import invoice_reports, reporting
from marginscope.jobs.grain_review import review_grain
from marginscope.operators.outliers import Fences
from marginscope.plans import invoices_sql, reporting_sql
from marginscope.plans.catalog import all_reports
from marginscope.plans.common import RUN_TIMESTAMP, invoice_lines, invoice_lines_path
from marginscope.quality import rules
from marginscope.quality.gate import VALIDATION_LOG, QualityGateError
from marginscope.quality.report import run_checks
from marginscope.sources.files import table_path
from marginscope.sources.jdbc import get_session_database
from marginscope.sources.warehouse import DatabaseWarehouse, ParquetWarehouse
from tests.comparison import assert_matches_sql, assert_rows

SQL_BY_TABLE = {
    reporting.BENCHMARKS: reporting_sql.COHORT_BENCHMARKS,
    reporting.DIMENSIONS: reporting_sql.DIMENSIONS,
    reporting.RECENCY_FREQUENCY: reporting_sql.BREACH_RECENCY_FREQUENCY,
    reporting.SALES_METRICS: reporting_sql.SALES_METRICS,
    reporting.BAD_SEGMENTS: reporting_sql.BAD_OUTLIER_SEGMENTS,
    reporting.GOOD_SEGMENTS: reporting_sql.GOOD_OUTLIER_SEGMENTS,
}


@dataclass(frozen=True)
class FlakyWarehouse(ParquetWarehouse):
    """Warehouse that raises after a partial write, once for each table in ``failing``."""

    failing: set[str] = field(default_factory=set)

    def overwrite(self, table, df):
        if table in self.failing:
            self.failing.remove(table)
            super().overwrite(table, df.limit(1))
            raise OSError("connection lost")
        super().overwrite(table, df)


def test_interrupted_refresh_resumes_on_edge_case_data(
    spark, awkward_dir, tmp_path, as_if_large
):
    warehouse = FlakyWarehouse(spark, str(tmp_path), {reporting.RECENCY_FREQUENCY})
    job_args = (spark, invoice_lines_path(awkward_dir), warehouse, RUN_TIMESTAMP)
    with pytest.raises(OSError, match="connection lost"):
        reporting.refresh(*job_args)
    assert not warehouse.table(reporting.SALES_METRICS).exists()
    assert reporting.refresh(*job_args) == list(SQL_BY_TABLE)[2:]
    assert reporting.refresh(*job_args) == []

    for table, sql in SQL_BY_TABLE.items():
        assert_matches_sql(warehouse.read(table), sql, awkward_dir)
        schema_checks = [rules.COLUMN_EXISTENCE, rules.TYPES]
        rule_set = reporting.TABLES[table].rules(reporting.Settings())
        report = run_checks(warehouse.read(table), rule_set, kinds=schema_checks)
        assert report.score == 100
    scorecard = invoice_reports.build_scorecard(
        *map(warehouse.read, list(SQL_BY_TABLE)[3:])
    )
    assert_matches_sql(scorecard, reporting_sql.COMBINATION_SCORECARD, awkward_dir)


def test_new_run_timestamp_rebuilds_database_tables(spark, tiny_dir):
    warehouse = DatabaseWarehouse(
        spark, get_session_database(spark, or_in_memory=True), "reports"
    )
    tables = [reporting.DIMENSIONS]
    settings = reporting.Settings(validate=True)
    for timestamp, expected in [
        ("earlier", tables),
        (RUN_TIMESTAMP, tables),
        (RUN_TIMESTAMP, []),
    ]:
        job_args = (spark, invoice_lines_path(tiny_dir), warehouse, timestamp)
        assert reporting.refresh(*job_args, tables, settings) == expected
    assert_matches_sql(
        warehouse.read(reporting.DIMENSIONS), reporting_sql.DIMENSIONS, tiny_dir
    )
    assert warehouse.read(VALIDATION_LOG).count() == 2 * 47


def test_source_headers_and_timestamps_are_accepted(spark, tiny_dir, tmp_path, caplog):
    lines = invoice_lines(spark, tiny_dir)
    lines = lines.withColumn("invoice_date", expr("invoice_date + INTERVAL 13 HOURS"))
    source = str(tmp_path / "export")
    headers = {column: header for header, column in INVOICE_HEADER_MAPPING.items()}
    lines.withColumnsRenamed(headers).write.parquet(source)
    with caplog.at_level(logging.INFO, "marginscope"):
        target = str(tmp_path / "target")
        actual = reporting.publish_table(
            spark, source, target, RUN_TIMESTAMP, reporting.DIMENSIONS
        )
    assert_matches_sql(actual, reporting_sql.DIMENSIONS, tiny_dir)
    assert "kept lines run from 2023-" in caplog.text
    assert "before the fix, 0 after" in caplog.text


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda lines: lines.drop("brand"), "missing: brand"),
        (
            lambda lines: lines.where("invoice_date IS NULL"),
            "No row has a value for invoice_date",
        ),
    ],
)
def test_invalid_input_fails_before_writing(
    spark, tiny_dir, tmp_path, damage, complaint
):
    source = str(tmp_path / "source")
    target = tmp_path / "target"
    damage(invoice_lines(spark, tiny_dir)).write.parquet(source)
    with pytest.raises(ValueError, match=complaint):
        reporting.publish_table(
            spark, source, str(target), RUN_TIMESTAMP, reporting.SALES_METRICS
        )
    assert not target.exists()


def test_benchmark_method_is_configurable_and_validated_on_init(spark, tiny_dir):
    with pytest.raises(ValueError, match="p5 is not on the grid"):
        invoice_reports.BenchmarkMethod(grid=range(10, 100, 10))
    reports = invoice_reports.InvoiceReports(
        invoice_lines(spark, tiny_dir), metrics=["tier_2"]
    )
    wide_fences = Fences(1, 100, reach=1e9)
    method = invoice_reports.BenchmarkMethod(
        fences=wide_fences, quarters=["Q3'23", "Q1'24"]
    )
    values = reports.cohort_values(["quarter_label"], method)
    assert values.count() == reports.prepared.lines.where("tier_2 IS NOT NULL").count()
    upweighted_quarters = (
        values.where("weight > 1").select("quarter_label", "weight").distinct()
    )
    assert_rows(upweighted_quarters, [("Q1'24", 2)])


def test_validation_failure_blocks_write(spark, tiny_dir, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    failing_rules = {reporting.DIMENSIONS: {rules.COLUMN_EXISTENCE: ["absent"]}}
    job_args = (
        spark,
        invoice_lines_path(tiny_dir),
        warehouse,
        RUN_TIMESTAMP,
        reporting.DIMENSIONS,
    )
    with pytest.raises(QualityGateError):
        reporting.publish_table(
            *job_args, reporting.Settings(validate=True, rule_sets=failing_rules)
        )
    assert warehouse.table(VALIDATION_LOG).exists()
    assert not warehouse.table(reporting.DIMENSIONS).exists()


def test_cli_refreshes_table(spark, tiny_dir, tmp_path):
    io_args = ["--source", invoice_lines_path(tiny_dir), "--target", str(tmp_path)]
    table_args = ["--table", "t_dimensions", "--run-timestamp", RUN_TIMESTAMP]
    assert main(["refresh", *io_args, *table_args]) == 0
    actual = ParquetWarehouse(spark, str(tmp_path)).read(reporting.DIMENSIONS)
    assert_matches_sql(actual, reporting_sql.DIMENSIONS, tiny_dir)


def test_cli_accepts_grain_metrics_and_headers(spark, tiny_dir, tmp_path):
    columns = [
        *invoice_reports.PREPARATION_INPUTS,
        "fiscal_year",
        "order_qty_lbs",
        "tier_2",
    ]
    source = str(tmp_path / "export")
    headers = tmp_path / "headers.json"
    invoice_lines(spark, tiny_dir).selectExpr(
        *columns, "brand AS `Our Label`"
    ).write.parquet(source)
    headers.write_text(json.dumps({"Our Label": "brand"}))
    io_args = [
        "--source",
        source,
        "--headers",
        str(headers),
        "--target",
        str(tmp_path),
        "--plain",
    ]
    table_args = [
        "--table",
        "t_sales_metric",
        "--grain",
        "brand",
        "--metrics",
        "tier_2_per_lb",
    ]
    assert main(["refresh", *io_args, *table_args, "--validate"]) == 0
    assert spark.read.parquet(str(tmp_path / "t_sales_metric")).columns == [
        *("brand", "order_type", "fiscal_year", "tier_2_per_lb_median"),
        *("order_qty_lbs", "order_frequency", "load_date"),
    ]


@pytest.mark.parametrize(
    "grain, metrics", [(["aisle"], ["tier_2"]), (["brand"], ["tier_9"])]
)
def test_rejects_unknown_grain_column_or_metric(spark, tmp_path, grain, metrics):
    with pytest.raises(
        ValueError, match="Unknown (grain columns aisle|metrics tier_9)"
    ):
        review_grain(spark, "never read", str(tmp_path), RUN_TIMESTAMP, grain, metrics)


def test_cli_logs_error_for_invalid_quarter_label(spark, tiny_dir, tmp_path, caplog):
    io_args = [
        "--source",
        invoice_lines_path(tiny_dir),
        "--target",
        str(tmp_path / "target"),
    ]
    assert main(["refresh", *io_args, "--quarters", "2023Q2"]) == 1
    assert "not a quarter label" in caplog.text
    assert not (tmp_path / "target").exists()


def test_cli_lists_and_runs_reports(spark, tiny_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_reports())
    output = str(tmp_path / "totals")
    assert (
        main(["report", "group_totals", "--data-dir", tiny_dir, "--output", output])
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), invoices_sql.GROUP_TOTALS, tiny_dir)


@pytest.mark.parametrize("column, exit_code", [("ledger_id", 0), ("absent", 1)])
def test_cli_exit_code_reflects_quality_score(
    spark, tiny_dir, tmp_path, column, exit_code
):
    rule_file = tmp_path / "rules.json"
    rule_file.write_text(json.dumps({rules.COLUMN_EXISTENCE: [column]}))
    source = table_path(tiny_dir, "order_lines")
    assert main(["check", "--source", source, "--rules", str(rule_file)]) == exit_code
