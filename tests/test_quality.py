"""Tests for data quality rules, scoring and the quality gate."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from marginscope.plans import quality, quality_sql
from marginscope.plans.order_line_rules import ORDER_LINE_RULES
from marginscope.quality import rules
from marginscope.quality.gate import (
    VALIDATION_LOG,
    QualityGateError,
    validate_and_publish,
)
from marginscope.quality.report import run_checks
from marginscope.sources.warehouse import ParquetWarehouse
from tests.comparison import assert_matches_sql, assert_rows

PASSED, SKIPPED = ("Passed", 0), ("Skipped", 0)
SCHEMA = "code string, n int, amount decimal(18,2), day date, never date"
ROWS = [
    ("AB1", 1, Decimal("0.01"), dt.date(2024, 1, 1), None),
    ("AB1", -1, Decimal("0.00"), dt.date(2023, 12, 31), None),
    ("AB1", None, None, dt.date(2025, 1, 1), None),
    ("x ", 0, Decimal("5.00"), None, None),
]


@pytest.fixture
def outcomes(frame):
    """Return a function that runs one validation type and lists (status, observed) per rule."""

    def run(rule_type, config, rows=ROWS, masters=None):
        report = run_checks(
            frame(SCHEMA, rows), {rule_type: config}, masters, kinds=[rule_type]
        )
        return [(finding.status, finding.observed) for _, finding in report.findings]

    return run


def test_schema_checks_are_case_sensitive_and_ignore_decimal_precision(outcomes):
    assert outcomes(rules.COLUMN_EXISTENCE, ["code", "Code"]) == [PASSED, ("Failed", 0)]
    types = {
        "amount": "DECIMAL",
        "n": "INTEGER",
        "code": "DOUBLE",
        "day": None,
        "absent": "DATE",
    }
    assert outcomes(rules.TYPES, types) == [
        PASSED,
        PASSED,
        ("Failed", 0),
        ("Failed", 0),
        SKIPPED,
    ]


def test_null_percentage_at_threshold_passes(outcomes):
    thresholds = {"n": 25, "amount": 24.9, "code": "low", "absent": 0}
    assert outcomes(rules.NULLS, thresholds) == [
        ("Passed", 25),
        ("Failed", 25),
        SKIPPED,
        SKIPPED,
    ]


def test_range_checks_are_inclusive_and_skip_non_numeric_inputs(outcomes):
    minima = {"amount": 0.01, "n": -1, "code": 0}
    assert outcomes(rules.MINIMUM, minima) == [("Failed", 1), PASSED, SKIPPED]
    assert outcomes(rules.MAXIMUM, {"amount": 5, "n": "high"}) == [PASSED, SKIPPED]


def test_allowed_values_match_exactly(outcomes):
    allowed = [
        ["code", ["AB1", "x"]],
        ["n", [0, 1, None]],
        ["amount", [0]],
        ["code", []],
    ]
    assert outcomes(rules.ALLOWED_VALUES, allowed) == [
        ("Failed", 1),
        ("Failed", 1),
        SKIPPED,
        SKIPPED,
    ]


def test_primary_key_check_counts_duplicate_keys_not_rows(outcomes):
    assert outcomes(rules.PRIMARY_KEY, ["code", "n"]) == [PASSED]
    keys = [["code"], ["never"], ["code", "absent"]]
    assert outcomes(rules.PRIMARY_KEY, keys) == [
        ("Failed", 1),
        ("Failed", 1),
        ("Failed", 0),
    ]


def test_format_check_preserves_regex_groups_and_isolates_invalid_patterns(outcomes):
    patterns = [
        ["code", "regex(^(AB|CD)[0-9]$)"],
        ["code", "[Bx]"],
        ["code", "(open"],
        ["n", "1"],
    ]
    assert outcomes(rules.FORMAT, patterns) == [
        ("Failed", 1),
        PASSED,
        ("Failed", 0),
        SKIPPED,
    ]


def test_invalid_business_rule_does_not_abort_other_rules(outcomes):
    invalid_rules = [
        "n >",
        "absent > 0",
        "n + 1",
        "max(n) > 0",
        "1 / n > 0",
        "int(code) > 0",
    ]
    actual = outcomes(rules.BUSINESS_RULE, ["n >= 0", "n != 5", *invalid_rules])
    assert actual == [("Failed", 1), PASSED] + [("Failed", 0)] * len(invalid_rules)


def test_freshness_period_includes_start_and_excludes_end(outcomes):
    year = {"start_date": dt.date(2024, 1, 1), "end_date": "2025-01-01"}
    periods = [
        ["day", year],
        ["never", year],
        ["day", {"end_date": "soon"}],
        ["day", "None"],
    ]
    assert outcomes(rules.FRESHNESS, periods) == [
        ("Failed", 2),
        SKIPPED,
        ("Failed", 0),
        SKIPPED,
    ]
    assert outcomes(rules.FRESHNESS, {"n": year}) == [("Failed", 0)]


def test_foreign_key_check_rejects_nulls_and_ignores_master_duplicates(outcomes, frame):
    masters = {"numbers": frame("n int", [(1,), (1,), (0,), (None,)])}
    keys = {"n": "numbers", "code": "not supplied"}
    assert outcomes(rules.FOREIGN_KEY, keys, masters=masters) == [
        ("Failed", 2),
        SKIPPED,
    ]


def test_empty_table_only_checks_for_missing_columns(outcomes):
    assert outcomes(rules.COLUMN_EXISTENCE, ["code"], rows=[]) == [PASSED]
    assert outcomes(rules.TYPES, {"code": "STRING"}, rows=[]) == [SKIPPED]
    assert outcomes(rules.NULLS, {"code": 0}, rows=[]) == [SKIPPED]
    assert outcomes(rules.BUSINESS_RULE, ["n >"], rows=[]) == [SKIPPED]
    assert outcomes(rules.PRIMARY_KEY, [["n"], ["absent"]], rows=[]) == [
        SKIPPED,
        ("Failed", 0),
    ]


def test_each_unconfigured_validation_type_reports_one_skipped_row(frame):
    report = run_checks(frame(SCHEMA, ROWS), {rules.NULLS: "None", rules.FORMAT: {}})
    actual = report.to_frame().select("validation_type", "column_name", "status")
    assert_rows(
        actual, [(rule_type, "N/A", "Skipped") for rule_type in rules.STANDARD_KINDS]
    )
    assert (report.score, report.required_score, report.is_acceptable) == (0, 75, False)


def test_unknown_validation_type_raises(frame):
    with pytest.raises(ValueError, match="null_validation"):
        run_checks(frame(SCHEMA, ROWS), {"null_validation": {"n": 0}})


def test_rule_sets_load_from_files(tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps(ORDER_LINE_RULES))
    assert rules.load_rule_set(tmp_path / "rules.json") == ORDER_LINE_RULES
    pytest.importorskip("yaml")
    (tmp_path / "rules.yaml").write_text(
        "column_existence: [a]\nformat_validation: None\n"
    )
    loaded = rules.load_rule_set(tmp_path / "rules.yaml")
    assert loaded == {rules.COLUMN_EXISTENCE: ["a"], rules.FORMAT: "None"}


def test_failed_quality_gate_is_logged_and_preserves_published_table(
    spark, frame, tmp_path
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    base_rules = {rules.COLUMN_EXISTENCE: ["code", "n", "absent"]}
    lenient_rules = {**base_rules, rules.REQUIRED_SCORE: 66.67}
    assert (
        validate_and_publish(
            frame(SCHEMA, ROWS), lenient_rules, warehouse, "t", "first"
        ).score
        == 66.67
    )
    with pytest.raises(QualityGateError, match="score is 66.67, and 75 is required"):
        validate_and_publish(
            frame(SCHEMA, ROWS[:1]), base_rules, warehouse, "t", "second"
        )
    assert_rows(warehouse.read("t"), ROWS)
    log_counts = warehouse.read(VALIDATION_LOG).groupBy("job_name", "load_date").count()
    assert_rows(log_counts, [("t", "first", 12), ("t", "second", 12)])


SQL_BY_CHECK = {
    quality.check_schema: quality_sql.SCHEMA_FINDINGS,
    quality.check_nulls: quality_sql.NULL_FINDINGS,
    quality.check_ranges: quality_sql.RANGE_FINDINGS,
    quality.check_allowed_values: quality_sql.ALLOWED_VALUE_FINDINGS,
    quality.check_primary_keys: quality_sql.PRIMARY_KEY_FINDINGS,
    quality.check_formats: quality_sql.FORMAT_FINDINGS,
    quality.check_business_rules: quality_sql.BUSINESS_RULE_FINDINGS,
    quality.check_freshness: quality_sql.FRESHNESS_FINDINGS,
    quality.check_foreign_keys: quality_sql.FOREIGN_KEY_FINDINGS,
    quality.quality_report: quality_sql.LOGGED_FINDINGS,
    quality.quality_gate: quality_sql.QUALITY_GATE,
    quality.gated_dimensions_publish: quality_sql.DIMENSION_FINDINGS,
}


@pytest.mark.parametrize("report", SQL_BY_CHECK, ids=lambda report: report.__name__)
def test_quality_reports_match_reference_sql(spark, awkward_dir, report):
    assert_matches_sql(
        report(spark, awkward_dir).drop("message"), SQL_BY_CHECK[report], awkward_dir
    )


def test_sample_data_passes_structure_gate_and_fails_full_gate(spark, sample_dir):
    gate_results = quality.quality_gate(spark, sample_dir)
    assert_matches_sql(gate_results, quality_sql.QUALITY_GATE, sample_dir)
    assert_rows(
        gate_results.select("rule_set", "published"),
        [("structure", True), ("full", False)],
    )
