"""Run data quality rules against a DataFrame and score the results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import partial, reduce

from pyspark import errors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marginscope.quality import rules
from marginscope.quality.checks import (
    FAILED,
    PASSED,
    SKIPPED,
    CheckResult,
    Measurement,
    ValueCounts,
    plan_check,
)
from marginscope.quality.rules import Rule, RuleSet
from marginscope.sources.files import create_literal_df

RESULT_COLUMNS = (
    "validation_type",
    "rule_no",
    "column_name",
    "observed",
    "status",
    "message",
)

_SCHEMA = (
    "validation_type string, rule_no int, column_name string, observed double, status string,"
    " message string, found_type string, earliest date, latest date"
)

# Errors that a rule itself can cause. Anything else is treated as a cluster error and propagates.
_RULE_ERRORS = (
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
)


@dataclass(frozen=True)
class QualityReport:
    """Check results for a rule set, one per rule."""

    spark: SparkSession
    findings: list[tuple[Rule, CheckResult]]
    required_score: float

    @property
    def tally(self) -> Counter[str]:
        """Rule counts by status, excluding placeholders for check types with no rules."""
        return Counter(
            result.status for rule, result in self.findings if rule.column is not None
        )

    @property
    def score(self) -> float:
        """The percentage of non-skipped rules that passed, or 0 if all rules were skipped."""
        passed = self.tally[PASSED]
        failed = self.tally[FAILED]
        pass_rate = Decimal(100 * passed) / max(passed + failed, 1)
        return float(pass_rate.quantize(Decimal("0.01"), ROUND_HALF_UP))

    @property
    def is_acceptable(self) -> bool:
        """Whether the score meets the rule set's required score."""
        return self.score >= self.required_score

    def to_frame(self) -> DataFrame:
        """Return a DataFrame with one row per rule. ``observed`` is null for schema-only checks."""
        rows = (
            (
                rule.kind,
                rule.number,
                result.column_name or rule.column,
                (
                    None
                    if rule.kind in (rules.COLUMN_EXISTENCE, rules.TYPES)
                    else result.observed
                ),
                result.status,
                result.message,
                result.found_type,
                result.earliest,
                result.latest,
            )
            for rule, result in self.findings
        )
        return create_literal_df(self.spark, rows, _SCHEMA)


def run_checks(
    df: DataFrame,
    rule_set: RuleSet,
    reference_tables: Mapping[str, DataFrame] | None = None,
    kinds: Iterable[str] | None = None,
) -> QualityReport:
    """Validate ``df`` against ``rule_set``, optionally limited to the check types in ``kinds``.

    ``reference_tables`` holds the tables referenced by foreign key rules. Row-level checks share
    one scan, foreign key checks share another, and each primary key adds one aggregation. Only the
    counts are collected. A rule that cannot be evaluated fails without stopping the others.
    """
    selected_rules = list(rules.list_rules(rule_set, kinds))
    fk_counts = ValueCounts(
        df, (rule.column for rule in selected_rules if rule.kind == rules.FOREIGN_KEY)
    )
    plans = [
        plan_check(df, rule, reference_tables or {}, fk_counts)
        for rule in selected_rules
    ]
    try:
        row_count, results = _evaluate_checks(df, plans)
    except _RULE_ERRORS:
        row_count, results = df.count(), [
            _evaluate_single_check(df, plan) for plan in plans
        ]
    if not row_count:
        skipped = CheckResult(SKIPPED, "The table is empty.")
        results = [result if result.holds_if_empty else skipped for result in results]
    rule_results = list(zip(selected_rules, results))
    return QualityReport(df.sparkSession, rule_results, rules.required_score(rule_set))


def _evaluate_checks(
    df: DataFrame, plans: list[CheckResult | Measurement]
) -> tuple[int, list[CheckResult]]:
    shared_aggs = [expr("count(*) AS row_count")]
    separate_dfs = []
    for i, plan in enumerate(plans):
        if isinstance(plan, Measurement) and plan.over is None:
            shared_aggs.append(plan.aggregate.alias(f"m{i}"))
        elif isinstance(plan, Measurement):
            separate_dfs.append(plan.over.agg(plan.aggregate.alias(f"m{i}")))
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    rows = reduce(union, separate_dfs, df.agg(*shared_aggs)).collect()
    values = {
        key: row[key] for row in rows for key in row.asDict() if row[key] is not None
    }
    results = [
        plan.assess(values[f"m{i}"]) if isinstance(plan, Measurement) else plan
        for i, plan in enumerate(plans)
    ]
    return values["row_count"], results


def _evaluate_single_check(
    df: DataFrame, plan: CheckResult | Measurement
) -> CheckResult:
    if isinstance(plan, CheckResult):
        return plan
    try:
        return plan.assess(
            (df if plan.over is None else plan.over).agg(plan.aggregate).first()[0]
        )
    except _RULE_ERRORS as error:
        return CheckResult(
            FAILED, f"The rule cannot be evaluated: {error.getCondition()}."
        )
