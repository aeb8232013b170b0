"""Default data quality rule sets for the reporting tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from marginscope.columns import COMBINATION_KEYS
from marginscope.functions.labels import INDICATOR_LABELS
from marginscope.metrics import is_ratio
from marginscope.operators.benchmarks import BENCHMARK_KEY
from marginscope.quality import rules
from marginscope.quality.rules import RuleSet


def _build_reporting_rules(
    key_columns: Sequence[str],
    measure_types: Mapping[str, str] | None = None,
    null_limit: int = 0,
) -> RuleSet:
    """Build a rule set for a table with string primary key columns and typed measure columns."""
    measure_types = measure_types or {}
    return {
        rules.REQUIRED_SCORE: 50,
        rules.COLUMN_EXISTENCE: [*key_columns, *measure_types, "load_date"],
        rules.NULLS: dict.fromkeys(key_columns, 0)
        | dict.fromkeys(measure_types, null_limit),
        rules.TYPES: {**dict.fromkeys(key_columns, "STRING"), **measure_types},
        rules.ALLOWED_VALUES: {
            flag: labels
            for flag, labels in INDICATOR_LABELS.items()
            if flag in key_columns
        },
        rules.PRIMARY_KEY: list(key_columns),
    }


def _metric_column_types(metrics: Iterable[str], **types: str) -> dict[str, str]:
    return {
        f"{metric}_{suffix}": dtype
        for metric in metrics
        for suffix, dtype in types.items()
    }


DIMENSION_RULES = _build_reporting_rules([*COMBINATION_KEYS, "distribution_channel"])

BENCHMARK_RULES = _build_reporting_rules(
    BENCHMARK_KEY, {"bad_benchmark": "DOUBLE", "good_benchmark": "DOUBLE"}
)


def sales_metric_rules(key_columns: Sequence[str], metrics: Sequence[str]) -> RuleSet:
    """Build the rule set for a sales metrics table keyed by ``key_columns`` and fiscal year."""
    measure_types = (
        _metric_column_types(metrics, median="DOUBLE")
        | _metric_column_types(
            (metric for metric in metrics if not is_ratio(metric)), sum="DECIMAL"
        )
        | {"order_qty_lbs": "DECIMAL", "order_frequency": "BIGINT"}
    )
    return _build_reporting_rules(
        [*key_columns, "fiscal_year"], measure_types, null_limit=5
    )


def breach_count_rules(key_columns: Sequence[str], metrics: Sequence[str]) -> RuleSet:
    """Build the rule set for a breach recency and frequency table."""
    return _build_reporting_rules(
        key_columns, _metric_column_types(metrics, recency="BIGINT", frequency="BIGINT")
    )


def breach_segment_rules(key_columns: Sequence[str], metrics: Sequence[str]) -> RuleSet:
    """Build the rule set for a breach segment table."""
    measure_types = _metric_column_types(
        metrics, segment="STRING", recency="BIGINT", frequency="BIGINT"
    )
    return _build_reporting_rules(key_columns, measure_types)
