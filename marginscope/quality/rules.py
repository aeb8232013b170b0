"""Data quality rule sets: plain mappings of check type to rules, as loaded from JSON or YAML.

    validation_score_required: 75
    column_existence: [ledger_id, invoice_date]
    null_threshold_validation: {net_revenue: 5}          # maximum null percentage
    datatype_validation: {net_revenue: DECIMAL}
    min_range_validation: {order_line: 1}
    max_range_validation: {tier_2_cost: 0}
    flag_column_validation: {is_return: [0, 1]}
    primary_key_validation: [ledger_id, order_line]      # or a list of such keys
    format_validation: {commodity_code: "^[A-Z]{2}"}
    business_rule_validation: ["invoice_date >= order_date"]
    data_freshness_validation: {invoice_date: {start_date: 2023-01-01, end_date: 2025-04-01}}
    foreign_key_validation: {product_id: product_catalog}

To apply several rules of the same type to a column, use a list of ``[column, setting]`` pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any, NamedTuple

RuleSet = Mapping[str, Any]

COLUMN_EXISTENCE = "column_existence"
NULLS = "null_threshold_validation"
TYPES = "datatype_validation"
MINIMUM = "min_range_validation"
MAXIMUM = "max_range_validation"
ALLOWED_VALUES = "flag_column_validation"
PRIMARY_KEY = "primary_key_validation"
FORMAT = "format_validation"
BUSINESS_RULE = "business_rule_validation"
FRESHNESS = "data_freshness_validation"
FOREIGN_KEY = "foreign_key_validation"

# Check types included in every full report. Foreign key checks appear only when configured.
STANDARD_KINDS = (
    COLUMN_EXISTENCE,
    NULLS,
    TYPES,
    MINIMUM,
    MAXIMUM,
    ALLOWED_VALUES,
    PRIMARY_KEY,
    FORMAT,
    BUSINESS_RULE,
    FRESHNESS,
)

REQUIRED_SCORE = "validation_score_required"
DEFAULT_REQUIRED_SCORE = 75


class Rule(NamedTuple):
    """A rule, numbered within its check type. ``column`` is None if the type has no rules."""

    kind: str
    number: int
    column: str | None
    setting: Any


def load_rule_set(path: str | Path) -> RuleSet:
    """Read a rule set from a JSON file, or from a YAML file if PyYAML is installed."""
    content = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix == ".json":
        return json.loads(content)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading YAML needs PyYAML; a JSON file works without it"
        ) from error
    return yaml.safe_load(content)


def required_score(rule_set: RuleSet) -> float:
    """Return the minimum quality score required to publish a table."""
    score = rule_set.get(REQUIRED_SCORE)
    return DEFAULT_REQUIRED_SCORE if is_unset(score) else float(score)


def is_unset(setting: Any) -> bool:
    """Return whether a setting is None, empty or the string ``"None"``."""
    return setting in (None, "None", "", [], (), {})


def list_rules(rule_set: RuleSet, kinds: Iterable[str] | None = None) -> Iterator[Rule]:
    """Yield the rules for ``kinds`` (default: all). Raise if ``rule_set`` has unknown keys."""
    unknown = set(rule_set) - {*STANDARD_KINDS, FOREIGN_KEY, REQUIRED_SCORE}
    if unknown:
        raise ValueError(f"Unknown kinds of check: {', '.join(sorted(unknown))}")
    if kinds is None:
        kinds = (
            [*STANDARD_KINDS, FOREIGN_KEY]
            if FOREIGN_KEY in rule_set
            else STANDARD_KINDS
        )
    for kind in kinds:
        for number, (column, setting) in enumerate(
            _parse_rule_entries(kind, rule_set.get(kind)), 1
        ):
            yield Rule(kind, number, column, setting)


def _parse_rule_entries(kind: str, config: Any) -> Iterable[tuple[str | None, Any]]:
    if is_unset(config):
        return [(None, None)]
    if kind == COLUMN_EXISTENCE:
        return [(column, None) for column in config]
    if kind == BUSINESS_RULE:
        return [("BusinessRule", condition) for condition in config]
    if kind == PRIMARY_KEY:
        keys = [config] if isinstance(config[0], str) else config
        return [(", ".join(key), list(key)) for key in keys]
    return config.items() if isinstance(config, Mapping) else config
