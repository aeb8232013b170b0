"""Check implementations for each type of data quality rule.

A check returns a :class:`CheckResult` if it can be evaluated from the schema alone, or otherwise a
:class:`Measurement` to compute. Null values only violate the null and foreign key rules.
"""

from __future__ import annotations

import datetime as dt
import math
import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit, struct
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    NumericType,
    StringType,
)

from marginscope.functions.sqltext import name
from marginscope.quality import rules
from marginscope.quality.rules import Rule, is_unset
from marginscope.sources.scratch import materialize

PASSED = "Passed"
FAILED = "Failed"
SKIPPED = "Skipped"


@dataclass(frozen=True)
class CheckResult:
    """The result of one rule. Rules are skipped on empty tables unless ``holds_if_empty``."""

    status: str
    message: str
    observed: float = 0.0
    holds_if_empty: bool = False
    column_name: str | None = None
    found_type: str | None = None
    earliest: dt.date | None = None
    latest: dt.date | None = None


@dataclass(frozen=True)
class Measurement:
    """An aggregate expression and a callback that converts its value to a check result.

    The aggregate runs on the table being validated unless ``over`` is set.
    """

    aggregate: Column
    assess: Callable[[Any], CheckResult]
    over: DataFrame | None = None


class ValueCounts:
    """Row counts per distinct value for several columns, computed lazily in a single scan."""

    def __init__(self, df: DataFrame, columns: Iterable[str | None]) -> None:
        self._df = df
        self._columns = [
            column for column in dict.fromkeys(columns) if column in df.columns
        ]

    def of(self, column: str) -> DataFrame:
        """Return the distinct values of ``column``, including null, with counts in ``_rows``."""
        column_index = self._columns.index(column)
        column_counts = self._counts.where(f"_place = {column_index}")
        return column_counts.selectExpr(
            f"_value_{column_index} AS {name(column)}", "_rows"
        )

    @cached_property
    def _counts(self) -> DataFrame:
        index_expr = f"explode(sequence(0, {len(self._columns) - 1})) AS _place"
        quoted = list(map(name, self._columns))
        values = (
            f"if(_place = {i}, {column}, NULL) _value_{i}"
            for i, column in enumerate(quoted)
        )
        unpivoted = self._df.selectExpr(*quoted, index_expr).selectExpr(
            "_place", *values
        )
        return materialize(
            unpivoted.groupBy(*unpivoted.columns).agg(expr("count(*) AS _rows"))
        )


def plan_check(
    df: DataFrame,
    rule: Rule,
    reference_tables: Mapping[str, DataFrame],
    value_counts: ValueCounts,
) -> CheckResult | Measurement:
    """Evaluate a rule from the schema if possible; otherwise return the measurement it needs."""
    if rule.column is None:
        return CheckResult(
            SKIPPED, "No rules of this kind.", holds_if_empty=True, column_name="N/A"
        )
    if rule.kind == rules.COLUMN_EXISTENCE:
        column_exists = rule.column in df.columns
        message = (
            "The column is present." if column_exists else "The column is missing."
        )
        return CheckResult(_status(column_exists), message, holds_if_empty=True)
    if rule.kind == rules.PRIMARY_KEY:
        return _check_unique_key(df, rule.setting)
    if rule.kind == rules.BUSINESS_RULE:
        return _check_condition(df, rule.setting)
    if rule.column not in df.columns:
        return CheckResult(SKIPPED, "The column is missing.")
    if rule.kind == rules.FOREIGN_KEY:
        reference_df = reference_tables.get(rule.setting)
        return _check_foreign_key(value_counts, rule.column, rule.setting, reference_df)
    check = _COLUMN_CHECKS[rule.kind]
    return check(col(name(rule.column)), df.schema[rule.column].dataType, rule.setting)


def _check_null_rate(
    column: Column, _: DataType, limit: Any
) -> CheckResult | Measurement:
    if not _is_number(limit):
        return CheckResult(SKIPPED, f"The limit {limit!r} is not a number.")

    def assess(counts) -> CheckResult:
        null_count, row_count = counts
        null_pct = 100 * null_count / max(row_count, 1)
        return CheckResult(
            _status(null_pct <= limit),
            f"{null_pct:.4g}% null; limit {limit}%.",
            null_pct,
        )

    return Measurement(array(count_if(column.isNull()), F.count("*")), assess)


def _check_data_type(_: Column, data_type: DataType, expected: Any) -> CheckResult:
    type_names = {DecimalType: "DECIMAL", IntegerType: "INTEGER"}
    actual = type_names.get(type(data_type), data_type.simpleString().upper())
    return CheckResult(
        _status(actual == expected),
        f"Is {actual}; must be {expected}.",
        found_type=actual,
    )


def _make_bound_check(violates_bound: Callable, description: str) -> Callable:
    def check(
        column: Column, data_type: DataType, bound: Any
    ) -> CheckResult | Measurement:
        if not (isinstance(data_type, NumericType) and _is_number(bound)):
            return CheckResult(
                SKIPPED, "The column and its bound must both be numbers."
            )
        exact_bound = Decimal(str(bound)) if math.isfinite(bound) else bound
        return _count_violations(
            violates_bound(column, exact_bound), f"{description} {bound}"
        )

    return check


def _check_allowed_values(
    column: Column, data_type: DataType, allowed: Any
) -> CheckResult | Measurement:
    if is_unset(allowed) or not isinstance(data_type, (StringType, IntegerType)):
        return CheckResult(
            SKIPPED, "Needs a list of values, and a text or 32-bit integer column."
        )
    values = [str(value) for value in allowed if value is not None]
    return _count_violations(
        ~column.cast("string").isin(values), f"not among {', '.join(values)}"
    )


def _check_pattern(
    column: Column, data_type: DataType, pattern: Any
) -> CheckResult | Measurement:
    if is_unset(pattern) or not isinstance(data_type, StringType):
        return CheckResult(SKIPPED, "Needs a pattern and a text column.")
    pattern = str(pattern)
    if pattern.startswith("regex(") and pattern.endswith(")"):
        pattern = pattern.removeprefix("regex(").removesuffix(")")
    return _count_violations(~column.rlike(pattern), f"without a match for {pattern}")


def _check_date_range(
    column: Column, _: DataType, period: Any
) -> CheckResult | Measurement:
    comparators = {"start_date": operator.lt, "end_date": operator.ge}
    period = period if isinstance(period, Mapping) else {}
    bounds = {
        key: str(period[key]) for key in comparators if not is_unset(period.get(key))
    }
    if not bounds:
        return CheckResult(SKIPPED, "Needs a start_date or an end_date.")
    out_of_range = lit(False)
    for key, bound in bounds.items():
        out_of_range |= comparators[key](column, lit(bound).cast("timestamp_ntz"))

    def assess(stats) -> CheckResult:
        count, earliest, latest = stats
        if earliest is None:
            return CheckResult(SKIPPED, "The column has no values.")
        message = (
            f"{count} rows outside the period; values run from {earliest} to {latest}."
        )
        return CheckResult(
            _status(not count), message, float(count), earliest=earliest, latest=latest
        )

    min_max_dates = (F.min(column).cast("date"), F.max(column).cast("date"))
    return Measurement(struct(count_if(out_of_range), *min_max_dates), assess)


def _check_condition(df: DataFrame, condition: Any) -> CheckResult | Measurement:
    try:
        measurement = _count_violations(
            ~expr(str(condition)), f"where {condition} is false"
        )
        df.agg(measurement.aggregate)
    except AnalysisException as error:
        return CheckResult(
            FAILED, f"Cannot evaluate {condition}: {error.getCondition()}."
        )
    return measurement


def _check_unique_key(
    df: DataFrame, key_columns: list[str]
) -> CheckResult | Measurement:
    missing = ", ".join(column for column in key_columns if column not in df.columns)
    if missing:
        return CheckResult(
            FAILED, "Key columns are missing.", holds_if_empty=True, column_name=missing
        )
    key_counts = df.groupBy(*map(name, key_columns)).agg(expr("count(*) AS _rows"))
    return Measurement(
        expr("count_if(_rows > 1)"), _expect_zero("keys that repeat"), key_counts
    )


def _check_foreign_key(
    value_counts: ValueCounts,
    column: str,
    reference_name: str,
    reference_df: DataFrame | None,
) -> CheckResult | Measurement:
    if reference_df is None or column not in reference_df.columns:
        return CheckResult(
            SKIPPED, f"No table {reference_name} with this column was supplied."
        )
    # Pre-aggregate to one row per value so that hot keys cannot skew the join.
    unmatched = value_counts.of(column).join(
        reference_df.select(name(column)), column, "left_anti"
    )
    assess = _expect_zero(
        f"rows without a match in {reference_name}", holds_if_empty=True
    )
    return Measurement(expr("nvl(sum(_rows), 0)"), assess, unmatched)


def _count_violations(violation: Column, description: str) -> Measurement:
    return Measurement(count_if(violation), _expect_zero(f"rows {description}"))


def _expect_zero(
    description: str, holds_if_empty: bool = False
) -> Callable[[int], CheckResult]:
    return lambda n: CheckResult(
        _status(not n), f"{n} {description}.", float(n), holds_if_empty
    )


def _status(passed: bool) -> str:
    return PASSED if passed else FAILED


def _is_number(value: Any) -> bool:
    return isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)


_COLUMN_CHECKS = {
    rules.NULLS: _check_null_rate,
    rules.TYPES: _check_data_type,
    rules.MINIMUM: _make_bound_check(operator.lt, "below"),
    rules.MAXIMUM: _make_bound_check(operator.gt, "above"),
    rules.ALLOWED_VALUES: _check_allowed_values,
    rules.FORMAT: _check_pattern,
    rules.FRESHNESS: _check_date_range,
}
