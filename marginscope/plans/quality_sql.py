"""DuckDB SQL for the reports in :mod:`marginscope.plans.quality`, excluding free-text messages."""

from marginscope.plans.common_sql import COMBINATION, INDICATORS, RUN_TIMESTAMP
from marginscope.plans.reporting_sql import DIMENSIONS


def _findings_sql(validation_type: str, *checks: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{validation_type}' AS validation_type, {rule_no} AS rule_no, * FROM ({check})"
        for rule_no, check in enumerate(checks, 1)
    )


def _constant_result(column: str, status: str, observed: str = "0") -> str:
    return f"SELECT '{column}' AS column_name, {observed}::DOUBLE AS observed, '{status}' AS status"


def _threshold_check(column: str, aggregate_sql: str, threshold: int = 0) -> str:
    return f"""SELECT '{column}' AS column_name, observed,
        if(observed > {threshold}, 'Failed', 'Passed') AS status
        FROM (SELECT (SELECT {aggregate_sql})::DOUBLE AS observed)"""


def _violation_count_check(
    column: str, predicate: str, table: str = "order_lines"
) -> str:
    """Build a check that fails if any row matches ``predicate``, where ``@`` is the column."""
    return _threshold_check(
        column, f"count(*) FROM {table} WHERE {predicate.replace('@', column)}"
    )


def _null_rate_check(column: str, threshold: int, table: str = "order_lines") -> str:
    return _threshold_check(
        column, f"100 * avg(({column} IS NULL)::INT) FROM {table}", threshold
    )


def _duplicate_key_check(key: str, table: str = "order_lines") -> str:
    duplicates = f"SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1"
    return _threshold_check(key, f"count(*) FROM ({duplicates})")


def _data_type_check(column: str, expected_type: str) -> str:
    return f"""SELECT column_name, NULL::DOUBLE AS observed,
        replace(split_part(column_type, '(', 1), 'VARCHAR', 'STRING') AS found_type,
        if(found_type = '{expected_type}', 'Passed', 'Failed') AS status
        FROM (DESCRIBE order_lines) WHERE column_name = '{column}'"""


def _date_check(column: str, predicate: str) -> str:
    return f"""SELECT *, (SELECT min({column})::DATE FROM order_lines) AS earliest,
        (SELECT max({column})::DATE FROM order_lines) AS latest
        FROM ({_violation_count_check(column, predicate)})"""


def _union_by_name(*queries: str) -> str:
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


_SCHEMA_CHECKS = _union_by_name(
    _findings_sql(
        "column_existence",
        *(
            _constant_result(c, "Passed", "NULL")
            for c in ("ledger_id", "invoice_date", "net_revenue")
        ),
        *(_constant_result(c, "Failed", "NULL") for c in ("Net_Revenue", "ship_date")),
    ),
    _findings_sql(
        "datatype_validation",
        _data_type_check("ledger_id", "BIGINT"),
        _data_type_check("is_return", "INTEGER"),
        _data_type_check("net_revenue", "DECIMAL"),
        _data_type_check("cogs", "DOUBLE"),
        _data_type_check("invoice_date", "DATE"),
        _data_type_check("commodity_code", "STRING"),
        _constant_result("ship_date", "Skipped", "NULL"),
    ),
)

SCHEMA_FINDINGS = f"""
    SELECT validation_type, rule_no, column_name, found_type, status FROM ({_SCHEMA_CHECKS})"""

NULL_FINDINGS = _findings_sql(
    "null_threshold_validation",
    _null_rate_check("ledger_id", 0),
    _null_rate_check("bill_to_customer_id", 0),
    _null_rate_check("commodity_code", 5),
    _null_rate_check("invoice_date", 0),
    *(
        _null_rate_check(column, 5)
        for column in ("net_revenue", "cost_to_serve", "outside_sales_id")
    ),
    _constant_result("ship_date", "Skipped"),
    _constant_result("cogs", "Skipped"),
)

RANGE_FINDINGS = _union_by_name(
    _findings_sql(
        "min_range_validation",
        _violation_count_check("order_line", "@ < 1"),
        _violation_count_check("actual_pricing", "@ < 0.01"),
        _violation_count_check("system_pricing", "@ < 0"),
        _violation_count_check("pricing_pct", "@ < -20"),
        _constant_result("commodity_code", "Skipped"),
    ),
    _findings_sql(
        "max_range_validation",
        _violation_count_check("tier_2_cost", "@ > 0"),
        _violation_count_check("cost_to_serve", "@ > 0"),
        _violation_count_check("net_revenue", "@ > 100000"),
        _violation_count_check("is_return", "@ > 1"),
        _constant_result("ship_weight", "Skipped"),
    ),
)

ALLOWED_VALUE_FINDINGS = _findings_sql(
    "flag_column_validation",
    *(
        _violation_count_check(flag, "@ NOT IN (0, 1)")
        for flag in ("is_return", "is_price_override")
    ),
    _violation_count_check(
        "order_channel", "@ NOT IN ('Counter', 'Phone', 'Web', 'EDI', 'Field Rep')"
    ),
    _violation_count_check(
        "return_reason_code",
        "@ NOT IN ('Damaged', 'Wrong Item', 'Late/Lost', 'Not Needed', 'Warranty')",
    ),
    _constant_result("product_id", "Skipped"),
    _constant_result("customer_type", "Skipped"),
)

PRIMARY_KEY_FINDINGS = _findings_sql(
    "primary_key_validation",
    _duplicate_key_check("ledger_id, order_line"),
    _duplicate_key_check("ledger_id, product_id"),
    _duplicate_key_check("bill_to_customer_id, commodity_code, invoice_date"),
    _constant_result("ship_date", "Failed"),
)

FORMAT_FINDINGS = _findings_sql(
    "format_validation",
    _violation_count_check("commodity_code", r"@ NOT SIMILAR TO '[A-Z]{2}[0-9]{3}\n?'"),
    _violation_count_check(
        "customer_price_class", r"@ NOT SIMILAR TO '(PC|SP)[0-9]+\n?'"
    ),
    _violation_count_check("bill_to_customer_name", "NOT regexp_matches(@, '[a-z]')"),
    _violation_count_check("bill_to_customer_name", "right(@, 1) IN ('', ' ')"),
    _constant_result("ledger_id", "Skipped"),
)

BUSINESS_RULE_FINDINGS = _findings_sql(
    "business_rule_validation",
    _violation_count_check(
        "BusinessRule", "cost_to_serve <> tier_1_cost + tier_2_cost"
    ),
    _violation_count_check("BusinessRule", "gross_profit <> net_revenue + cogs"),
    _violation_count_check("BusinessRule", "invoice_date < order_date"),
    _violation_count_check("BusinessRule", "is_return = 1 AND order_quantity > 0"),
    _violation_count_check("BusinessRule", "system_pricing <= 0"),
    _constant_result("BusinessRule", "Failed"),
    _constant_result("BusinessRule", "Failed"),
)

FRESHNESS_FINDINGS = _findings_sql(
    "data_freshness_validation",
    _date_check("invoice_date", "@ NOT BETWEEN '2023-01-01' AND '2025-02-28'"),
    _date_check("order_date", "@ > '2025-03-29'"),
    _date_check("loaded_at", "@::DATE NOT BETWEEN '2022-10-01' AND '2025-04-30'"),
    _constant_result("ship_date", "Skipped"),
)

FOREIGN_KEY_FINDINGS = _findings_sql(
    "foreign_key_validation",
    *(
        _threshold_check(
            column,
            f"count(*) FROM order_lines ANTI JOIN {reference_table} USING ({column})",
        )
        for column, reference_table in [
            ("bill_to_customer_id", "bill_to_accounts"),
            ("product_id", "product_catalog"),
            ("commodity_code", "commodity_codes"),
            ("price_branch_id", "price_branches"),
            ("price_class_matrix_id", "price_matrix"),
        ]
    ),
)

_STRUCTURE_CHECKS = _union_by_name(_SCHEMA_CHECKS, NULL_FINDINGS)
_ALL_CHECKS = _union_by_name(
    _STRUCTURE_CHECKS,
    RANGE_FINDINGS,
    ALLOWED_VALUE_FINDINGS,
    PRIMARY_KEY_FINDINGS,
    FORMAT_FINDINGS,
    BUSINESS_RULE_FINDINGS,
    FRESHNESS_FINDINGS,
    FOREIGN_KEY_FINDINGS,
)

LOGGED_FINDINGS = f"""
    SELECT 'Order Lines' AS job_name, validation_type, rule_no, column_name, observed, status,
        '{RUN_TIMESTAMP}' AS load_date
    FROM ({_ALL_CHECKS})"""

QUALITY_GATE = f"""
    SELECT *, round(100 * passed / (passed + failed), 2) AS score, score >= 50 AS published,
        if(published, (SELECT count(*) FROM order_lines), 0) AS published_rows
    FROM (
        SELECT rule_set, count(*) FILTER (status = 'Passed') AS passed,
            count(*) FILTER (status = 'Failed') AS failed,
            count(*) FILTER (status = 'Skipped') AS skipped
        FROM (
            SELECT 'structure' AS rule_set, status FROM ({_STRUCTURE_CHECKS})
            UNION ALL SELECT 'full', status FROM ({_ALL_CHECKS}))
        GROUP BY rule_set)"""

_DIMENSION_KEY = [*COMBINATION, "distribution_channel"]
_UNUSED_VALIDATION_TYPES = [
    f"{kind}_validation"
    for kind in ("min_range", "max_range", "format", "business_rule", "data_freshness")
]
_DIMENSION_CHECKS = _union_by_name(
    _findings_sql(
        "column_existence",
        *(
            _constant_result(c, "Passed", "NULL")
            for c in [*_DIMENSION_KEY, "load_date"]
        ),
    ),
    _findings_sql(
        "datatype_validation",
        *(_constant_result(c, "Passed", "NULL") for c in _DIMENSION_KEY),
    ),
    _findings_sql(
        "null_threshold_validation",
        *(_null_rate_check(c, 0, "dimensions") for c in _DIMENSION_KEY),
    ),
    _findings_sql(
        "flag_column_validation",
        *(_violation_count_check(c, "@ = 'Other'", "dimensions") for c in INDICATORS),
    ),
    _findings_sql(
        "primary_key_validation",
        _duplicate_key_check(", ".join(_DIMENSION_KEY), "dimensions"),
    ),
    *(
        _findings_sql(kind, _constant_result("N/A", "Skipped"))
        for kind in _UNUSED_VALIDATION_TYPES
    ),
)

DIMENSION_FINDINGS = f"""
    WITH dimensions AS MATERIALIZED ({DIMENSIONS})
    SELECT *, score >= 50 AS published FROM (
        SELECT validation_type, column_name, observed, status,
            round(100 * count(*) FILTER (status = 'Passed') OVER ()
                / count(*) FILTER (status <> 'Skipped') OVER (), 2) AS score
        FROM ({_DIMENSION_CHECKS}))"""
