"""DuckDB SQL for the reports in :mod:`marginscope.plans.distributions`."""

from marginscope.plans.common_sql import (
    COHORT,
    CUSTOMER_PRODUCT,
    METRICS,
    breach_table,
    format_columns,
    long_metrics,
    expand_metric_names,
    percentile_table,
    snap_to_grid_sql,
    weighted_values,
    wide_metrics,
)

_IQR_BOUNDS = (
    "p25 - 1.5 * (p75 - p25) AS lower_bound, p75 + 1.5 * (p75 - p25) AS upper_bound"
)
_PERCENTILE_BOUNDS = "p5 AS lower_bound, p95 AS upper_bound"


def _trimmed(base_metric: str, keys: str, bounds: str) -> str:
    values = long_metrics(
        "invoice_lines",
        f"invoice_line_id, {COHORT} AS cohort",
        expand_metric_names(base_metric),
    )
    return f"""
        WITH measured AS MATERIALIZED {values}
        SELECT invoice_line_id, {keys}, value, {bounds}
        FROM measured JOIN {percentile_table("measured", keys, [5, 25, 75, 95])} USING ({keys})
        WHERE value BETWEEN lower_bound AND upper_bound"""


TRIM_GLOBAL_IQR = _trimmed("cost_to_serve", "metric", _IQR_BOUNDS)
TRIM_GLOBAL_PERCENTILE = _trimmed("tier_2", "metric", _PERCENTILE_BOUNDS)
TRIM_COHORT_IQR = _trimmed("tier_3", "cohort, metric", _IQR_BOUNDS)
TRIM_COHORT_PERCENTILE = _trimmed(
    "enterprise_profit", "cohort, metric", _PERCENTILE_BOUNDS
)

# Input values for iterative outlier trimming.
PER_POUND_COSTS = "SELECT * FROM " + long_metrics(
    "invoice_lines",
    f"{COHORT} AS cohort",
    ["cost_to_serve_per_lb", "tier_2_per_lb", "tier_3_per_lb"],
)

WEIGHTED_COHORT_VALUES = f"SELECT * FROM {weighted_values()}"

REPLICATED_COHORT_VALUES = f"""
    SELECT cohort, order_type, metric, value
    FROM (SELECT *, unnest(range(weight)) FROM {weighted_values()})
    WHERE metric = 'cost_to_serve'"""

_KNOWN_ORDER_TYPE_CTE = f"WITH typed AS MATERIALIZED (FROM {weighted_values()} WHERE order_type IS NOT NULL)"


def _quantile_grid_sql(keys: str) -> str:
    percentiles_sql = percentile_table("typed", keys, range(5, 100, 5), weight="weight")
    return f"{_KNOWN_ORDER_TYPE_CTE} SELECT * FROM {percentiles_sql}"


OVERALL_QUANTILE_GRID = _quantile_grid_sql("metric, order_type")
COHORT_QUANTILE_GRID = _quantile_grid_sql("metric, cohort, order_type")

# Reference data for validating approximate quantiles: all values, replicated by weight.
VALUES_PER_LADDER = f"""
    {_KNOWN_ORDER_TYPE_CTE} SELECT metric, order_type, list(value)
    FROM (SELECT *, unnest(range(weight)) FROM typed) GROUP BY ALL"""

SNAP_TO_GRID_BAD = f"""
    {_KNOWN_ORDER_TYPE_CTE} SELECT * RENAME (target AS cohort_target)
    FROM {snap_to_grid_sql("typed", "metric, order_type", "if(order_type = 'Cheese', 5, 10)")}"""

SNAP_TO_GRID_P90 = f"""
    WITH weighted AS MATERIALIZED {weighted_values()}
    SELECT * RENAME (target AS cohort_p90) FROM {snap_to_grid_sql("weighted", "metric", "90")}"""

_BENCHMARKED_METRICS = [metric for metric in METRICS if metric != "net_revenue"]

_LIMITS = """(
    SELECT cohort, bad_limit, good_limit, cost_metric || CASE cost_format WHEN 'Actual $' THEN ''
        WHEN '% Sales' THEN '_pct_sales' WHEN '$/lb' THEN '_per_lb' END AS metric
    FROM cohort_limits)"""

ATTACH_COHORT_LIMITS = f"""
    SELECT invoice_line_id, cohort, {format_columns("{0}, {0}_benchmark", _BENCHMARKED_METRICS)}
    FROM {wide_metrics("invoice_lines", f"invoice_line_id, {COHORT} AS cohort")}
    LEFT JOIN (
        SELECT cohort, {format_columns("max(bad_limit) FILTER (metric = '{0}') AS {0}_benchmark", _BENCHMARKED_METRICS)}
        FROM {_LIMITS} GROUP BY cohort) USING (cohort)"""


def _limit_breaches_sql(predicate: str) -> str:
    id_cols = f"l3_customer, product_type, invoice_date, {COHORT} AS cohort"
    values = long_metrics("invoice_lines", id_cols, _BENCHMARKED_METRICS)
    columns = """coalesce(max(rf_score) FILTER (metric = '{0}'), '00') AS {0}_rf,
        max(segment) FILTER (metric = '{0}') AS {0}_segment,
        max(recency) FILTER (metric = '{0}') AS {0}_recency,
        max(frequency) FILTER (metric = '{0}') AS {0}_frequency"""
    return breach_table(
        "invoice_lines",
        f"(FROM {values} JOIN {_LIMITS} USING (cohort, metric) WHERE {predicate})",
        CUSTOMER_PRODUCT,
        as_of="max(max(invoice_date)) OVER (PARTITION BY metric)",
        columns=format_columns(columns, _BENCHMARKED_METRICS),
    )


LIMIT_BREACHES_BELOW = _limit_breaches_sql("value < bad_limit AND NOT isnan(bad_limit)")
LIMIT_BREACHES_ABOVE = _limit_breaches_sql("value > good_limit")
