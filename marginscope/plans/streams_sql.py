"""DuckDB SQL for the final output of the streaming jobs in :mod:`marginscope.plans.streams`."""

from marginscope.plans.accounts_sql import MONTHLY_ACCOUNT_PROFILE
from marginscope.plans.common_sql import (
    COHORT,
    INDICATORS,
    METRIC_LABELS,
    PCT_SALES_METRICS,
    PER_LB_METRICS,
    format_columns,
    long_metrics,
)
from marginscope.plans.watchlists_sql import WATCHLIST_REPLACE_BY_OWNER

STREAM_INVOICE_LANDING = """
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, count(*) AS row_count,
        count(DISTINCT invoice_line_id) AS line_ids,
        sum(net_revenue) AS net_revenue, sum(cost_to_serve) AS cost_to_serve
    FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY ALL"""


def _below_limit_sql(metrics: tuple[str, ...]) -> str:
    columns = (
        f"invoice_line_id, invoice_date, l3_customer, product_type, {COHORT} AS cohort"
    )
    return f"""(
        FROM (SELECT *, {METRIC_LABELS} FROM {long_metrics("invoice_lines", columns, metrics)})
        JOIN cohort_limits USING (cohort, cost_metric, cost_format)
        WHERE value < bad_limit AND NOT isnan(bad_limit))"""


STREAM_LIMIT_ALERTS = f"""
    SELECT invoice_line_id, invoice_date, l3_customer, cohort, cost_metric, value, bad_limit
    FROM {_below_limit_sql(PCT_SALES_METRICS)}"""

STREAM_BREACH_COUNTERS = f"""
    SELECT l3_customer, product_type, cost_metric, count(*) AS frequency,
        max(invoice_date) AS last_breach_date,
        ((SELECT max(invoice_date) FROM invoice_lines) - max(invoice_date))::INT AS recency
    FROM {_below_limit_sql(PER_LB_METRICS)} WHERE invoice_date IS NOT NULL
    GROUP BY l3_customer, product_type, cost_metric"""

STREAM_MONTHLY_ACCOUNT_PROFILE = MONTHLY_ACCOUNT_PROFILE

STREAM_DAILY_QUALITY = f"""
    SELECT *, 20::DOUBLE * ((null_customers = 0)::INT + (null_costs * 20 <= row_count)::INT
        + (bad_flags = 0)::INT + (broken_totals = 0)::INT + (stale_rows = 0)::INT) AS score
    FROM (
        SELECT loaded_at::DATE AS load_day, count(*) AS row_count,
            count(*) - count(l3_customer) AS null_customers,
            count(*) - count(cost_to_serve) AS null_costs,
            count(*) FILTER ({format_columns("{0} < 0 OR {0} > 1", INDICATORS, " OR ")}) AS bad_flags,
            count(*) FILTER (cost_to_serve <> tier_1 + tier_2) AS broken_totals,
            count(*) FILTER (invoice_date < loaded_at::DATE - 7) AS stale_rows
        FROM invoice_lines GROUP BY ALL)"""

STREAM_WATCHLIST_UPLOADS = WATCHLIST_REPLACE_BY_OWNER
