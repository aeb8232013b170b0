"""DuckDB SQL for the reports in :mod:`marginscope.plans.invoices`."""

from marginscope.plans.common_sql import (
    BASE_METRICS,
    COMBINATION_KEY,
    format_columns,
    long_metrics,
    expand_metric_names,
    nth_smallest,
    prepared,
    same,
    wide_metrics,
    with_composites,
)

PREPARED_INVOICE_LINES = f"""
    SELECT invoice_line_id, {COMBINATION_KEY}, distribution_channel, order_type, cohort,
        quarter_label, invoice_date, calendar_date, fiscal_year, net_revenue, order_qty_lbs,
        tier_1, tier_2, tier_3, tier_4, cost_to_serve, enterprise_profit, interplant_freight,
        interplant_handling, ops_non_value, ops_filling, ops_production, ops_receiving, ops_testing
    FROM {prepared()}"""

LINE_METRICS = f"SELECT * FROM {wide_metrics('invoice_lines', 'invoice_line_id')}"

INVOICE_DATE_RANGE = """
    SELECT min(invoice_date) AS min_date, max(invoice_date) AS max_date FROM invoice_lines"""

CHANNEL_COUNTS = """
    SELECT l3_customer, product_type, distribution_channel, count(*) AS record_count
    FROM invoice_lines GROUP BY ALL ORDER BY ALL NULLS FIRST"""

DOMINANT_CHANNEL = f"""
    SELECT invoice_line_id, l.l3_customer, l.product_type, d.distribution_channel,
        l.distribution_channel AS booked_channel
    FROM invoice_lines l JOIN (
        FROM ({CHANNEL_COUNTS}) QUALIFY row_number() OVER (PARTITION BY l3_customer, product_type
            ORDER BY record_count DESC, distribution_channel NULLS FIRST) = 1) d
    ON {same("l", "d", ["l3_customer", "product_type"])}"""

CHANNEL_CONFLICTS = f"""
    SELECT l3_customer, product_type, count(DISTINCT booked_channel) AS num_channels,
        count(*) AS line_count, distribution_channel AS dominant_channel,
        count(*) FILTER (booked_channel IS DISTINCT FROM distribution_channel) AS changed_lines
    FROM ({DOMINANT_CHANNEL}) GROUP BY ALL HAVING num_channels > 1"""

_LINES_BY_YEAR = """(
    SELECT * REPLACE (fiscal_year::VARCHAR AS fiscal_year) FROM invoice_lines
    WHERE fiscal_year IS NOT NULL
    UNION ALL SELECT * REPLACE ('All' AS fiscal_year) FROM invoice_lines)"""


def _statistics_sql(source: str, keys: str) -> str:
    metrics = expand_metric_names("cost_to_serve", "enterprise_profit")
    passthrough_columns = (
        f"{keys}, cost_to_serve AS exact_cost, enterprise_profit AS exact_profit"
    )
    stats_template = """avg({0}) AS {0}_mean, min({0}) AS {0}_min, max({0}) AS {0}_max,
        count({0}) AS {0}_count"""
    return f"""
        SELECT {keys}, {format_columns(nth_smallest("{0}", 1, 2) + " AS {0}_median, " + stats_template, metrics)},
            sum(exact_cost) AS cost_to_serve_sum, sum(exact_profit) AS enterprise_profit_sum
        FROM {wide_metrics(source, passthrough_columns, metrics)} GROUP BY {keys}"""


GROUP_STATS = _statistics_sql("invoice_lines", "l3_customer, product_type")
GROUP_STATS_BY_YEAR = _statistics_sql(
    _LINES_BY_YEAR, "l3_customer, product_type, fiscal_year"
)

_TOTALS = """sum(net_revenue) AS net_revenue_sum, sum(order_qty_lbs) AS order_qty_lbs_sum,
    count(*) AS total_records"""

GROUP_TOTALS = (
    f"SELECT {COMBINATION_KEY}, order_type, {_TOTALS} FROM invoice_lines GROUP BY ALL"
)

GROUP_TOTALS_BY_YEAR = f"""
    SELECT {COMBINATION_KEY}, order_type, fiscal_year, {_TOTALS} FROM {_LINES_BY_YEAR} GROUP BY ALL"""


def _month_trends_sql(
    trend: str, comparison_op: str, extreme_label: str, sort_order: str
) -> str:
    order_filter_clause = (
        f"ORDER BY {{0}} {sort_order}, month) FILTER ({{0}} IS NOT NULL)"
    )
    columns_template = f"""
        count(*) FILTER (abs({{0}}) {comparison_op} abs(previous_{{0}})) AS months_{trend}_perf_{{0}},
        first(strftime(month, '%b ''%y') {order_filter_clause} AS {extreme_label}_month_{{0}},
        first({{0}} {order_filter_clause} AS {extreme_label}_month_{{0}}_value"""
    return f"""
        WITH months AS (
            SELECT {COMBINATION_KEY}, date_trunc('month', invoice_date) AS month,
                {format_columns("sum({0}) AS {0}", BASE_METRICS)}
            FROM {with_composites("invoice_lines")} WHERE invoice_date IS NOT NULL GROUP BY ALL)
        SELECT {COMBINATION_KEY}, {format_columns(columns_template, BASE_METRICS)} FROM (
            SELECT *, {format_columns("lag({0}) OVER series AS previous_{0}", BASE_METRICS)} FROM months
            WINDOW series AS (PARTITION BY {COMBINATION_KEY} ORDER BY month))
        GROUP BY ALL"""


WORSENING_MONTHS = _month_trends_sql("worsening", ">", "worst", "ASC")
IMPROVING_MONTHS = _month_trends_sql("improving", "<", "best", "DESC")

CUSTOMER_PROFIT_CURVE = """
    SELECT l3_customer, row_number() OVER ranking AS profit_rank, enterprise_profit, net_revenue,
        sum(enterprise_profit) OVER ranking AS cumulative_profit,
        sum(net_revenue) OVER ranking AS cumulative_revenue,
        cumulative_profit::DOUBLE / nullif(sum(enterprise_profit) OVER (), 0)::DOUBLE * 100
            AS cumulative_profit_pct
    FROM (
        SELECT l3_customer, sum(coalesce(enterprise_profit, 0)) AS enterprise_profit,
            sum(coalesce(net_revenue, 0)) AS net_revenue
        FROM invoice_lines GROUP BY ALL)
    WINDOW ranking AS (ORDER BY enterprise_profit DESC, l3_customer NULLS FIRST)"""

# Exact reference values used to validate the approximate reports.

VALUES_PER_PLANT = f"""
    SELECT production_plant, fiscal_year, metric, list(value)
    FROM {long_metrics(_LINES_BY_YEAR, "production_plant, fiscal_year")} GROUP BY ALL"""

COMBINATION_RECENCY_FREQUENCY = f"""
    SELECT {COMBINATION_KEY}, max(max(invoice_date)) OVER () - max(invoice_date) AS recency,
        count(*) AS frequency
    FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY {COMBINATION_KEY}"""
