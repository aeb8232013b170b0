"""DuckDB SQL for the reports in :mod:`marginscope.plans.storage`."""

INVOICE_WINDOW_EXPORT = """
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, count(*) AS line_count,
        min(invoice_date) AS min_date, max(invoice_date) AS max_date,
        sum(net_revenue) AS net_revenue, sum(cost_to_serve) AS cost_to_serve
    FROM invoice_lines
    WHERE invoice_date >= (SELECT max(invoice_date) - INTERVAL 24 MONTH FROM invoice_lines)
    GROUP BY ALL"""

DATABASE_PUBLISH = """
    SELECT l3_customer, product_type, fiscal_year, count(*) AS line_count,
        sum(net_revenue) AS net_revenue, sum(cost_to_serve) AS cost_to_serve
    FROM invoice_lines GROUP BY ALL"""

RESTATED_LINES_MERGE = """
    SELECT invoice_line_id, loaded_at, l3_customer, invoice_date, net_revenue, cost_to_serve,
        enterprise_profit
    FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC,
        enterprise_profit DESC NULLS LAST, cost_to_serve DESC NULLS LAST,
        net_revenue DESC NULLS LAST, invoice_date DESC NULLS LAST,
        l3_customer DESC NULLS LAST) = 1"""

MONTHLY_TOTALS_INCREMENTAL = """
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, l3_customer, product_type,
        count(*) AS line_count,
        sum(net_revenue) AS net_revenue, sum(order_qty_lbs) AS order_qty_lbs,
        sum(cost_to_serve) AS cost_to_serve, sum(enterprise_profit) AS enterprise_profit
    FROM invoice_lines GROUP BY ALL"""

_PRE_CUTOFF_LINES = """(FROM invoice_lines WHERE loaded_at <
    (SELECT date_trunc('month', max(loaded_at)) - INTERVAL 1 MONTH FROM invoice_lines))"""

RESTATEMENT_IMPACT = f"""
    WITH old AS (
        SELECT * EXCLUDE (loaded_at)
        FROM ({RESTATED_LINES_MERGE.replace("FROM invoice_lines", f"FROM {_PRE_CUTOFF_LINES}")})),
    new AS (SELECT * EXCLUDE (loaded_at) FROM ({RESTATED_LINES_MERGE})),
    versions AS (
        SELECT *, invoice_line_id NOT IN (SELECT invoice_line_id FROM old) AS added,
            invoice_line_id IN (SELECT invoice_line_id FROM (FROM old EXCEPT FROM new)) AS restated
        FROM (SELECT *, -1 AS sign FROM old UNION ALL SELECT *, 1 FROM new))
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, l3_customer, metric,
        coalesce(sum(amount) FILTER (sign < 0), 0) AS old_total,
        count(*) FILTER (added) AS added_lines,
        coalesce(sum(amount) FILTER (added), 0) AS added_amount,
        count(DISTINCT invoice_line_id) FILTER (restated) AS restated_lines,
        coalesce(sum(sign * amount) FILTER (restated), 0) AS restated_amount,
        coalesce(sum(amount) FILTER (sign > 0), 0) AS new_total
    FROM versions
    UNPIVOT INCLUDE NULLS (amount FOR metric IN (net_revenue, cost_to_serve, enterprise_profit))
    GROUP BY ALL"""
