"""DuckDB SQL for the reports in :mod:`marginscope.plans.orders`."""

from marginscope.plans.common_sql import (
    RF_SEGMENT_CASE,
    TERTILE_CUTS,
    TERTILE_SCORES,
    format_columns,
    rate,
    same,
)

SUM_MEASURES = """weighted_pricing_pct order_quantity return_quantity returns_cost cogs return_sales
    price_override_cost tier_1_cost tier_2_cost tier_3_cost tier_4_cost cost_to_serve
    tier_1_cost_less_cogs return_handling_labor_cost return_freight_cost order_handling_cost
    net_enterprise_profit enterprise_profit gross_profit net_revenue""".split()
TREND_MEASURES = ["returns_cost", "tier_2_cost", "cost_to_serve"]
PERIOD_AMOUNTS = [
    "order_quantity",
    "net_revenue",
    "gross_profit",
    "price_override_cost",
]
PERIOD_SHARES = """cogs tier_1_cost cost_to_serve returns_cost enterprise_profit
    net_enterprise_profit""".split()
BRANCH_AMOUNTS = """net_revenue cost_to_serve returns_cost price_override_cost
    net_enterprise_profit""".split()

_CUSTOMER_KEY = ["bill_to_customer_id"]

_LINES_WITH_ACCOUNT_TYPE = """(
    SELECT *, if(outside_sales_id IS NULL, 'Outside Sales', 'Inside Sales') AS sales_account_type
    FROM order_lines)"""

CUSTOMER_RFM_SEGMENTS = f"""
    WITH measures AS (
        SELECT bill_to_customer_id,
            date_diff('day', max(invoice_date), max(max(invoice_date)) OVER ())::INT AS recency,
            count(invoice_date) AS frequency, sum(net_revenue) AS monetary, 'all' AS peers
        FROM order_lines GROUP BY bill_to_customer_id)
    SELECT bill_to_customer_id, recency, frequency, monetary, {TERTILE_SCORES},
        {RF_SEGMENT_CASE} AS rf_segment
    FROM measures JOIN (SELECT peers, {TERTILE_CUTS} FROM measures GROUP BY peers) USING (peers)"""

CUSTOMER_SPEND_BANDS = """
    SELECT *, CASE WHEN net_revenue > 2500000 THEN '>$2.5M'
        WHEN net_revenue >= 1000000 THEN '$1M-$2.5M' WHEN net_revenue > 500000 THEN '$501k-$999k'
        WHEN net_revenue IS NOT NULL THEN '$0-$500k' END AS net_customer_spend
    FROM (
        SELECT bill_to_customer_id, sum(net_revenue) AS net_revenue
        FROM order_lines GROUP BY ALL)"""


def _rolling_change_sql(source: str, keys: list[str]) -> str:
    keys_sql = ", ".join(keys)
    monthly_template = f"""
        SELECT {keys_sql}, '{{0}}' AS metric, strftime(invoice_date, '%Y-%m') AS year_month,
            sum({{0}}) AS month_cost
        FROM {source} WHERE invoice_date IS NOT NULL GROUP BY ALL"""
    window_spec = f"PARTITION BY {keys_sql}, metric ORDER BY year_month"
    return f"""
        SELECT *, avg(mom_change) OVER ({window_spec} ROWS 5 PRECEDING) AS change_6m FROM (
            SELECT *, lag(month_cost) OVER ({window_spec}) AS prev_month_cost,
                (month_cost - prev_month_cost)::DOUBLE / nullif(prev_month_cost, 0)::DOUBLE * 100
                    AS mom_change
            FROM ({format_columns(monthly_template, TREND_MEASURES, " UNION ALL ")}))"""


ROLLING_COST_CHANGE = _rolling_change_sql(
    "order_lines", [*_CUSTOMER_KEY, "product_category"]
)

RETURN_REASON_MIX = f"""
    WITH sums AS (
        SELECT bill_to_customer_id, sum(return_quantity) AS quantity,
            regexp_replace(lower(coalesce(return_reason_code, 'UNKNOWN')), '[ /]', '_', 'g')
                || '_pct' AS reason
        FROM order_lines GROUP BY ALL),
    pairs AS (
        SELECT *, unnest((SELECT list(DISTINCT reason) FROM sums)) AS reason
        FROM (SELECT DISTINCT bill_to_customer_id FROM sums))
    SELECT *, returned_quantity::DOUBLE
        / nullif(sum(returned_quantity) OVER (PARTITION BY bill_to_customer_id), 0)::DOUBLE AS share
    FROM (
        SELECT p.*, if(quantity < 0, quantity, 0) AS returned_quantity
        FROM pairs p LEFT JOIN sums s ON {same("p", "s", [*_CUSTOMER_KEY, "reason"])})"""

REASON_SHARES_PIVOTED = f"""
    PIVOT ({RETURN_REASON_MIX}) ON reason USING max(share) GROUP BY bill_to_customer_id"""

EXACT_DISTINCT_COUNTS = """
    SELECT product_category, period, count(*) AS line_count,
        count(DISTINCT ledger_id) AS order_count,
        count(DISTINCT bill_to_customer_id) AS customer_count,
        count(DISTINCT product_id) AS sku_count
    FROM (SELECT *, unnest([strftime(invoice_date, '%Y-%m'), 'All']) AS period FROM order_lines)
    WHERE period IS NOT NULL GROUP BY ALL"""


def _counts(source: str, keys: list[str]) -> str:
    return f"""(
        SELECT {", ".join(keys)}, count(DISTINCT ledger_id) AS order_count,
            count(DISTINCT product_id) AS sku_count,
            count(DISTINCT commodity_code) AS commodity_count,
            nullif(count(DISTINCT ledger_id) FILTER (is_return = 1), 0) AS return_order_count
        FROM {source} GROUP BY ALL)"""


def _lines_with_counts_sql(columns: str, keys: list[str]) -> str:
    return f"""SELECT ledger_id, order_line, {columns}, return_order_count
        FROM {_LINES_WITH_ACCOUNT_TYPE} l JOIN {_counts(_LINES_WITH_ACCOUNT_TYPE, keys)} c ON {same("l", "c", keys)}"""


PRODUCT_COUNTS = _lines_with_counts_sql(
    """product_id, l.product_category, l.commodity_code, l.sales_account_type,
        order_count, sku_count""",
    ["product_category", "commodity_code", "sales_account_type"],
)

CUSTOMER_COUNTS = _lines_with_counts_sql(
    "l.bill_to_customer_id, product_id, order_count, sku_count, commodity_count",
    _CUSTOMER_KEY,
)

CUSTOMER_PRODUCT_COUNTS = _lines_with_counts_sql(
    "l.bill_to_customer_id, l.commodity_code, l.product_category, order_count",
    [*_CUSTOMER_KEY, "commodity_code", "product_category"],
)


def _rollup_sql(source: str, keys: list[str]) -> str:
    trend_columns = format_columns(
        "max(change_6m) FILTER (metric = '{0}') AS {0}_trend", TREND_MEASURES
    )
    return f"""
        SELECT {format_columns("l.{0}", keys)},
            min(pricing_pct) AS min_pricing_pct, max(pricing_pct) AS max_pricing_pct,
            min(total_order_quantity) AS total_order_quantity,
            avg(actual_pricing) AS actual_pricing, avg(system_pricing) AS system_pricing,
            {format_columns("sum({0}) AS {0}", SUM_MEASURES)},
            {format_columns("avg({0}_trend) AS {0}_6m_change", TREND_MEASURES)}
        FROM {source} l LEFT JOIN (
            SELECT {", ".join(keys)}, year_month, {trend_columns}
            FROM ({_rolling_change_sql(source, keys)}) GROUP BY ALL) t
        ON {same("l", "t", keys)} AND year_month = strftime(invoice_date, '%Y-%m')
        GROUP BY ALL"""


FACT_ROLLUP = _rollup_sql(
    "order_lines", ["price_branch_id", *_CUSTOMER_KEY, "commodity_code"]
)

CUSTOMER_FACT_TABLE = f"""
    SELECT f.bill_to_customer_id, a.* EXCLUDE (bill_to_customer_id), net_customer_spend,
        top_return_reason, c.* EXCLUDE (bill_to_customer_id), f.* EXCLUDE (bill_to_customer_id)
    FROM ({_rollup_sql("order_lines", _CUSTOMER_KEY)}) f
    JOIN {_counts("order_lines", _CUSTOMER_KEY)} c ON {same("f", "c", _CUSTOMER_KEY)}
    JOIN ({CUSTOMER_SPEND_BANDS}) b ON {same("f", "b", _CUSTOMER_KEY)}
    LEFT JOIN (
        SELECT bill_to_customer_id, first(reason ORDER BY share DESC, reason) AS top_return_reason
        FROM ({RETURN_REASON_MIX}) WHERE share IS NOT NULL GROUP BY ALL) r
        ON {same("f", "r", _CUSTOMER_KEY)}
    LEFT JOIN bill_to_accounts a ON f.bill_to_customer_id = a.bill_to_customer_id"""

_PRODUCT_KEY = ["product_id", "price_branch_region_id", "sales_account_type"]

PRODUCT_FACT_TABLE = f"""
    WITH regional AS (FROM {_LINES_WITH_ACCOUNT_TYPE} LEFT JOIN price_branches USING (price_branch_id))
    SELECT {format_columns("f.{0}", _PRODUCT_KEY)}, product_name, p.commodity_code, commodity_description,
        order_count, return_order_count, f.* EXCLUDE ({", ".join(_PRODUCT_KEY)})
    FROM ({_rollup_sql("regional", _PRODUCT_KEY)}) f
    JOIN {_counts("regional", _PRODUCT_KEY)} c ON {same("f", "c", _PRODUCT_KEY)}
    LEFT JOIN product_catalog p ON f.product_id = p.product_id
    LEFT JOIN commodity_codes t ON p.commodity_code = t.commodity_code"""

_PERIOD_LINES = f"""(
    FROM (
        SELECT *, unnest([
            if(invoice_date >= anchor - INTERVAL 3 MONTH, 'L3', NULL),
            if(invoice_date >= anchor - INTERVAL 6 MONTH, 'L6', NULL),
            if(invoice_date >= anchor - INTERVAL 12 MONTH, 'L12', NULL),
            if(year(invoice_date) = year(anchor), 'YTD', NULL)]) AS time_period
        FROM (SELECT *, max(invoice_date) OVER () AS anchor FROM {_LINES_WITH_ACCOUNT_TYPE}))
    WHERE time_period IS NOT NULL)"""

CUSTOMER_PERIOD_TOTALS = f"""
    SELECT *, {format_columns(rate("{0}", "net_revenue") + " AS {0}_pct", PERIOD_SHARES)} FROM (
        SELECT bill_to_customer_id, time_period,
            {format_columns("sum({0}) AS {0}", [*PERIOD_AMOUNTS, *PERIOD_SHARES])}
        FROM {_PERIOD_LINES} GROUP BY ALL)"""

BRANCH_PERIOD_ACTIVITY = f"""
    SELECT price_branch_id, product_category, bill_to_customer_id, sales_account_type,
        order_channel, time_period, count(*) AS line_count,
        count(*) FILTER (is_return = 1) AS return_lines,
        count(*) FILTER (is_price_override = 1) AS override_lines,
        count(DISTINCT ledger_id) AS order_count, count(DISTINCT product_id) AS sku_count,
        {format_columns("sum({0}) AS {0}", BRANCH_AMOUNTS)}
    FROM {_PERIOD_LINES} GROUP BY ALL"""

PRICE_OVERRIDE_LEAKAGE = """
    SELECT price_class_matrix_id, effective_date, price_formula, count(*) AS line_count,
        count(*) FILTER (is_price_override = 1) AS override_lines,
        sum(net_revenue) AS net_revenue, sum(price_override_cost) AS price_override_cost
    FROM (
        SELECT l.*, effective_date, price_formula
        FROM (SELECT *, row_number() OVER () AS line_number FROM order_lines) l
        LEFT JOIN price_matrix m
            ON l.price_class_matrix_id = m.price_class_matrix_id AND effective_date <= invoice_date
        QUALIFY row_number() OVER (PARTITION BY line_number ORDER BY effective_date DESC,
            matrix_adj_id DESC NULLS LAST, price_formula DESC NULLS LAST) = 1)
    GROUP BY ALL"""

COMMODITY_TREE_ROLLUP = """
    WITH RECURSIVE family(head, code) AS (
        SELECT commodity_code, commodity_code FROM commodity_codes
        UNION
        SELECT head, commodity_code
        FROM family JOIN commodity_codes ON parent_commodity_code = code)
    SELECT head AS commodity_code, count(DISTINCT code) AS family_size,
        count(ledger_id) FILTER (code = head) AS own_lines, count(ledger_id) AS line_count,
        count(DISTINCT bill_to_customer_id) AS customer_count,
        coalesce(sum(net_revenue), 0) AS net_revenue,
        coalesce(sum(cost_to_serve), 0) AS cost_to_serve,
        coalesce(sum(returns_cost), 0) AS returns_cost
    FROM family LEFT JOIN order_lines ON order_lines.commodity_code = code GROUP BY head"""
