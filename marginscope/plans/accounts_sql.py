"""DuckDB SQL for the reports in :mod:`marginscope.plans.accounts`."""

from marginscope.plans.common_sql import (
    ACCOUNT,
    format_columns,
    nth_smallest,
    rate,
    same,
)

_ACCOUNT = ", ".join(ACCOUNT)

_AMOUNT_AGGREGATES = """
    sum(if(is_return = 1, order_quantity, 0)) AS return_qty,
    sum(if(is_return = 1, returns_cost, 0)) AS cost_of_return,
    sum(net_revenue) AS net_revenue, sum(tier_1_cost) AS tier_1_cost,
    sum(tier_2_cost) AS tier_2_cost, sum(cost_to_serve) AS cost_to_serve,
    sum(cost_to_serve) - sum(tier_1_cost) AS implied_tier_2_cost"""

_RATES = {
    "return_rate_pct": ("return_qty", "total_qty"),
    "return_transaction_pct": ("return_transactions", "transactions"),
    "cost_to_serve_pct": ("cost_to_serve", "net_revenue"),
    "tier_2_cost_pct": ("tier_2_cost", "net_revenue"),
}


def _rates_sql(*names: str) -> str:
    return ", ".join(f"{rate(*_RATES[name])} AS {name}" for name in names)


ACCOUNT_PROFILE = f"""
    SELECT *, {_rates_sql("return_rate_pct", "cost_to_serve_pct", "tier_2_cost_pct")} FROM (
        SELECT {_ACCOUNT}, count(*) FILTER (is_return = 1) AS return_lines,
            sum(if(is_return <> 1, order_quantity, 0)) AS total_qty, {_AMOUNT_AGGREGATES}
        FROM order_lines GROUP BY ALL)"""

MONTHLY_ACCOUNT_PROFILE = f"""
    SELECT *, {_rates_sql(*_RATES)} FROM (
        SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, {_ACCOUNT},
            sum(order_quantity) AS total_qty, {_AMOUNT_AGGREGATES}, count(order_line) AS transactions,
            count(order_line) FILTER (is_return = 1) AS return_transactions
        FROM order_lines GROUP BY ALL)"""

MAIN_ACCOUNTS = f"""
    SELECT * FROM ({ACCOUNT_PROFILE}) WHERE commodity_code <> 'UNKNOWN'
    QUALIFY row_number() OVER (PARTITION BY bill_to_customer_id, commodity_code, product_category
        ORDER BY total_qty DESC NULLS LAST, customer_price_class NULLS FIRST,
            customer_type NULLS FIRST, bill_to_customer_name NULLS FIRST) = 1"""

_PEER_RATE_DIFFS = ", ".join(
    f"{name} - {rate(f'sum({numerator}) OVER pool', f'sum({denominator}) OVER pool')} AS gap_{name}"
    for name, (numerator, denominator) in _RATES.items()
)

PEER_DEVIATION = f"""
    SELECT {_ACCOUNT},
        {format_columns("if(abs(avg(gap_{0})) < 1e-9, 0, avg(gap_{0})) AS avg_deviation_{0}", _RATES)}
    FROM (
        SELECT {_ACCOUNT}, {_PEER_RATE_DIFFS}
        FROM ({MONTHLY_ACCOUNT_PROFILE}) m
        SEMI JOIN ({MAIN_ACCOUNTS}) a ON {same("m", "a", ACCOUNT)}
        WINDOW pool AS (PARTITION BY invoice_month, product_category))
    GROUP BY ALL"""

_ELIGIBLE_WITH_BOUNDS = f"""
    WITH large AS (FROM ({MAIN_ACCOUNTS}) WHERE net_revenue >= 1000),
    eligible AS (
        SELECT mode, {_ACCOUNT}, net_revenue, abs(signed_rate) AS rate, -signed_cost::DOUBLE AS cost
        FROM (
            SELECT *, 'return' AS mode, return_rate_pct signed_rate, cost_of_return signed_cost
            FROM large
            WHERE return_lines > 0 AND return_rate_pct <> 0 AND abs(return_rate_pct) <= 100
            UNION ALL SELECT *, 'tier2costs', tier_2_cost_pct, tier_2_cost FROM large
            UNION ALL SELECT *, 'costtoserve', cost_to_serve_pct, cost_to_serve FROM large)
        WHERE signed_rate IS NOT NULL AND signed_cost IS NOT NULL)
    FROM eligible JOIN (
        SELECT mode, {format_columns(nth_smallest("{0}", 1, 100) + " AS {0}_p1", ["rate", "cost"])},
            {format_columns(nth_smallest("{0}", 99, 100) + " AS {0}_p99", ["rate", "cost"])}
        FROM eligible GROUP BY mode) USING (mode)"""

EXTREME_COST_ACCOUNTS = f"""
    SELECT mode, {_ACCOUNT}, net_revenue, rate, cost, cost_p99 FROM ({_ELIGIBLE_WITH_BOUNDS})
    WHERE cost > cost_p99"""


def _zscore_sql(value: str) -> str:
    return f"""if(max({value}) OVER peers - min({value}) OVER peers <= 1e-9, 0,
        ({value} - avg({value}) OVER peers) / stddev_samp({value}) OVER peers)"""


PRIORITY_SCORES = f"""
    WITH scored AS (
        SELECT mode, {_ACCOUNT}, net_revenue, rate, cost,
            {_zscore_sql("rate")} AS z_rate, {_zscore_sql("cost")} AS z_cost
        FROM ({_ELIGIBLE_WITH_BOUNDS})
        WHERE rate BETWEEN rate_p1 AND rate_p99 AND cost BETWEEN cost_p1 AND cost_p99
        WINDOW peers AS (PARTITION BY mode, product_category))
    SELECT scored.*, if(a + b > 0, (1 + z_rate * b / (a + b)) * (1 + z_cost * a / (a + b)), 1)
        AS composite_score
    FROM scored JOIN (
        SELECT mode, stddev_samp(z_rate) AS a, stddev_samp(z_cost) AS b FROM scored GROUP BY mode)
    USING (mode)"""

_FRAME_INCLUDING_TIES = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 FOLLOWING"


def _priority_cases_sql(mode: str, min_percentile: int, deviations: list[str]) -> str:
    factors = " * ".join(
        f"(1 + {_zscore_sql(f'coalesce(avg_deviation_{d}, 0)')})" for d in deviations
    )
    return f"""
        WITH starting AS MATERIALIZED (
            SELECT *,
                sum(rate * net_revenue) OVER peers / sum(net_revenue) OVER peers AS peer_rate,
                sum(cost * net_revenue) OVER peers / sum(net_revenue) OVER peers AS peer_cost,
                count(*) OVER (peers ORDER BY composite_score {_FRAME_INCLUDING_TIES}) * 100
                    >= count(*) OVER peers * {min_percentile} AS reaches_gate
            FROM ({PRIORITY_SCORES}) WHERE mode = '{mode}'
            WINDOW peers AS (PARTITION BY product_category)),
        survivors AS MATERIALIZED (
            SELECT s.*, (1 + z_rate) * (1 + z_cost) * {factors} AS final_score
            FROM starting s LEFT JOIN ({PEER_DEVIATION}) d ON {same("s", "d", ACCOUNT)}
            WHERE reaches_gate WINDOW peers AS (PARTITION BY s.product_category))
        SELECT {_ACCOUNT}, net_revenue, rate, cost, composite_score, final_score,
            peer_rate, peer_cost
        FROM survivors
        QUALIFY count(*) OVER (ORDER BY final_score {_FRAME_INCLUDING_TIES}) * 100 >= count(*) OVER () * 30
            AND rate >= 0.6 * peer_rate AND cost >= 0.6 * peer_cost"""


PRIORITY_CASES_RETURNS = _priority_cases_sql(
    "return", 85, ["return_rate_pct", "return_transaction_pct"]
)
PRIORITY_CASES_TIER_2 = _priority_cases_sql("tier2costs", 90, ["tier_2_cost_pct"])
PRIORITY_CASES_COST_TO_SERVE = _priority_cases_sql(
    "costtoserve", 90, ["cost_to_serve_pct"]
)

COMPANY_WIDE_PRIORITY = f"""
    WITH customers AS (
        SELECT l3_customer, sum(net_revenue) AS revenue, -sum(cost_to_serve)::DOUBLE AS cost,
            abs(cost / revenue::DOUBLE * 100) AS rate
        FROM invoice_lines GROUP BY l3_customer HAVING revenue >= 1000 AND cost IS NOT NULL),
    bounded AS (
        SELECT *, rate BETWEEN rate_p1 AND rate_p99 AND cost BETWEEN cost_p1 AND cost_p99 AS typical
        FROM customers, (
            SELECT {format_columns(nth_smallest("{0}", 1, 100) + " AS {0}_p1", ["rate", "cost"])},
                {format_columns(nth_smallest("{0}", 99, 100) + " AS {0}_p99", ["rate", "cost"])}
            FROM customers)),
    standardised AS (
        SELECT *, if(typical, {_zscore_sql("rate")}, NULL) AS z_rate,
            if(typical, {_zscore_sql("cost")}, NULL) AS z_cost
        FROM bounded WINDOW peers AS (PARTITION BY typical)),
    scored AS (
        SELECT *, CASE WHEN NOT typical THEN NULL
            WHEN a + b > 0 THEN (1 + z_rate * b / (a + b)) * (1 + z_cost * a / (a + b))
            ELSE 1 END AS composite_score
        FROM standardised, (SELECT stddev_samp(z_rate) a, stddev_samp(z_cost) b FROM standardised))
    SELECT l3_customer, revenue AS net_revenue, rate, cost, z_rate, z_cost, composite_score,
        if(cost > cost_p99 OR composite_score >= gate - 1e-9, 'High-Priority', 'Regular')
            AS priority
    FROM scored, (SELECT {nth_smallest("composite_score", 90, 100)} AS gate FROM scored)"""
