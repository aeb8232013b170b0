"""DuckDB SQL for the reports in :mod:`marginscope.plans.reporting`."""

from marginscope.plans.common_sql import (
    BASE_METRICS,
    COMBINATION,
    COMBINATION_KEY,
    INDICATORS,
    LABELLED_FLAGS,
    METRICS,
    PER_LB_METRICS,
    RUN_TIMESTAMP,
    benchmarks,
    breach_table,
    format_columns,
    long_metrics,
    nth_smallest,
    prepared,
    rounded,
    sales_window,
    wide_metrics,
)

_LOAD_DATE = f"'{RUN_TIMESTAMP}' AS load_date"
_NULL_FILLED_KEY = format_columns("coalesce({0}, 'UNKNOWN') AS {0}", COMBINATION)

DIMENSIONS = f"""
    SELECT DISTINCT
        coalesce(l3_customer, 'No L3 Customer Name') AS l3_customer,
        coalesce(product_distance, 'No Product Distance Zone') AS product_distance,
        coalesce(production_plant, 'No Primary Production Plant Name') AS production_plant,
        coalesce(fulfillment_warehouse, 'No Fulfillment Facility Name') AS fulfillment_warehouse,
        product_type, {LABELLED_FLAGS},
        coalesce(brand, 'No Product Brand Type Text') AS brand,
        coalesce(packaging, 'No Asset Type') AS packaging,
        coalesce(distribution_channel, 'No Distribution Channel Text') AS distribution_channel,
        coalesce(order_type, 'No Order Type - Dairy Cheese') AS order_type,
        coalesce(fiscal_year::VARCHAR, 'No Fiscal Year') AS fiscal_year, {_LOAD_DATE}
    FROM {prepared()}"""

_SALES_LINES = wide_metrics(
    f"(SELECT * EXCLUDE ({', '.join(INDICATORS)}), {LABELLED_FLAGS} FROM {sales_window()})",
    f"""{_NULL_FILLED_KEY}, coalesce(order_type, 'UNKNOWN') AS order_type, fiscal_year AS year,
        order_qty_lbs, {format_columns("{0} AS exact_{0}", BASE_METRICS)}""",
)

SALES_METRICS = f"""
    SELECT {COMBINATION_KEY}, order_type,
        if(grouping(year) = 1, 'All', year::VARCHAR) AS fiscal_year,
        {format_columns(rounded(nth_smallest("{0}", 1, 2)) + " AS {0}_median", METRICS)},
        {format_columns("round(sum(exact_{0})) AS {0}_sum", BASE_METRICS)},
        round(sum(order_qty_lbs)) AS order_qty_lbs, count(*) AS order_frequency, {_LOAD_DATE}
    FROM {_SALES_LINES}
    GROUP BY {COMBINATION_KEY}, order_type, ROLLUP (year)
    HAVING grouping(year) = 1 OR year IS NOT NULL"""

COHORT_BENCHMARKS = f"SELECT * EXCLUDE (metric), {_LOAD_DATE} FROM {benchmarks()}"

_BREACH_COUNTS_TEMPLATE = """coalesce(max(recency) FILTER (metric = '{0}'), 0) AS {0}_recency,
    coalesce(max(frequency) FILTER (metric = '{0}'), 0) AS {0}_frequency"""
_BREACH_SEGMENTS_TEMPLATE = (
    "coalesce(max(segment) FILTER (metric = '{0}'), 'NA') AS {0}_segment, "
    + _BREACH_COUNTS_TEMPLATE
)


def _breaches(predicate: str, template: str) -> str:
    values = long_metrics(
        "assessed", f"{COMBINATION_KEY}, cohort, order_type, invoice_date"
    )
    breaches = f"""(
        FROM {values} JOIN {benchmarks()} USING (cohort, order_type, metric) WHERE {predicate})"""
    as_of = "(SELECT max(invoice_date) FROM assessed)"
    table = breach_table(
        "assessed", breaches, COMBINATION, as_of, format_columns(template, METRICS)
    )
    return f"""
        WITH assessed AS MATERIALIZED (
            SELECT * REPLACE ({LABELLED_FLAGS}) FROM {prepared(drop_misbooked=False)})
        SELECT *, {_LOAD_DATE} FROM ({table})"""


BREACH_RECENCY_FREQUENCY = _breaches("value < bad_benchmark", _BREACH_COUNTS_TEMPLATE)
BAD_OUTLIER_SEGMENTS = _breaches("value < bad_benchmark", _BREACH_SEGMENTS_TEMPLATE)
GOOD_OUTLIER_SEGMENTS = _breaches("value > good_benchmark", _BREACH_SEGMENTS_TEMPLATE)

FULL_REFRESH = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {column_count} AS column_count,
        max(load_date) AS load_date FROM ({query})"""
    for table, column_count, query in [
        ("t_benchmark", 7, COHORT_BENCHMARKS),
        ("t_dimensions", 15, DIMENSIONS),
        ("t_recency_frequency", 58, BREACH_RECENCY_FREQUENCY),
        ("t_sales_metric", 47, SALES_METRICS),
        ("t_recency_frequency_bad", 81, BAD_OUTLIER_SEGMENTS),
        ("t_recency_frequency_good", 81, GOOD_OUTLIER_SEGMENTS),
    ]
)


def _breach_summary_sql(side: str, segments_sql: str) -> str:
    champion_count = format_columns(
        "bool_or({0}_segment = 'Champions')::INT", METRICS, " + "
    )
    return f"""(
        SELECT {_NULL_FILLED_KEY},
            sum({format_columns("{0}_frequency", METRICS, " + ")})::BIGINT AS {side}_breaches,
            {champion_count} AS {side}_champion_metrics
        FROM ({segments_sql}) GROUP BY ALL)"""


COMBINATION_SCORECARD = f"""
    SELECT sizes.*, bad_breaches, good_breaches, bad_champion_metrics, good_champion_metrics
    FROM (
        SELECT {COMBINATION_KEY}, sum(order_frequency)::BIGINT AS order_frequency,
            sum(net_revenue_sum) AS net_revenue_sum,
            sum(enterprise_profit_sum) AS enterprise_profit_sum
        FROM ({SALES_METRICS}) WHERE fiscal_year = 'All' GROUP BY ALL) sizes
    LEFT JOIN {_breach_summary_sql("bad", BAD_OUTLIER_SEGMENTS)} USING ({COMBINATION_KEY})
    LEFT JOIN {_breach_summary_sql("good", GOOD_OUTLIER_SEGMENTS)} USING ({COMBINATION_KEY})"""

_PER_POUND_VALUES = long_metrics(
    prepared(),
    "l3_customer, product_type, cohort, order_type, order_qty_lbs",
    PER_LB_METRICS,
)

SAVINGS_OPPORTUNITY = f"""
    SELECT l3_customer, product_type, cost_metric, count(*) AS breach_lines,
        sum(order_qty_lbs) AS breach_lbs,
        sum((bad_benchmark - value) * order_qty_lbs::DOUBLE) AS opportunity
    FROM {_PER_POUND_VALUES} JOIN {benchmarks()} USING (cohort, order_type, metric)
    WHERE order_qty_lbs > 0 AND value < bad_benchmark GROUP BY ALL"""

_PRE_QUARTER_LINES = """(FROM invoice_lines
    WHERE loaded_at < (SELECT date_trunc('quarter', max(invoice_date)) FROM invoice_lines))"""

BENCHMARK_DRIFT = f"""
    SELECT cohort, order_type, cost_format, cost_metric,
        o.bad_benchmark AS old_bad, o.good_benchmark AS old_good,
        n.bad_benchmark AS new_bad, n.good_benchmark AS new_good,
        CASE WHEN o.metric IS NULL THEN 'added' WHEN n.metric IS NULL THEN 'removed'
             WHEN old_bad = new_bad AND old_good = new_good THEN 'same' ELSE 'moved' END AS change
    FROM {benchmarks(_PRE_QUARTER_LINES)} o
    FULL JOIN {benchmarks()} n USING (cohort, order_type, cost_format, cost_metric)"""

_LANE = ["production_plant", "fulfillment_warehouse", "product_distance"]
_LANE_KEY = ", ".join(_LANE)
_LANE_METRICS = ["interplant_logistics", "tier_2_per_lb", "enterprise_profit_pct_sales"]


def _lane_breaches_sql(side: str, predicate: str) -> str:
    passthrough_columns = f"{_LANE_KEY}, cohort, order_type, invoice_date"
    values = long_metrics("assessed", passthrough_columns, _LANE_METRICS)
    breaches = f"(FROM {values} JOIN limits USING (cohort, order_type, metric) WHERE {predicate})"
    as_of = "(SELECT max(invoice_date) FROM assessed)"
    wide = breach_table(
        "assessed",
        breaches,
        _LANE,
        as_of,
        format_columns(_BREACH_SEGMENTS_TEMPLATE, _LANE_METRICS),
    )
    template = "({0}_segment, {0}_recency, {0}_frequency)"
    unpivot_columns = format_columns(template + " AS {0}", _LANE_METRICS)
    return f"(FROM ({wide}) UNPIVOT ({template.format(side)} FOR metric IN ({unpivot_columns})))"


LANE_COST_REVIEW = f"""
    WITH assessed AS MATERIALIZED (
        SELECT * REPLACE ({format_columns("coalesce({0}, 'UNKNOWN') AS {0}", _LANE)})
        FROM {prepared(drop_misbooked=False)}),
    limits AS MATERIALIZED {benchmarks()},
    medians AS (
        SELECT {_LANE_KEY}, metric, count(*) AS order_frequency,
            {rounded(nth_smallest("value", 1, 2))} AS median_value
        FROM {wide_metrics("assessed", _LANE_KEY, _LANE_METRICS)}
        UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(_LANE_METRICS)}))
        GROUP BY ALL)
    FROM medians
    JOIN {_lane_breaches_sql("bad", "value < bad_benchmark")} USING ({_LANE_KEY}, metric)
    JOIN {_lane_breaches_sql("good", "value > good_benchmark")} USING ({_LANE_KEY}, metric)"""
