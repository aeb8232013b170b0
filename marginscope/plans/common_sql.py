"""DuckDB SQL fragments shared by the reports' reference queries.

The SQL modules define their own column lists and constants and import nothing from the code under
test, so a test cannot pass just because both implementations share an incorrect constant.
"""

from __future__ import annotations

from collections.abc import Iterable

RUN_TIMESTAMP = "2025-11-17 10:00:00"

INDICATORS = [f"{flag}_indicator" for flag in ("kosher", "organic", "gmo", "lactose")]
COMBINATION = (
    f"""l3_customer product_distance production_plant fulfillment_warehouse product_type
    {" ".join(INDICATORS)} brand packaging""".split()
)
CUSTOMER_PRODUCT = ["l3_customer", "product_type"]
ACCOUNT = (
    """bill_to_customer_id bill_to_customer_name customer_price_class customer_type
    product_category commodity_code""".split()
)
WATCHLIST = (
    """entry_id user_cred l3_customer benchmark_key alert_level review_status remark
    saved_on""".split()
)
BASE_METRICS = (
    """cost_to_serve tier_2 tier_3 tier_2_3 enterprise_profit interplant_logistics
    plant_ops net_revenue""".split()
)


def expand_metric_names(*base_metrics: str) -> list[str]:
    """Return the base, percent-of-sales and per-pound names for each metric."""
    return [
        metric + suffix
        for metric in base_metrics
        for suffix in ("", "_pct_sales", "_per_lb")
    ]


METRICS = [
    metric
    for metric in expand_metric_names(*BASE_METRICS)
    if metric != "net_revenue_pct_sales"
]
PCT_SALES_METRICS = [metric for metric in METRICS if metric.endswith("_pct_sales")]
PER_LB_METRICS = [metric for metric in METRICS if metric.endswith("_per_lb")]

COMBINATION_KEY = ", ".join(COMBINATION)

COHORT = "concat_ws(' | ', distribution_channel, product_type)"

METRIC_LABELS = """
    CASE WHEN ends_with(metric, '_pct_sales') THEN '% Sales'
         WHEN ends_with(metric, '_per_lb') THEN '$/lb' ELSE 'Actual $' END AS cost_format,
    replace(replace(metric, '_pct_sales', ''), '_per_lb', '') AS cost_metric"""

LABELLED_FLAGS = """
    CASE kosher_indicator WHEN 1 THEN 'Kosher' WHEN 0 THEN 'Non - Kosher'
        ELSE 'Other' END AS kosher_indicator,
    CASE organic_indicator WHEN 1 THEN 'Organic' WHEN 0 THEN 'Non - Organic'
        ELSE 'Other' END AS organic_indicator,
    CASE gmo_indicator WHEN 1 THEN 'Non - GMO' WHEN 0 THEN 'GMO'
        ELSE 'Other' END AS gmo_indicator,
    CASE lactose_indicator WHEN 1 THEN 'Lactose - Free' WHEN 0 THEN 'Contains Lactose'
        ELSE 'Other' END AS lactose_indicator"""

RF_SEGMENT_CASE = """CASE
    WHEN rf_score = '33' THEN 'Champions'
    WHEN rf_score IN ('32', '23', '22') THEN 'Loyal Customers'
    WHEN rf_score IN ('31', '21') THEN 'Potential Loyalist'
    WHEN rf_score IN ('13', '12') THEN 'At Risk'
    WHEN rf_score = '11' THEN 'Hibernating' END"""


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each column as ``{0}`` and join the results."""
    return separator.join(template.format(column) for column in columns)


def same(left: str, right: str, columns: Iterable[str]) -> str:
    """Build a null-safe join condition on ``columns``."""
    return format_columns(
        f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", columns, " AND "
    )


def rate(numerator: str, denominator: str, scale: int = 100) -> str:
    """Build a scaled ratio that evaluates to 0 for a zero or null denominator."""
    quotient = f"({numerator})::DOUBLE / ({denominator})::DOUBLE * {scale}"
    return f"CASE WHEN {denominator} <> 0 THEN {quotient} ELSE 0 END"


def rounded(value: str) -> str:
    """Round a double's shortest decimal representation to four places."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE"


def with_composites(lines: str) -> str:
    """Add the three composite cost columns to ``lines``."""
    return f"""(SELECT *, tier_2 + tier_3 AS tier_2_3,
        interplant_freight + interplant_handling AS interplant_logistics,
        ops_non_value + ops_filling + ops_production + ops_receiving + ops_testing AS plant_ops
        FROM {lines})"""


def wide_metrics(lines: str, id_cols: str, metrics: Iterable[str] = METRICS) -> str:
    """Select ``id_cols`` and one double column per metric."""
    columns = []
    for metric in metrics:
        value = f"{metric}::DOUBLE"
        if metric.endswith("_pct_sales"):
            value = rate(metric.removesuffix("_pct_sales"), "net_revenue")
        elif metric.endswith("_per_lb"):
            value = rate(metric.removesuffix("_per_lb"), "order_qty_lbs", scale=1)
        columns.append(f"{value} AS {metric}")
    return f"(SELECT {id_cols}, {', '.join(columns)} FROM {with_composites(lines)})"


def long_metrics(lines: str, id_cols: str, metrics: Iterable[str] = METRICS) -> str:
    """Unpivot metrics to rows of ``id_cols``, ``metric`` and ``value``, dropping null values."""
    wide = wide_metrics(lines, id_cols, metrics)
    return f"(FROM {wide} UNPIVOT (value FOR metric IN ({', '.join(metrics)})))"


def percentile_table(
    source: str,
    keys: str,
    levels: Iterable[int],
    value: str = "value",
    weight: str = "1",
) -> str:
    """Compute ``total_weight`` and weighted percentiles per group, without interpolation."""
    percentile_exprs = format_columns(
        f"min({value}) FILTER (reached * 100 >= total * {{0}}) AS p{{0}}", levels
    )
    return f"""(SELECT {keys}, max(total)::BIGINT AS total_weight, {percentile_exprs} FROM (
        SELECT *, sum({weight}) OVER (PARTITION BY {keys} ORDER BY {value}) AS reached,
            sum({weight}) OVER (PARTITION BY {keys}) AS total
        FROM {source} WHERE {value} IS NOT NULL) GROUP BY {keys})"""


def nth_smallest(value: str, numerator: int, denominator: int) -> str:
    """Build an aggregate for the ceil(n * numerator / denominator)-th smallest non-null value."""
    rank = f"(count({value}) * {numerator} + {denominator - 1}) // {denominator}"
    return f"list({value} ORDER BY {value} NULLS LAST)[{rank}]"


TERTILE_CUTS = ", ".join(
    f"{nth_smallest(measure, tertile, 3)} AS {measure}_cut_{tertile}"
    for measure in ("recency", "frequency")
    for tertile in (1, 2)
)

TERTILE_SCORES = """
    coalesce(3 - (recency > recency_cut_1)::INT - (recency > recency_cut_2)::INT, 1) AS r_score,
    1 + (frequency > frequency_cut_1)::INT + (frequency > frequency_cut_2)::INT AS f_score,
    r_score::VARCHAR || f_score::VARCHAR AS rf_score"""


def sales_window(lines: str = "invoice_lines") -> str:
    """Filter ``lines`` to sales in the latest 24 months."""
    return f"""(SELECT * FROM {lines} WHERE product_type <> 'Production/WIP'
        AND invoice_date >= (SELECT max(invoice_date) - INTERVAL 24 MONTH FROM {lines}))"""


def prepared(lines: str = "invoice_lines", drop_misbooked: bool = True) -> str:
    """Enrich the sales window with the most frequent channel, the cohort and the quarter label."""
    is_misbooked = """coalesce(order_type, 'Cheese') = 'Cheese'
        AND product_type IN ('Milk Protein Concentrate(MPC)', 'NULL', 'Sour Cream')"""
    return f"""(
        WITH kept AS (FROM {sales_window(lines)} WHERE NOT ({drop_misbooked} AND {is_misbooked})),
        dominant AS (
            SELECT l3_customer, product_type, distribution_channel AS channel FROM kept
            GROUP BY l3_customer, product_type, distribution_channel
            QUALIFY row_number() OVER (PARTITION BY l3_customer, product_type
                ORDER BY count(*) DESC, distribution_channel NULLS FIRST) = 1)
        SELECT k.* REPLACE (channel AS distribution_channel),
            concat_ws(' | ', channel, k.product_type) AS cohort,
            'Q' || quarter(calendar_date) || '''' || strftime(calendar_date, '%y') AS quarter_label
        FROM kept k JOIN dominant d ON {same("k", "d", ["l3_customer", "product_type"])})"""


def weighted_values(lines: str = "invoice_lines") -> str:
    """Select metric values within their cohort's IQR bounds and add recency weights."""
    id_cols = """invoice_line_id, cohort, order_type, quarter_label,
        date_trunc('quarter', calendar_date) AS quarter"""
    return f"""(
        WITH measured AS MATERIALIZED {long_metrics(prepared(lines), id_cols)},
        inliers AS MATERIALIZED (
            SELECT measured.* FROM measured
            JOIN {percentile_table("measured", "metric, cohort", [25, 75])} USING (metric, cohort)
            WHERE value BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)),
        ladder AS (
            SELECT metric, quarter, least(8, count(*) OVER (PARTITION BY metric)) + 1
                - row_number() OVER (PARTITION BY metric ORDER BY quarter DESC) AS step
            FROM (SELECT DISTINCT metric, quarter FROM inliers WHERE quarter IS NOT NULL))
        SELECT invoice_line_id, cohort, order_type, quarter_label, metric, value,
            greatest(step, 1)::INT AS weight
        FROM inliers LEFT JOIN ladder USING (metric, quarter))"""


def snap_to_grid_sql(source: str, keys: str, level: str) -> str:
    """Match each cohort's percentile ``level`` (``target``) to the nearest overall one per ``keys``."""
    levels = range(5, 100, 5)
    unpivot_sql = f"UNPIVOT (step FOR label IN ({format_columns('p{0}', levels)}))"
    return f"""(
        SELECT {keys}, cohort, own.step AS target,
            overall.label AS final_percentile, overall.step AS final_benchmark
        FROM (
            FROM {percentile_table(source, f"{keys}, cohort", levels, weight="weight")} {unpivot_sql}) own
        JOIN (FROM {percentile_table(source, keys, levels, weight="weight")} {unpivot_sql}) overall
            USING ({keys})
        WHERE own.label = 'p' || {level}
        QUALIFY row_number() OVER (PARTITION BY {keys}, cohort
            ORDER BY abs(overall.step - own.step), overall.label[2:]::INT) = 1)"""


def benchmarks(lines: str = "invoice_lines") -> str:
    """Compute the bad and good benchmarks per cohort, order type and ``metric``."""
    keys = "metric, order_type"
    return f"""(
        WITH typed AS MATERIALIZED (FROM {weighted_values(lines)} WHERE order_type IS NOT NULL)
        SELECT cohort, order_type, metric, {METRIC_LABELS},
            {rounded("bad.final_benchmark")} AS bad_benchmark,
            {rounded("good.final_benchmark")} AS good_benchmark
        FROM {snap_to_grid_sql("typed", keys, "if(order_type = 'Cheese', 5, 10)")} bad
        JOIN {snap_to_grid_sql("typed", keys, "if(order_type = 'Cheese', 95, 90)")} good
            USING (metric, order_type, cohort))"""


def breach_table(
    lines: str, breaches: str, keys: Iterable[str], as_of: str, columns: str
) -> str:
    """Score breaches and aggregate them into ``columns``, one row per distinct key in ``lines``."""
    keys_sql = ", ".join(keys)
    return f"""
        WITH counted AS MATERIALIZED (
            SELECT {keys_sql}, metric, count(invoice_date) AS frequency,
                date_diff('day', max(invoice_date), {as_of}) AS recency
            FROM {breaches} WHERE invoice_date IS NOT NULL GROUP BY {keys_sql}, metric),
        scored AS (
            SELECT *, {TERTILE_SCORES}, {RF_SEGMENT_CASE} AS segment FROM counted
            JOIN (SELECT metric, {TERTILE_CUTS} FROM counted GROUP BY metric) USING (metric))
        SELECT {format_columns("k.{0}", keys)}, {columns}
        FROM (SELECT DISTINCT {keys_sql} FROM {lines}) k LEFT JOIN scored s ON {same("k", "s", keys)}
        GROUP BY ALL"""
