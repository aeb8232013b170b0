"""DuckDB SQL for the reports in :mod:`marginscope.plans.watchlists`."""

from marginscope.plans.common_sql import (
    METRICS,
    METRIC_LABELS,
    WATCHLIST,
    format_columns,
    long_metrics,
    prepared,
)

_ENTRY_COLUMNS = ", ".join(WATCHLIST)
_TEXT_COLUMNS = ["user_cred", "l3_customer", "benchmark_key", "review_status", "remark"]

WATCHLIST_CSV_EXPORT = f"""
    SELECT * REPLACE ({format_columns("nullif({0}, '') AS {0}", _TEXT_COLUMNS)}) FROM watchlist"""

WATCHLIST_REPLACE_BY_OWNER = f"""
    SELECT {_ENTRY_COLUMNS} FROM watchlist w
    WHERE NOT EXISTS (FROM watchlist_uploads later WHERE later.upload_owner = w.user_cred)
    UNION ALL
    SELECT {_ENTRY_COLUMNS} FROM watchlist_uploads u
    WHERE NOT EXISTS (FROM watchlist_uploads later WHERE later.upload_owner = u.user_cred
        AND (later.uploaded_at, later.upload_id) > (u.uploaded_at, u.upload_id))"""

_LATEST_EDIT_JOIN = """LEFT JOIN (
    FROM watchlist_edits WHERE column_name = '{0}'
    QUALIFY row_number() OVER (PARTITION BY user_cred ORDER BY edited_at DESC, edit_id DESC) = 1
    ) {0}_edit ON {0}_edit.user_cred = w.user_cred"""
_EDITED_COLUMN_EXPR = (
    "if({0}_edit.edit_id IS NULL, w.{0}, {0}_edit.column_value) AS {0}"
)
_EDITABLE_COLUMNS = ["review_status", "remark", "assigned_team"]

WATCHLIST_UPDATE_BY_OWNER = f"""
    SELECT w.* REPLACE ({format_columns(_EDITED_COLUMN_EXPR, _EDITABLE_COLUMNS)})
    FROM (SELECT *, NULL::VARCHAR AS assigned_team FROM watchlist) w
    {format_columns(_LATEST_EDIT_JOIN, _EDITABLE_COLUMNS, " ")}"""

_KEY_METRICS = sorted([*METRICS, "net_revenue_pct_sales"], key=len, reverse=True)

_PARSED_BENCHMARK_KEYS = f"""(
    SELECT benchmark_key, metric, {METRIC_LABELS},
        array_to_string(pieces[:-2], '_') AS cohort, pieces[-1] AS order_type
    FROM (
        SELECT DISTINCT benchmark_key,
            CASE {format_columns("WHEN starts_with(benchmark_key, '{0}_') THEN '{0}'", _KEY_METRICS, " ")} END
                AS metric,
            string_split(benchmark_key[length(metric) + 2:], '_') AS pieces
        FROM watchlist)
    WHERE cohort <> '' AND order_type <> '')"""

SPLIT_BENCHMARK_KEY = f"""
    SELECT entry_id, benchmark_key, cost_metric, cost_format, cohort, order_type
    FROM watchlist LEFT JOIN {_PARSED_BENCHMARK_KEYS} USING (benchmark_key)"""

_ALERT_KEY = "l3_customer, cohort, order_type"

WATCHLIST_ALERTS = f"""
    WITH lines AS MATERIALIZED {prepared()}
    SELECT user_cred, l3_customer, benchmark_key, alert_level,
        coalesce(line_count, 0) AS line_count,
        count(*) FILTER (value < alert_level::DOUBLE) AS breach_count,
        max(invoice_date) FILTER (value < alert_level::DOUBLE) AS last_breach_date
    FROM (SELECT DISTINCT user_cred, l3_customer, benchmark_key, alert_level FROM watchlist)
    JOIN {_PARSED_BENCHMARK_KEYS} USING (benchmark_key)
    LEFT JOIN (SELECT {_ALERT_KEY}, count(*) AS line_count FROM lines GROUP BY ALL) USING ({_ALERT_KEY})
    LEFT JOIN {long_metrics("lines", f"{_ALERT_KEY}, invoice_date")} USING ({_ALERT_KEY}, metric)
    WHERE l3_customer IS NOT NULL AND alert_level IS NOT NULL GROUP BY ALL"""
