"""Reconcile monthly totals between two snapshots of the invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, struct

from marginscope.columns import MONEY_TOTAL_TYPE
from marginscope.functions.dates import month_start
from marginscope.functions.sqltext import name, text
from marginscope.jobs.incremental import LINE_ID, VERSION_ORDER, current_versions

IMPACT_METRICS = ("net_revenue", "cost_to_serve", "enterprise_profit")

# SQL aggregate templates over line versions, by output column; {0} is the metric column.
_IMPACT_AGGS = {
    "old_total": "sum(if(is_new, NULL, {0}))",
    "added_lines": "count_if(added)",
    "added_amount": "sum(if(added, {0}, NULL))",
    "restated_lines": "count_if(restated AND (is_new OR moved))",
    "restated_amount": "sum(if(restated, if(is_new, {0}, -{0}), NULL))",
    "new_total": "sum(if(is_new, {0}, NULL))",
}


def explain_changes(
    old_df: DataFrame, new_df: DataFrame, metrics: Sequence[str] = IMPACT_METRICS
) -> DataFrame:
    """Break down the change from the old to the new total per invoice month, customer and metric.

    Each snapshot is deduplicated to the current version of its lines. A line is *added* if it is
    only in ``new_df``. It is *restated* if its customer, date or any metric differs, or if it is
    missing from ``new_df``. A line that changes group is subtracted from its old group and added to
    its new one, so ``old_total + added_amount + restated_amount = new_total`` on every row.
    """
    input_columns = dict.fromkeys([LINE_ID, *VERSION_ORDER, *metrics])
    group_key = struct(
        month_start("invoice_date").alias("invoice_month"), "l3_customer"
    )
    payload = struct(group_key.alias("place"), "invoice_date", *metrics)
    before, after = (
        current_versions(lines.select(*input_columns)).select(
            LINE_ID, payload.alias(label)
        )
        for label, lines in {"old": old_df, "new": new_df}.items()
    )
    versions = before.join(after, LINE_ID, "full").selectExpr(
        "old IS NULL AS added",
        "old IS NOT NULL AND NOT old <=> new AS restated",
        "NOT old.place <=> new.place AS moved",
        "stack(2, false, old, true, new) AS (is_new, version)",
    )
    keyed_versions = versions.where("version IS NOT NULL").select(
        "*", "version.place.*"
    )
    return (
        keyed_versions.groupBy("invoice_month", "l3_customer")
        .agg(expr(f"array({', '.join(map(_impact_struct_sql, metrics))}) AS figures"))
        .select("invoice_month", "l3_customer", inline("figures"))
    )


def _impact_struct_sql(metric: str) -> str:
    fields = [f"{text(metric)} AS metric"]
    for column, template in _IMPACT_AGGS.items():
        agg_sql = template.format(f"version.{name(metric)}")
        data_type = "bigint" if column.endswith("_lines") else MONEY_TOTAL_TYPE
        fields.append(f"cast(nvl({agg_sql}, 0) AS {data_type}) AS {column}")
    return f"struct({', '.join(fields)})"
