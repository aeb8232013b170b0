"""Break down returned quantity by return reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from marginscope.functions.sqltext import name, text
from marginscope.operators.joins import null_safe_join, join_lookup
from marginscope.operators.reshape import collect_pivot_values
from marginscope.session import shuffle_partitions
from marginscope.sources.scratch import materialize


def returned_by_reason(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``returned_quantity`` (always zero or negative) by group and ``reason``.

    Reason codes are normalized to names like ``late_lost_pct``, so grouping is case-insensitive.
    """
    reason_sql = "concat(translate(lower(nvl(return_reason_code, 'UNKNOWN')), ' /', '__'), '_pct')"
    return lines_df.groupBy(*keys, expr(f"{reason_sql} AS reason")).agg(
        expr("least(sum(return_quantity), 0) AS returned_quantity")
    )


def reason_shares(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``share`` of returns (0 to 1) for every combination of group and reason.

    The share is null for groups with no returns.
    """
    returns_df = materialize(returned_by_reason(lines_df, keys))
    totals_df = returns_df.groupBy(*keys).agg(expr("sum(returned_quantity) AS _total"))
    # Salt the groups and replicate the reasons per salt, so neither join side has to be small.
    num_salts = shuffle_partitions(lines_df.sparkSession)
    salted_df = totals_df.withColumn("_slot", pmod(F.hash(*map(name, keys)), num_salts))
    reasons_df = returns_df.select("reason").distinct()
    replicated_df = reasons_df.selectExpr(
        "reason", f"explode(sequence(0, {num_salts - 1})) AS _slot"
    )
    return null_safe_join(
        join_lookup(salted_df, replicated_df, ["_slot"], "inner"),
        returns_df,
        [*keys, "reason"],
    ).selectExpr(
        *map(name, keys),
        "reason",
        "nvl(returned_quantity, 0) AS returned_quantity",
        f"{_share_sql('returned_quantity')} AS share",
    )


def reason_shares_wide(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return :func:`reason_shares` in wide format: one row per group, one column per reason."""
    returns_df = materialize(returned_by_reason(lines_df, keys))
    reasons = collect_pivot_values(returns_df, "reason")
    groups_df = returns_df.groupBy(*keys).agg(
        expr(
            "map_from_entries(collect_list(struct(reason, returned_quantity))) AS _quantities"
        ),
        expr("sum(returned_quantity) AS _total"),
    )
    share_exprs = (
        f"{_share_sql(f'_quantities[{text(reason)}]')} AS {name(reason)}"
        for reason in reasons
    )
    return groups_df.selectExpr(*map(name, keys), *share_exprs)


def top_return_reason(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the ``top_return_reason`` for each group with returns, breaking ties alphabetically."""
    returns_df = returned_by_reason(lines_df, keys).where("returned_quantity < 0")
    return returns_df.groupBy(*keys).agg(
        expr("min(struct(returned_quantity, reason)).reason AS top_return_reason")
    )


def _share_sql(quantity_sql: str) -> str:
    return f"abs(try_divide(double(nvl({quantity_sql}, 0)), double(_total)))"
