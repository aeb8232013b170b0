"""Roll up measures over a parent-child hierarchy of any depth, which may contain cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from marginscope.columns import MONEY_TOTAL_TYPE
from marginscope.functions.aggregates import sum_columns
from marginscope.functions.sqltext import name
from marginscope.operators.joins import Lookup, null_safe_join, join_lookup


def build_closure_table(tree: DataFrame, code_col: str, parent_col: str) -> Lookup:
    """Build a closure table mapping each ``member`` code to itself and its ancestors (``head``).

    A null or unknown parent ends a path. Each iteration doubles the path length covered, so depth
    d takes about log2(d) iterations. The loop stops when no pairs are added, so cycles terminate.
    """
    closure = Lookup(
        tree.selectExpr(f"{name(code_col)} AS member", f"{name(code_col)} AS head"),
        ["member"],
    )
    edges = tree.selectExpr(
        f"{name(code_col)} AS member", f"{name(parent_col)} AS head"
    )
    jumps = join_lookup(edges, closure.table.select("head"), ["head"], "left_semi")
    while True:
        jump_lookup = Lookup(jumps.toDF("head", "further"), ["head"])
        extended = Lookup(
            closure.table.union(
                _advance_ancestors(closure.table, jump_lookup)
            ).distinct(),
            ["member"],
        )
        if extended.rows == closure.rows:
            return closure
        closure = extended
        jumps = _advance_ancestors(
            jump_lookup.table.toDF("member", "head"), jump_lookup
        )


def roll_up_tree(
    lines: DataFrame,
    tree: DataFrame,
    amount_cols: Sequence[str],
    code_col: str = "commodity_code",
    parent_col: str = "parent_commodity_code",
    customer_col: str = "bill_to_customer_id",
) -> DataFrame:
    """Return one row per ``tree`` code with its subtree's line count, customer count and amounts.

    Lines are pre-aggregated by code and customer before the join fans them out to the ancestors.
    """
    closure = build_closure_table(tree, code_col, parent_col)
    per_customer = lines.groupBy(col(code_col).alias("member"), customer_col).agg(
        expr("count(*) AS line_count"), *sum_columns(*amount_cols)
    )
    totals = (
        closure.onto(per_customer, "inner")
        .groupBy("head")
        .agg(
            expr("sum(if(member = head, line_count, 0)) AS own_lines"),
            expr("sum(line_count) AS line_count"),
            count_distinct(customer_col).alias("customer_count"),
            *sum_columns(*amount_cols),
        )
    )
    subtree_sizes = closure.table.groupBy("head").agg(expr("count(*) AS family_size"))
    return null_safe_join(subtree_sizes, totals, ["head"]).selectExpr(
        f"head AS {name(code_col)}",
        "family_size",
        *(
            f"nvl({count}, 0) AS {count}"
            for count in ("own_lines", "line_count", "customer_count")
        ),
        *(
            f"cast(nvl({name(c)}, 0) AS {MONEY_TOTAL_TYPE}) AS {name(c)}"
            for c in amount_cols
        ),
    )


def _advance_ancestors(pairs: DataFrame, jump_lookup: Lookup) -> DataFrame:
    """Replace each pair's ``head`` with its ancestor in ``jump_lookup``, dropping unmatched pairs."""
    return jump_lookup.onto(pairs, "inner").selectExpr("member", "further AS head")
