"""Find similar customers to use as peers in price and cost comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.columns import CUSTOMER_ID
from marginscope.operators.joins import join_lookup
from marginscope.operators.neighbours import BLOCK_SIZE, nearest_neighbours
from marginscope.sources.scratch import materialize

# Component weights of the blended similarity score. They sum to 1.
BLEND_WEIGHTS = {
    "product_mix_similarity": 0.227,
    "quantity_mix_similarity": 0.182,
    "revenue_mix_similarity": 0.182,
    "total_quantity_similarity": 0.136,
    "total_spend_similarity": 0.136,
    "order_rhythm_similarity": 0.045,
    "order_count_similarity": 0.045,
    "channel_similarity": 0.019,
    "project_type_similarity": 0.028,
}


def neighbours_by_product_mix(
    lines: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each customer's ``k`` nearest peers by cosine similarity of revenue per commodity."""
    profiles = materialize(
        _build_mix_profiles(
            _prepare_purchases(lines), "commodity_code", mix="sum(net_revenue)"
        )
    )
    hint_cols = ["is_major", "companion", "strength"]
    neighbours = nearest_neighbours(
        profiles, _explode_mix(profiles, "mix"), {"mix": 1.0}, hint_cols, k, block_size
    )
    return neighbours.drop("mix").withColumnRenamed("item", CUSTOMER_ID)


def find_similar_customers(
    lines: DataFrame, branches: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each customer's ``k`` nearest peers by :data:`BLEND_WEIGHTS`, with all nine components.

    Five components are cosine similarities: of line count, quantity and revenue per commodity, of
    line count per order channel, and of line count per branch type (a proxy for project type).
    Four compare scalars: total quantity, total spend, mean days per order, and order count.
    """
    branch_types = branches.select("price_branch_id", "price_branch_type")
    purchases = _prepare_purchases(lines).withColumn(
        "units", F.expr("greatest(order_quantity, 0)")
    )
    purchase_branches = purchases.select("item", "price_branch_id")
    with_branch_type = join_lookup(purchase_branches, branch_types, ["price_branch_id"])
    active_days = "datediff(max(invoice_date), min(invoice_date)) + 1"
    scalar_aggs = {
        "total_quantity_similarity": "sum(units)",
        "total_spend_similarity": "sum(net_revenue)",
        "order_rhythm_similarity": f"({active_days}) / count(DISTINCT ledger_id)",
        "order_count_similarity": "count(DISTINCT ledger_id)",
    }
    profiles = purchases.groupBy("item").agg(
        *(
            F.expr(f"double({expr}) AS {component}")
            for component, expr in scalar_aggs.items()
        )
    )
    for mix_profiles in (
        _build_mix_profiles(
            purchases,
            "commodity_code",
            product_mix_similarity="count(*)",
            quantity_mix_similarity="sum(units)",
            revenue_mix_similarity="sum(net_revenue)",
        ),
        _build_mix_profiles(purchases, "order_channel", channel_similarity="count(*)"),
        _build_mix_profiles(
            with_branch_type, "price_branch_type", project_type_similarity="count(*)"
        ),
    ):
        profiles = profiles.join(mix_profiles, "item")
    profiles = materialize(profiles)
    entries = _explode_mix(
        profiles, "revenue_mix_similarity", "total_spend_similarity AS spend"
    )
    neighbours = nearest_neighbours(
        profiles, entries, BLEND_WEIGHTS, ["spend"], k, block_size
    )
    return neighbours.withColumnRenamed("item", CUSTOMER_ID)


def _prepare_purchases(lines: DataFrame) -> DataFrame:
    valid_lines = lines.dropna(subset=[CUSTOMER_ID]).where(
        "net_revenue > 0 AND commodity_code != 'UNKNOWN'"
    )
    return valid_lines.withColumnRenamed(CUSTOMER_ID, "item")


def _build_mix_profiles(
    purchases: DataFrame, code_col: str, **measures: str
) -> DataFrame:
    """Build a code-to-value map per customer and measure, bounded in size by the number of codes."""
    per_code = purchases.groupBy(
        "item", F.expr(f"nvl({code_col}, 'UNKNOWN') AS code")
    ).agg(
        *(
            F.expr(f"double({measure}) AS {mix_col}")
            for mix_col, measure in measures.items()
        )
    )
    map_exprs = (
        f"map_from_entries(sort_array(collect_list(struct(code, {m})))) {m}"
        for m in measures
    )
    return per_code.groupBy("item").agg(*map(F.expr, map_exprs))


def _explode_mix(profiles: DataFrame, mix_col: str, *extra_exprs: str) -> DataFrame:
    """Return one row per customer and code, with its L2-normalized weight and the top other code.

    ``is_major`` marks codes that dominate a customer's mix. Only those rows get a ``companion``
    code to distinguish customers by; the rest are best ordered by their weight.
    """
    sorted_entries = f"sort_array(transform(map_entries({mix_col}), e -> struct(e.value, e.key)), false)"
    l2_norm = f"sqrt(aggregate(map_values({mix_col}), 0D, (total, v) -> total + v * v))"
    top_codes = f"slice({sorted_entries}.key, 1, 2)"
    summary = profiles.selectExpr(
        "*", f"{top_codes} AS leaders", f"{l2_norm} AS length"
    )
    return summary.selectExpr("*", f"explode({mix_col}) AS (code, amount)").selectExpr(
        "item",
        "code",
        "amount / length AS strength",
        "amount / length > 0.5 AS is_major",
        "if(amount / length > 0.5, get(array_remove(leaders, code), 0), NULL) AS companion",
        *extra_exprs,
    )
