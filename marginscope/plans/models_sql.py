"""DuckDB SQL for the only closed-form model in :mod:`marginscope.plans.models`."""

FIXED_VARIABLE_COST_FIT = """
    SELECT fulfillment_warehouse, product_distance, count(*) AS line_count,
        if(count(DISTINCT x) > 1, avg(y) - avg(x) * covar_pop(x, y) / var_pop(x), NULL)
            AS fixed_cost,
        if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS cost_per_lb,
        if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y) ^ 2, NULL) AS r_squared
    FROM (SELECT *, order_qty_lbs::DOUBLE AS x, tier_2::DOUBLE AS y FROM invoice_lines)
    WHERE x > 0 AND y IS NOT NULL GROUP BY ALL"""
