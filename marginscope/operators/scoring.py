"""Score rows relative to their group.

Group statistics are aggregated and joined back rather than computed over a window, which would
shuffle an entire group to one task. Without grouping columns, the whole table is one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginscope.functions.numeric import EPSILON, zero_if_negligible
from marginscope.functions.sqltext import name
from marginscope.operators.joins import join_lookup
from marginscope.operators.quantiles import column_quantiles, percentile_points


def add_zscores(
    df: DataFrame,
    by: Sequence[str],
    scores: Mapping[str, str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Add per-group z-scores using the sample standard deviation.

    ``scores`` maps output names to source columns. Null values score 0, as do all rows in a group
    with zero variance. ``extra_aggs`` are computed in the same pass and added to the output.
    """
    stat_exprs, score_exprs = {}, {}
    for i, (score, source_col) in enumerate(scores.items()):
        value_sql = name(source_col)
        has_variance = f"max({value_sql}) - min({value_sql}) > {EPSILON}D"
        stat_exprs[f"_mean_{i}"] = f"avg({value_sql})"
        stat_exprs[f"_spread_{i}"] = (
            f"if({has_variance}, stddev_samp({value_sql}), NULL)"
        )
        score_exprs[score] = zero_if_negligible(
            f"nvl(try_divide({value_sql} - _mean_{i}, _spread_{i}), 0)"
        )
    stat_aggs = (F.expr(f"{expr} AS {alias}") for alias, expr in stat_exprs.items())
    stats_df = df.groupBy(*by).agg(*extra_aggs, *stat_aggs)
    return (
        join_lookup(df, stats_df, by, "inner")
        .withColumns(score_exprs)
        .drop(*stat_exprs)
    )


def add_composite_score(
    df: DataFrame, by: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Add ``composite_score``, defined as ``(1 + w1 * first_col) * (1 + w2 * second_col)``.

    Each weight is the other score's share of the summed standard deviations, so the score with
    higher variance cannot dominate. If both have zero variance, the result is 1.
    """
    x, y = name(first_col), name(second_col)
    stddev_df = df.groupBy(*by).agg(
        F.expr(f"stddev_samp({x}) _a"), F.expr(f"stddev_samp({y}) _b")
    )
    product_sql = (
        f"(1 + try_divide({x} * _b, _a + _b)) * (1 + try_divide({y} * _a, _a + _b))"
    )
    joined_df = join_lookup(df, stddev_df, by, "inner")
    return joined_df.withColumn(
        "composite_score", zero_if_negligible(f"nvl({product_sql}, 1)")
    ).drop("_a", "_b")


def multiplicative_score(zscore_cols: Sequence[str]) -> Column:
    """Return the product of ``1 + z`` over the given columns. Negative factors are not clipped."""
    return F.expr(" * ".join(f"(1 + {name(column)})" for column in zscore_cols))


def flag_top_percentile(
    df: DataFrame, by: Sequence[str], score: str, level: int, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where ``score`` is at or above its group's ``level``-th percentile.

    Mathematically equal scores, such as those of two symmetric accounts, can differ because of
    floating-point error. Scores within ``EPSILON`` of the cutoff are treated as ties.
    """
    cutoffs_df = column_quantiles(df, by, [score], percentile_points([level])).toDF(
        *by, "_gate"
    )
    meets_cutoff = F.expr(f"{name(score)} >= _gate - {EPSILON}D")
    return (
        join_lookup(df, cutoffs_df, by, "inner")
        .withColumn(flag_col, meets_cutoff)
        .drop("_gate")
    )


def keep_top_percentile(
    df: DataFrame, by: Sequence[str], score: str, level: int
) -> DataFrame:
    """Return only the rows flagged by :func:`flag_top_percentile`."""
    return (
        flag_top_percentile(df, by, score, level, "_marked")
        .where("_marked")
        .drop("_marked")
    )


def weighted_means(means: Mapping[str, str], weight: str) -> list[Column]:
    """Build aggregate expressions for the weighted ``means`` (output name to source column)."""
    w = name(weight)
    return [
        F.expr(
            f"try_divide(sum({name(source_col)} * double({w})), double(sum({w}))) AS {name(alias)}"
        )
        for alias, source_col in means.items()
    ]
