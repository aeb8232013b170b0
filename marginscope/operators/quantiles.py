"""Exact and approximate quantiles for groups of any size.

A quantile is always an observed value: the smallest one whose cumulative weight reaches the
requested fraction of its group's total weight. Probabilities are fractions compared using integer
arithmetic, so p55 of 100 values is the 55th, whereas the double 0.55 would select the 56th.

Large groups are never fully sorted. A histogram, partially aggregated before the shuffle, locates
the narrow value range containing each quantile. Ranges that still have too many rows are split
again, and only the values in the final ranges are shuffled and ranked.

Approximate quantiles stop refining once a range's weight is within the error tolerance.
``percentile_approx`` is unsuitable here: it does not support weights, and at a rank error of 1 in
10,000 each task's sketch of each group holds tens of thousands of values, which is often the
task's entire input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from marginscope.functions.sqltext import name, names
from marginscope.operators import histogram
from marginscope.operators.joins import Lookup, null_safe_join
from marginscope.session import small_group_rows, sorted_range_rows
from marginscope.sources.scratch import materialize

# Quantiles to compute, as a mapping of output name to probability (fraction of total weight).
QuantilePoints = Mapping[str, Fraction]

MEDIAN: QuantilePoints = {"median": Fraction(1, 2)}

# A rank error of at most 1 in 10,000.
FINE_ACCURACY = 10_000


class Expansion(NamedTuple):
    """A transformation that adds columns or rows, and the key columns it preserves."""

    keys: Sequence[str]
    apply: Callable[[DataFrame], DataFrame]


def percentile_points(percentiles: Iterable[int]) -> QuantilePoints:
    """Convert integer percentiles to quantile points with names like ``p25``."""
    return {f"p{percentile}": Fraction(percentile, 100) for percentile in percentiles}


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Build the initial histogram for :func:`quantiles`, giving each value a ``_mass`` of 1."""
    binned_df = _bin_values(df, keys, value_col, None, histogram.FINE)
    return histogram.aggregate_bins(binned_df, [*keys, "_cell"])


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    points: QuantilePoints,
    value_col: str = "value",
    weight: str | None = None,
    accuracy: int | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return ``keys``, ``total_weight`` and the quantiles for each group with non-null values.

    ``weight`` names a column of positive integers; a value with weight w counts as w copies.
    ``df`` is scanned about twice, so it should be cheap to recompute. Exact results need an extra
    pass for each 1000x increase in group size. Setting ``accuracy`` avoids this, with a rank error
    of at most ``total_weight / accuracy``. To skip the first pass, supply ``cells``: the output of
    :func:`build_histogram` for the same or finer-grained keys, with ``_mass`` already weighted.
    """
    _validate_arguments(keys, points)
    # Coarse bins give a smaller histogram, but with many quantiles they would cover most values.
    resolution = (
        histogram.COARSE if len(points) <= 2 and cells is None else histogram.FINE
    )
    binned_df = _bin_values(df, keys, value_col, weight, resolution)
    bin_keys = [*keys, "_cell"]
    cells = (
        histogram.aggregate_bins(binned_df, bin_keys)
        if cells is None
        else histogram.merge(cells, bin_keys)
    )
    # The lower bound of a resolved range is the quantile, regardless of the range's row count.
    is_resolved = "_low = _high" + (
        f" OR _mass <= total_weight DIV {accuracy}" if accuracy else ""
    )
    ranges = _refine_quantile_ranges(binned_df, cells, keys, points, is_resolved)

    common_cols = [*map(name, keys), "_below", "total_weight"]
    resolved_df = ranges.table.where(is_resolved).selectExpr(
        *common_cols, "_low", "_mass"
    )
    unresolved_df = histogram.join_to_ranges(binned_df, ranges).where(
        f"NOT ({is_resolved})"
    )
    candidates_df = resolved_df.union(
        unresolved_df.selectExpr(*common_cols, "_value", "_weight")
    )
    quantile_exprs = (
        f"min(if(_holds[{i}], _low, NULL)) AS {name(point)}"
        for i, point in enumerate(points)
    )
    matched_df = _select_quantile_ranges(candidates_df, [*keys, "_below"], points)
    return matched_df.groupBy(*keys, "total_weight").agg(*map(expr, quantile_exprs))


def column_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    points: QuantilePoints,
    extra_aggs: Sequence[Column] = (),
    accuracy: int | None = None,
    sizes: DataFrame | None = None,
    expansion: Expansion | None = None,
) -> DataFrame:
    """Return one row per group with ``keys``, ``extra_aggs`` and ``<column>_<point>`` quantiles.

    Intended for wide tables with many groups; all ``columns`` must have the same type. Without
    ``keys``, all rows form one group. If ``accuracy`` is set, every group uses :func:`quantiles`.
    Otherwise, small groups are sorted in memory, which gives the same exact results and reuses
    the shuffle that computes ``extra_aggs``.

    Pass ``sizes`` (group keys and ``count``) to avoid recomputing group sizes. ``expansion`` is
    applied before aggregation; for small groups it is deferred until after the shuffle.
    """
    preserved_keys, expand = expansion or Expansion(keys, lambda input_df: input_df)
    if not keys:
        keyed_df = df.withColumn("_whole", lit(0))
        global_expansion = Expansion([], expand)
        global_df = column_quantiles(
            keyed_df,
            ["_whole"],
            columns,
            points,
            extra_aggs,
            accuracy,
            None,
            global_expansion,
        )
        return global_df.drop("_whole")
    _validate_arguments(keys, points)

    def aggregate_small_groups(input_df: DataFrame) -> DataFrame:
        # Map-side collect_list would not reduce the shuffle size, so shuffle the raw rows.
        partitioned_df = (
            input_df.repartition(*preserved_keys) if preserved_keys else input_df
        )
        return _small_group_quantiles(
            expand(partitioned_df), keys, columns, points, extra_aggs
        )

    def aggregate_large_groups(
        filter_groups: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        expanded_df = _with_key_hash(expand(filter_groups(df)), keys)
        group_source_df = (
            expanded_df
            if extra_aggs or sizes is None
            else _with_key_hash(filter_groups(sizes), keys)
        )
        return _large_group_quantiles(
            expanded_df, group_source_df, keys, columns, points, extra_aggs, accuracy
        )

    if accuracy or (
        not preserved_keys and df.count() > small_group_rows(df.sparkSession)
    ):
        return aggregate_large_groups(lambda input_df: input_df)
    if not preserved_keys:
        return aggregate_small_groups(df)
    # Count by key hash to keep the shuffled rows narrow. A hash collision can only overestimate
    # a group's size, which affects performance but not correctness.
    hashed_df = _with_key_hash(df, preserved_keys)
    counts_df = (
        hashed_df.groupBy("_hash").count()
        if sizes is None
        else _with_key_hash(sizes, preserved_keys)
    )
    large_groups = _find_large_groups(counts_df)
    if large_groups is None:
        return aggregate_small_groups(df)
    large_result_df = aggregate_large_groups(
        lambda input_df: large_groups.onto(
            _with_key_hash(input_df, preserved_keys), "left_semi"
        )
    )
    return aggregate_small_groups(
        large_groups.onto(hashed_df, "left_anti")
    ).unionByName(large_result_df)


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_hash", expr(f"xxhash64({names(keys)})"))


def _find_large_groups(counts_df: DataFrame) -> Lookup | None:
    large_df = (
        counts_df.where(f"count > {small_group_rows(counts_df.sparkSession)}")
        .select("_hash")
        .cache()
    )
    try:
        return None if large_df.isEmpty() else Lookup(large_df, ["_hash"])
    finally:
        large_df.unpersist()


def _bin_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None,
    resolution: int,
) -> DataFrame:
    values_df = df.where(f"{name(value_col)} IS NOT NULL").selectExpr(
        *map(name, keys),
        f"{name(value_col)} AS _value",
        f"{name(weight) if weight else 1} AS _weight",
    )
    return histogram.assign_bins(values_df, resolution)


def _validate_arguments(keys: Sequence[str], points: QuantilePoints) -> None:
    if not keys:
        raise ValueError("Quantiles need at least one key column")
    if not all(0 < prob <= 1 for prob in points.values()):
        raise ValueError("A quantile's share must be above 0 and at most 1")


def _small_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    points: QuantilePoints,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    array_aggs, quantile_exprs = {}, {}
    for column in columns:
        sorted_col = f"_ordered_{len(array_aggs)}"
        array_aggs[sorted_col] = expr(
            f"sort_array(collect_list({name(column)})) AS {sorted_col}"
        )
        for point, prob in points.items():
            index = (
                f"(size({sorted_col}) * {prob.numerator}L - 1) DIV {prob.denominator}"
            )
            quantile_exprs[f"{column}_{point}"] = expr(
                f"get({sorted_col}, int({index}))"
            )
    return (
        df.groupBy(*keys)
        .agg(*extra_aggs, *array_aggs.values())
        .withColumns(quantile_exprs)
        .drop(*array_aggs)
    )


def _large_group_quantiles(
    df: DataFrame,
    group_source_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    points: QuantilePoints,
    extra_aggs: Sequence[Column],
    accuracy: int | None,
) -> DataFrame:
    """Compute histogram-based quantiles for large groups.

    ``group_source_df`` must contain every group and is the input to ``extra_aggs``.
    """
    group_cols = [*keys, "_hash"]
    aggregated_df = (
        group_source_df.groupBy(*group_cols).agg(*extra_aggs)
        if extra_aggs
        else group_source_df.select(*group_cols).distinct()
    )
    groups_df = materialize(aggregated_df)
    # Every pass groups all values by key, so use the hash as a surrogate for long string keys
    # unless these groups have a hash collision.
    join_keys = (
        ["_hash"]
        if groups_df.groupBy("_hash").count().where("count > 1").isEmpty()
        else list(keys)
    )
    values_df = df.selectExpr(
        *map(name, join_keys), f"posexplode(array({names(columns)})) AS (_at, value)"
    )
    quantile_exprs = (
        f"max(if(_at = {i}, {name(point)}, NULL)) AS {name(f'{column}_{point}')}"
        for i, column in enumerate(columns)
        for point in points
    )
    quantiles_df = quantiles(values_df, [*join_keys, "_at"], points, accuracy=accuracy)
    return null_safe_join(
        groups_df,
        quantiles_df.groupBy(*join_keys).agg(*map(expr, quantile_exprs)),
        join_keys,
    ).drop("_hash")


def _refine_quantile_ranges(
    binned_df: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    points: QuantilePoints,
    is_resolved: str,
) -> Lookup:
    """Split the quantile ranges until each is resolved or small enough to sort in one task.

    ``_below`` is the cumulative weight of the group's values below a range.
    """
    bin_keys = [*keys, "_cell"]
    total_weight_sql = f"sum(_mass) OVER ({_window_frame_sql(keys)} AND UNBOUNDED FOLLOWING) AS total_weight"
    subranges_df = cells.selectExpr("*", "0L AS _below", total_weight_sql)
    ranges = Lookup(
        _select_quantile_ranges(subranges_df, keys, points).drop("_holds"), bin_keys
    )

    needs_split = (
        f"NOT ({is_resolved}) AND _rows > {sorted_range_rows(binned_df.sparkSession)}"
    )
    while not ranges.table.where(needs_split).isEmpty():
        subranges_df = histogram.split(
            binned_df, ranges, keep=["_below", "total_weight"]
        )
        ranges = Lookup(
            _select_quantile_ranges(subranges_df, [*keys, "_below"], points).drop(
                "_holds"
            ),
            bin_keys,
        )
    return ranges


def _select_quantile_ranges(
    subranges_df: DataFrame, parent_keys: Sequence[str], points: QuantilePoints
) -> DataFrame:
    """Select the subranges that contain a quantile, within each group of ``parent_keys``.

    ``_holds`` flags which quantiles a subrange contains. Probabilities are scaled to a common
    denominator so that each is an integer. A subrange contains a quantile if that integer falls
    within its cumulative weight interval on the same scale.
    """
    scale = math.lcm(*(prob.denominator for prob in points.values()))
    targets_sql = ", ".join(str(prob * scale) for prob in points.values())
    start_sql, end_sql = (
        f"({w}) * {scale} DIV total_weight" for w in ("_below", "_below + _mass")
    )
    weight_below_sql = f"_below + sum(_mass) OVER ({_window_frame_sql(parent_keys)} AND CURRENT ROW) - _mass"
    contains_sql = f"transform(array({targets_sql}), tick -> {start_sql} < tick AND tick <= {end_sql})"
    flagged_df = subranges_df.withColumn("_below", expr(weight_below_sql)).withColumn(
        "_holds", expr(contains_sql)
    )
    return flagged_df.where(f"{start_sql} < {end_sql} AND array_contains(_holds, true)")


def _window_frame_sql(keys: Sequence[str]) -> str:
    return f"PARTITION BY {names(keys)} ORDER BY _low ROWS BETWEEN UNBOUNDED PRECEDING"
