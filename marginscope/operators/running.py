"""Running totals for groups too large to process in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, greatest

from marginscope.functions.sqltext import name
from marginscope.operators.joins import null_safe_join
from marginscope.session import shuffle_partitions
from marginscope.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` (output name to source column) within each group.

    ``order`` must be unique within a group, and summed columns must not contain nulls.
    Without ``keys``, the whole table is one group.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    and each partition is accumulated independently. Groups that span partitions are then combined
    with their aggregates from the preceding partitions.
    """
    maxima = maxima or {}
    aggs = {alias: F.sum(source_col) for alias, source_col in sums.items()}
    aggs |= {alias: F.max(source_col) for alias, source_col in maxima.items()}
    group_cols = list(keys) or ["_everything"]

    # Range boundaries are sampled, so materialize the partitions before relying on their IDs.
    repartitioned_df = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order
    )
    materialized_df = materialize(
        repartitioned_df.selectExpr("*", "spark_partition_id() _slice", "0 _everything")
    )

    preceding_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_totals_df = materialized_df.groupBy(*group_cols, "_slice").agg(
        *(agg.alias(alias) for alias, agg in aggs.items())
    )
    offsets_df = partition_totals_df.select(
        *group_cols,
        "_slice",
        count("*").over(preceding_window).alias("_earlier_slices"),
        *(
            F.sum(alias).over(preceding_window).alias(f"_carried_{alias}")
            for alias in sums
        ),
        *(
            F.max(alias).over(preceding_window).alias(f"_carried_{alias}")
            for alias in maxima
        ),
    )
    # Only a partition's first group can start earlier, so at most one row each is broadcast.
    offsets_df = broadcast(offsets_df.where("_earlier_slices > 0"))

    running_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = materialized_df.withColumns(
        {alias: agg.over(running_window) for alias, agg in aggs.items()}
    )
    total_exprs = {
        alias: expr(f"{name(alias)} + nvl({name(f'_carried_{alias}')}, 0)").cast(
            partial_df.schema[alias].dataType
        )
        for alias in sums
    }
    total_exprs |= {alias: greatest(alias, f"_carried_{alias}") for alias in maxima}
    joined_df = null_safe_join(partial_df, offsets_df, [*group_cols, "_slice"])
    return joined_df.withColumns(total_exprs).select(*df.columns, *aggs)
