"""Iterative outlier removal using interquartile range (IQR) bounds.

Each trim shifts the quartiles, so a large outlier can mask a smaller one, and a group may need
dozens of iterations to converge. Running each as a Spark job would rescan the data every time.
Instead, all iterations for a group are simulated on a histogram of its values. If a quartile or
bound falls inside a range with multiple distinct values, the result is only an estimate; those
ranges are split and the simulation is rerun until it relies only on exact values.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from marginscope.functions.sqltext import name
from marginscope.operators import histogram
from marginscope.operators.joins import Lookup, join_lookup
from marginscope.session import sorted_range_rows
from marginscope.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = (
    "value_count bigint, kept_count bigint, rounds int, lower_bound double, upper_bound double,"
    " _vague array<double>"
)


def trim_until_stable(
    df: DataFrame, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Trim outliers from non-null ``value`` until convergence and return one row per group.

    ``value_count`` and ``kept_count`` are the row counts before and after trimming, ``rounds``
    counts the iterations that removed values, and ``lower_bound`` and ``upper_bound`` are the
    final IQR bounds.
    """
    values_df = df.where("value IS NOT NULL")
    values_df = values_df.selectExpr(
        *map(name, keys), "double(value) AS _value", "1 AS _weight"
    )
    values_df = histogram.assign_bins(values_df)
    ranges_df = _build_initial_ranges(values_df, keys)
    schema = StructType(
        [*values_df.select(*keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )

    def simulate_trimming(group: pa.Table) -> pa.Table:
        return _trim_group(list(keys), iqr_multiplier, group)

    resolved_dfs = []
    while True:
        result_df = materialize(
            ranges_df.groupBy(*keys).applyInArrow(simulate_trimming, schema)
        )
        resolved_dfs.append(result_df.where("size(_vague) = 0").drop("_vague"))
        unresolved_df = result_df.where("size(_vague) > 0")
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        split_flags_df = unresolved_df.selectExpr(
            *map(name, keys), "explode(_vague) _low", "true _marked"
        )
        ranges_df = join_lookup(
            ranges_df, unresolved_df.select(*keys), keys, "left_semi"
        )
        ranges_df = materialize(join_lookup(ranges_df, split_flags_df, [*keys, "_low"]))
        ranges_to_split = Lookup(
            ranges_df.where("_marked").drop("_marked"), [*keys, "_cell"]
        )
        unchanged_df = ranges_df.where("_marked IS NULL").drop("_marked")
        ranges_df = materialize(
            unchanged_df.unionByName(histogram.split(values_df, ranges_to_split))
        )


def _build_initial_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one range per row for groups that fit in a task, and one per bin for larger groups."""
    sizes_df = df.groupBy(*keys).agg(expr("count(*) AS _size"))
    large_groups = Lookup(
        sizes_df.where(f"_size > {sorted_range_rows(df.sparkSession)}"), keys
    )
    row_ranges_df = large_groups.onto(df, "left_anti").selectExpr(
        *map(name, keys), "_cell", "1L _mass", "1L _rows", "_value _low", "_value _high"
    )
    return row_ranges_df.unionByName(
        histogram.aggregate_bins(large_groups.onto(df, "left_semi"), [*keys, "_cell"])
    )


class _SortedRanges:
    """Rank lookups on a group's sorted ranges, tracking which ones required interpolation."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("_low")
        self.low, self.high, self.rows = (
            table[c].to_numpy() for c in ("_low", "_high", "_rows")
        )
        self.ends = np.cumsum(self.rows)
        self.size = int(self.ends[-1])
        self._guessed = np.zeros(len(self.low), dtype=bool)

    def value_at(self, rank: int) -> float:
        """Return the ``rank``-th smallest value (1-based), interpolating if necessary."""
        i = np.searchsorted(self.ends, rank)
        if not self.low[i] < self.high[i]:
            return float(self.low[i])
        self._note(i)
        fraction_above = (self.ends[i] - rank) / (self.rows[i] - 1)
        return float(self.high[i] - fraction_above * (self.high[i] - self.low[i]))

    def count_up_to(self, bound: float, inclusive: bool) -> int:
        """Count the values below ``bound``, including those equal to it if ``inclusive``."""
        side = "right" if inclusive else "left"
        i = np.searchsorted(self.high, bound, side)
        count = int(self.ends[i - 1]) if i else 0
        if np.searchsorted(self.low, bound, side) == i:
            return count
        self._note(i)
        fraction_below = (bound - self.low[i]) / (self.high[i] - self.low[i])
        return count + 1 + int(fraction_below * (self.rows[i] - 2))

    def vague(self) -> np.ndarray:
        """Return the lower bounds of the ranges that must be split to get an exact result."""
        return self.low[self._guessed & (self.low < self.high)]

    def _note(self, i: int) -> None:
        # Flag neighbouring ranges too, since refinement may shift the result into one of them.
        self._guessed[max(i - 2, 0) : i + 3] = True


def _trim_group(keys: list[str], iqr_multiplier: float, table: pa.Table) -> pa.Table:
    ranges = _SortedRanges(table)
    start, end, iterations = 0, ranges.size, 0
    while True:
        kept_count = end - start
        q1 = ranges.value_at(start + (kept_count + 3) // 4)
        q3 = ranges.value_at(start + (3 * kept_count + 3) // 4)
        lower = q1 - iqr_multiplier * (q3 - q1)
        upper = q3 + iqr_multiplier * (q3 - q1)
        inlier_span = (
            max(start, ranges.count_up_to(lower, inclusive=False)),
            min(end, ranges.count_up_to(upper, inclusive=True)),
        )
        if inlier_span == (start, end) or inlier_span[0] >= inlier_span[1]:
            break
        (start, end), iterations = inlier_span, iterations + 1

    result = {key: table[key].slice(0, 1) for key in keys}
    result |= {"value_count": [ranges.size], "kept_count": [end - start]}
    result |= {
        "rounds": np.int32([iterations]),
        "lower_bound": [lower],
        "upper_bound": [upper],
    }
    return pa.table(
        result | {"_vague": pa.array([ranges.vague()], pa.list_(pa.float64()))}
    )
