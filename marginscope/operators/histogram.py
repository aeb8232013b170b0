"""Build per-group histograms whose ranges can be selectively refined.

Input rows have a ``_value`` and a ``_weight``. A range records the observed minimum and maximum
(``_low``, ``_high``), the row count (``_rows``) and the total weight (``_mass``). Every range lies
within one bin (``_cell``), so rows can be matched to their range with an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from marginscope.operators.joins import Lookup

COARSE, FINE = 64, 256
BINS_PER_SPLIT = 1024


def assign_bins(df: DataFrame, resolution: int = FINE) -> DataFrame:
    """Assign each value to a bin (``_cell``) with a relative width of about ``1 / resolution``.

    Bins preserve value order and require no statistics about the data. The scale is logarithmic,
    so the full double range spans fewer than 400,000 fine bins and realistic amounts a few
    thousand. Zero, each infinity and NaN get their own bins.
    """
    bin_index = f"rint((ln(abs(double(_value)) + 1e-6) + 14) * {resolution})"
    return df.withColumn("_cell", expr(f"signum(_value) * {bin_index}"))


def aggregate_bins(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Aggregate rows into one range per group. ``by`` must include ``_cell``."""
    measures = [
        "sum(_weight) _mass",
        "count(*) _rows",
        "min(_value) _low",
        "max(_value) _high",
    ]
    return df.groupBy(*by).agg(*map(expr, measures))


def merge(ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge ranges from :func:`aggregate_bins` by grouping on fewer columns."""
    measures = [
        "sum(_mass) _mass",
        "sum(_rows) _rows",
        "min(_low) _low",
        "max(_high) _high",
    ]
    return ranges.groupBy(*by).agg(*map(expr, measures))


def join_to_ranges(df: DataFrame, ranges: Lookup) -> DataFrame:
    """Join each row to the range containing its value, dropping unmatched rows."""
    return ranges.onto(df, "inner").where("_value BETWEEN _low AND _high")


def split(df: DataFrame, ranges: Lookup, keep: Sequence[str] = ()) -> DataFrame:
    """Split each range into equal-width subranges that inherit its ``keep`` columns.

    A range's endpoints always fall in different subranges, so repeated splitting converges to
    single-value ranges.
    """
    subrange = (
        f"floor(try_divide(_value - _low, _high - _low) * {BINS_PER_SPLIT}) AS _piece"
    )
    by = [*ranges.keys, *keep, expr("_low AS _parent"), expr(subrange)]
    return aggregate_bins(join_to_ranges(df, ranges), by).drop("_parent", "_piece")
