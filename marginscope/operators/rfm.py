"""Recency, frequency and monetary (RFM) measures, with quantile-based scores and segments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from marginscope.functions.sqltext import name, names
from marginscope.operators.cleaning import latest_date
from marginscope.operators.quantiles import quantiles
from marginscope.sources.scratch import materialize

BINS = 3


def rfm_measures(
    lines_df: DataFrame,
    keys: Sequence[str],
    date_col: str = "invoice_date",
    amount: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Compute ``recency``, ``frequency`` and, if ``amount`` is given, ``monetary`` per group.

    Recency is measured in days before ``as_of``, which defaults to the latest date in the input.
    Frequency counts lines with a non-null date. The aggregates are materialized because scoring
    reads them several times.
    """
    measures = [F.max(date_col).alias("recency"), count(date_col).alias("frequency")]
    if amount:
        measures.append(F.sum(amount).alias("monetary"))
    measures_df = materialize(lines_df.groupBy(*keys).agg(*measures))
    reference_date = lit(as_of or latest_date(measures_df, "recency")).cast("date")
    return measures_df.withColumn("recency", datediff(reference_date, "recency"))


def score_segments(
    measures_df: DataFrame, num_bins: int = BINS, accuracy: int | None = None
) -> DataFrame:
    """Add the cut points, ``r_score``, ``f_score``, ``rf_score`` and ``rf_segment``.

    Cut point columns have names like ``recency_cut_1``. Scoring uses cut points rather than
    ``ntile`` so that equal values always get the same score.
    """
    cuts = cut_points(measures_df, ["recency", "frequency"], num_bins, accuracy)
    cut_exprs = {
        f"{column}_cut_{position}": lit(cut).cast(measures_df.schema[column].dataType)
        for column in cuts
        for position, cut in enumerate(cuts[column], 1)
    }
    scored_df = measures_df.withColumns(cut_exprs).selectExpr(
        "*",
        f"{recency_score('recency', cuts['recency'])} AS r_score",
        f"{frequency_score('frequency', cuts['frequency'])} AS f_score",
    )
    return scored_df.selectExpr(
        "*",
        "concat(r_score, f_score) AS rf_score",
        f"{segment_name('r_score', 'f_score', num_bins)} AS rf_segment",
    )


def cut_points(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = BINS,
    accuracy: int | None = None,
) -> dict[str, list[int | None]]:
    """Compute cut points that split each integer column into ``num_bins`` equal-frequency bins.

    A column with no non-null values gets None for every cut point.
    """
    if num_bins < 2:
        raise ValueError("Scoring needs at least two bins")
    points = {
        f"cut_{position}": Fraction(position, num_bins)
        for position in range(1, num_bins)
    }
    values_df = df.selectExpr(f"posexplode(array({names(columns)})) AS (place, value)")
    quantiles_df = quantiles(values_df, ["place"], points, accuracy=accuracy)
    cuts = {
        columns[row.place]: [row[point] for point in points]
        for row in quantiles_df.collect()
    }
    return {column: cuts.get(column, [None] * len(points)) for column in columns}


def frequency_score(column: str, cuts: Sequence[int | None]) -> str:
    """Build SQL for the frequency score: 1 plus the number of cuts strictly below the value."""
    return f"(1 + {_count_cuts_below(column, cuts)})"


def recency_score(column: str, cuts: Sequence[int | None]) -> str:
    """Build SQL for the recency score, where fewer days score higher and null scores 1."""
    return f"if({name(column)} IS NULL, 1, {len(cuts) + 1} - {_count_cuts_below(column, cuts)})"


def segment_name(r_score: str, f_score: str, num_bins: int = BINS) -> str:
    """Build SQL that maps recency and frequency scores to a segment, or null if they are null."""
    top = num_bins
    middle = num_bins - 1
    low = num_bins - 2
    return f"""CASE
        WHEN {r_score} = {top} AND {f_score} = {top} THEN 'Champions'
        WHEN {r_score} >= {middle} AND {f_score} >= {middle} THEN 'Loyal Customers'
        WHEN {r_score} >= {middle} AND {f_score} = {low} THEN 'Potential Loyalist'
        WHEN {r_score} = {low} AND {f_score} >= {middle} THEN 'At Risk'
        WHEN {f_score} IS NOT NULL THEN 'Hibernating' END"""


def _count_cuts_below(column: str, cuts: Sequence[int | None]) -> str:
    comparisons = (
        f"int({name(column)} > {'NULL' if cut is None else cut})" for cut in cuts
    )
    return f"({' + '.join(comparisons)})"
