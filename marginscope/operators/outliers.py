"""Remove outliers per metric, so that a line excluded from one metric is retained for the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marginscope.functions.sqltext import name, names
from marginscope.operators.joins import join_lookup
from marginscope.operators.quantiles import (
    QuantilePoints,
    column_quantiles,
    percentile_points,
    quantiles,
)
from marginscope.operators.reshape import metric_name_sql


@dataclass(frozen=True)
class Fences:
    """Outlier bounds that extend beyond two percentiles by ``reach`` times the range between them."""

    low: int
    high: int
    reach: float = 0.0

    @property
    def points(self) -> QuantilePoints:
        """The two percentiles that the bounds are derived from."""
        return percentile_points([self.low, self.high])

    def bounds(self, prefix: str = "") -> tuple[str, str]:
        """Return SQL for the lower and upper bounds, based on the ``<prefix><point>`` columns."""
        low, high = (name(prefix + point) for point in self.points)
        if not self.reach:
            return low, high
        margin = f"{float(self.reach)}D * ({high} - {low})"
        return f"{low} - {margin}", f"{high} + {margin}"


IQR_FENCES = Fences(25, 75, reach=1.5)
PERCENTILE_FENCES = Fences(5, 95)

_IS_WITHIN_BOUNDS = "value BETWEEN lower_bound AND upper_bound"


def trim_values(
    df: DataFrame, by: Sequence[str] = (), fences: Fences = IQR_FENCES
) -> DataFrame:
    """Filter a long-format table of ``metric`` and ``value`` to rows within their group's fences.

    Fences are inclusive and are computed per metric and ``by``. They are added as ``lower_bound``
    and ``upper_bound``. Rows with a null value are dropped.
    """
    keys = [*by, "metric"]
    lower, upper = fences.bounds()
    bounds = quantiles(df, keys, fences.points).selectExpr(
        *map(name, keys), f"{lower} AS lower_bound", f"{upper} AS upper_bound"
    )
    return join_lookup(df, bounds, keys, "inner").where(_IS_WITHIN_BOUNDS)


def trim_metrics(
    lines: DataFrame,
    id_cols: Sequence[str],
    by: Sequence[str],
    metrics: Sequence[str],
    fences: Fences = IQR_FENCES,
    accuracy: int | None = None,
    sizes: DataFrame | None = None,
    use_metric_index: bool = False,
) -> DataFrame:
    """Trim like :func:`trim_values`, for a wide table with one column per metric, keeping ``id_cols``.

    The fences are joined once per line rather than once per value, which matters when there are
    many metrics and the result is read several times. ``sizes`` optionally gives group row counts.
    With ``use_metric_index``, ``metric`` is the index into ``metrics`` instead of the name.
    """
    percentiles = column_quantiles(
        lines, by, metrics, fences.points, accuracy=accuracy, sizes=sizes
    )
    lowers, uppers = zip(*(fences.bounds(f"{metric}_") for metric in metrics))
    bounds = percentiles.selectExpr(
        *map(name, by),
        f"array({', '.join(lowers)}) _lower",
        f"array({', '.join(uppers)}) _upper",
    )
    unpivoted = join_lookup(lines, bounds, by, "inner").selectExpr(
        *map(name, id_cols),
        "_lower",
        "_upper",
        f"posexplode(array({names(metrics)})) AS (_i, value)",
    )
    return unpivoted.selectExpr(
        *map(name, id_cols),
        f"{'_i' if use_metric_index else metric_name_sql('_i', metrics)} AS metric",
        "value",
        "_lower[_i] AS lower_bound",
        "_upper[_i] AS upper_bound",
    ).where(_IS_WITHIN_BOUNDS)
