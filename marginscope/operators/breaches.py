"""Detect benchmark breaches and measure their frequency, recency and cost.

Inputs have ``<metric>`` and ``<metric>_benchmark`` columns. A null in either is not a breach.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginscope.functions.sqltext import name, text
from marginscope.metrics import PER_LB_METRICS, POUNDS, base_of
from marginscope.operators import rfm
from marginscope.operators.benchmarks import BENCHMARK_SUFFIX
from marginscope.sources.scratch import materialize

# Report defaults for metrics with no breaches, keyed by column suffix.
NO_BREACH_DEFAULTS = {"_recency": 0, "_frequency": 0, "_segment": "NA"}


class BreachSide(Enum):
    """Whether a value breaches its benchmark by being below or above it."""

    BELOW = "<"
    ABOVE = ">"

    def test(self, metric: str) -> str:
        """Return a SQL predicate for ``metric`` being strictly on this side of its benchmark."""
        return f"{name(metric)} {self.value} {name(metric + BENCHMARK_SUFFIX)}"


def list_breaches(
    lines: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    side: BreachSide = BreachSide.BELOW,
    keep_clean_lines: bool = False,
) -> DataFrame:
    """Return one row per line and breached metric.

    The output has ``id_cols``, ``cost_metric``, ``value`` and ``benchmark``. The metrics should
    share one cost format. With ``keep_clean_lines``, a line with no breaches is retained as one row
    with nulls in the three new columns.
    """
    candidates = ", ".join(
        f"if({side.test(metric)}, struct({text(base_of(metric))} AS cost_metric,"
        f" {name(metric)} AS value, {name(metric + BENCHMARK_SUFFIX)} AS benchmark), NULL)"
        for metric in metrics
    )
    generator = "inline_outer" if keep_clean_lines else "inline"
    return lines.selectExpr(
        *map(name, id_cols), f"{generator}(array_compact(array({candidates})))"
    )


def count_breaches(
    lines: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    side: BreachSide = BreachSide.BELOW,
    date_col: str = "invoice_date",
    as_of: dt.date | None = None,
) -> DataFrame:
    """Compute ``<metric>_recency`` and ``<metric>_frequency`` per group; null if never breached.

    Recency is the number of days from the last breach to ``as_of``, which defaults to the metric's
    latest breach in any group. All metrics share one aggregation, whose result is materialized.
    """
    measures = []
    for i, metric in enumerate(metrics):
        breach_date = f"if({side.test(metric)}, {name(date_col)}, NULL)"
        measures += [
            f"date(max({breach_date})) _last_{i}",
            f"count({breach_date}) _count_{i}",
        ]
    breach_stats = materialize(lines.groupBy(*keys).agg(*map(expr, measures)))

    if as_of:
        reference_dates = [as_of] * len(metrics)
    else:
        reference_dates = breach_stats.selectExpr(
            *(f"max(_last_{i})" for i in range(len(metrics)))
        ).first()
    columns = []
    for i, (metric, reference_date) in enumerate(zip(metrics, reference_dates)):
        date_sql = f"DATE'{reference_date}'" if reference_date else "NULL"
        columns.append(
            f"bigint(datediff({date_sql}, _last_{i})) AS {name(metric + '_recency')}"
        )
        columns.append(f"nullif(_count_{i}, 0) AS {name(metric + '_frequency')}")
    return breach_stats.selectExpr(*map(name, keys), *columns)


def segment_breaches(
    counts: DataFrame, keys: Sequence[str], metrics: Sequence[str], bins: int = rfm.BINS
) -> DataFrame:
    """Add ``<metric>_rf`` and ``<metric>_segment`` to the output of :func:`count_breaches`.

    The new columns precede each recency/frequency pair. Each metric is scored among the groups that
    breached it. Other groups get ``00`` and no segment.
    """
    rf_cols = {
        metric: (f"{metric}_recency", f"{metric}_frequency") for metric in metrics
    }
    cutoffs = rfm.cut_points(
        counts, [column for pair in rf_cols.values() for column in pair], bins
    )
    scores, columns = [], []
    for i, (metric, (recency, frequency)) in enumerate(rf_cols.items()):
        scores.append(f"{rfm.recency_score(recency, cutoffs[recency])} AS _r_{i}")
        scores.append(f"{rfm.frequency_score(frequency, cutoffs[frequency])} AS _f_{i}")
        columns.append(f"nvl(concat(_r_{i}, _f_{i}), '00') AS {name(metric + '_rf')}")
        segment = rfm.segment_name(f"_r_{i}", f"_f_{i}", bins)
        columns.append(f"{segment} AS {name(metric + '_segment')}")
        columns += [name(recency), name(frequency)]
    return counts.selectExpr("*", *scores).selectExpr(*map(name, keys), *columns)


def per_pound_savings(
    lines: DataFrame, keys: Sequence[str], metrics: Sequence[str] = PER_LB_METRICS
) -> DataFrame:
    """Compute dollar savings per group and ``cost_metric`` if every breach met its benchmark."""
    breaches = list_breaches(lines.where(f"{POUNDS} > 0"), [*keys, POUNDS], metrics)
    return breaches.groupBy(*keys, "cost_metric").agg(
        expr("count(*) AS breach_lines"),
        expr(f"sum({POUNDS}) AS breach_lbs"),
        expr(f"sum((benchmark - value) * double({POUNDS})) AS opportunity"),
    )
