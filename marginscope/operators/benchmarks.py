"""Benchmark thresholds for bad and good metric values within a peer cohort.

Each cohort's percentile is snapped to the nearest point on the company-wide percentile grid,
so that cohorts with few lines cannot produce extreme thresholds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract

from marginscope.functions.labels import cost_format, cost_metric
from marginscope.functions.sqltext import name, names, text
from marginscope.metrics import (
    BASE_METRICS,
    COST_FORMATS,
    METRICS,
    SALES,
    base_of,
    get_cost_format,
)
from marginscope.operators.cleaning import round_measures
from marginscope.operators.joins import Lookup, join_lookup
from marginscope.operators.quantiles import percentile_points, quantiles
from marginscope.operators.reshape import label_metrics

GRID_LEVELS = tuple(range(5, 100, 5))
BENCHMARK_KEY = ("cohort", "order_type", "cost_format", "cost_metric")
BENCHMARK_SUFFIX = "_benchmark"

# Revenue in dollars measures order size, so it is not benchmarked by default.
BENCHMARKED_METRICS = tuple(metric for metric in METRICS if metric != SALES)


@dataclass(frozen=True)
class Target:
    """A benchmark's target cohort percentile, with overrides by order type."""

    level: int
    by_order_type: Mapping[str, int] = field(default_factory=dict)

    @property
    def levels(self) -> list[int]:
        """The sorted, distinct percentiles of this target, including overrides."""
        return sorted({self.level, *self.by_order_type.values()})

    def require_on(self, grid_levels: Sequence[int]) -> None:
        """Raise ``ValueError`` if any target percentile is missing from ``grid_levels``."""
        for level in self.levels:
            if level not in grid_levels:
                raise ValueError(f"Target percentile p{level} is not on the grid")

    def choose(self, template: str = "{}") -> str:
        """Return SQL that fills ``template`` with the percentile for each row's ``order_type``."""
        expr = template.format(self.level)
        for order_type, level in self.by_order_type.items():
            expr = (
                f"if(order_type = {text(order_type)}, {template.format(level)}, {expr})"
            )
        return expr


BAD_TARGET = Target(10, {"Cheese": 5})
GOOD_TARGET = Target(90, {"Cheese": 95})


def quantile_grid(
    values: DataFrame,
    by: Sequence[str] = (),
    levels: Sequence[int] = GRID_LEVELS,
    accuracy: int | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Compute the weighted percentile grid ``p5`` ... ``p95`` per metric and ``by`` columns."""
    keys = ["metric", *by]
    points = percentile_points(levels)
    return quantiles(
        values, keys, points, weight="weight", accuracy=accuracy, cells=cells
    )


def snap_to_grid(
    targets: DataFrame,
    grid: DataFrame,
    on: Sequence[str],
    target_col: str,
    levels: Sequence[int] = GRID_LEVELS,
) -> DataFrame:
    """Add the grid point nearest to ``target_col`` as ``final_percentile`` and ``final_benchmark``.

    Ties go to the lowest percentile and null grid points are ignored. Both columns are null if the
    target is null or if ``grid`` has no match on the join keys ``on``.
    """
    points = ", ".join(
        f"struct({level} AS level, p{level} AS value)" for level in levels
    )
    grid_arrays = grid.selectExpr(*map(name, on), f"array({points}) AS _steps")
    distances = f"transform(_steps, s -> struct(abs(s.value - {name(target_col)}) AS gap, s.level, s.value))"
    nearest = F.expr(f"array_min(filter({distances}, s -> s.gap IS NOT NULL))")
    return (
        join_lookup(targets, grid_arrays, on)
        .withColumn("_nearest", nearest)
        .selectExpr(
            *map(name, targets.columns),
            "concat('p', _nearest.level) AS final_percentile",
            "_nearest.value AS final_benchmark",
        )
    )


def benchmark_table(
    values: DataFrame,
    bad: Target = BAD_TARGET,
    good: Target = GOOD_TARGET,
    levels: Sequence[int] = GRID_LEVELS,
    accuracy: int | None = None,
    cells: DataFrame | None = None,
    decode: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute ``bad_benchmark`` and ``good_benchmark`` per cohort, order type and metric.

    ``values`` holds ``cohort``, ``order_type``, ``metric``, ``value`` and ``weight``. ``cells`` is
    an optional precomputed histogram of the values by metric and order type. The three keys may be
    encoded, provided ``decode`` restores them; it is applied after the weights are aggregated.

    Snapping values to the grid preserves their order, so the grid point nearest to a percentile is
    that percentile of the snapped values. Each cohort therefore needs only its weight per grid
    point, which allows map-side aggregation and avoids ranking the cohort's values.
    """
    bad.require_on(levels)
    good.require_on(levels)
    values = values.where("order_type IS NOT NULL")
    if cells is not None:
        cells = cells.where("order_type IS NOT NULL")
    grid = quantile_grid(values, ["order_type"], levels, accuracy, cells).drop(
        "total_weight"
    )
    group_keys = ["cohort", "order_type", "metric"]
    by_grid_point = join_lookup(
        values, grid, ["metric", "order_type"], "inner"
    ).groupBy(*group_keys, _nearest_grid_value("value", levels).alias("step"))
    window_prefix = f"PARTITION BY {names(group_keys)} ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_weights = decode(
        by_grid_point.agg(F.expr("sum(weight) AS weight"))
    ).selectExpr(
        "*",
        f"sum(weight) OVER ({window_prefix} CURRENT ROW) AS reached",
        f"sum(weight) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
    )
    targets = {"bad_benchmark": bad, "good_benchmark": good}
    thresholds = cumulative_weights.groupBy(*group_keys).agg(
        *(
            F.expr(
                f"min(if(reached * 100 >= total * {target.choose()}, step, NULL)) AS {column}"
            )
            for column, target in targets.items()
        )
    )
    labelled = label_metrics(thresholds).select(*BENCHMARK_KEY, *targets)
    return round_measures(labelled, dict.fromkeys(targets, 4))


def attach_benchmarks(
    lines: DataFrame,
    benchmarks: DataFrame,
    value_col: str,
    on: Sequence[str] = ("cohort",),
    metrics: Sequence[str] = BENCHMARKED_METRICS,
) -> DataFrame:
    """Insert ``<metric>_benchmark`` after each of the ``metrics`` present in ``lines``.

    The value is ``value_col`` from the benchmark row matching the join keys ``on`` and the metric's
    ``cost_metric`` and ``cost_format``, or null if unmatched. Benchmarks are pivoted first, so all
    metrics share one join. Duplicate benchmark keys are ambiguous and raise ``ValueError``.
    """
    present_metrics = [metric for metric in metrics if metric in lines.columns]
    per_key = benchmarks.groupBy(*on, "cost_metric", "cost_format").agg(
        F.expr(f"max({name(value_col)}) AS _limit"), F.expr("count(*) AS _copies")
    )
    pivot_sql = ", ".join(
        f"max(if(cost_metric = {text(base_of(metric))}"
        f" AND cost_format = {text(get_cost_format(metric))}, _limit, NULL))"
        for metric in present_metrics
    )
    pivoted = Lookup(
        per_key.groupBy(*on).agg(
            F.expr(f"array({pivot_sql}) _limits"), F.expr("max(_copies) _copies")
        ),
        on,
    )
    duplicate_key = pivoted.table.where("_copies > 1").select(*on).first()
    if duplicate_key:
        raise ValueError(
            f"The benchmark table repeats a key of {duplicate_key.asDict()}"
        )

    columns = []
    for column in lines.columns:
        columns.append(name(column))
        if column in present_metrics:
            columns.append(
                f"_limits[{present_metrics.index(column)}] AS {name(column + BENCHMARK_SUFFIX)}"
            )
    return pivoted.onto(lines).selectExpr(*columns)


def compare_benchmarks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two benchmark tables, marking each key as added, removed, same or moved."""

    def select_version(df: DataFrame, version: str) -> DataFrame:
        exprs = [
            f"bad_benchmark {version}_bad",
            f"good_benchmark {version}_good",
            f"true in_{version}",
        ]
        return df.selectExpr(*BENCHMARK_KEY, *exprs)

    change_sql = """CASE
        WHEN in_old IS NULL THEN 'added'
        WHEN in_new IS NULL THEN 'removed'
        WHEN old_bad <=> new_bad AND old_good <=> new_good THEN 'same'
        ELSE 'moved' END AS change"""
    joined = select_version(old, "old").join(
        select_version(new, "new"), list(BENCHMARK_KEY), "full"
    )
    return joined.selectExpr(
        *BENCHMARK_KEY, "old_bad", "old_good", "new_bad", "new_good", change_sql
    )


def unpack_benchmark_key(df: DataFrame, key_col: str = "benchmark_key") -> DataFrame:
    """Parse a key into ``metric``, ``cost_metric``, ``cost_format``, ``cohort`` and ``order_type``.

    Keys have the form ``<metric>_<cohort>_<order type>``. The metric is matched by longest prefix,
    and the order type follows the last underscore, so a cohort may contain underscores.
    All five columns are null for a malformed key.
    """
    known_metrics = [base + suffix for base in BASE_METRICS for suffix in COST_FORMATS]
    metric_pattern = "|".join(sorted(known_metrics, key=len, reverse=True))
    # The atomic group prevents backtracking to a shorter metric name.
    pattern = rf"(?s)\A(?>({metric_pattern})_)(.+)_([^_]+)\z"
    parts = {
        part: nullif(regexp_extract(key_col, pattern, group_index), lit(""))
        for group_index, part in enumerate(["metric", "cohort", "order_type"], 1)
    }
    labels = {"cost_metric": cost_metric(), "cost_format": cost_format()}
    return df.withColumns(parts).withColumns(labels)


def _nearest_grid_value(value_col: str, levels: Sequence[int]) -> Column:
    """Snap ``value_col`` to the nearest point of a complete, ascending grid. Ties round down."""
    grid_cols = [f"p{level}" for level in sorted(levels)]
    branches = [f"WHEN {value_col} <= {grid_cols[0]} THEN {grid_cols[0]}"]
    for low, high in pairwise(grid_cols):
        branches.append(f"WHEN {value_col} - {low} <= {high} - {value_col} THEN {low}")
    return F.expr(f"CASE {' '.join(branches)} ELSE {grid_cols[-1]} END")
