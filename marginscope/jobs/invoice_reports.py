"""Invoice reporting table definitions, published by :mod:`marginscope.jobs.reporting`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marginscope.columns import (
    COMBINATION_KEYS,
    CUSTOMER_PRODUCT_KEYS,
    INVOICE_HEADER_MAPPING,
)
from marginscope.functions.aggregates import sum_columns
from marginscope.functions.dates import (
    parse_quarter_label,
    quarter_label,
    quarter_number,
)
from marginscope.functions.labels import cohort_key
from marginscope.metrics import (
    METRICS,
    POUNDS,
    required_amounts,
    required_columns,
    is_ratio,
)
from marginscope.operators import cleaning, summaries
from marginscope.operators.benchmarks import (
    BAD_TARGET,
    GOOD_TARGET,
    GRID_LEVELS,
    Target,
    attach_benchmarks,
    benchmark_table,
    quantile_grid,
)
from marginscope.operators.breaches import (
    NO_BREACH_DEFAULTS,
    BreachSide,
    count_breaches,
    segment_breaches,
)
from marginscope.operators.channels import (
    CHANNEL,
    DominantChannelMapping,
    count_channels,
)
from marginscope.operators.codes import Codebook
from marginscope.operators.measures import add_metrics, add_unit_ratios, with_metrics
from marginscope.operators.outliers import IQR_FENCES, Fences, trim_metrics
from marginscope.operators.quantiles import Expansion, build_histogram
from marginscope.operators.reshape import metric_name_sql
from marginscope.operators.weights import add_recency_weights, recency_weight
from marginscope.sources.scratch import materialize, stage

WINDOW_MONTHS = 24

# This product type represents internal transfers rather than sales.
EXCLUDED_PRODUCT_TYPE = "Production/WIP"

# (order_type, product_type) pairs where the product is booked under the wrong order type.
MISBOOKED_PAIRS = (
    ("Dairy Foods", "Production/WIP"),
    ("Cheese", "Milk Protein Concentrate(MPC)"),
    ("Cheese", "NULL"),
    ("Cheese", "Sour Cream"),
)

DIMENSION_KEY = (*COMBINATION_KEYS, CHANNEL, "order_type", "fiscal_year")

# Invoice columns required by the cleaning steps, the dimensions and the full benchmark table.
PREPARATION_INPUTS = (*CUSTOMER_PRODUCT_KEYS, CHANNEL, "order_type", "invoice_date")
DIMENSION_INPUTS = (*DIMENSION_KEY, "invoice_date")
BENCHMARK_INPUTS = (*PREPARATION_INPUTS, "calendar_date", *required_columns(*METRICS))

_BENCHMARK_COLUMN_BY_SIDE = {
    BreachSide.BELOW: "bad_benchmark",
    BreachSide.ABOVE: "good_benchmark",
}
_DATE_RANGE_AGGS = ("min(min_date) AS min_date", "max(max_date) AS max_date")

# Keep row groups small: 1 MB of staged lines expands to over 20 MB of metric values.
_STAGED_ROW_GROUP_BYTES = 2**20


@dataclass(frozen=True)
class Grain:
    """Grouping columns for the sales table and the breach tables.

    The sales table is also grouped by ``sales_also`` and always fills null strings with
    ``UNKNOWN``. The breach tables fill them only when ``fill_nulls`` is set.
    """

    columns: Sequence[str] = COMBINATION_KEYS
    sales_also: Sequence[str] = ("order_type",)
    fill_nulls: bool = False

    def __post_init__(self) -> None:
        for columns in (self.columns, self.sales_columns):
            validate_choices("grain columns", columns, DIMENSION_KEY[:-1])

    @property
    def sales_columns(self) -> list[str]:
        """Key columns of the sales table, excluding the fiscal year."""
        return list(dict.fromkeys([*self.columns, *self.sales_also]))


def validate_choices(
    label: str, selected: Sequence[str], allowed: Sequence[str]
) -> None:
    """Raise ``ValueError`` if ``selected`` is empty, has duplicates or has names not in ``allowed``."""
    if unknown := [choice for choice in selected if choice not in allowed]:
        raise ValueError(
            f"Unknown {label} {', '.join(unknown)}; use any of {', '.join(allowed)}"
        )
    if not selected or len(set(selected)) < len(selected):
        raise ValueError(f"Give one or more {label}, each once")


@dataclass(frozen=True)
class BenchmarkMethod:
    """Configuration for computing benchmarks.

    ``quarters`` lists the quarters to weight, as labels like ``Q2'23``, and defaults to the latest
    in the data. Setting ``accuracy`` allows percentiles a relative rank error of ``1 / accuracy``.
    """

    bad: Target = BAD_TARGET
    good: Target = GOOD_TARGET
    grid: Sequence[int] = GRID_LEVELS
    fences: Fences = IQR_FENCES
    quarters: Sequence[str] | None = None
    accuracy: int | None = None

    def __post_init__(self) -> None:
        for target in (self.bad, self.good):
            target.require_on(self.grid)
        for label in self.quarters or ():
            parse_quarter_label(label)


class BenchmarkObservations(NamedTuple):
    """Weighted metric values and the initial histogram used to compute their quantile grids."""

    values: DataFrame
    cells: DataFrame

    def where(self, condition: str) -> BenchmarkObservations:
        """Filter the values and the histogram by a condition on the histogram's keys."""
        return BenchmarkObservations(
            self.values.where(condition), self.cells.where(condition)
        )

    def grid(
        self,
        by: Sequence[str],
        levels: Sequence[int] = GRID_LEVELS,
        accuracy: int | None = None,
    ) -> DataFrame:
        """Compute the quantile grid per metric and ``by`` columns, which must be histogram keys."""
        return quantile_grid(self.values, by, levels, accuracy, self.cells)


class PreparedLines:
    """Sales lines with one channel per customer and product type, plus a ``cohort`` column.

    ``counts`` aggregates the sales by channel and order type. All statistics about the prepared
    lines are derived from it, which avoids scanning the lines.
    """

    def __init__(
        self,
        sales: DataFrame,
        counts: DataFrame,
        excluded_pairs: Iterable[Sequence[str]] = (),
    ) -> None:
        filtered_sales, filtered_counts = (
            cleaning.exclude_combinations(
                df, ["order_type", "product_type"], excluded_pairs
            )
            for df in (sales, counts)
        )
        per_channel = filtered_counts.groupBy(*CUSTOMER_PRODUCT_KEYS, CHANNEL)
        self._counts = per_channel.agg(*sum_columns("record_count"))
        self._dates = filtered_counts
        self._fix = DominantChannelMapping(self._counts)
        self.lines = self._fix.apply(filtered_sales).withColumn("cohort", cohort_key())
        cohorts = self._fix.apply(filtered_counts).withColumn("cohort", cohort_key())
        self.peer_groups = cohorts.select("cohort", "order_type")
        self.cohort_sizes = cohorts.groupBy("cohort").agg(
            F.sum("record_count").alias("count")
        )

    @cached_property
    def date_range(self) -> Row:
        """``min_date`` and ``max_date`` of the lines."""
        return self._dates.selectExpr(*_DATE_RANGE_AGGS).first()

    @cached_property
    def channel_audit(self) -> Row:
        """Channel conflict counts before and after applying the dominant channel mapping."""
        return self._fix.audit(self._counts).first()


class InvoiceReports:
    """Builds the reporting tables for one set of invoice lines, reusing intermediate results.

    All tables cover the sales of the latest ``months`` months; it is an error if no line has an
    invoice date. Metrics are benchmarked independently, so selecting fewer ``metrics`` saves
    work without changing their results.
    """

    def __init__(
        self,
        lines: DataFrame,
        months: int = WINDOW_MONTHS,
        metrics: Sequence[str] = METRICS,
        grain: Grain = Grain(),
    ) -> None:
        validate_choices("metrics", metrics, METRICS)
        self.metrics, self.grain = metrics, grain
        self.latest_date = cleaning.latest_date(lines)
        self.window = cleaning.filter_trailing_months(
            lines, months, latest=self.latest_date
        )
        self.sales = cleaning.exclude_value(
            self.window, "product_type", EXCLUDED_PRODUCT_TYPE
        )

    @cached_property
    def _channel_counts(self) -> DataFrame:
        date_aggs = [
            expr(f"date({agg}(invoice_date)) AS {agg}_date") for agg in ("min", "max")
        ]
        return materialize(
            count_channels(self.sales, also=date_aggs, by=["order_type"])
        )

    @cached_property
    def prepared(self) -> PreparedLines:
        """Lines used to build the dimensions and the benchmarks."""
        return PreparedLines(self.sales, self._channel_counts, MISBOOKED_PAIRS)

    @cached_property
    def assessed(self) -> PreparedLines:
        """Lines compared against the benchmarks, including misbooked ones."""
        return PreparedLines(self.sales, self._channel_counts)

    def dimensions(self) -> DataFrame:
        """Return the distinct combinations of report filter values, with no nulls."""
        display_names = {
            column: header for header, column in INVOICE_HEADER_MAPPING.items()
        }
        return summaries.distinct_dimensions(
            self.prepared.lines, DIMENSION_KEY, display_names
        )

    def sales_metrics(self) -> DataFrame:
        """Compute medians and totals at the configured grain, by fiscal year and overall.

        Each line is shuffled once, with only its keys and amounts. Ratios and the overall rows
        are added after the shuffle.
        """
        keys = self.grain.sales_columns
        amounts = required_amounts(*self.metrics, POUNDS)
        lines = cleaning.fill_unknown(cleaning.label_flags(self.sales), columns=keys)
        lines = add_metrics(lines, amounts).select(*keys, "fiscal_year", *amounts)

        def add_ratios_and_overall_period(df: DataFrame) -> DataFrame:
            return summaries.with_overall_period(add_unit_ratios(df, self.metrics))

        stats = summaries.metric_statistics(
            lines,
            [*keys, "fiscal_year"],
            self.metrics,
            also=[*sum_columns(POUNDS), expr("count(*) AS order_frequency")],
            expansion=Expansion(keys, add_ratios_and_overall_period),
        )
        totals = [
            *(f"{metric}_sum" for metric in self.metrics if not is_ratio(metric)),
            POUNDS,
        ]
        rounded_totals = {
            total: expr(f"cast({total} AS decimal(28,0))") for total in totals
        }
        median_scales = {f"{metric}_median": 4 for metric in self.metrics}
        return cleaning.round_measures(stats, median_scales).withColumns(rounded_totals)

    def cohort_values(
        self, also: Sequence[str] = (), method: BenchmarkMethod = BenchmarkMethod()
    ) -> DataFrame:
        """Return the metric values within their cohort's IQR fences, with recency weights.

        The output has the ``also`` columns plus ``cohort``, ``order_type``, ``metric``, ``value``
        and ``weight``.
        """
        weighted = add_recency_weights(
            self._trimmed(method, also), only_quarters=method.quarters
        )
        return weighted.select(
            *also, "cohort", "order_type", "metric", "value", "weight"
        )

    def evidence(
        self, by: Sequence[str], method: BenchmarkMethod = BenchmarkMethod()
    ) -> BenchmarkObservations:
        """Return the rows of :meth:`cohort_values` and their histogram per metric and ``by``.

        The histogram is built per quarter and weighted afterwards, so the same pass also finds
        the quarters available for each metric.
        """
        return _build_observations(self._trimmed(method), by, method)

    def benchmarks(self, method: BenchmarkMethod = BenchmarkMethod()) -> DataFrame:
        """Compute the bad and good benchmarks per cohort, order type and metric.

        These three keys are used in several joins and aggregations, so they stay integer-encoded
        until the values have been aggregated.
        """
        codes = Codebook(self.prepared.peer_groups)
        values, histogram = _build_observations(
            self._trimmed(method, codes=codes), ["order_type"], method
        )
        metric_name = expr(metric_name_sql("metric", self.metrics))

        def decode(df: DataFrame) -> DataFrame:
            return codes.decode(df).withColumn("metric", metric_name)

        return benchmark_table(
            values,
            method.bad,
            method.good,
            method.grid,
            method.accuracy,
            histogram,
            decode,
        )

    def breach_counts(self, benchmarks: DataFrame, side: BreachSide) -> DataFrame:
        """Compute benchmark breach recency and frequency for ``side`` at the configured grain."""
        keys = self.grain.columns
        peer_keys = ["cohort", "order_type"]
        id_columns = list(dict.fromkeys([*keys, *peer_keys, "invoice_date"]))
        labelled = cleaning.label_flags(self.assessed.lines)
        # Cast each decimal amount to double once instead of once per ratio.
        amounts = with_metrics(labelled, id_columns, required_amounts(*self.metrics))
        lines = add_unit_ratios(amounts, self.metrics)
        lines = attach_benchmarks(
            lines, benchmarks, _BENCHMARK_COLUMN_BY_SIDE[side], peer_keys, self.metrics
        )
        if self.grain.fill_nulls:
            lines = cleaning.fill_unknown(lines, columns=keys)
        as_of = self.assessed.date_range.max_date
        return count_breaches(lines, keys, self.metrics, side, as_of=as_of)

    def _trimmed(
        self,
        method: BenchmarkMethod,
        also: Sequence[str] = (),
        codes: Codebook | None = None,
    ) -> DataFrame:
        """Return the metric values with each cohort's outliers removed.

        Ranking scans the values several times, so the few underlying amount columns are staged.
        Each partition is sorted by quarter and cohort to improve hash table locality in later
        passes. With ``codes``, cohorts, order types and metrics are integer-encoded.
        """
        id_columns = [*also, "cohort", "order_type", "quarter_number"]
        lines = self.prepared.lines.withColumns(
            {
                "quarter_label": quarter_label("calendar_date"),
                "quarter_number": quarter_number("calendar_date"),
            }
        )
        amounts = with_metrics(lines, id_columns, required_amounts(*self.metrics))
        sort_key = expr("shiftleft(bigint(nvl(quarter_number, 0)), 32) + hash(cohort)")
        sorted_amounts = amounts.sortWithinPartitions(sort_key)
        metrics_df = add_unit_ratios(
            stage(sorted_amounts, _STAGED_ROW_GROUP_BYTES), self.metrics
        )
        sizes = self.prepared.cohort_sizes
        is_encoded = codes is not None
        if is_encoded:
            metrics_df = codes.encode(metrics_df)
            sizes = codes.encode(sizes)
        return trim_metrics(
            metrics_df,
            id_columns,
            ["cohort"],
            self.metrics,
            method.fences,
            method.accuracy,
            sizes,
            is_encoded,
        )


def _build_observations(
    trimmed: DataFrame, by: Sequence[str], method: BenchmarkMethod
) -> BenchmarkObservations:
    histogram = stage(build_histogram(trimmed, ["metric", *by, "quarter_number"]))
    weight = recency_weight(histogram, only_quarters=method.quarters)
    weighted_histogram = histogram.withColumn("_mass", col("_mass") * weight)
    return BenchmarkObservations(
        trimmed.withColumn("weight", weight), weighted_histogram
    )


def build_recency_frequency_table(breach_counts: DataFrame) -> DataFrame:
    """Fill recency and frequency with 0 for metrics that have no breaches."""
    return cleaning.fill_by_suffix(breach_counts, NO_BREACH_DEFAULTS)


def build_segment_table(
    breach_counts: DataFrame,
    keys: Sequence[str] = COMBINATION_KEYS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Add each metric's segment to the breach counts, using ``NA`` if it has no breaches."""
    segments = segment_breaches(breach_counts, keys, metrics)
    return cleaning.fill_by_suffix(
        segments.drop(*(f"{m}_rf" for m in metrics)), NO_BREACH_DEFAULTS
    )


def build_scorecard(
    sales: DataFrame, bad_segments: DataFrame, good_segments: DataFrame
) -> DataFrame:
    """Return sales totals with bad and good breach and champion metric counts per combination.

    The three tables are unioned and aggregated once instead of joined. Champion metrics are stored
    as a bitmask, so rows that share a key after nulls become ``UNKNOWN`` count each metric once.
    """
    sales_totals = sales.where(col("fiscal_year") == summaries.ALL_PERIODS).select(
        *COMBINATION_KEYS, "order_frequency", "net_revenue_sum", "enterprise_profit_sum"
    )
    breaches_sql = " + ".join(f"{metric}_frequency" for metric in METRICS)
    bitmask_sql = " + ".join(
        f"if({m}_segment = 'Champions', {2**i}, 0)" for i, m in enumerate(METRICS)
    )
    unioned = sales_totals
    for side, segments in {"bad": bad_segments, "good": good_segments}.items():
        measures = [
            f"{breaches_sql} AS {side}_breaches",
            f"{bitmask_sql} AS {side}_bits",
        ]
        counts = segments.selectExpr(*COMBINATION_KEYS, *measures)
        unioned = unioned.unionByName(
            cleaning.fill_unknown(counts), allowMissingColumns=True
        )
    agg_exprs = (
        "sum(order_frequency) AS order_frequency",
        "cast(sum(net_revenue_sum) AS decimal(28,0)) AS net_revenue_sum",
        "cast(sum(enterprise_profit_sum) AS decimal(28,0)) AS enterprise_profit_sum",
        "sum(bad_breaches) AS bad_breaches",
        "sum(good_breaches) AS good_breaches",
        "bit_count(bit_or(bad_bits)) AS bad_champion_metrics",
        "bit_count(bit_or(good_bits)) AS good_champion_metrics",
    )
    return unioned.groupBy(*COMBINATION_KEYS).agg(*map(expr, agg_exprs))
