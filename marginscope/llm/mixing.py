"""Weighted source mixing by hash-based sampling, using only DataFrame functions.

Every document has a deterministic sampling hash (``draw``). A source is repeated for a number of
full epochs, and documents whose hash is below the source's threshold are included once more. The
threshold comes from a histogram of word counts by hash, in which only the boundary bucket is
refined. Documents are never sorted, and since all budgets use the same hashes, a smaller mix is a
subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from marginscope.llm.frames import column, unique_column_name, unique_column_names
from marginscope.llm.words import word_count
from marginscope.operators.joins import null_safe_join, join_lookup
from marginscope.operators.running import running_totals
from marginscope.sources.scratch import StagingArea, stage

DRAW_BITS = 60
BUCKET_BITS = 12

_PLAN_COLUMNS = ("source", "budget", "source_size", "target", "epochs")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan returned by :func:`plan_mix`.

    ``thresholds`` has one row per source and budget: ``source``, ``budget``, ``source_size``,
    ``target``, ``epochs`` (full passes over the source) and ``threshold``.
    """

    thresholds: DataFrame
    budgets: tuple[float, ...]
    _docs: DataFrame
    _sized: DataFrame
    _source: Column
    _draw: Column

    def ledger(self, budget: float) -> DataFrame:
        """Return doc_id, source, size, source_size, target, copies and words taken per input row."""
        joined, plan = self._planned(self._sized, col("source"), budget)
        num_copies = _copies(plan, col("draw"))
        return joined.select(
            "doc_id",
            "source",
            "size",
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            num_copies.alias("copies"),
            (num_copies * col("size")).alias("taken"),
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the sampled input rows with all their columns, one row per copy in the mix."""
        joined, plan = self._planned(self._docs, self._source, budget)
        repeats = explode(array_repeat(lit(0), _copies(plan, self._draw).cast("int")))
        repeated = joined.withColumn(unique_column_name(joined, "repeat"), repeats)
        return repeated.select(*map(column, self._docs.columns))

    def _planned(
        self, df: DataFrame, source: Column, budget: float
    ) -> tuple[DataFrame, dict[str, Column]]:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for budgets {self.budgets}, not {budget}"
            )
        aliases = unique_column_names(df, self.thresholds)
        plan = self.thresholds.where(col("budget") == budget).withColumnsRenamed(
            aliases
        )
        joined = join_lookup(
            df.withColumn(aliases["source"], source), plan, [aliases["source"]]
        )
        return joined, {name: col(alias) for name, alias in aliases.items()}


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan one mix for each budget, given as a multiple of the total word count of ``docs``.

    ``weights`` has the columns ``source`` and ``weight``. Each budget is allocated by weight.
    Targets are capped at ``max_epochs`` times the source size, and any excess is redistributed to
    the other sources. A source's sampled word count is within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. A null or empty text has size 0. Rows with the same
    id all count and share a sampling hash, so they are included or excluded together; rows with a
    null id are hashed by text. Empty input produces an empty mix. Texts are never truncated, and a
    text is included if including and excluding it are equally close to the target. Other columns
    are unchanged, regardless of their names.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError("A mix needs budgets of 0 or more, and at least one epoch")
    doc_id = column(id_col)
    text = column(text_col)
    source = column(source_col)
    doc_hash = xxhash64(lit(seed), doc_id, when(doc_id.isNull(), text))
    sample_hash = shiftrightunsigned(doc_hash, 64 - DRAW_BITS)
    doc_sizes = stage(
        docs.select(
            doc_id.alias("doc_id"),
            source.alias("source"),
            word_count(text).alias("size"),
            sample_hash.alias("draw"),
        )
    )
    with StagingArea() as staging:
        sources = staging.store(_join_source_weights(doc_sizes, weights, max_epochs))
        targets = reduce(
            DataFrame.union, (_compute_targets(sources, budget) for budget in budgets)
        )
        thresholds = stage(_find_thresholds(doc_sizes, targets, staging))
    return MixPlan(thresholds, budgets, docs, doc_sizes, source, sample_hash)


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select(
        column(source_col).alias("source"), lit(1).alias("one")
    ).distinct()
    ranked = running_totals(sources, [], [asc_nulls_last("source")], {"rank": "one"})
    weight = lit([float(value) for value in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def _copies(plan: dict[str, Column], sample_hash: Column) -> Column:
    return plan["epochs"] + (sample_hash < plan["threshold"]).cast("long")


def _join_source_weights(
    doc_sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.where("weight > 0 AND NOT isnan(weight)")
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return null_safe_join(source_sizes, source_weights, ["source"]).withColumns(
        {
            "weight": coalesce("weight", lit(0.0)),
            "limit": col("source_size") * max_epochs,
        }
    )


def _compute_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Compute each source's target as full epochs plus a remainder in words (``wanted``)."""
    target = least(
        col("weight") * _solve_words_per_weight(sources, budget), col("limit")
    )
    words_sql = "CAST(round(target) AS BIGINT)"
    size_sql = "greatest(source_size, 1)"
    return sources.withColumns({"budget": lit(budget), "target": target}).selectExpr(
        *_PLAN_COLUMNS[:-1],
        f"{words_sql} DIV {size_sql} AS epochs",
        f"{words_sql} % {size_sql} AS wanted",
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit weight by raising the rate until no more sources reach their cap."""
    rate = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("limit")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = next_rate


def _find_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, staging: StagingArea
) -> DataFrame:
    """Refine each boundary by ``BUCKET_BITS`` bits per pass until its bucket has one hash value."""
    resolved = [
        targets.where("wanted = 0").select(
            *_PLAN_COLUMNS, lit(0).cast("long").alias("threshold")
        )
    ]
    boundaries = targets.where("wanted > 0").withColumn("prefix", lit(0).cast("long"))
    has_single_hash = col("lowest") == col("highest")
    include_boundary = (2 * col("wanted") >= col("words")).cast("long")
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        buckets, num_unresolved = staging.store_counting(
            _find_boundary_buckets(doc_sizes, boundaries, shift), ~has_single_hash
        )
        resolved.append(
            buckets.where(has_single_hash).select(
                *_PLAN_COLUMNS, col("lowest") + include_boundary
            )
        )
        if not num_unresolved:
            break
        boundaries = buckets.where(~has_single_hash).selectExpr(
            *_PLAN_COLUMNS, "wanted", "bucket AS prefix"
        )
    return reduce(DataFrame.union, resolved)


def _find_boundary_buckets(
    doc_sizes: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Find each boundary's sub-bucket where the cumulative word count first exceeds ``wanted``."""
    with_prefix = doc_sizes.where("size > 0").select(
        "source",
        "size",
        "draw",
        shiftright("draw", shift + BUCKET_BITS).alias("prefix"),
    )
    boundary_docs = join_lookup(with_prefix, boundaries, ["source", "prefix"], "inner")
    histogram = boundary_docs.groupBy(
        *_PLAN_COLUMNS, "wanted", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    with_remainder = histogram.withColumn(
        "wanted", col("wanted") - cumulative_words + col("words")
    )
    return with_remainder.where("wanted >= 0 AND wanted < words")
