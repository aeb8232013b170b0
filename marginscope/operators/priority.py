"""Prioritize the accounts to investigate for returns, tier 2 costs or cost to serve."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from marginscope.columns import ACCOUNT_KEYS
from marginscope.functions.sqltext import name, text
from marginscope.operators import scoring
from marginscope.operators.accounts import add_peer_deviations
from marginscope.operators.joins import lookup_as_literals
from marginscope.operators.quantiles import column_quantiles, percentile_points
from marginscope.sources.scratch import materialize


@dataclass(frozen=True)
class Mode:
    """The metrics for an investigation and its percentile threshold (``gate``) within a category."""

    rate: str
    cost: str
    deviations: tuple[str, ...]
    gate: int
    condition: str = "true"


MODES = {
    "return": Mode(
        rate="return_rate_pct",
        cost="cost_of_return",
        deviations=("return_rate_pct", "return_transaction_pct"),
        gate=85,
        condition="return_lines > 0 AND abs(return_rate_pct) > 0 AND abs(return_rate_pct) <= 100",
    ),
    "tier2costs": Mode("tier_2_cost_pct", "tier_2_cost", ("tier_2_cost_pct",), gate=90),
    "costtoserve": Mode(
        "cost_to_serve_pct", "cost_to_serve", ("cost_to_serve_pct",), gate=90
    ),
}

MIN_REVENUE = 1000
FINAL_CUTOFF_PERCENTILE = 30
PEER_SHARE = 0.6

CASE = (*ACCOUNT_KEYS, "net_revenue", "rate", "cost")
SCORE_COLUMNS = ("z_rate", "z_cost", "composite_score")

_CATEGORY = ("product_category",)
_IS_TYPICAL = "rate BETWEEN rate_p1 AND rate_p99 AND cost BETWEEN cost_p1 AND cost_p99"
_IS_EXTREME = "cost > cost_p99"


class Candidates(NamedTuple):
    """Accounts that can be scored, and cost outliers that would skew the scores."""

    typical: DataFrame
    extreme: DataFrame


def get_mode(mode: str) -> Mode:
    """Return the settings for ``mode``, raising ``ValueError`` if it is unknown."""
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; use one of {', '.join(MODES)}")
    return MODES[mode]


def find_candidates(
    accounts: DataFrame, modes: Sequence[str] = tuple(MODES)
) -> Candidates:
    """Split each mode's eligible accounts, adding a positive ``rate`` and ``cost``.

    Typical accounts have both within the mode's p1 to p99. Extreme accounts have a cost above p99.
    """
    with_bounds = _with_bounds(_filter_eligible(accounts, modes), ["mode"])
    extreme = with_bounds.where(_IS_EXTREME).select("mode", *CASE, "cost_p99")
    return Candidates(with_bounds.where(_IS_TYPICAL), extreme)


def score_candidates(
    typical: DataFrame,
    peer_keys: Sequence[str] = _CATEGORY,
    apart: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Add ``z_rate`` and ``z_cost`` within each ``peer_keys`` group, and their ``composite_score``.

    ``apart`` lists partition columns; each partition is scored independently. ``also`` lists
    extra peer group aggregates to add.
    """
    zscores = {"z_rate": "rate", "z_cost": "cost"}
    scored = scoring.add_zscores(typical, [*apart, *peer_keys], zscores, also)
    return scoring.add_composite_score(scored, apart, *zscores)


def select_cases(typical: DataFrame, peers: DataFrame, mode: str) -> DataFrame:
    """Return the typical accounts of one mode that pass three filters.

    The composite score must reach the category's percentile threshold; the final score, which
    multiplies in the monthly deviations from ``peers``, must not be in the bottom 30% of the
    remaining accounts; and both rate and cost must reach 60% of the category's revenue-weighted
    mean. Both inputs must include ``months``. Deviations are computed only for accounts that pass
    the first filter.
    """
    settings = get_mode(mode)
    means = {"peer_rate": "rate", "peer_cost": "cost"}
    scored = score_candidates(
        typical, also=scoring.weighted_means(means, weight="net_revenue")
    )
    top_accounts = scoring.keep_top_percentile(
        scored, _CATEGORY, "composite_score", settings.gate
    )
    top_accounts = materialize(
        add_peer_deviations(top_accounts, peers, settings.deviations)
    )

    deviations = {f"z_{rate}": f"avg_deviation_{rate}" for rate in settings.deviations}
    with_zscores = scoring.add_zscores(
        top_accounts.fillna(0.0, list(deviations.values())), _CATEGORY, deviations
    )
    final_score = scoring.multiplicative_score(["z_rate", "z_cost", *deviations])
    return (
        with_zscores.withColumn("final_score", final_score)
        .transform(
            scoring.keep_top_percentile, [], "final_score", FINAL_CUTOFF_PERCENTILE
        )
        .where(
            f"rate >= {PEER_SHARE}D * peer_rate AND cost >= {PEER_SHARE}D * peer_cost"
        )
        .select(*CASE, "composite_score", "final_score", *means)
    )


def tag_priorities(
    totals: DataFrame, peer_keys: Sequence[str] = (), min_percentile: int = 90
) -> DataFrame:
    """Add :data:`SCORE_COLUMNS` and a ``priority`` to every row of a table of ``rate`` and ``cost``.

    A row is ``High-Priority`` if its cost is above p99, or if its score reaches ``min_percentile``
    within its ``peer_keys`` group, and ``Regular`` otherwise. Only typical rows have scores.
    """
    with_bounds = _with_bounds(totals, [])
    scored = score_candidates(with_bounds.where(_IS_TYPICAL), peer_keys)
    flagged = scoring.flag_top_percentile(
        scored, peer_keys, "composite_score", min_percentile, "_leads"
    )
    combined = flagged.unionByName(
        with_bounds.where(f"NOT ({_IS_TYPICAL})"), allowMissingColumns=True
    )
    priority = f"if(_leads OR {_IS_EXTREME}, 'High-Priority', 'Regular') AS priority"
    return combined.selectExpr(*map(name, totals.columns), *SCORE_COLUMNS, priority)


def _with_bounds(eligible: DataFrame, keys: Sequence[str]) -> DataFrame:
    bounds = column_quantiles(
        eligible, keys, ["rate", "cost"], percentile_points([1, 99])
    )
    return lookup_as_literals(eligible, bounds, keys)


def _filter_eligible(accounts: DataFrame, modes: Sequence[str]) -> DataFrame:
    mode_structs = []
    for mode in modes:
        settings = get_mode(mode)
        mode_structs.append(
            f"struct({text(mode)} AS mode, abs({settings.rate}) AS rate,"
            f" double(-{settings.cost}) AS cost, {settings.condition} AS qualifies)"
        )
    revenue_eligible = accounts.where(f"net_revenue >= {MIN_REVENUE}")
    by_mode = revenue_eligible.selectExpr(
        "*", f"inline(array({', '.join(mode_structs)}))"
    )
    return by_mode.where("qualifies AND rate IS NOT NULL AND cost IS NOT NULL").drop(
        "qualifies"
    )
