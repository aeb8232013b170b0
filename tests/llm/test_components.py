"""Test connected components against a union-find reference implementation."""

import random

from marginscope.llm.components import connected_components
from marginscope.sources.scratch import StagingArea
from tests.comparison import assert_rows
from tests.llm.corpora import reference_components

EDGE_SCHEMA = "one long, other long"


def test_matches_union_find_on_chains_stars_cycles_and_random_edges(frame):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = list(zip(chain, chain[1:]))
    edges += [(299, leaf) for leaf in range(100, 299)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)]
    edges += [(600, 600), (601, 602), (602, 601), (601, 602)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with StagingArea() as staging:
        result = connected_components(
            frame(EDGE_SCHEMA, [*edges, (None, 7), (None, None)]), staging
        )
        assert_rows(result, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_empty_input_returns_no_rows(frame):
    with StagingArea() as staging:
        assert_rows(connected_components(frame(EDGE_SCHEMA, []), staging), [])
