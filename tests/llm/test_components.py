"""Test connected components against a set-union reference implementation."""

from __future__ import annotations

import random
from itertools import chain, pairwise

from linkloom.llm.components import find_component_roots
from tests.comparing import assert_rows
from tests.llm.corpus import find_connected_components
from tests.made_up import make_df


def test_chains_stars_and_random_edges(strained):
    rng = random.Random(1)
    edges = [
        *pairwise(range(150)),
        *pairwise(rng.sample(range(-(2**62), -(2**61)), 150)),
    ]
    edges += [(2000, leaf) for leaf in range(1000, 1200)] + [
        (7000, 7000),
        (1, 2),
        (2, 1),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    rng.shuffle(edges)
    expected = find_connected_components(chain(*edges), edges)
    actual_df = find_component_roots(
        make_df(strained, "a bigint, b bigint", edges).repartition(6)
    )
    assert_rows(
        actual_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_no_edges(spark):
    assert find_component_roots(make_df(spark, "a bigint, b bigint", [])).count() == 0
