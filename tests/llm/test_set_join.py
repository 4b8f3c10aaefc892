"""Tests that the exact set similarity join yields the same connected components as brute force."""

import random
from itertools import combinations

import pytest

from eventweir.llm import set_join
from tests.helpers import create_df, rows_of
from tests.llm.corpus import reference_connected_components


@pytest.mark.parametrize("few_holders", [0, 6, 1000])
def test_pairwise_block_and_hybrid_joins_match_brute_force(
    spark, monkeypatch, few_holders
):
    monkeypatch.setattr(set_join, "_FEW_HOLDERS", few_holders)
    monkeypatch.setattr(set_join, "_BLOCK_ELEMENTS", 5000)
    monkeypatch.setattr(set_join, "_ELEMENTS_PER_PRODUCT", 16)
    rng = random.Random(4)
    sets = [
        {*rng.sample(range(100 * (n % 3), 100 * (n % 3) + 40), rng.randint(23, 36))}
        | {*rng.sample(range(-300, 0), rng.randint(0, 5))}
        for n in range(240)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    initial_components = list(
        enumerate(reference_connected_components(len(sets), edges[::5]))
    )
    expected = reference_connected_components(len(sets), edges)
    assert (
        50
        < len(set(expected))
        < len({component for _, component in initial_components}) - 20
    )

    nodes_df = create_df(
        spark, initial_components, "node long, component long"
    ).selectExpr("*", "0 AS least_partner")
    sets_df = create_df(
        spark, list(enumerate(map(list, sets))), "node long, elements array<long>"
    )
    new_edges = rows_of(set_join.find_cross_component_edges(nodes_df, sets_df, 75))
    assert (
        reference_connected_components(len(sets), initial_components + new_edges)
        == expected
    )
