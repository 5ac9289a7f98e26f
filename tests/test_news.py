"""Test news ingestion, relabelling and clustering. All articles are synthetic."""

import random

import pytest
from tests.support import column, create_df, to_records
from tickloom.operators.components import connected_components


def test_connected_components_of_long_chain_star_and_pairs(spark, tiny_limits):
    node_ids = random.Random(2).sample(range(2**40), 400)
    chain = node_ids[:200]
    star = node_ids[200:380]
    pairs = [node_ids[n : n + 2] for n in range(380, 400, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *pairs,
        *pairs,
    ]
    nodes_by_component = {}
    for row in to_records(
        connected_components(create_df(spark, edges, "a BIGINT, b BIGINT"))
    ):
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
