"""Tests comparing the graph operators with naive Python reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support.comparing import assert_same_rows
from wardledger.operators.graphs import (
    SMALL_GRAPH_MAX_EDGES,
    find_ancestors,
    chain_ends,
    connected_components,
)

# Covers a long chain with a high fan-in node, a cycle with an incoming edge, and a self-loop.
EDGES = {
    **dict(pairwise(range(21))),
    **dict.fromkeys(range(100, 120), 10),
    **{200: 201, 201: 202, 202: 200, 203: 200},
    300: 300,
}


def path_from(node):
    path = []
    while node in EDGES and EDGES[node] not in path:
        node = EDGES[node]
        path.append(node)
    return path


@pytest.mark.parametrize("few_edges", [0, 40, SMALL_GRAPH_MAX_EDGES])
def test_connected_components_match_naive_set_merging(make, as_if_large, few_edges):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, spoke) for spoke in range(100, 150)),
        *((rng.randrange(200, 280), rng.randrange(280, 360)) for _ in range(70)),
    ]
    expected = []
    for edge in map(frozenset, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(set)
    edges_df = make.frame("a bigint, b bigint", [*edges, (999, 999)])
    for node, component in connected_components(edges_df, few_edges).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(expected)
    assert all(label in members for label, members in actual.items())


def test_chain_ends_match_sequential_traversal(make, as_if_large):
    paths = {node: path_from(node) for node in EDGES}
    expected = [
        (node, None, None) if path[-1] in EDGES else (node, path[-1], len(path))
        for node, path in paths.items()
    ]
    assert_same_rows(
        chain_ends(make.frame("node bigint, next bigint", EDGES.items())), expected
    )


def test_ancestors_match_sequential_traversal(make):
    expected = [
        (node, ancestor, depth)
        for node in EDGES
        for depth, ancestor in enumerate(path_from(node), 1)
    ]
    assert_same_rows(
        find_ancestors(make.frame("node bigint, parent bigint", EDGES.items())),
        expected,
    )
