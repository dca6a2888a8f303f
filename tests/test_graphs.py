"""Tests for connected components and chain roots against naive reference implementations."""

import random
from collections import defaultdict

from tests.support import frame, tuples
from wharfline.operators.graphs import find_chain_roots, connected_components


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {frozenset(nodes) for nodes in components.values() if len(nodes) > 1}


def walk_to_root(node, parents):
    for depth in range(len(parents) + 1):
        if parents.get(node) is None:
            return node, depth
        node = parents[node]
    return None, None


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges += [(1, 0), (0, 1), (5000, 5000)]

    actual = defaultdict(list)
    for node, component in tuples(
        connected_components(frame(spark, "a int, b int", edges))
    ):
        actual[component].append(node)

    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_find_chain_roots_on_deep_chain_trees_and_cycles(spark):
    rng = random.Random(4)
    parents = {n: n - 1 for n in range(1, 300)}
    parents |= {1000: None} | {n: rng.randrange(1000, n) for n in range(1001, 1100)}
    parents |= {2000: 2000, 3000: 3020} | {n: n - 1 for n in range(3001, 3060)}

    roots = find_chain_roots(frame(spark, "node int, parent int", parents.items()))

    assert sorted(tuples(roots)) == [
        (*edge, *walk_to_root(edge[0], parents)) for edge in parents.items()
    ]


def test_empty_graph_returns_empty_result(spark):
    assert connected_components(frame(spark, "a int, b int", [])).isEmpty()
    assert find_chain_roots(frame(spark, "node int, parent int", [])).isEmpty()
