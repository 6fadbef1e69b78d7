import random

import pytest

from tablewright.operators.graphs import (
    find_component_roots,
    compute_node_depths,
    transitive_closure,
)
from tests.support import make_df, tuples


def shortest_paths(edges):
    hops, frontier = {}, set(edges)
    distance = 1
    while frontier:
        hops.update(dict.fromkeys(frontier, distance))
        frontier = {(a, d) for a, b in frontier for c, d in edges if b == c} - set(hops)
        distance += 1
    return sorted((*pair, distance) for pair, distance in hops.items())


def longest_paths(nodes, edges):
    depth = {}
    for _ in nodes:
        for node in nodes:
            targets = [target for source, target in edges if source == node]
            if all(target in depth for target in targets):
                depth[node] = max((depth[target] + 1 for target in targets), default=0)
    return [(node, depth.get(node)) for node in nodes]


def tangle():
    rng = random.Random(3)
    dag_edges = {(node, rng.randrange(node)) for node in range(1, 50) for _ in range(2)}
    return sorted(dag_edges | {(30, 45), (45, 30), (40, 40)})


GRAPHS = {
    "no edges": [],
    "tangle": tangle(),
    "long chain": [(node + 1, node) for node in range(129)],
    "ring with a tail": [(node, (node + 1) % 8) for node in range(8)]
    + [(8, 0), (0, 9), (9, 10)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_transitive_closure_matches_breadth_first_search(spark, edges):
    closure = transitive_closure(make_df(spark, "source int, target int", edges))
    assert tuples(closure) == shortest_paths(edges)


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_node_depths_match_longest_path_to_leaf(spark, edges):
    nodes = range(130)
    depths = compute_node_depths(
        make_df(spark, "node int", [(node,) for node in nodes]),
        make_df(spark, "source int, target int", edges),
    )
    assert tuples(depths) == longest_paths(nodes, edges)


def test_shuffled_chain_and_star_form_two_connected_components(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, n) for n in range(1000, 1050)),
        (7, 7),
    ]
    roots = find_component_roots(make_df(spark, "source long, target long", edges))
    star_roots = [(node, 1000) for node in [*range(1001, 1050), 2000]]
    assert tuples(roots) == [(node, 0) for node in range(1, 200)] + star_roots
