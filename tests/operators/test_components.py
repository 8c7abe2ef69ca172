import random
from collections import defaultdict
from itertools import pairwise

import pytest

from starmart.operators.components import SMALL_GRAPH_MAX_EDGES, connected_components
from tests.support import create_df, collect_tuples


def find_components_by_traversal(edges):
    """Return the connected components as sets of nodes, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        visited, frontier = set(), {unvisited.pop()}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        unvisited -= visited
        components.add(frozenset(visited))
    return components


@pytest.mark.parametrize("finish_edges", [10, SMALL_GRAPH_MAX_EDGES])
def test_components_match_bfs_on_path_star_and_random_graphs(spark, finish_edges):
    rng = random.Random(5)
    path_edges = list(pairwise(rng.sample(range(-300, 0), 300)))
    star_edges = [(2**63 - 1, leaf) for leaf in range(10_000, 12_000)]
    random_edges = [tuple(rng.sample(range(600), 2)) for _ in range(350)]
    edges = path_edges + star_edges + random_edges + random_edges[:20]

    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), finish_edges
    )
    members = defaultdict(list)
    for node, component in collect_tuples(labels_df):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, find_components_by_traversal(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


def test_excludes_node_with_only_a_self_loop(spark):
    assert connected_components(
        create_df(spark, "a bigint, b bigint", [(1, 1)])
    ).isEmpty()
