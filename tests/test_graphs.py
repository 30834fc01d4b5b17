"""Tests comparing hierarchy and component operators with naive traversal on long chains and cycles."""

import math
import random
from collections import Counter

import pytest
from taskfolio.operators.components import connected_components
from taskfolio.operators.hierarchy import find_cycles, find_roots, find_ancestor_paths
from tests.support import to_multiset, make_df


def _make_cyclic_graph(chain: int, seed: int = 0) -> dict[str, str | None]:
    """Build a node-to-parent mapping with a chain, a long cycle and a short cycle.

    The chain has ``chain`` nodes, and the same number of extra nodes get random parents.
    """
    rng = random.Random(seed)
    nodes = [f"E{number}" for number in rng.sample(range(10_000), 2 * chain + 43)]
    chain_nodes = nodes[:chain]
    long_cycle = nodes[chain : chain + 41]
    short_cycle = nodes[chain + 41 : chain + 43]
    parents = dict(zip(chain_nodes, [None, *chain_nodes]))
    for cycle in (long_cycle, short_cycle):
        parents.update(zip(cycle, [*cycle[1:], cycle[0]]))
    for node in nodes[len(parents) :]:
        parents[node] = rng.choice(list(parents))
    return parents


def _get_ancestor_path(parents, node) -> list[str]:
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


PARENTS = _make_cyclic_graph(chain=250)
ANCESTOR_PATHS = {node: _get_ancestor_path(PARENTS, node) for node in PARENTS}


@pytest.fixture
def links(spark):
    return make_df(spark, "node string, parent string", PARENTS.items())


def test_roots_and_depths(links):
    expected = [
        (n, path[-1], len(path) - 1)
        for n, path in ANCESTOR_PATHS.items()
        if PARENTS[path[-1]] is None
    ]
    assert to_multiset(find_roots(links)) == Counter(expected)


@pytest.mark.parametrize("depth", [5, 6, 36])
def test_finds_roots_at_iteration_boundary(spark, depth):
    chain = [(n, n - 1 if n else None) for n in range(depth + 1)]
    rootless_edges = [(-1, -2), (-2, -1), (-3, -99)]
    roots_df = find_roots(
        make_df(spark, "node int, parent int", chain + rootless_edges)
    )
    assert to_multiset(roots_df) == Counter((n, 0, n) for n in range(depth + 1))


def test_cycles_are_labeled_by_minimum_node(links):
    expected = [
        (node, min(path))
        for node, path in ANCESTOR_PATHS.items()
        if PARENTS[path[-1]] == node
    ]
    assert to_multiset(find_cycles(links)) == Counter(expected)


def test_compressed_paths_have_logarithmic_length_and_cover_all_ancestors(links):
    rows_by_node = {row.node: row for row in find_ancestor_paths(links).collect()}
    representatives = {node: row.route[0].node for node, row in rows_by_node.items()}
    node_by_position = {
        row.route[0][:2]: representatives[node] for node, row in rows_by_node.items()
    }
    for node, path in ANCESTOR_PATHS.items():
        segments = rows_by_node[node].route
        visited = [
            node_by_position[seg.line, depth]
            for seg in segments
            for depth in range(seg.depth, -1, -1)
        ]
        is_in_cycle = PARENTS[path[-1]] == node
        assert representatives[node] == (min(path) if is_in_cycle else node)
        assert visited == list(
            dict.fromkeys(representatives[ancestor] for ancestor in path)
        )
        assert rows_by_node[node].merged == is_in_cycle
        assert rows_by_node[node].endless == (PARENTS[path[-1]] is not None)
        assert len(segments) <= math.log2(len(PARENTS)) + 1


def test_connected_components_on_long_paths(spark):
    edges = [(node, parent) for node, parent in PARENTS.items() if parent] + [
        ("alone", "alone")
    ]
    roots = {
        node: min(ANCESTOR_PATHS[path[-1]]) for node, path in ANCESTOR_PATHS.items()
    }
    component_ids = {
        root: min(node for node in roots if roots[node] == root)
        for root in set(roots.values())
    }
    components_df = connected_components(make_df(spark, "a string, b string", edges))
    assert to_multiset(components_df) == Counter(
        (node, component_ids[root]) for node, root in roots.items()
    )
