import random

import pytest

from tallyhouse.operators import ancestry
from tallyhouse.sources.tables import create_local_df
from tests.helpers import assert_same_rows


def walk_ancestors(parents, node):
    """Return (ancestor, distance) pairs, stopping at a missing or already visited parent."""
    distances = {}
    while (node := parents[node]) in parents and node not in distances:
        distances[node] = len(distances) + 1
    return distances.items()


def make_edge_case_parents():
    """Build a parent map with a long chain, a random graph with cycles and missing parents, and a self-loop."""
    rng = random.Random(3)
    chain = {n: n - 1 for n in range(150)}
    return (
        chain
        | {n: rng.randrange(200, 283) for n in range(200, 280)}
        | {300: 300, 301: 300}
    )


def test_nearest_marked_ancestors(spark):
    parents = make_edge_case_parents() | {400: 401, 401: 400, 402: 401}
    marked = {0, 140, 300, *range(200, 280, 9)}
    nodes = [
        {"node": node, "parent": parent, "is_marked": node in marked}
        for node, parent in parents.items()
    ]
    result_df = ancestry.nearest_marked_ancestors(
        create_local_df(spark, nodes, "node int, parent int, is_marked boolean")
    )
    marked_ancestors = {
        node: [pair for pair in walk_ancestors(parents, node) if pair[0] in marked]
        for node in parents
    }
    assert_same_rows(
        result_df.collect(),
        [(node, *pairs[0]) for node, pairs in marked_ancestors.items() if pairs],
    )


def test_finds_cycles_with_distance_to_smallest_node(spark):
    parents = make_edge_case_parents() | {400: 401, 401: 402, 402: 400, 399: 401}
    edges = [
        {"node": node, "ancestor": parent, "steps": 2}
        for node, parent in parents.items()
    ]
    result_df = ancestry.find_loops(
        create_local_df(spark, edges, "node int, ancestor int, steps int")
    )
    cycles = {
        node: cycle
        for node in parents
        if node in (cycle := dict(walk_ancestors(parents, node)))
    }
    assert_same_rows(
        result_df.collect(),
        [(node, min(cycle), 2 * cycle[min(cycle)]) for node, cycle in cycles.items()],
    )


@pytest.mark.parametrize(
    ("shallow_depth", "most_paths"), [(ancestry.SHALLOW_DEPTH, 15), (1000, 150)]
)
def test_paths_cover_all_ancestors_with_correct_distances(
    spark, monkeypatch, shallow_depth, most_paths
):
    monkeypatch.setattr(ancestry, "SHALLOW_DEPTH", shallow_depth)
    cyclic_parents = make_edge_case_parents() | {400: 401, 401: 402, 402: 400, 403: 401}
    parents = {
        node: None if node in dict(walk_ancestors(cyclic_parents, node)) else parent
        for node, parent in cyclic_parents.items()
    }
    edges = [
        {"node": n, "ancestor": p, "steps": 2} if p in parents else {"node": n}
        for n, p in parents.items()
    ]
    paths, entries = ancestry.ancestor_paths(
        create_local_df(spark, edges, "node int, ancestor int, steps int")
    )
    path_rows = paths.collect()
    actual = [
        (entry.node, path_row.node, entry.steps + path_row.height - entry.height)
        for entry in entries.collect()
        for path_row in path_rows
        if path_row.path == entry.path and path_row.height >= entry.height
    ]
    ancestors = {
        node: dict(walk_ancestors(parents, node)) | {node: 0} for node in parents
    }
    assert_same_rows(
        actual,
        [
            (node, ancestor, 2 * hops)
            for node in parents
            for ancestor, hops in ancestors[node].items()
        ],
    )
    assert (
        len({path_row.path for path_row in path_rows if path_row.node < 150})
        <= most_paths
    )
