"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise
from unittest.mock import MagicMock

import pytest

from lakeward.frames import create_local_df
from lakeward.operators import graph
from lakeward.workspace import materialize
from tests.comparing import rows_of


def generate_random_edges(seed: int, num_nodes: int, max_edges: int) -> set:
    rng = random.Random(seed)
    return {tuple(rng.sample(range(num_nodes), 2)) for _ in range(max_edges)}


HUB_EDGES = {(node, 100) for node in range(40)} | {
    (100, node) for node in range(40, 80)
}
GRAPHS = {
    "long chain into a long ring": {*pairwise(range(400)), (399, 130)},
    "hub that forbids longer strides": HUB_EDGES | {*pairwise(range(79, 85)), (84, 82)},
    "sparse": generate_random_edges(1, 60, 75),
    "dense": generate_random_edges(2, 15, 70),
}


def make_edges_df(spark, edges):
    return materialize(create_local_df(spark, sorted(edges), "source int, target int"))


def compute_hop_distances(start: int, edges) -> dict[int, int]:
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for target in successors[node]:
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def get_nodes(edges) -> set:
    return {node for edge in edges for node in edge}


@pytest.mark.parametrize("name", GRAPHS)
def test_shortest_hops(spark, name):
    edges = GRAPHS[name]
    start_nodes_df = create_local_df(
        spark, [(node, node) for node in (0, 3, 999)], "origin int, node int"
    )
    expected = {
        (start, node, hops)
        for start in (0, 3)
        for node, hops in compute_hop_distances(start, edges).items()
        if hops
    }
    assert sorted(
        rows_of(
            graph.compute_shortest_hops(
                start_nodes_df, make_edges_df(spark, edges), ["origin"]
            )
        )
    ) == sorted(expected)


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(spark, name):
    edges = GRAPHS[name] | {(500, 501), (503, 502)}
    undirected_edges = edges | {edge[::-1] for edge in edges}
    components = {
        node: compute_hop_distances(node, undirected_edges) for node in get_nodes(edges)
    }
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert sorted(
        rows_of(graph.find_connected_components(make_edges_df(spark, edges)))
    ) == sorted(expected)


@pytest.mark.parametrize("name", GRAPHS)
def test_cyclic_components(spark, name):
    edges = GRAPHS[name]
    reachable = {node: compute_hop_distances(node, edges) for node in get_nodes(edges)}
    components = {
        node: [target for target in targets if node in reachable[target]]
        for node, targets in reachable.items()
    }
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert sorted(
        rows_of(graph.find_cyclic_components(make_edges_df(spark, edges)))
    ) == sorted(expected)


@pytest.mark.parametrize("name", GRAPHS)
def test_longest_paths(spark, name):
    edges = {(min(edge), max(edge)) for edge in GRAPHS[name]}

    @cache
    def get_depth(node: int) -> int:
        return max(
            (get_depth(source) + 1 for source, target in edges if target == node),
            default=0,
        )

    expected = [(node, get_depth(node)) for node in sorted(get_nodes(edges))]
    assert (
        sorted(rows_of(graph.compute_longest_paths(make_edges_df(spark, edges))))
        == expected
    )


def test_high_degree_hub_is_contracted_in_one_iteration(
    spark, monkeypatch, as_if_large
):
    contraction_spy = MagicMock(wraps=graph.contracted)
    monkeypatch.setattr(graph, "contracted", contraction_spy)
    components_df = graph.find_connected_components(
        make_edges_df(spark, {(node, 5000) for node in range(5000)})
    )
    assert rows_of(components_df.groupBy("label", "size").count()) == [(0, 5001, 5001)]
    assert contraction_spy.call_count == 1


def test_bfs_without_stride_growth_materializes_only_frontier(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(graph, "MAX_STRIDE_GROWTH", 0)
    monkeypatch.setattr(graph, "MAX_FRONTIERS", 2)
    materialized_counts = []
    original_materialize = graph.materialize_counting

    def materialize_spy(*args):
        df, count = original_materialize(*args)
        materialized_counts.append(df.count())
        return df, count

    monkeypatch.setattr(graph, "materialize_counting", materialize_spy)
    edges = [(0, 1), (1, 2), (2, 3), (3, 1), *((0, leaf) for leaf in range(100, 200))]
    edges_df = create_local_df(spark, edges, "source int, target int")
    hops_df = graph.compute_shortest_hops(
        create_local_df(spark, [(0,)], "node int"), edges_df
    )
    assert dict(hops_df.collect()) == {1: 1, 2: 2, 3: 3} | dict.fromkeys(
        range(100, 200), 1
    )
    assert materialized_counts == [102, 1, 1, 0]
