"""Test the graph algorithms against linear algebra and in-memory search reference implementations."""

import math
import random
from unittest import mock

import numpy as np
import pytest

from hitmill.navigation import queries
from hitmill.operators import graphs
from tests.costs import measured


def make_graph(spark, nodes, edges):
    return graphs.Graph.of(
        spark.createDataFrame([(node,) for node in nodes], "node STRING"),
        spark.createDataFrame(edges, "node STRING, target STRING, weight DOUBLE"),
        edges_per_lane=3,
    )


def exact_page_rank(nodes, edges, damping):
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for node, target, weight in edges:
        transitions[node_index[node], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1 / len(nodes)
    damped_transitions = damping * transitions + (1 - damping) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(damped_transitions, 512)[0]))


def test_page_rank_with_hub_spider_trap_dangling_and_isolated_nodes(spark):
    spokes = [f"s{i}" for i in range(20)]
    nodes = ["hub", "trap a", "trap b", "island", *spokes]
    edges = [
        *[("hub", spoke, 1 / 20) for spoke in spokes],
        *[(spoke, "hub", 1.0) for spoke in spokes[5:]],
        *[("s0", "trap a", 1.0), ("trap a", "trap b", 1.0), ("trap b", "trap a", 1.0)],
    ]
    scores = dict(
        graphs.page_rank(make_graph(spark, nodes, edges), 0.6, 0.001).collect()
    )
    assert scores == pytest.approx(exact_page_rank(nodes, edges, 0.6), rel=0.001)


def test_page_rank_does_not_shuffle_node_names_in_every_iteration(spark):
    rng = random.Random(2)
    nodes = [rng.randbytes(1000).hex() for _ in range(100)]
    cycle_edges = [
        (node, target, 1.0) for node, target in zip(nodes, [*nodes[1:], nodes[0]])
    ]
    graph = make_graph(spark, nodes, cycle_edges)
    with measured(spark) as metrics:
        scores = dict(graphs.page_rank(graph, 0.85, 0.001).collect())
    assert scores == pytest.approx(dict.fromkeys(nodes, 0.01))
    assert 0 < metrics["shuffled_bytes"] < 6 * sum(map(len, nodes))


def test_page_importance_on_sample_tables(spark, small_tables):
    links = queries.page_transitions(spark, small_tables).collect()
    ranked_pages = queries.page_importance(spark, small_tables).collect()
    scores = {row.page: row.score for row in ranked_pages}
    edges = [(link.from_page, link.to_page, link.share) for link in links]
    assert scores == pytest.approx(
        exact_page_rank(list(scores), edges, 0.85), rel=0.001
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
    for row in ranked_pages:
        assert row.transitions_in == sum(
            link.transitions for link in links if link.to_page == row.page
        )


def test_bfs_reaches_full_depth_and_picks_smallest_parent(spark):
    chain = [f"c{i:02}" for i in range(14)]
    branches = list("zyxwv")
    edges = [
        *[("home", branch) for branch in branches],
        *[(branch, chain[0]) for branch in branches],
        *zip(chain, chain[1:]),
        *[(chain[-1], "home"), ("outside", "home")],
    ]
    graph = make_graph(
        spark, ["home", "outside", *branches, *chain], [(*edge, 1.0) for edge in edges]
    )
    assert {
        row[0]: row[1:] for row in graphs.breadth_first_search(graph, "home").collect()
    } == {
        "home": (0, None),
        "outside": (None, None),
        **{branch: (1, "home") for branch in branches},
        **{node: (2 + i, ["v", *chain][i]) for i, node in enumerate(chain)},
    }


def test_bfs_can_terminate_right_after_first_checkpoint(spark):
    chain = list("abcdefg")
    graph = make_graph(spark, chain, [(*edge, 1.0) for edge in zip(chain, chain[1:])])
    actual = graphs.breadth_first_search(graph, "a").collect()
    assert sorted(actual) == list(zip(chain, range(7), [None, *chain]))


def test_bfs_contracts_chains_and_preserves_shortest_paths(spark):
    rng = random.Random(5)
    junctions = ["home", *(f"j{i}" for i in range(6))]
    junction_pairs = [
        *zip(junctions, junctions[1:]),
        *(rng.sample(junctions, 2) for _ in range(9)),
    ]
    edges = {
        ("ring a", "ring b"),
        ("ring b", "ring c"),
        ("ring c", "ring a"),
        ("ring a", "j1"),
    }
    for chain_id, (start, end) in enumerate([*junction_pairs, ("j5", "far")]):
        length = 600 if end == "far" else rng.choice([19, 19, 39, 79])
        chain = [start, *(f"t{chain_id}-{step}" for step in range(length)), end]
        edges.update(zip(chain, chain[1:]))
    nodes = {node for edge in edges for node in edge}
    expected, frontier, depth = {}, {"home": None}, 0
    while frontier:
        expected |= {node: (depth, parent) for node, parent in frontier.items()}
        outgoing_edges = sorted(
            (src, dst) for src, dst in edges if src in frontier and dst not in expected
        )
        frontier, depth = {dst: src for src, dst in reversed(outgoing_edges)}, depth + 1

    graph = make_graph(spark, nodes, [(*edge, 1.0) for edge in edges])
    with mock.patch.object(
        graphs, "_bypass_trails", wraps=graphs._bypass_trails
    ) as bypass_spy:
        actual = {
            row[0]: row[1:]
            for row in graphs.breadth_first_search(graph, "home").collect()
        }
    assert actual == {node: expected.get(node, (None, None)) for node in nodes}
    assert bypass_spy.call_count <= 10


def test_bfs_on_bidirectional_chain_needs_logarithmic_checkpoints(spark):
    chain = [f"p{i:04}" for i in range(2000)]
    page_by_item = {f"item {page}": page for page in chain[::10]}
    edges = [
        *zip(chain, chain[1:]),
        *zip(chain[1:], chain),
        *zip(page_by_item.values(), page_by_item),
    ]
    graph = make_graph(spark, [*chain, *page_by_item], [(*edge, 1.0) for edge in edges])
    original_bypass = graphs._bypass_trails
    row_counts = []

    def count_and_bypass(remaining_df):
        row_counts.append(remaining_df.count())
        return original_bypass(remaining_df)

    with mock.patch.object(graphs, "_bypass_trails", count_and_bypass):
        actual = {
            row[0]: row[1:]
            for row in graphs.breadth_first_search(graph, chain[0]).collect()
        }
    expected = dict(zip(chain, enumerate([None, *chain])))
    assert actual == expected | {
        item: (expected[page][0] + 1, page) for item, page in page_by_item.items()
    }
    assert len(row_counts) <= math.log2(len(chain)) and max(row_counts) <= len(edges)


def test_hitting_probability_counts_only_walks_within_step_limit(spark, monkeypatch):
    monkeypatch.setattr(graphs, "STEPS_PER_CHECKPOINT", 2)
    forward_edges = [
        ("a", "b", 0.5),
        ("b", "a", 0.5),
        ("b", "goal", 0.25),
        ("goal", "a", 1.0),
    ]
    graph = make_graph(
        spark,
        ["a", "b", "goal", "lost"],
        [(dst, src, weight) for src, dst, weight in forward_edges],
    )
    actual = dict(graphs.hitting_probability(graph, "goal", 3).collect())
    assert actual == {"goal": 1, "lost": 0, "a": 0.125, "b": 0.25 + 0.25 * 0.25}


def test_forest_roots_of_chain_and_star(spark):
    parent_edges = [
        *((node, node - 1) for node in range(1, 12)),
        *((node, 50) for node in range(51, 55)),
    ]
    roots_df = graphs.find_forest_roots(
        spark.createDataFrame(parent_edges, "node BIGINT, parent BIGINT")
    )
    assert sorted(roots_df.collect()) == [
        (node, 0 if node < 50 else 50) for node, _ in parent_edges
    ]


def test_connected_components_of_long_chains(spark):
    nodes = [f"n{i}" for i in range(400)]
    random.Random(2).shuffle(nodes)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [
        edge
        for chain in chains
        for edge in [*zip(chain, chain[1:]), *zip(chain[1:], chain)]
    ]
    edges_df = spark.createDataFrame(edges, "node STRING, target STRING")
    component_by_node = dict(graphs.connected_components(edges_df).collect())
    labels_per_chain = [{component_by_node[node] for node in chain} for chain in chains]
    assert [len(labels) for labels in labels_per_chain] == [1, 1, 1] and len(
        set.union(*labels_per_chain)
    ) == 3
