"""Check the iterative graph operators against pure Python reference implementations."""

import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from firmlink.operators import traversal
from firmlink.operators.communities import detect_communities
from firmlink.operators.components import (
    connected_components,
    cyclic_components,
    constrained_components,
)
from firmlink.operators.pagerank import pagerank
from firmlink.scratch import materialize, get_shared_folder
from tests.helpers import create_df, rows, count_input_rows

ARCS_SCHEMA = "src long, dst long"


def generate_random_edges(seed, num_nodes, num_samples):
    rng = random.Random(seed)
    return sorted(
        {
            (rng.randrange(num_nodes), rng.randrange(num_nodes))
            for _ in range(num_samples)
        }
    )


def build_path_edges(start, length):
    return [(node, node + 1) for node in range(start, start + length)]


def compute_shortest_distances(edges, start):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def compute_all_pairs_distances(edges):
    return {
        node: compute_shortest_distances(edges, node)
        for node in {endpoint for edge in edges for endpoint in edge}
    }


@pytest.mark.parametrize("max_hops", [0, 2, None])
def test_bfs_finds_shortest_distances_with_cycles_and_long_chain(spark, max_hops):
    edges = build_path_edges(0, 150) + [(3, 0), (20, 60), (150, 140), (5, 5)]
    sources = create_df(
        spark, "origin string, node long", [("a", 0), ("b", 145), ("c", 999)]
    )
    expected = [
        (origin, node, hops)
        for origin, start in rows(sources)
        for node, hops in compute_shortest_distances(edges, start).items()
        if max_hops is None or hops <= max_hops
    ]
    assert rows(
        traversal.multi_source_bfs(
            sources, create_df(spark, ARCS_SCHEMA, edges), max_hops
        )
    ) == sorted(expected)


@pytest.mark.parametrize("shortcuts_per_arc", [4, 64])
def test_transitive_closure_is_independent_of_shortcut_limit(
    spark, monkeypatch, shortcuts_per_arc
):
    monkeypatch.setattr(traversal, "SHORTCUTS_PER_ARC", shortcuts_per_arc)
    edges = generate_random_edges(1, 30, 35) + build_path_edges(29, 12)
    expected = [
        (a, b, hops)
        for a, distances in compute_all_pairs_distances(edges).items()
        for b, hops in distances.items()
        if hops
    ]
    assert rows(
        traversal.transitive_closure(create_df(spark, ARCS_SCHEMA, edges))
    ) == sorted(expected)


def test_find_roots_resolves_chains_but_not_cycles_or_their_descendants(spark):
    rootless_edges = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    actual = rows(
        traversal.find_roots(
            create_df(
                spark,
                "node long, parent long",
                build_path_edges(0, 700) + rootless_edges,
            )
        )
    )
    assert actual == [(n, None, None) for n in range(-5, 0)] + [
        (n, 700, 700 - n) for n in range(700)
    ]


def test_connected_components_of_star_long_chain_and_random_edges(spark):
    edges = (
        [(1000, n) for n in range(1001, 1200)]
        + build_path_edges(2000, 300)
        + generate_random_edges(2, 200, 110)
    )
    distances = compute_all_pairs_distances(edges + [(b, a) for a, b in edges])
    expected = sorted(
        (node, min(reachable), len(reachable)) for node, reachable in distances.items()
    )
    assert rows(connected_components(create_df(spark, ARCS_SCHEMA, edges))) == expected


def test_constrained_components_respect_cannot_link_pairs(spark):
    edges = [(1, 2, 1), (2, 3, 1), (3, 4, 5), (0, 1, 1), (1, 4, 9), (7, 8, 1)]
    cannot_link = create_df(spark, ARCS_SCHEMA, [(1, 4), (0, 8), (7, 7)])
    components_df = constrained_components(
        create_df(spark, f"{ARCS_SCHEMA}, weight long", edges), cannot_link
    )
    assert dict(rows(components_df, "node", "component")) == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
        4: 2,
        7: 7,
        8: 7,
    }


def test_iteration_retains_only_final_intermediate_table(spark):
    def list_intermediate_tables():
        return set(
            Path(get_shared_folder(spark).removeprefix("file:")).glob(
                "intermediate-*/*"
            )
        )

    tables_before = list_intermediate_tables()
    traversal.find_roots(
        create_df(spark, "node long, parent long", build_path_edges(0, 30))
    )
    assert len(list_intermediate_tables() - tables_before) == 1


def test_deep_bfs_levels_do_not_rescan_visited_edges(spark):
    star = spark.range(10_000).selectExpr("0L AS src", "xxhash64(id) AS dst")
    kind_exprs = ("'company' AS src_kind", "'company' AS dst_kind")
    edges = materialize(
        star.union(create_df(spark, ARCS_SCHEMA, build_path_edges(0, 20))).selectExpr(
            "*", *kind_exprs
        )
    )
    origin = create_df(spark, "kind string, id long", [("company", 0)])

    def run_search():
        tail = traversal.shortest_path_tree(origin, edges).where("hops > 1")
        assert rows(tail, "id", "hops", "via_id") == [
            (n, n, n - 1) for n in range(2, 21)
        ]

    assert count_input_rows(spark, run_search) < 14 * edges.count()


@pytest.mark.parametrize("first_search_rows", [400, 10**6])
def test_cyclic_components_are_independent_of_pivot_count(spark, first_search_rows):
    edges_with_cycles = [
        (50, 51),
        (51, 50),
        (51, 52),
        (52, 53),
        (53, 54),
        (54, 53),
        (54, 54),
        (60, 60),
        (0, 50),
    ]
    edges = generate_random_edges(3, 16, 45) + edges_with_cycles
    distances = compute_all_pairs_distances(edges)
    scc_by_node = {
        node: [other for other in reachable if node in distances[other]]
        for node, reachable in distances.items()
    }
    expected = [
        (n, min(scc), len(scc))
        for n, scc in scc_by_node.items()
        if len(scc) > 1 or (n, n) in edges
    ]
    assert rows(
        cyclic_components(create_df(spark, ARCS_SCHEMA, edges), first_search_rows)
    ) == sorted(expected)


def test_pagerank_matches_reference_power_iteration(spark):
    nodes = range(20)
    edges = [(a, b, 1 + (a * b) % 4) for a, b in generate_random_edges(4, 16, 30)]
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node) for node in nodes
    }
    scores = [1 / 20] * 20
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = [
            sum(scores[a] * w / out_weights[a] for a, b, w in edges if b == node)
            for node in nodes
        ]
        scores = [
            0.2 / 20 + 0.8 * (contrib + dangling_mass / 20) for contrib in contributions
        ]
    result = pagerank(
        spark.range(20),
        create_df(spark, f"{ARCS_SCHEMA}, weight long", edges),
        7,
        damping=0.8,
    )
    assert [score for _, score in rows(result)] == pytest.approx(scores, rel=1e-12)


def test_planted_communities_are_recovered(spark):
    rng = random.Random(5)
    edges = [
        (a, b, 3 if a // 15 == b // 15 else 1)
        for a, b in combinations(range(60), 2)
        if rng.random() < (0.5 if a // 15 == b // 15 else 0.03)
    ]
    communities = defaultdict(list)
    for node, community in rows(
        detect_communities(create_df(spark, f"{ARCS_SCHEMA}, weight long", edges))
    ):
        communities[community].append(node)
    assert sorted(communities.values()) == [
        list(range(start, start + 15)) for start in (0, 15, 30, 45)
    ]


def test_communities_merge_until_convergence(brisk):
    # Only the path's lowest-weight node can merge with its neighbor in each iteration, so it takes 12.
    edges = [(node, node + 1, 4**node) for node in range(13)] + [(100, 101, 4**20)]
    labels = dict(
        rows(detect_communities(create_df(brisk, f"{ARCS_SCHEMA}, weight long", edges)))
    )
    assert (
        len({labels[node] for node in range(14)}) == 1
        and labels[0] != labels[100] == labels[101]
    )
