"""Compare iterative graph algorithms with brute force on random graphs, long chains and rings."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import takewhile

import pytest

from lockweave.operators import components, lock_plan, ranking, sketches
from lockweave.operators.communities import detect_communities
from lockweave.operators.groups import find_deadlock_groups
from lockweave.operators.propagation import PropagationRule, iter_relaxation_states
from tests import brute_force
from tests.support import (
    make_alternating_node_ids,
    make_edge_df,
    frame,
    ring,
    collect_rows,
)


def chain(nodes):
    return list(zip(nodes, nodes[1:]))


EDGES = {
    *brute_force.generate_random_graphs(seed=1, edges=12),
    *chain(make_alternating_node_ids(130, "chain")),
    *ring(*make_alternating_node_ids(101, "ring")),
    *ring("Pa", "Ra"),
    ("Rring7", "Pchain60"),
    ("Pchain100", "Ra"),
    ("Pbehind", "Rring1"),
    ("Ploop", "Ploop"),
}
DISTANCES = brute_force.compute_distances(EDGES)
PROCESSES = [node for node in DISTANCES if node.startswith("P")]


@pytest.fixture(scope="module")
def edges(spark):
    return make_edge_df(spark, EDGES)


def test_connected_components(edges):
    assert set(
        collect_rows(components.connected_components(edges))
    ) == brute_force.find_connected_components(EDGES)


def test_deadlock_groups(edges):
    expected = {row for row in brute_force.groups(EDGES) if row[2] > 1}
    assert set(collect_rows(find_deadlock_groups(edges))) == expected


def test_deadlock_groups_match_brute_force_when_components_must_be_split(spark):
    random_edges = brute_force.generate_random_graphs(
        seed=2, islands=2, nodes=40, edges=70
    )
    groups = find_deadlock_groups(make_edge_df(spark, random_edges), rows_per_link=0)
    assert set(collect_rows(groups)) == {
        row for row in brute_force.groups(random_edges) if row[2] > 1
    }


def expected_root_blockers(edges):
    distances = brute_force.compute_distances(edges)
    waiter_distances = [
        reachable
        for node, reachable in distances.items()
        if node[0] == "P" and len(reachable) > 1
    ]
    distances_by_root = {
        root: [
            from_waiter[root] for from_waiter in waiter_distances if root in from_waiter
        ]
        for root, reachable in distances.items()
        if len(reachable) == 1
    }
    return {
        (root, len(lengths), max(lengths))
        for root, lengths in distances_by_root.items()
        if lengths
    }


def test_upstream_reach_is_exact_at_low_cardinality(edges):
    expected = {
        node: sum(node in DISTANCES[process] for process in PROCESSES)
        for node in DISTANCES
        if node.startswith("R")
    }
    assert dict(collect_rows(sketches.estimate_upstream_reach(edges))) == expected


def test_upstream_reach_converges_on_cycle_with_many_waiters(spark):
    links = [(f"P{n}", f"R{n % 2}") for n in range(10_000)] + ring(
        "R0", "Pa", "R1", "Pb"
    )
    estimates = dict(
        collect_rows(sketches.estimate_upstream_reach(make_edge_df(spark, links)))
    )
    assert estimates == pytest.approx({"R0": 10_002, "R1": 10_002}, rel=0.1)


def test_blocking_rank(edges):
    scores = dict(collect_rows(ranking.compute_blocking_rank(edges)))
    assert scores == pytest.approx(brute_force.compute_page_rank(EDGES), rel=1e-3)


def test_blocking_rank_when_matrix_squaring_would_cross_join_waiters_and_holders(spark):
    star_edges = [edge for n in range(60) for edge in ring("Rhub", f"P{n}")] + [
        ("P0", "Rend")
    ]
    scores = dict(
        collect_rows(ranking.compute_blocking_rank(make_edge_df(spark, star_edges)))
    )
    assert scores == pytest.approx(brute_force.compute_page_rank(star_edges), rel=1e-3)


def detect_communities_in_parallel(edge_dfs):
    """Detect communities in several graphs concurrently, since each uses only about one core."""
    with ThreadPoolExecutor() as pool:
        return list(
            pool.map(lambda df: dict(collect_rows(detect_communities(df))), edge_dfs)
        )


def assert_connected_and_modular(links, labels):
    internal_links = {(a, b) for a, b in links if labels[a] == labels[b]}
    component_rows = brute_force.find_connected_components(
        internal_links | {(node, node) for node in brute_force.get_nodes(links)}
    )
    assert labels == {node: min_node for node, min_node, _ in component_rows}
    volumes = Counter(labels[node] for link in links for node in link).values()
    expected_fraction = sum((volume / (2 * len(links))) ** 2 for volume in volumes)
    assert len(internal_links) / len(links) - expected_fraction >= 0.7


def test_communities_do_not_merge_through_shared_hub(spark):
    community_links = {
        (f"P{c}_{p}", f"R{c}_{r}")
        for c in range(30)
        for p in range(4)
        for r in range(3)
    }
    links = community_links | {(f"P{c}_0", "Rhub") for c in range(30)}
    edges_df = make_edge_df(spark, links | {("Ploop", "Ploop"), ("Rhub", "P0_0")})
    labels, repartitioned_labels = detect_communities_in_parallel(
        [edges_df, edges_df.repartition(4)]
    )
    assert_connected_and_modular(links, labels)
    assert repartitioned_labels == labels


def generate_planted_communities(
    num_communities, size, waits_per_process, mixing_probability, seed
):
    rng = random.Random(seed)

    def sample_resource(community):
        target_community = (
            community
            if rng.random() > mixing_probability
            else rng.randrange(num_communities)
        )
        return f"R{target_community}_{rng.randrange(size)}"

    waiters = (
        (community, f"P{community}_{i}")
        for community in range(num_communities)
        for i in range(size)
    )
    return {
        (process, sample_resource(community))
        for community, process in waiters
        for _ in range(waits_per_process)
    }


def test_recovers_large_communities_with_cross_community_edges(spark):
    links = generate_planted_communities(30, 100, 6, 0.16, seed=0)
    assert_connected_and_modular(
        links, dict(collect_rows(detect_communities(make_edge_df(spark, links))))
    )


@pytest.mark.slow
def test_recovers_sparse_communities(spark):
    # Code generation is worth its overhead for about 70 iterations over graphs of this size.
    codegen_session = spark.newSession()
    codegen_session.conf.set("spark.sql.codegen.wholeStage", "true")
    codegen_session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    graphs = [
        generate_planted_communities(8, 500, 3, 0.08, seed=1),
        generate_planted_communities(40, 200, 4, 0.175, seed=1),
    ]
    for links, labels in zip(
        graphs,
        detect_communities_in_parallel(
            [make_edge_df(codegen_session, links) for links in graphs]
        ),
    ):
        assert_connected_and_modular(links, labels)


def test_lock_order_violations_are_minimal_and_bounded_in_weight(spark):
    pairs = sorted(
        pair
        for pair in brute_force.generate_random_graphs(2, edges=24)
        if pair[0] != pair[1]
    )
    weights = {pair: 1 + i**2 % 7 for i, pair in enumerate(pairs)}
    dependencies = frame(
        spark, [(*pair, weights[pair]) for pair in pairs], lock_plan.DEPENDENCY_SCHEMA
    )
    plan = collect_rows(
        lock_plan.compute_lock_order(
            dependencies, lock_plan.find_feedback_arc_set(dependencies)
        )
    )
    positions = {resource: pos for resource, pos, _ in plan}
    assert sorted(positions.values()) == list(
        range(1, len(brute_force.get_nodes(pairs)) + 1)
    )

    violations = {(src, dst) for src, dst in pairs if positions[dst] < positions[src]}
    assert Counter(src for src, _ in violations) == Counter(
        {row[0]: row[2] for row in plan}
    )
    dag_distances = brute_force.compute_distances(set(pairs) - violations)
    distances = brute_force.compute_distances(pairs)
    assert violations and all(src in dag_distances[dst] for src, dst in violations)
    cycle_edge_weight = sum(
        weight for (src, dst), weight in weights.items() if src in distances[dst]
    )
    assert 2 * sum(weights[pair] for pair in violations) <= cycle_edge_weight


def test_propagation_on_chain_converges_in_logarithmic_iterations(spark):
    links = make_edge_df(spark, chain(make_alternating_node_ids(1000))).selectExpr(
        "*", "1 AS weight"
    )
    seeds = frame(spark, [("R999", 0)], "node string, value bigint")
    active_states = takewhile(
        lambda state: state.metrics["links"],
        iter_relaxation_states(links, seeds, PropagationRule()),
    )
    assert len(list(active_states)) <= 11
