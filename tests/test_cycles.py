from collections import Counter

import pytest

from lockweave.operators import deadlocks
from lockweave.operators.cycles import (
    PathLimitExceededError,
    find_cycles,
    find_cycles_pruned,
)
from lockweave.operators.shortest_cycles import (
    find_nodes_on_cycles,
    find_shortest_cycles,
)
from lockweave.session import overridden
from tests import brute_force
from tests.support import (
    LARGE_INPUT_SETTINGS,
    make_alternating_node_ids,
    collect_multiset,
    make_diamond_ring,
    make_edge_df,
    frame,
    ring,
    collect_rows,
)


def collect_unique_cycles(cycles_df):
    """Assert that there are no duplicate cycles and return them as a set."""
    cycles = [nodes for (nodes,) in collect_rows(cycles_df)]
    assert len(cycles) == len(set(cycles))
    return set(cycles)


@pytest.mark.parametrize("max_len", [2, 3, 4, 7, 25])
def test_exact_search_matches_brute_force(spark, max_len):
    edges = brute_force.generate_random_graphs(seed=max_len, edges=24)
    expected = brute_force.cycles(edges, max_len)
    assert (
        collect_unique_cycles(find_cycles(make_edge_df(spark, edges), max_len))
        == expected
    )


def test_finds_isolated_cycles_of_every_length_up_to_max_len(spark):
    edges = [
        edge
        for size in range(2, 29)
        for edge in ring(*make_alternating_node_ids(size, f"{size}_"))
    ]
    cycles = collect_unique_cycles(find_cycles(make_edge_df(spark, edges), max_len=26))
    assert sorted(map(len, cycles)) == list(range(2, 27))


def test_cycles_are_directed_and_ids_sort_lexicographically(spark):
    nodes = ("P99", "R1", "P100", "R2")
    cycles_df = find_cycles(make_edge_df(spark, ring(*nodes) + ring(*nodes[::-1])))
    assert collect_rows(deadlocks.number_cycles(cycles_df)) == [
        (("P100", "R1"), 1),
        (("P100", "R2"), 2),
        (("P99", "R1"), 3),
        (("P99", "R2"), 4),
        (("P100", "R1", "P99", "R2"), 5),
        (("P100", "R2", "P99", "R1"), 6),
    ]


def test_path_count_is_linear_for_high_degree_resource(spark):
    edges = [
        edge for n in range(400) for edge in ring("Rhub", f"Pa{n}", f"Rb{n}", f"Pc{n}")
    ]
    assert (
        find_cycles(make_edge_df(spark, edges), max_paths=2 * len(edges)).count() == 400
    )


def test_exceeding_path_limit_raises_instead_of_truncating(spark):
    with pytest.raises(PathLimitExceededError, match="find_cycles_pruned"):
        find_cycles(make_edge_df(spark, make_diamond_ring(12)), max_paths=50)


def test_pruned_search_covers_all_deadlocked_nodes_with_fewer_cycles(spark):
    edges = make_diamond_ring(5)
    exact = brute_force.cycles(edges)
    pruned = collect_unique_cycles(find_cycles_pruned(make_edge_df(spark, edges)))
    assert (len(exact), len(pruned)) == (32, 6)
    assert pruned < exact
    assert set().union(*pruned) == set().union(*exact)


def test_finds_deadlocked_nodes_when_cycle_enumeration_is_intractable(spark):
    dense_edges = [
        edge for p in range(12) for r in range(12) for edge in ring(f"P{p}", f"R{r}")
    ]
    dense_edges += ring("R0", *make_alternating_node_ids(23, "far"))
    deadlocked_df = find_nodes_on_cycles(
        make_edge_df(
            spark, dense_edges + ring("R1", *make_alternating_node_ids(25, "long"))
        )
    )
    assert collect_unique_cycles(deadlocked_df) == brute_force.get_nodes(dense_edges)


def test_shortest_cycles_in_dense_component_among_many_isolated_cycles(spark):
    dense_edges = [
        edge for p in range(30) for r in range(30) for edge in ring(f"P{p}", f"R{r}")
    ]
    isolated_cycles = [
        tuple(make_alternating_node_ids(4, f"x{index}_")) for index in range(2500)
    ]
    edges_df = make_edge_df(
        spark,
        dense_edges + [edge for nodes in isolated_cycles for edge in ring(*nodes)],
    )
    expected = {node: nodes for nodes in isolated_cycles for node in nodes}
    expected |= {f"P{index}": (f"P{index}", "R0") for index in range(30)}
    expected |= {f"R{index}": ("P0", f"R{index}") for index in range(30)}
    assert dict(collect_rows(find_shortest_cycles(edges_df))) == expected


@pytest.mark.parametrize(
    ("max_len", "settings"), [(2, {}), (3, {}), (4, LARGE_INPUT_SETTINGS), (25, {})]
)
def test_shortest_cycles_match_brute_force(spark, max_len, settings):
    layers = [
        [f"Py{(offset + n) * 11 % 21}" for n in range(3)] for offset in range(0, 21, 3)
    ]
    edges = brute_force.generate_random_graphs(seed=max_len, islands=30, edges=15)
    edges |= {
        (src, dst)
        for src_layer, dst_layer in ring(*layers)
        for src in src_layer
        for dst in dst_layer
    }
    cycles = sorted(
        brute_force.cycles(edges, min(max_len, 9)), key=lambda c: (len(c), c)
    )
    expected = {node: nodes for nodes in reversed(cycles) for node in nodes}
    with overridden(spark, settings):
        assert (
            dict(
                collect_rows(find_shortest_cycles(make_edge_df(spark, edges), max_len))
            )
            == expected
        )


def test_each_group_is_searched_as_a_separate_graph(spark):
    cycle_edges = ring("P1", "R1", "P2", "R2")
    rows = [("whole", *edge) for edge in cycle_edges]
    rows += [(f"half{index % 2}", *edge) for index, edge in enumerate(cycle_edges)]
    cycles_df = find_cycles(
        frame(spark, rows, "host string, src string, dst string"), by=["host"]
    )
    assert collect_rows(cycles_df) == [("whole", ("P1", "R1", "P2", "R2"))]


def test_victim_set_breaks_every_cycle_and_is_minimal(spark):
    cycles = brute_force.cycles(
        brute_force.generate_random_graphs(seed=3, islands=30, edges=22)
    )
    cycles_df = frame(
        spark, [(nodes,) for nodes in sorted(cycles)], "nodes array<string>"
    )
    victims = collect_rows(deadlocks.choose_victims(cycles_df))
    victim_ids = {process for process, _, _ in victims}

    assert all(
        victim_ids & set(nodes)
        for nodes in cycles
        if any(node[0] == "P" for node in nodes)
    )
    for process, cycle_count, witness in victims:
        assert witness in cycles and victim_ids & set(witness) == {process}
        assert cycle_count == sum(process in nodes for nodes in cycles)
    assert collect_multiset(
        deadlocks.choose_victims(cycles_df.repartition(5))
    ) == Counter(victims)
