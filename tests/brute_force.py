"""Brute-force reference implementations of the graph algorithms, used to verify Spark results."""

import random
from collections import defaultdict

import numpy as np


def generate_random_graphs(seed, islands=12, nodes=9, edges=16):
    """Return the edges of disjoint random graphs with self-loops, odd cycles and mixed ID prefixes."""
    rng = random.Random(seed)
    edge_set = set()
    for graph_id in range(islands):
        node_ids = [
            f"{rng.choice('PPRRx')}{graph_id}_{index}" for index in range(nodes)
        ]
        edge_set.update(tuple(rng.choices(node_ids, k=2)) for _ in range(edges))
    return edge_set


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
    return adjacency


def get_nodes(edges):
    return {node for edge in edges for node in edge}


def paths(edges, max_nodes):
    adjacency = build_adjacency(edges)
    frontier = [(node,) for node in get_nodes(edges)]
    for _ in range(max_nodes - 1):
        frontier = [
            (*path, node)
            for path in frontier
            for node in adjacency[path[-1]]
            if node not in path
        ]
        yield from frontier


def cycles(edges, max_len=25):
    edges = set(edges)
    return {
        p for p in paths(edges, max_len) if p[0] == min(p) and (p[-1], p[0]) in edges
    }


def compute_distances(edges):
    """Return the shortest-path distance from each node to every node reachable from it."""
    adjacency, result = build_adjacency(edges), {}
    for start in get_nodes(edges):
        distances, queue = {start: 0}, [start]
        for node in queue:
            for successor in adjacency[node] - distances.keys():
                distances[successor] = distances[node] + 1
                queue.append(successor)
        result[start] = distances
    return result


def groups(edges):
    """Return ``(node, smallest member, size)`` for each node's strongly connected component."""
    reachable = compute_distances(edges)
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return {(node, min(members), len(members)) for node, members in components.items()}


def find_connected_components(edges):
    return groups({*edges, *((dst, src) for src, dst in edges)})


def compute_topological_levels(edges):
    adjacency, remaining, result = build_adjacency(edges), get_nodes(edges), {}
    level = 0
    while sinks := {node for node in remaining if not adjacency[node] & remaining}:
        result.update(dict.fromkeys(sinks, level))
        remaining, level = remaining - sinks, level + 1
    return result | dict.fromkeys(remaining)


def compute_page_rank(edges):
    node_index = {node: index for index, node in enumerate(get_nodes(edges))}
    transitions = np.zeros((len(node_index), len(node_index)))
    for src, dst in edges:
        transitions[node_index[dst], node_index[src]] = 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * transitions / transitions.sum(
        axis=0
    )
    return dict(
        zip(node_index, np.linalg.solve(coefficients, np.full(len(node_index), 0.15)))
    )
