"""Find groups of overlapping deadlocks (strongly connected components) and classify their shapes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.hashing import multiset_digest
from lockweave.functions.ids import node_kind
from lockweave.operators.components import connected_components, relabel_by_min_node
from lockweave.operators.graph import (
    EDGE_KEYS,
    links_to_edges,
    degrees,
    join_node_labels,
    build_links,
    prefilter_links,
)
from lockweave.operators.propagation import (
    PropagationRule,
    PropagationLimitExceededError,
    propagate,
)
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
    union_all,
)
from lockweave.plans.joins import splittable_join
from lockweave.plans.sieves import KeyFilter

SHAPE_DEPTH = 3


def find_deadlock_groups(edges: DataFrame, rows_per_link: int = 16) -> DataFrame:
    """Return the strongly connected components as ``(node, group_id, group_size)``.

    A group consists of cycles that share nodes. Cycles of three or more nodes lie in the core, so
    for a large graph only the core is searched and the two-node cycles are merged in afterwards.
    The edges are read more than once.
    """
    links = checkpoint_with_metrics(build_links(edges))
    if links.fits_broadcast():
        return find_core_groups(edges, rows_per_link)
    core_groups = find_core_groups(
        links_to_edges(prefilter_links(links).frame), rows_per_link
    )
    two_node_cycles = links.frame.filter("up AND down").select("low", "high")
    membership_edges = two_node_cycles.union(
        core_groups.select("node", "group_id")
    ).toDF(*EDGE_KEYS)
    return connected_components(membership_edges).toDF("node", "group_id", "group_size")


def find_core_groups(edges: DataFrame, rows_per_link: int = 16) -> DataFrame:
    """Like :func:`find_deadlock_groups`, but for a small or already trimmed graph.

    Nodes get numeric labels in descending degree order, and a group's leader is its minimum label.
    One label propagation normally gives every node all its candidate leaders. In a large, dense
    graph these can exceed ``rows_per_link`` rows per link. A minimum-label propagation then removes
    the dense component and splits the remainder, which is retried. The edges are read more than once.
    """
    edges = edges.filter("src <> dst")
    candidate_nodes = degrees(edges).filter("in_degree > 0 AND out_degree > 0")
    node_labels = checkpoint_with_metrics(
        candidate_nodes.orderBy(
            -F.col("in_degree") - F.col("out_degree"), F.xxhash64("node")
        ).select("node", F.monotonically_increasing_id().alias("number"))
    )
    links = checkpoint_with_metrics(
        join_node_labels(edges, node_labels).selectExpr(
            "src_number src", "dst_number dst"
        )
    )
    leader_assignments = []
    while True:
        try:
            leader_assignments.append(_leaders(links.frame, rows_per_link * links.rows))
            break
        except PropagationLimitExceededError:
            resolved, links = _split_by_min_label(links.frame)
            leader_assignments.append(resolved)
    members = (
        union_all(leader_assignments)
        .toDF("number", "part")
        .join(node_labels.frame, "number")
    )
    groups = relabel_by_min_node(members.select("node", "part"))
    return groups.filter("size > 1").toDF("node", "group_id", "group_size")


def mark_knots(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``is_knot``, which is true when no edge leaves the group."""
    members = checkpoint_with_metrics(groups)
    outgoing_edges = KeyFilter(members.frame, ["node"], members.rows).keep(
        edges, ["src"]
    )
    non_knot_groups = (
        join_node_labels(outgoing_edges, members, "left")
        .filter("src_group_id IS NOT NULL AND NOT src_group_id <=> dst_group_id")
        .selectExpr("src_group_id AS group_id", "false AS is_knot")
        .distinct()
    )
    flagged_members = splittable_join(
        members.frame,
        non_knot_groups,
        ["group_id"],
        "left",
        right_fits=members.fits_broadcast(),
    )
    return flagged_members.selectExpr(*groups.columns, "is_knot IS NULL AS is_knot")


def classify_group_shapes(
    groups: DataFrame, edges: DataFrame, depth: int = SHAPE_DEPTH
) -> DataFrame:
    """Classify groups by structure, returning ``(group_id, nodes, shape_id, shape_groups)``.

    Nodes are labelled by kind, then relabelled ``depth`` times from their neighbours' labels
    (Weisfeiler and Leman, 1968). Labels are multiset hashes, so neighbour lists are never collected.
    """
    members = checkpoint_with_metrics(groups.select("node", "group_id"))
    member_filter = KeyFilter(members.frame, ["node"], members.rows)
    adjacency = checkpoint(
        join_node_labels(
            member_filter.keep(member_filter.keep(edges, ["src"]), ["dst"]), members
        )
        .filter("src_group_id = dst_group_id AND src <> dst")
        .selectExpr("stack(2, src, 'out', dst, dst, 'in', src) AS (viewer, side, node)")
    )
    labels = members.frame.withColumn("colour", node_kind("node"))
    for _ in range(depth):
        current_labels = checkpoint_with_metrics(labels)
        can_broadcast = current_labels.fits_broadcast()
        neighbor_labels = splittable_join(
            adjacency, current_labels.frame, ["node"], right_fits=can_broadcast
        )
        self_labels = current_labels.frame.selectExpr(
            "*", "node AS viewer", "'self' AS side"
        )
        labels = (
            neighbor_labels.unionByName(self_labels)
            .groupBy(F.col("viewer").alias("node"), "group_id")
            .agg(multiset_digest("side", "colour").alias("colour"))
        )
    shapes = checkpoint_with_metrics(
        labels.groupBy("group_id").agg(
            F.count("*").alias("nodes"), multiset_digest("colour").alias("shape")
        )
    )
    shape_classes = shapes.frame.groupBy("shape").agg(
        F.min("group_id").alias("shape_id"), F.count("*").alias("shape_groups")
    )
    can_broadcast = shapes.fits_broadcast()
    return splittable_join(
        shapes.frame, shape_classes, ["shape"], right_fits=can_broadcast
    ).drop("shape")


def _build_bidirectional_inputs(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the links and seeds that propagate each node's label ``forward`` and backward."""
    directed_links = links.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
    )
    nodes = links.selectExpr("explode(array(src, dst)) AS node").distinct()
    seeds = nodes.selectExpr(
        "explode(array(true, false)) AS forward", "node", "node AS value"
    )
    return directed_links.withColumn("weight", F.col("src")), seeds


def _leaders(links: DataFrame, max_rows: int) -> DataFrame:
    """Return ``(node, leader)``: the minimum label that reaches each node in both directions.

    A label propagates only through nodes with higher labels, which is enough for a leader to reach
    its whole group. A link's weight is the minimum label along it.
    """
    directed_links, seeds = _build_bidirectional_inputs(links)
    rule = PropagationRule(
        carry=lambda label, min_label: F.when(label < min_label, label), chain=F.least
    )
    seeds = seeds.withColumn("leader", F.col("value"))
    reachable = propagate(
        directed_links, seeds, rule, ["forward"], ["leader"], max_rows
    )
    mutually_reachable = reachable.groupBy("node", "leader").count().filter("count = 2")
    return mutually_reachable.groupBy("node").agg(F.min("leader").alias("leader"))


def _split_by_min_label(links: DataFrame) -> tuple[DataFrame, MeasuredFrame]:
    """Resolve the groups whose leader is the minimum label both upstream and downstream.

    Also returns the unresolved links. An edge whose endpoints differ in either minimum label
    cannot be within a group, so it is dropped.
    """
    min_labels = checkpoint_with_metrics(
        propagate(*_build_bidirectional_inputs(links), PropagationRule(), ["forward"])
        .groupBy("node")
        .agg(
            F.expr("min(value) FILTER (WHERE forward) AS ahead"),
            F.expr("min(value) FILTER (WHERE NOT forward) AS behind"),
        )
    )
    is_unresolved = (
        "src_ahead = dst_ahead AND src_behind = dst_behind AND src_ahead <> src_behind"
    )
    return (
        min_labels.frame.filter("ahead = behind").selectExpr("node", "ahead AS leader"),
        checkpoint_with_metrics(
            join_node_labels(links, min_labels).filter(is_unresolved).select(*EDGE_KEYS)
        ),
    )
