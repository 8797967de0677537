"""Connected components by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.operators.graph import EDGE_KEYS, join_node_labels
from lockweave.plans.checkpoints import MeasuredFrame, checkpoint_with_metrics
from lockweave.plans.joins import splittable_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id, component_size)``, ignoring direction and duplicate edges.

    Each node takes as its parent the node with the smallest hash among itself and its neighbours,
    and nodes with the same parent are contracted. The graph shrinks by a constant factor per
    iteration, so the number of iterations is logarithmic regardless of its diameter.
    """
    canonical_edge_cols = [
        F.least(*EDGE_KEYS).alias("src"),
        F.greatest(*EDGE_KEYS).alias("dst"),
    ]
    links = checkpoint_with_metrics(edges.select(*canonical_edge_cols).distinct())
    levels = []
    while links.rows or not levels:
        min_endpoint_sql = (
            "if((xxhash64(src), src) < (xxhash64(dst), dst), src, dst) AS first"
        )
        parents = checkpoint_with_metrics(
            links.frame.selectExpr("explode(array(src, dst)) AS node", min_endpoint_sql)
            .groupBy("node")
            .agg(F.expr("min(struct(xxhash64(first), first)).first AS part"))
        )
        levels.append(parents)
        contracted = join_node_labels(links.frame, parents).selectExpr(
            "src_part src", "dst_part dst"
        )
        links = checkpoint_with_metrics(
            contracted.filter("src <> dst").select(*canonical_edge_cols).distinct()
        )
    return relabel_by_min_node(resolve_components(levels)).toDF(
        "node", "component_id", "component_size"
    )


def resolve_components(levels: Sequence[MeasuredFrame]) -> DataFrame:
    """Propagate ``(node, part)`` labels from the coarsest level back to the original nodes."""
    assignments = levels[-1].frame
    can_broadcast = levels[-1].fits_broadcast()
    for level in reversed(levels[:-1]):
        coarse_labels = assignments.toDF("part", "later")
        joined = splittable_join(
            level.frame, coarse_labels, ["part"], "left", right_fits=can_broadcast
        )
        assignments = joined.selectExpr("node", "coalesce(later, part) AS part")
        can_broadcast = level.fits_broadcast()
    return assignments


def relabel_by_min_node(assignments: DataFrame) -> DataFrame:
    """Return ``(node, part, size)`` with each ``part`` relabelled to its minimum node id."""
    checkpointed = checkpoint_with_metrics(assignments)
    labels = checkpointed.frame.groupBy("part").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    labelled = splittable_join(
        checkpointed.frame, labels, ["part"], right_fits=checkpointed.fits_broadcast()
    )
    return labelled.selectExpr("node", "name AS part", "size")
