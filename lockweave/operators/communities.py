"""Community detection on the lock graph of processes and resources.

The objective is modularity: the fraction of edges within communities minus that expected by chance.
A community's volume is the sum of its members' degrees. Each pass moves nodes to their best
community, contracts communities into nodes and repeats on the coarser graph. Each level is then
refined during uncoarsening to correct early assignments (Rotta and Noack, 2011). As in the Leiden
algorithm, communities are split into connected components, and passes repeat until convergence.

Every sweep shuffles the graph, so large graphs are compacted first: ids are replaced with integers,
and each leaf node is merged into its neighbour, whose community is always optimal for it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.operators.components import connected_components, relabel_by_min_node
from lockweave.operators.graph import EDGE_KEYS, join_node_labels, build_links
from lockweave.plans.checkpoints import MeasuredFrame, checkpoint_with_metrics
from lockweave.plans.joins import get_hot_key_threshold, splittable_join
from lockweave.plans.ordering import with_global_row_number, repartition_by_keys
from lockweave.session import overridden

# Convergence tolerance: smaller modularity changes are treated as zero.
TOLERANCE = 0.003
# Move only a fraction of the nodes per sweep so that neighbours do not oscillate.
_MOVE_FRACTION = 0.7
# Minimum edge count at which compaction is worth the extra joins.
COMPACTION_THRESHOLD = 50_000
# Each step ends in a checkpoint, so its shuffle files can be removed without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class _Level:
    """One graph level: ``(node, degree)`` nodes and ``(src, dst, weight)`` arcs with ``src``'s degree.

    Each edge is stored in both directions, and each node has a self-loop, possibly of weight zero.
    """

    arcs: MeasuredFrame
    nodes: MeasuredFrame

    @classmethod
    def of(cls, arcs: DataFrame) -> "_Level":
        checkpointed_arcs = checkpoint_with_metrics(arcs).frame
        degrees = checkpointed_arcs.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        nodes = checkpoint_with_metrics(
            degrees, ends=F.sum("degree"), busiest=F.max("degree")
        )
        arcs_with_loops = checkpointed_arcs.union(
            nodes.frame.selectExpr("node", "node", "0L")
        )
        src_degrees = nodes.frame.toDF("src", "degree")
        can_broadcast = nodes.fits_broadcast()
        return cls(
            checkpoint_with_metrics(
                splittable_join(
                    arcs_with_loops, src_degrees, ["src"], right_fits=can_broadcast
                )
            ),
            nodes,
        )

    def singletons(self) -> DataFrame:
        return self.nodes.frame.selectExpr("*", "node AS part")

    def contracted(self, clustering: MeasuredFrame) -> "_Level":
        grouped_arcs = join_node_labels(self.arcs.frame, clustering).groupBy(
            "src_part", "dst_part"
        )
        return _Level.of(grouped_arcs.sum("weight").toDF(*EDGE_KEYS, "weight"))


def detect_communities(
    edges: DataFrame,
    tolerance: float = TOLERANCE,
    compaction_threshold: int = COMPACTION_THRESHOLD,
) -> DataFrame:
    """Return ``(node, community_id)`` for connected communities, ignoring direction and self-loops."""
    with overridden(edges.sparkSession, _SHUFFLE_CLEANUP_CONF):
        links = checkpoint_with_metrics(
            build_links(edges).select("low", "high").toDF(*EDGE_KEYS)
        )
        if links.rows < compaction_threshold:
            return _find_connected_communities(
                _Level.of(_symmetrise_edges(links.frame)), tolerance
            )
        unit_ids = _assign_unit_ids(links)
        unit_edges = (
            join_node_labels(links.frame, unit_ids)
            .select("src_unit", "dst_unit")
            .toDF(*EDGE_KEYS)
        )
        arcs = (
            _symmetrise_edges(unit_edges)
            .groupBy(*EDGE_KEYS)
            .agg(F.sum("weight").alias("weight"))
        )
        assignments = _find_connected_communities(_Level.of(arcs), tolerance).toDF(
            "unit", "part"
        )
        members = splittable_join(
            unit_ids.frame, assignments, ["unit"], right_fits=unit_ids.fits_broadcast()
        )
        return relabel_by_min_node(members.drop("unit")).selectExpr(
            "node", "part AS community_id"
        )


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "stack(2, src, dst, 1L, dst, src, 1L) AS (src, dst, weight)"
    )


def _assign_unit_ids(links: MeasuredFrame) -> MeasuredFrame:
    """Return integer ids as ``(node, unit)``, with each leaf node sharing its neighbour's id."""
    anchor = F.expr("if(count(1) = 1, min(dst), src) AS anchor")
    anchors = checkpoint_with_metrics(
        _symmetrise_edges(links.frame).groupBy("src").agg(anchor)
    )
    # The two nodes of an isolated edge are each other's anchors and share one id.
    equivalent_anchors = F.expr(
        "array_distinct(array(anchor, if(count(1) = 1, min(src), anchor))) AS alike"
    )
    canonical_anchors = (
        anchors.frame.groupBy("anchor")
        .agg(equivalent_anchors)
        .filter("anchor = array_min(alike)")
    )
    anchor_ids = with_global_row_number(
        canonical_anchors, ["anchor"], "unit"
    ).selectExpr("explode(alike) AS anchor", "unit")
    unit_ids = splittable_join(
        anchors.frame, anchor_ids, ["anchor"], right_fits=anchors.fits_broadcast()
    )
    return checkpoint_with_metrics(unit_ids.selectExpr("src AS node", "unit"))


def _find_connected_communities(graph: _Level, tolerance: float) -> DataFrame:
    """Run multilevel passes until modularity converges and return ``(node, community_id)``."""
    assignments = graph.singletons()
    best_modularity = -1.0
    sweep_ids = count()
    while graph.nodes.rows:
        clustering = _run_multilevel_pass(graph, assignments, tolerance, sweep_ids)
        if _rounded_modularity(clustering) - best_modularity <= tolerance:
            break
        labelled_edges = join_node_labels(
            graph.arcs.frame.filter("src < dst"), clustering
        )
        internal_edges = labelled_edges.filter("src_part = dst_part").select(*EDGE_KEYS)
        components = connected_components(
            internal_edges.union(clustering.frame.select("node", "node"))
        )
        components = graph.nodes.frame.join(
            components.selectExpr("node", "component_id AS part"), "node"
        )
        assignments = checkpoint_with_metrics(components).frame
        best_modularity = _rounded_modularity(clustering)
    return assignments.selectExpr("node", "part AS community_id")


def _run_multilevel_pass(
    graph: _Level, assignments: DataFrame, tolerance: float, sweep_ids: Iterator[int]
) -> MeasuredFrame:
    """Move nodes and coarsen while modularity improves, then refine each level in reverse order."""
    levels = [(graph, _run_local_moves(graph, assignments, tolerance, sweep_ids))]
    while (
        len(levels) < 2
        or _rounded_modularity(levels[-1][1]) - _rounded_modularity(levels[-2][1])
        > tolerance
    ):
        coarse_graph = levels[-1][0].contracted(levels[-1][1])
        levels.append(
            (
                coarse_graph,
                _run_local_moves(
                    coarse_graph, coarse_graph.singletons(), tolerance, sweep_ids
                ),
            )
        )
    _, refined = levels.pop()
    for level, clustering in reversed(levels):
        coarse_labels = refined.frame.selectExpr("node AS part", "part AS merged")
        projected = splittable_join(
            clustering.frame,
            coarse_labels,
            ["part"],
            right_fits=refined.fits_broadcast(),
        )
        refined = _run_local_moves(
            level,
            projected.selectExpr("node", "degree", "merged part"),
            tolerance,
            sweep_ids,
        )
    return refined


def _run_local_moves(
    graph: _Level, assignments: DataFrame, tolerance: float, sweep_ids: Iterator[int]
) -> MeasuredFrame:
    """Reassign nodes until the potential gain is within ``tolerance`` or two sweeps have stalled."""
    clustering = _score_moves(graph, assignments, next(sweep_ids))
    move_fraction = _MOVE_FRACTION
    stalled_sweeps = 0
    while round(clustering.metrics["on_offer"], 9) > tolerance and stalled_sweeps < 2:
        sweep_id = next(sweep_ids)
        assignment_sql = f"if(pmod(xxhash64(node, '{sweep_id}'), 1000) < {1000 * move_fraction}, best, part) AS part"
        candidate = _score_moves(
            graph,
            clustering.frame.selectExpr("node", "degree", assignment_sql),
            sweep_id,
        )
        gain = _rounded_modularity(candidate) - _rounded_modularity(clustering)
        if gain < -tolerance:
            move_fraction /= 2
        stalled_sweeps += abs(gain) <= tolerance
        clustering = candidate if gain > 0 else clustering
    return clustering


def _score_moves(graph: _Level, assignments: DataFrame, sweep_id: int) -> MeasuredFrame:
    """Add each node's ``best`` community to ``(node, degree, part)`` and compute modularity."""
    total_degree = graph.nodes.metrics["ends"]
    can_broadcast = graph.nodes.fits_broadcast(copies=2)
    volumes = assignments.groupBy("part").agg(F.sum("degree").alias("volume"))
    labels = splittable_join(assignments, volumes, ["part"], right_fits=can_broadcast)
    labels = labels.selectExpr("node AS dst", "part", "volume")
    arcs = graph.arcs.frame
    hot_key_threshold = get_hot_key_threshold(assignments.sparkSession)
    # Coarse levels are small enough for a single task, so coalescing them avoids a shuffle.
    arcs = arcs.coalesce(graph.arcs.rows // hot_key_threshold + 1)
    candidate_moves = splittable_join(arcs, labels, ["dst"], right_fits=can_broadcast)
    if graph.arcs.rows < hot_key_threshold:
        best_moves = _select_best_moves(candidate_moves, total_degree, sweep_id)
    else:
        # One shuffle serves both aggregations, but hot keys need partial aggregation before it.
        non_skewed_moves = repartition_by_keys(
            candidate_moves.filter(F.col("degree") <= hot_key_threshold),
            ["src"],
            graph.arcs.rows,
        )
        best_moves = _select_best_moves(non_skewed_moves, total_degree, sweep_id)
        if graph.nodes.metrics["busiest"] > hot_key_threshold:
            best_moves = best_moves.union(
                _select_best_moves(
                    candidate_moves.filter(F.col("degree") > hot_key_threshold),
                    total_degree,
                    sweep_id,
                )
            )
    metrics = {
        "modularity": F.sum("surplus") / total_degree,
        "on_offer": 2 * F.sum("gain") / total_degree,
    }
    return checkpoint_with_metrics(best_moves, "gain", "surplus", **metrics)


def _select_best_moves(
    candidate_moves: DataFrame, total_degree: int, sweep_id: int
) -> DataFrame:
    """Return each node's ``best`` adjacent community, move ``gain`` and modularity term ``surplus``."""
    # A singleton may only join a larger community, which prevents two singletons from swapping.
    skip_move_sql = (
        "now.volume = degree AND (top.volume, top.lot) < (now.volume, now.lot)"
    )
    return (
        candidate_moves.groupBy(F.col("src").alias("node"), "degree", "part", "volume")
        .agg(
            F.expr("sum(if(src = dst, 0, weight)) AS ties"),
            F.expr("bool_or(src = dst) AS own"),
        )
        .withColumn(
            "gain",
            F.expr(f"ties - degree / {total_degree} * (volume - if(own, degree, 0))"),
        )
        .withColumn("lot", F.xxhash64("part", F.lit(f"sweep {sweep_id}")))
        .withColumn("option", F.struct("gain", "own", "lot", "part", "volume"))
        .groupBy("node", "degree")
        .agg(
            F.expr("max(option) FILTER (WHERE own) AS now"),
            F.expr("max(option) AS top"),
            F.expr("sum(if(own, 0, ties)) AS outside"),
        )
        .selectExpr(
            "node",
            "degree",
            "now.part AS part",
            f"if({skip_move_sql}, now.part, top.part) AS best",
            f"if({skip_move_sql}, 0, top.gain - now.gain) AS gain",
            f"degree - outside - degree / {total_degree} * now.volume AS surplus",
        )
    )


def _rounded_modularity(clustering: MeasuredFrame) -> float:
    """Return the observed modularity, rounded to remove noise caused by summation order."""
    return round(clustering.metrics["modularity"], 9)
