"""Compute a global lock order that violates no observed lock dependency unnecessarily.

The dependencies that the order violates form a minimal feedback arc set of the dependency graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.operators.blocking import unblock_order
from lockweave.operators.events import PAIR_KEYS, get_timestamped_events
from lockweave.operators.graph import EDGE_KEYS, join_node_labels
from lockweave.operators.groups import find_deadlock_groups
from lockweave.operators.propagation import PropagationRule, propagate
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
)
from lockweave.plans.joins import splittable_join, tiled_join
from lockweave.plans.ordering import with_global_row_number

DEPENDENCY_SCHEMA = "src string, dst string, weight bigint"


def build_lock_dependencies(events: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)``, counting processes that hold ``src`` and then wait for ``dst``."""
    usage = checkpoint(
        get_timestamped_events(events)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("min(ts) FILTER (WHERE NOT is_wait) AS held"),
            F.expr("max(ts) FILTER (WHERE is_wait) AS waited"),
        )
    )
    holds = usage.selectExpr("process_id", "resource_id AS src", "held").dropna()
    waits = usage.selectExpr("process_id", "resource_id AS dst", "waited").dropna()
    hold_wait_pairs = tiled_join(holds, waits, ["process_id"]).filter(
        "src <> dst AND held <= waited"
    )
    return hold_wait_pairs.groupBy(*EDGE_KEYS).agg(F.count("*").alias("weight"))


def find_feedback_arc_set(dependencies: DataFrame) -> DataFrame:
    """Find dependencies whose removal makes the graph acyclic. The input is read more than once.

    Restoring any one of them would create a cycle, and their total weight is at most half that of
    the dependencies on cycles. An initial ordering removes the lower-weight direction; edges that
    were removed unnecessarily are then restored.
    """
    state = _classify_initial_dependencies(dependencies)
    for iteration in count():
        if not state.metrics["doubtful"]:
            return state.frame.filter("fate = 'broken'").drop("fate")
        state = _resolve_pending_dependencies(state, iteration)


def compute_lock_order(dependencies: DataFrame, feedback_arcs: DataFrame) -> DataFrame:
    """Return ``(resource_id, pos, broken_habits)``, a topological order ignoring ``feedback_arcs``."""
    levels = unblock_order(
        checkpoint(
            dependencies.join(feedback_arcs, list(EDGE_KEYS), "anti").select(*EDGE_KEYS)
        )
    )
    violation_counts = feedback_arcs.groupBy(F.col("src").alias("node")).count()
    ranked = with_global_row_number(levels, [F.desc("wave"), "node"]).join(
        violation_counts, "node", "left"
    )
    return ranked.selectExpr(
        "node AS resource_id", "pos", "coalesce(count, 0) AS broken_habits"
    )


def _checkpoint_with_status(dependencies: DataFrame, status_sql: str) -> MeasuredFrame:
    with_status = dependencies.selectExpr(*EDGE_KEYS, "weight", f"{status_sql} AS fate")
    return checkpoint_with_metrics(
        with_status, doubtful=F.expr("count_if(fate = 'doubtful')")
    )


def _classify_initial_dependencies(dependencies: DataFrame) -> MeasuredFrame:
    """Label each dependency on a cycle as ``kept`` or ``doubtful`` (pending).

    Resources are ordered by weighted in-degree minus out-degree, which puts hubs at the ends,
    where no path passes through them. The sort direction that retains more weight is used.
    """
    members = checkpoint_with_metrics(
        find_deadlock_groups(dependencies.select(*EDGE_KEYS)).select("node", "group_id")
    )
    cycle_edges = join_node_labels(dependencies, members).filter(
        "src_group_id = dst_group_id"
    )
    cycle_edges = checkpoint(cycle_edges.select(*EDGE_KEYS, "weight"))
    endpoint_weights = cycle_edges.selectExpr(
        "stack(2, src, -weight, dst, weight) AS (node, pull)"
    )
    net_weights = checkpoint_with_metrics(
        endpoint_weights.groupBy("node").agg(F.sum("pull").alias("pull"))
    )
    is_ascending = (
        "struct(src_pull AS pull, src AS node) < struct(dst_pull AS pull, dst AS node)"
    )
    with_direction = checkpoint_with_metrics(
        join_node_labels(cycle_edges, net_weights).withColumn(
            "rises", F.expr(is_ascending)
        ),
        upward=F.expr("coalesce(sum(if(rises, weight, -weight)), 0) >= 0"),
    )
    keep_ascending = with_direction.metrics["upward"]
    return _checkpoint_with_status(
        with_direction.frame, f"if(rises = {keep_ascending}, 'kept', 'doubtful')"
    )


def _resolve_pending_dependencies(
    state: MeasuredFrame, iteration: int
) -> MeasuredFrame:
    """Mark pending dependencies that would create a cycle as ``broken``, and restore many of the rest.

    The rest could still form a cycle if restored together. Each gets a pseudorandom rank by hashing
    its source, and is deferred to the next iteration if a lower rank exists both upstream and
    downstream. The highest rank on any cycle is thus deferred, and the lowest overall never is.
    """
    can_broadcast = state.fits_broadcast()
    pending = state.frame.filter("fate = 'doubtful'").select(*EDGE_KEYS)
    seeds = pending.selectExpr(
        "src AS node", "src AS start", "true AS value"
    ).distinct()
    reachability = propagate(
        state.frame.filter("fate = 'kept'"), seeds, PropagationRule(), topics=["start"]
    )
    closing_edges = checkpoint(reachability.selectExpr("node AS dst", "start AS src"))
    random_rank = F.xxhash64("src", F.lit(f"sweep {iteration}"))
    restorable = checkpoint(
        pending.join(closing_edges, list(EDGE_KEYS), "anti").withColumn(
            "lot", random_rank
        )
    )
    ranked = restorable
    for endpoint, opposite in (EDGE_KEYS, EDGE_KEYS[::-1]):
        ranks = restorable.groupBy(opposite).agg(F.min("lot").alias("lot"))
        competing_ranks = splittable_join(
            closing_edges, ranks, [opposite], right_fits=can_broadcast
        )
        min_ranks = competing_ranks.groupBy(endpoint).agg(
            F.min("lot").alias(f"{endpoint}_lot")
        )
        ranked = splittable_join(
            ranked, min_ranks, [endpoint], "left", right_fits=can_broadcast
        )
    return _checkpoint_with_status(
        state.frame.join(ranked, list(EDGE_KEYS), "left"),
        """CASE WHEN fate <> 'doubtful' OR src_lot < lot AND dst_lot < lot THEN fate
                WHEN lot IS NULL THEN 'broken' ELSE 'kept' END""",
    )
