"""PageRank over the allocation graph, to identify the nodes where waits accumulate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.ids import is_process
from lockweave.operators.graph import EDGE_KEYS, degrees
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint_with_metrics,
    union_all,
)
from lockweave.plans.joins import splittable_join
from lockweave.plans.sieves import KeyFilter

DAMPING = 0.85
# The transition table is squared only while that costs at most this many rows per edge.
_SQUARING_BUDGET = 8


def compute_blocking_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``(node, score)``, scaled to a mean of 1, each within ``tolerance`` of its exact value.

    Dangling nodes redistribute their score uniformly, which only rescales the rest. So a score is
    proportional to the damped weight of all the walks that end at its node. Those are summed
    in strides, and squaring the transition table doubles the stride as long as the estimated
    size of the square stays small: about 6 iterations instead of 60.

    Convergence criterion: if the last of ``n`` strides added at most a fraction ``g`` to every
    node, all later ones together add at most ``n * g``, or ``g * g`` when it was the second.
    ``edges`` must be distinct and are read twice.
    """
    process_two_step_walks = F.when(
        is_process("node"), F.expr("double(in_degree) * out_degree")
    )
    nodes = checkpoint_with_metrics(
        degrees(edges), crossings=F.sum(process_two_step_walks)
    )
    transition_weights = nodes.frame.filter("out_degree > 0").selectExpr(
        "node AS src", f"{damping}D / out_degree AS share"
    )
    transition = checkpoint_with_metrics(
        splittable_join(
            edges, transition_weights, ["src"], right_fits=nodes.fits_broadcast()
        )
    )
    row_budget = _SQUARING_BUDGET * transition.rows

    initial_weights = nodes.frame.selectExpr("node", "1D AS weight")
    can_broadcast = nodes.fits_broadcast()
    if transition.fits_broadcast() or (nodes.metrics["crossings"] or 0) > row_budget:
        walks = _sum_all_walks(
            initial_weights, transition, can_broadcast, row_budget, tolerance
        )
    else:
        walks = _sum_walks_via_resources(
            initial_weights, transition, can_broadcast, row_budget, tolerance
        )
    scale = nodes.rows / (walks.metrics["total"] or 1.0)
    return walks.frame.select("node", (F.col("weight") * scale).alias("score"))


def _sum_walks_via_resources(
    initial_weights: DataFrame,
    transition: MeasuredFrame,
    can_broadcast: bool,
    row_budget: int,
    tolerance: float,
) -> MeasuredFrame:
    """Compute :func:`_sum_all_walks` by iterating over the much smaller graph of held resources.

    A wait edge goes from a process to a non-process node, so no walk has two in a row. Each wait is
    therefore composed with the preceding step, and process weights are computed at the end.
    """
    is_wait = is_process("src") & ~is_process("dst")
    waits = transition.frame.filter(is_wait)
    non_waits = transition.frame.filter(~is_wait)
    held_filter = KeyFilter(non_waits, ["src"], transition.rows)
    waits_on_held = held_filter.keep(waits, ["dst"])
    resource_transition = union_all(
        [
            held_filter.keep(non_waits, ["dst"]),
            _compose_transitions(non_waits, waits_on_held, False),
        ]
    )
    resource_transition = checkpoint_with_metrics(
        resource_transition.groupBy(*EDGE_KEYS).agg(F.sum("share").alias("share"))
    )
    resource_weights = _sum_weights_by_node(
        held_filter.keep(initial_weights, ["node"]),
        _propagate_weights(initial_weights, waits_on_held, can_broadcast),
    )
    resource_walks = _sum_all_walks(
        resource_weights.frame,
        resource_transition,
        resource_weights.fits_broadcast(),
        row_budget,
        tolerance,
    )
    pre_wait_weights = _sum_weights_by_node(
        initial_weights,
        _propagate_weights(
            resource_walks.frame, non_waits, resource_walks.fits_broadcast()
        ),
    ).frame
    return _sum_weights_by_node(
        pre_wait_weights, _propagate_weights(pre_wait_weights, waits, can_broadcast)
    )


def _sum_all_walks(
    initial_weights: DataFrame,
    transition: MeasuredFrame,
    can_broadcast: bool,
    row_budget: int,
    tolerance: float,
) -> MeasuredFrame:
    """Sum the ``weight`` of all walks ending at each ``node``, given the zero-length walk weights."""
    walks = initial_weights.withColumn("stride", F.col("weight"))
    stride_count = 1
    while True:
        next_walks = _advance_walks(walks, transition.frame, can_broadcast)
        growth = next_walks.metrics["growth"] or 0.0
        if growth * (growth if stride_count == 1 else stride_count) <= tolerance / 2:
            return next_walks
        walks = next_walks.frame
        stride_count = stride_count + 1
        if stride_count == 2 and _count_two_step_walks(transition.frame) <= row_budget:
            transition = _square_transition(transition)
            walks = walks.withColumn("stride", F.col("weight"))
            stride_count = 1


def _advance_walks(
    walks: DataFrame, transition: DataFrame, can_broadcast: bool
) -> MeasuredFrame:
    """Propagate each node's ``weight`` by one stride and add its first-stride weight, ``stride``."""
    contributions = [
        _propagate_weights(walks, transition, can_broadcast),
        walks.selectExpr("node", "stride AS weight", "stride", "weight AS before"),
    ]
    sums = (F.sum(name).alias(name) for name in ("weight", "stride", "before"))
    return checkpoint_with_metrics(
        union_all(contributions).groupBy("node").agg(*sums),
        "before",
        growth=F.expr("max(weight / before - 1)"),
        total=F.sum("weight"),
    )


def _propagate_weights(
    walks: DataFrame, transition: DataFrame, can_broadcast: bool
) -> DataFrame:
    source_weights = walks.selectExpr("node AS src", "weight")
    joined = splittable_join(
        transition, source_weights, ["src"], right_fits=can_broadcast
    )
    return joined.selectExpr("dst AS node", "share * weight AS weight")


def _sum_weights_by_node(*walks: DataFrame) -> MeasuredFrame:
    weights = union_all(walks).groupBy("node").agg(F.sum("weight").alias("weight"))
    return checkpoint_with_metrics(weights, total=F.sum("weight"))


def _count_two_step_walks(transition: DataFrame) -> float:
    return (
        degrees(transition).selectExpr("sum(double(in_degree) * out_degree)").first()[0]
        or 0.0
    )


def _square_transition(transition: MeasuredFrame) -> MeasuredFrame:
    composed = _compose_transitions(
        transition.frame, transition.frame, transition.fits_broadcast()
    )
    return checkpoint_with_metrics(
        composed.groupBy(*EDGE_KEYS).agg(F.sum("share").alias("share"))
    )


def _compose_transitions(
    first: DataFrame, second: DataFrame, can_broadcast: bool
) -> DataFrame:
    first = first.selectExpr("src", "dst AS via", "share")
    second = second.selectExpr("src AS via", "dst", "share AS onward")
    joined = splittable_join(first, second, ["via"], right_fits=can_broadcast)
    return joined.selectExpr(*EDGE_KEYS, "share * onward AS share")
