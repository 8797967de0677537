"""Detect lock order inversions: resource pairs taken in both orders, the usual cause of deadlocks.

A process takes A before B if it holds A no later than one of its waits for B. Enumerating all such
pairs is quadratic in the locks per process, so candidates are found first and only they are counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.clock import to_micros
from lockweave.operators.events import PAIR_KEYS, get_timestamped_events
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
    union_all,
)
from lockweave.plans.joins import splittable_join, tiled_join


def find_lock_order_inversions(events: DataFrame) -> DataFrame:
    """Return ``(resource_a, resource_b, a_first, b_first)`` with the process count for each order."""
    usage = _aggregate_lock_usage(events)
    candidates = union_all(
        [
            _find_cross_process_candidates(usage.frame),
            _find_same_process_inversions(usage),
        ]
    )
    # Either order requires a process that uses both resources, so join on the less used one first.
    first_is_rarer = "(one.users, one.resource_id) < (two.users, two.resource_id)"
    candidates = candidates.selectExpr(
        f"if({first_is_rarer}, one.resource_id, two.resource_id) AS rare",
        f"if({first_is_rarer}, two.resource_id, one.resource_id) AS common",
    ).distinct()

    lock_times = usage.frame.select(*PAIR_KEYS, "held", "waited")
    can_broadcast = usage.fits_broadcast()
    rare_times = lock_times.toDF("process_id", "rare", "rare_held", "rare_waited")
    common_times = lock_times.toDF(
        "process_id", "common", "common_held", "common_waited"
    )
    candidate_processes = splittable_join(
        candidates, rare_times, ["rare"], right_fits=can_broadcast
    )
    return (
        splittable_join(
            candidate_processes,
            common_times,
            ["process_id", "common"],
            right_fits=can_broadcast,
        )
        .groupBy("rare", "common")
        .agg(
            F.expr("count_if(rare_held <= common_waited) AS rare_first"),
            F.expr("count_if(common_held <= rare_waited) AS common_first"),
        )
        .filter("rare_first > 0 AND common_first > 0")
        .selectExpr(
            "least(rare, common) AS resource_a",
            "greatest(rare, common) AS resource_b",
            "if(rare < common, rare_first, common_first) AS a_first",
            "if(rare < common, common_first, rare_first) AS b_first",
        )
    )


def _aggregate_lock_usage(events: DataFrame) -> MeasuredFrame:
    """Compute when each process first ``held`` and last ``waited`` for each resource, in microseconds.

    Keeps only processes that both hold and wait, and resources both held and awaited among them.
    Each row also flags whether a process with more locks awaits, or holds, the same resource.
    """
    ts_micros = to_micros("ts")
    is_wait = F.col("is_wait")
    lock_times = checkpoint_with_metrics(
        get_timestamped_events(events)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min(F.when(~is_wait, ts_micros)).alias("held"),
            F.max(F.when(is_wait, ts_micros)).alias("waited"),
        )
    )
    processes = (
        lock_times.frame.groupBy("process_id")
        .agg(F.count("*").alias("locks"), F.expr("min(held) <= max(waited) AS nests"))
        .filter("nests AND locks > 1")
        .drop("nests")
    )
    can_broadcast = lock_times.fits_broadcast()
    nested_locks = checkpoint_with_metrics(
        splittable_join(
            lock_times.frame, processes, ["process_id"], right_fits=can_broadcast
        )
    )
    process_rank = "struct(locks, process_id)"
    resources = (
        nested_locks.frame.groupBy("resource_id")
        .agg(
            F.count("*").alias("users"),
            F.expr(
                f"max({process_rank}) FILTER (WHERE waited IS NOT NULL) AS top_waiter"
            ),
            F.expr(
                f"max({process_rank}) FILTER (WHERE held IS NOT NULL) AS top_holder"
            ),
        )
        .dropna()
    )
    can_broadcast = nested_locks.fits_broadcast(copies=2)
    return checkpoint_with_metrics(
        splittable_join(
            nested_locks.frame, resources, ["resource_id"], right_fits=can_broadcast
        ).selectExpr(
            *PAIR_KEYS,
            "held",
            "waited",
            "struct(users, resource_id) AS resource",
            f"{process_rank} < top_waiter AS busier_waiter",
            f"{process_rank} < top_holder AS busier_holder",
        )
    )


def _find_cross_process_candidates(usage: DataFrame) -> DataFrame:
    """Find lock orders that a process with more locks may invert.

    Of any two processes, only the one with fewer locks generates the candidate.
    """
    holds = usage.filter("busier_waiter AND held IS NOT NULL")
    waits = usage.filter("busier_holder AND waited IS NOT NULL")
    hold_wait_pairs = tiled_join(
        holds.selectExpr("process_id", "resource AS one", "held"),
        waits.selectExpr("process_id", "resource AS two", "waited"),
        ["process_id"],
    )
    return hold_wait_pairs.filter("one <> two AND held <= waited").select("one", "two")


def _find_same_process_inversions(usage: MeasuredFrame) -> DataFrame:
    """Find resource pairs that a single process takes in both orders.

    Such a process acquires the second resource between holding the first and requesting it again.
    This is a binned range join: each span is assigned to at most two time bins sized to its length,
    so it is compared only with holds that are close in time.
    """
    held_and_waited = usage.frame.filter("held IS NOT NULL AND waited IS NOT NULL")
    spans = held_and_waited.filter("held <= waited").withColumn(
        "scale", F.expr("length(bin(waited - held))")
    )
    binned_spans = spans.selectExpr(
        "process_id",
        "scale",
        "explode(sequence(shiftright(held, scale), shiftright(waited, scale))) AS cell",
        "resource AS one",
        "held AS opened",
        "waited AS closed",
    )
    scales = spans.select("process_id", "scale").distinct()
    binned_holds = checkpoint(
        splittable_join(
            held_and_waited, scales, ["process_id"], right_fits=usage.fits_broadcast()
        ).selectExpr(
            "process_id",
            "scale",
            "shiftright(held, scale) cell",
            "resource two",
            "held",
            "waited",
        )
    )
    return (
        tiled_join(binned_spans, binned_holds, ["process_id", "scale", "cell"])
        .filter("one <> two AND held <= closed AND opened <= waited")
        .select("one", "two")
    )
