"""Deadlock analysis of detected cycles: affected processes, formation times, victim selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.functions.clock import seconds_between
from lockweave.functions.ids import is_process, is_resource
from lockweave.functions.rings import (
    length,
    ring_edges,
    smallest_rotation,
    format_nodes,
)
from lockweave.operators.graph import EDGE_KEYS
from lockweave.plans.checkpoints import checkpoint, checkpoint_with_metrics
from lockweave.plans.joins import salted_join, splittable_join
from lockweave.plans.ordering import with_global_row_number
from lockweave.plans.sieves import KeyFilter


def format_cycles(cycles: DataFrame) -> DataFrame:
    """Replace ``nodes`` with the formatted ``cycle`` string and its ``cycle_len``."""
    return cycles.select(
        format_nodes("nodes").alias("cycle"), length("nodes").alias("cycle_len"), "*"
    ).drop("nodes")


def number_cycles(cycles: DataFrame) -> DataFrame:
    """Add a global row number ``pos``, ordered by cycle length and then by ``nodes``."""
    return with_global_row_number(cycles, [F.size("nodes"), "nodes"])


def explode_cycle_processes(cycles: DataFrame) -> DataFrame:
    """Explode each cycle into one row per ``process_id``."""
    return cycles.withColumn("process_id", F.explode("nodes")).filter(
        is_process("process_id")
    )


def deadlocked_processes(cycles: DataFrame) -> DataFrame:
    """Return the distinct processes on any cycle, excluding those that are only blocked by one."""
    return explode_cycle_processes(cycles).select("process_id").distinct()


def count_cycles_and_processes(cycles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``cycles`` and the distinct ``processes`` on them."""
    cycle_nodes = cycles.select(*by, F.posexplode("nodes").alias("place", "node"))
    return cycle_nodes.groupBy(*by).agg(
        F.count_if(F.col("place") == 0).alias("cycles"),
        F.count_distinct(F.when(is_process("node"), F.col("node"))).alias("processes"),
    )


def count_cycles_by_length(cycles: DataFrame) -> DataFrame:
    """Run :func:`count_cycles_and_processes` per ``cycle_len``, with a grand total as length 0."""
    with_length = checkpoint(cycles).withColumn("cycle_len", length("nodes"))
    grand_total = count_cycles_and_processes(with_length).withColumn(
        "cycle_len", F.lit(0)
    )
    return count_cycles_and_processes(with_length, ["cycle_len"]).unionByName(
        grand_total
    )


def join_cycle_edges(cycles: DataFrame, edges: DataFrame) -> DataFrame:
    """Explode cycles into ``(pos, src, dst)`` and left join ``edges``; unknown edges get nulls."""
    cycle_edges = checkpoint(cycles).select("*", F.inline(ring_edges("nodes")))
    return salted_join(cycle_edges, edges, EDGE_KEYS, "left")


def aggregate_cycle_edges(
    cycles: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return each distinct cycle's ``nodes`` with aggregates over the columns of its ``edges``.

    The join uses a surrogate key per cycle to avoid shuffling the full node array with every edge.
    """
    keyed_cycles = (
        cycles.select("nodes")
        .distinct()
        .withColumn("_cycle", F.monotonically_increasing_id())
    )
    checkpointed = checkpoint_with_metrics(keyed_cycles, edges=F.sum(F.size("nodes")))
    cycle_edges = checkpointed.frame.select(
        "_cycle", F.inline(ring_edges("nodes"))
    ).drop("pos")
    filtered_edges = KeyFilter(
        cycle_edges, EDGE_KEYS, checkpointed.metrics["edges"] or 0
    ).keep(edges)
    aggregated = (
        salted_join(cycle_edges, filtered_edges, EDGE_KEYS, "left")
        .groupBy("_cycle")
        .agg(*agg_exprs)
    )
    return checkpointed.frame.join(aggregated, "_cycle").drop("_cycle")


def compute_formation_times(cycles: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(nodes, formed_at)``. A cycle forms at the latest ``first_seen`` of its edges."""
    return aggregate_cycle_edges(cycles, edges, F.max("first_seen").alias("formed_at"))


def count_deadlocks_by_date(formations: DataFrame) -> DataFrame:
    """Return ``(formed_date, deadlocks)``. For string timestamps, the date is the first token."""
    if dict(formations.dtypes)["formed_at"] == "string":
        formed_date = F.substring_index("formed_at", " ", 1)
    else:
        formed_date = F.col("formed_at").cast("date")
    timestamped = formations.filter("formed_at IS NOT NULL")
    return timestamped.groupBy(formed_date.alias("formed_date")).agg(
        F.count("*").alias("deadlocks")
    )


def find_closing_edges(cycles: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges that completed a cycle as ``(src, dst, closed_at, cycles, processes)``.

    Ties on ``first_seen`` go to the greatest ``(src, dst)``. Cycles with no timestamps are skipped.
    """
    latest_edge = F.max(F.struct(F.col("first_seen").alias("closed_at"), *EDGE_KEYS))
    closing_edges = (
        join_cycle_edges(cycles, edges).groupBy("nodes").agg(latest_edge.alias("last"))
    )
    timestamped = closing_edges.select("nodes", "last.*").filter(
        "closed_at IS NOT NULL"
    )
    return count_cycles_and_processes(timestamped, [*EDGE_KEYS, "closed_at"])


def compute_resource_impact(cycles: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute impact metrics for each resource on a cycle.

    Reports its cycle count, the distinct processes on those cycles, the shortest cycle length
    and its total number of waiters.
    """
    cycle_stats = (
        cycles.withColumn("resource_id", F.explode("nodes"))
        .filter(is_resource("resource_id"))
        .select("resource_id", length("nodes").alias("len"), F.posexplode("nodes"))
        .groupBy("resource_id")
        .agg(
            F.count_if(F.col("pos") == 0).alias("cycles"),
            F.count_distinct(F.when(is_process("col"), F.col("col"))).alias(
                "processes"
            ),
            F.min("len").alias("shortest_len"),
        )
    )
    waiter_counts = edges.groupBy(F.col("dst").alias("resource_id")).agg(
        F.count("*").alias("waiters")
    )
    return cycle_stats.join(waiter_counts, "resource_id")


def choose_victims(cycles: DataFrame) -> DataFrame:
    """Select processes to abort so that every cycle is broken and no victim is redundant.

    Returns ``(process_id, cycles, witness)``; the witness is a cycle that only this victim breaks.
    Every process on a cycle starts as a candidate, and is essential if it is some cycle's only
    remaining candidate. Each cycle selects one candidate, preferring essential ones and then the
    one on the most cycles, and unselected candidates are dropped. This repeats until only essential
    candidates remain. It terminates because each iteration drops at least the lowest-priority
    non-essential candidate.
    """
    members = explode_cycle_processes(checkpoint(cycles))
    cycle_counts = members.groupBy("process_id").agg(F.count("*").alias("cycles"))
    candidates = checkpoint_with_metrics(
        splittable_join(members, cycle_counts, ["process_id"])
    )
    priority = F.struct(
        F.col("witness").isNotNull(), "cycles", F.xxhash64("process_id"), "process_id"
    )
    while True:
        can_broadcast = candidates.fits_broadcast()
        essential = (
            candidates.frame.groupBy("nodes")
            .agg(
                F.count("*").alias("left"),
                F.min(F.struct("process_id", "cycles")).alias("last"),
            )
            .filter("left = 1")
            .groupBy("last.process_id", "last.cycles")
            .agg(F.min("nodes").alias("witness"))
        )
        essential = checkpoint(essential)
        with_witness = splittable_join(
            candidates.frame,
            essential.drop("cycles"),
            ["process_id"],
            "left",
            right_fits=can_broadcast,
        )
        selected = with_witness.groupBy("nodes").agg(
            F.max(priority)["process_id"].alias("process_id")
        )
        selected = selected.select("process_id").distinct()
        remaining = checkpoint_with_metrics(
            splittable_join(
                candidates.frame,
                selected,
                ["process_id"],
                "semi",
                right_fits=can_broadcast,
            )
        )
        if remaining.rows == candidates.rows:
            return essential
        candidates = remaining


def canonicalize_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reported cycles that are rotations of each other.

    Returns ``(nodes, reports, first_reported_at)``. Reports whose ``nodes`` array is null or
    contains a null are skipped.
    """
    valid_reports = reports.filter(F.forall("nodes", lambda node: node.isNotNull()))
    return valid_reports.groupBy(smallest_rotation("nodes").alias("nodes")).agg(
        F.count_distinct("report_id").alias("reports"),
        F.min("reported_at").alias("first_reported_at"),
    )


def compute_report_coverage(formations: DataFrame, reports: DataFrame) -> DataFrame:
    """Count actual ``cycles`` and ``reported`` ones per length, with the longest report delay."""
    delay = seconds_between("formed_at", "first_reported_at")
    return (
        formations.join(canonicalize_reports(reports), "nodes", "left")
        .groupBy(length("nodes").alias("cycle_len"))
        .agg(
            F.count("*").alias("cycles"),
            F.count("reports").alias("reported"),
            F.max(F.when(delay >= 0, delay)).alias("longest_delay_seconds"),
        )
    )


def validate_reports(reports: DataFrame, edges: DataFrame) -> DataFrame:
    """Validate each reported cycle against the graph's edges.

    Returns ``(report_id, claimed_edges, known_edges, formed_at, confirmed)``.
    """
    reported_edges = checkpoint(reports.select("report_id", "nodes").distinct()).select(
        "report_id",
        (F.size(F.array_distinct("nodes")) == F.size("nodes")).alias("simple"),
        F.inline_outer(ring_edges("nodes")),
    )
    claimed_count = F.count("pos")
    known_count = F.count("known")
    return (
        salted_join(
            reported_edges, edges.withColumn("known", F.lit(True)), EDGE_KEYS, "left"
        )
        .groupBy("report_id")
        .agg(
            claimed_count.alias("claimed_edges"),
            known_count.alias("known_edges"),
            F.max("first_seen").alias("formed_at"),
            (
                (claimed_count >= 2)
                & (known_count == claimed_count)
                & F.bool_and("simple")
            ).alias("confirmed"),
        )
    )
