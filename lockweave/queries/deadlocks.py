"""Deadlock detection and analysis queries for cycles of up to 25 nodes."""

from pyspark.sql import DataFrame, SparkSession

from lockweave.functions.ids import is_process
from lockweave.operators import deadlocks, graph, history
from lockweave.operators.cycles import find_cycles, find_cycles_pruned
from lockweave.operators.deadlocks import format_cycles
from lockweave.operators.shortest_cycles import (
    find_nodes_on_cycles,
    find_shortest_cycles,
)
from lockweave.plans.checkpoints import checkpoint
from lockweave.queries import inputs
from lockweave.sources.datasets import load


def deadlock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cycles, numbered in report order: by length, then by node sequence."""
    return format_cycles(deadlocks.number_cycles(_find_event_cycles(spark, data_dir)))


def deadlock_cycles_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles found by a pruned search that keeps one path per node pair and length."""
    return format_cycles(find_cycles_pruned(inputs.read_timed_edges(spark, data_dir)))


def cycle_counts_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cycles and their processes by cycle length, with the grand total as length 0."""
    return deadlocks.count_cycles_by_length(_find_event_cycles(spark, data_dir))


def deadlocked_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processes that belong to a cycle."""
    cycle_nodes = find_nodes_on_cycles(inputs.read_timed_edges(spark, data_dir))
    return cycle_nodes.filter(is_process("node")).toDF("process_id")


def cycle_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cycle with the timestamp and date when its last edge first appeared."""
    formations = format_cycles(
        history.find_cycles_with_formation_times(
            inputs.read_timed_edges(spark, data_dir)
        )
    )
    return formations.selectExpr("cycle", "formed_at", "date(formed_at) AS formed_date")


def deadlock_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cycles by formation date."""
    return deadlocks.count_deadlocks_by_date(
        history.find_cycles_with_formation_times(
            inputs.read_timed_edges(spark, data_dir)
        )
    )


def recurring_deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles that were logged in full on two or more days."""
    recurring = history.find_recurring_cycles(inputs.read_timed_edges(spark, data_dir))
    return format_cycles(recurring).drop("cycle_len")


def unresolved_deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles remaining at the end of the log, based on pending waits and latest holders."""
    return format_cycles(
        find_cycles(history.get_current_edges(inputs.events(spark, data_dir)))
    )


def concurrent_deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles whose waits and holds overlap in time, with each overlap's start and end."""
    spans = history.build_active_spans(inputs.events(spark, data_dir))
    return format_cycles(history.find_concurrent_cycles(spans))


def deadlock_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges that closed cycles of three or more nodes, with cycle and process counts."""
    edges = checkpoint(
        graph.get_first_seen_edges(inputs.read_timed_edges(spark, data_dir))
    )
    return deadlocks.find_closing_edges(
        find_cycles(edges).filter("size(nodes) > 2"), edges
    )


def hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of waits, holds and newly formed cycles."""
    return history.compute_hourly_congestion(inputs.events(spark, data_dir))


def deadlock_resource_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cycles, deadlocked processes and waiters for each resource on a cycle."""
    edges = inputs.read_checkpointed_edges(spark, data_dir)
    return deadlocks.compute_resource_impact(find_cycles(edges), edges)


def shortest_deadlock_per_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest cycle through each deadlocked process."""
    shortest = find_shortest_cycles(inputs.read_timed_edges(spark, data_dir)).filter(
        is_process("node")
    )
    return format_cycles(shortest).selectExpr(
        "node AS process_id", "cycle", "cycle_len"
    )


def deadlock_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select processes to abort to break all cycles, each with a witness cycle only it breaks."""
    victims = deadlocks.choose_victims(_find_event_cycles(spark, data_dir))
    return victims.selectExpr(
        "process_id", "cycles", "array_join(witness, ' ') AS witness"
    )


def canonical_reported_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate watchdog-reported cycles, treating rotations as the same cycle."""
    return format_cycles(
        deadlocks.canonicalize_reports(load(spark, data_dir, "cycle_reports"))
    )


def reported_cycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reported cycles against events; return matched edge counts and formation times."""
    edges = graph.get_first_seen_edges(inputs.read_timed_edges(spark, data_dir))
    return deadlocks.validate_reports(load(spark, data_dir, "cycle_reports"), edges)


def watchdog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchdog coverage of actual cycles and maximum reporting delay, by cycle length."""
    formations = history.find_cycles_with_formation_times(
        inputs.read_timed_edges(spark, data_dir)
    )
    return deadlocks.compute_report_coverage(
        formations, load(spark, data_dir, "cycle_reports")
    )


def _find_event_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_cycles(inputs.read_timed_edges(spark, data_dir))
