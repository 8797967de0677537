"""Queries on traces with release and timeout events: hold times, blame and actual deadlocks."""

from pyspark.sql import DataFrame, SparkSession

from lockweave.functions.lines import WAIT
from lockweave.jobs.traces import store_intervals
from lockweave.operators import blame, spells
from lockweave.operators.deadlocks import format_cycles
from lockweave.operators.events import with_edge_columns
from lockweave.operators.history import find_concurrent_cycles
from lockweave.plans.checkpoints import checkpoint, new_scratch_path
from lockweave.sources.datasets import load


def lock_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store wait and hold intervals, then compute hold, busy and wait time per resource."""
    trace = load(spark, data_dir, "lock_trace")
    intervals_table, _ = store_intervals(trace, new_scratch_path(spark, "spells"))
    return spells.compute_usage_profile(
        spells.intervals_to_spans(intervals_table.read(), trace)
    )


def wait_time_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute wait time to each blocking process to help prioritise fixes."""
    trace = load(spark, data_dir, "lock_trace")
    spans = spells.intervals_to_spans(
        spells.build_lock_intervals(spells.build_transitions(trace)), trace
    )
    return blame.wait_time_blame(checkpoint(spans))


def traced_deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when all waits and holds of a cycle overlap, using logged end times."""
    intervals = spells.build_lock_intervals(
        spells.build_transitions(load(spark, data_dir, "lock_trace"))
    )
    spans = intervals.selectExpr(
        "*", f"kind = '{WAIT}' is_wait", "started_at begins", "ended_at ends"
    )
    return format_cycles(find_concurrent_cycles(with_edge_columns(spans)))
