"""Incremental table updates and resumable cycle searches."""

from pyspark.sql import DataFrame, SparkSession

from lockweave.jobs import loading
from lockweave.jobs.registry import DeadlockRegistry
from lockweave.jobs.resumable import ResumableSearch
from lockweave.operators.deadlocks import format_cycles
from lockweave.operators.events import build_event_edges
from lockweave.plans.checkpoints import new_scratch_path
from lockweave.queries import inputs


def event_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events, merge the next batch, and return each event with its origin."""
    table = loading.event_table(spark, new_scratch_path(spark, "events"))
    loading.merge_events(table, inputs.events(spark, data_dir))
    commit_id = loading.merge_events(table, inputs.read_next_batch(spark, data_dir))
    return table.read_with_commit().selectExpr(
        "* EXCEPT (commit)", f"if(commit = {commit_id}, 'inserted', 'stored') AS origin"
    )


def graph_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph, upsert the next batch, and return each edge with its change type."""
    table = loading.edge_table(spark, new_scratch_path(spark, "edges"))
    loading.merge_edges(table, inputs.read_timed_edges(spark, data_dir))
    commit_id = loading.merge_edges(
        table, build_event_edges(inputs.read_next_batch(spark, data_dir))
    )
    return table.read_with_commit().selectExpr(
        "src",
        "dst",
        "first_seen",
        f"if(commit = {commit_id}, change, 'unchanged') AS change",
    )


def deadlock_registry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deadlocks, merge the next batch, and flag new cycles and changed formation times."""
    registry = DeadlockRegistry(spark, new_scratch_path(spark, "registry"))
    registry.merge(inputs.read_timed_edges(spark, data_dir))
    commit_id = registry.merge(
        build_event_edges(inputs.read_next_batch(spark, data_dir))
    )
    return format_cycles(registry.after(commit_id)).drop("cycle_len")


def cycle_search_resume(
    spark: SparkSession, data_dir: str, first_run_len: int = 8
) -> DataFrame:
    """Find cycles of up to ``first_run_len`` nodes, then finish the search from saved state."""
    state_dir = new_scratch_path(spark, "search")
    ResumableSearch(spark, state_dir).run(
        inputs.read_timed_edges(spark, data_dir), stop_at=first_run_len
    )
    resumed_search = ResumableSearch(spark, state_dir)
    resumed_search.run()
    return format_cycles(resumed_search.cycles())
