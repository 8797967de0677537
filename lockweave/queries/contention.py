"""Lock contention queries: wait times, resource ownership, lock ordering and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from lockweave.functions.rings import length, format_nodes
from lockweave.operators import affinity, contention, lock_order, lock_plan
from lockweave.operators.events import get_wait_pairs
from lockweave.plans.checkpoints import checkpoint, new_scratch_path
from lockweave.queries import inputs
from lockweave.sources.tables import CommitTable


def wait_grant_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time and number of attempts before a grant, per process and resource."""
    return contention.wait_grants(inputs.events(spark, data_dir))


def starved_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resources that at least one waiting process never acquires."""
    return contention.starved_resources(inputs.events(spark, data_dir))


def holder_at_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource's latest holder as of each WAIT event."""
    return contention.holder_at_wait(inputs.events(spark, data_dir))


def resource_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's ownership history, with one row per ownership period."""
    return contention.resource_ownership_periods(inputs.events(spark, data_dir))


def peak_queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's peak queue depth, the time of the peak and the final depth."""
    return contention.peak_queue_depth(inputs.events(spark, data_dir))


def contention_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's wait sessions with multiple waiters, using a five-minute gap."""
    return contention.contention_episodes(inputs.events(spark, data_dir))


def contention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours when a resource has at least 20 waits and over 3x its prior 24-hour mean."""
    return contention.detect_contention_spikes(inputs.events(spark, data_dir))


def lock_order_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource pairs locked in both orders, with the process count for each order."""
    return lock_order.find_lock_order_inversions(inputs.events(spark, data_dir))


def lock_order_plan(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compute a lock order that prevents circular waits and store the dependencies it breaks."""
    dependencies = checkpoint(
        lock_plan.build_lock_dependencies(inputs.events(spark, data_dir))
    )
    feedback_arc_table = CommitTable(
        spark, path or new_scratch_path(spark, "habits"), lock_plan.DEPENDENCY_SCHEMA
    )
    feedback_arc_table.replace(lock_plan.find_feedback_arc_set(dependencies))
    return lock_plan.compute_lock_order(dependencies, feedback_arc_table.read())


def co_awaited_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource pairs with at least three shared waiters, as candidates for a single lock."""
    return affinity.co_awaited_resources(get_wait_pairs(inputs.events(spark, data_dir)))


def similar_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return process pairs with 3+ shared awaited resources and Jaccard similarity >= 0.8."""
    return affinity.similar_processes(get_wait_pairs(inputs.events(spark, data_dir)))


def frequent_resource_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of awaited resources (minimum support: five processes and 0.1%)."""
    itemsets = affinity.frequent_resource_sets(
        get_wait_pairs(inputs.events(spark, data_dir))
    )
    return itemsets.select(
        format_nodes("resources").alias("resources"),
        length("resources").alias("set_size"),
        "processes",
    )
