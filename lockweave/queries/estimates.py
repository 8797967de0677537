"""Approximate queries based on sketches, Bloom filters and sampling."""

from pyspark.sql import DataFrame, SparkSession

from lockweave.jobs import summaries
from lockweave.operators import sketches
from lockweave.operators.contention import wait_grants
from lockweave.operators.events import build_event_edges
from lockweave.operators.graph import deduplicate_edges
from lockweave.plans.checkpoints import new_scratch_path
from lockweave.queries import inputs


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall graph size from stored daily sketches."""
    path = new_scratch_path(spark, "size-sketches")
    summaries.store_size_sketches(inputs.read_timed_edges(spark, data_dir), path)
    return summaries.load_size_estimates(spark, path)


def approx_heavy_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter resources with at least 0.5% of all WAIT rows, including retries."""
    return sketches.find_heavy_hitter_resources(inputs.events(spark, data_dir))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p90 and p99 wait-to-grant times in seconds."""
    return sketches.estimate_wait_quantiles(wait_grants(inputs.events(spark, data_dir)))


def approx_cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cycle counts in four length buckets, to within 10%."""
    return sketches.estimate_cycles(inputs.read_timed_edges(spark, data_dir))


def approx_upstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many processes depend on each resource, directly or transitively."""
    return sketches.estimate_upstream_reach(
        inputs.read_checkpointed_edges(spark, data_dir)
    )


def approx_new_edge_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a stored Bloom filter to identify edges in the next batch that are definitely new."""
    path = new_scratch_path(spark, "edge-filter")
    summaries.store_edge_filter(inputs.read_timed_edges(spark, data_dir), path)
    batch_edges = deduplicate_edges(
        build_event_edges(inputs.read_next_batch(spark, data_dir))
    )
    return summaries.probe_edge_filter(batch_edges, path)
