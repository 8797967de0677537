"""Resource allocation graph queries: edges, nodes, degrees, hotspots and paths."""

from pyspark.sql import DataFrame, SparkSession

from lockweave.functions.rings import length
from lockweave.operators import graph, paths
from lockweave.queries import inputs
from lockweave.sources.datasets import load


def event_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timestamped directed edge for each WAIT and HOLD row, keeping duplicates."""
    return inputs.read_timed_edges(spark, data_dir).select(
        "event_id", "src", "dst", "ts"
    )


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nodes, classified as process, resource or other by ID prefix."""
    return graph.extract_nodes(inputs.read_timed_edges(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with process, resource and distinct edge counts."""
    size = graph.compute_graph_size(_compute_degrees(spark, data_dir))
    return size.toDF("num_processes", "num_resources", "num_edges")


def edge_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct edge with its earliest timestamp."""
    return graph.get_first_seen_edges(inputs.read_timed_edges(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's in-degree and out-degree over distinct edges, omitting zero degrees."""
    return graph.unpivot_degrees(_compute_degrees(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's successors: a process's awaited resources or a resource's holders."""
    return graph.build_adjacency_lists(inputs.read_timed_edges(spark, data_dir))


def top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five resources with the most distinct waiters."""
    top = graph.get_top_nodes(
        graph.compute_contention(_compute_degrees(spark, data_dir)), "resource"
    )
    return top.withColumnRenamed("node", "resource_id")


def top_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five processes that wait for the most distinct resources."""
    top = graph.get_top_nodes(
        graph.compute_contention(_compute_degrees(spark, data_dir)), "process"
    )
    return top.withColumnRenamed("node", "process_id")


def daily_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five resources and processes, using only that day's edges."""
    return graph.find_daily_hotspots(inputs.read_timed_edges(spark, data_dir))


def graph_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new edges, processes and resources per day, with running totals."""
    return graph.compute_daily_growth(inputs.read_timed_edges(spark, data_dir))


def wait_for_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the process wait-for graph, with a resource count for each waiter-holder pair."""
    return paths.wait_for_graph(inputs.events(spark, data_dir))


def simple_paths(spark: SparkSession, data_dir: str, hops: int = 4) -> DataFrame:
    """Return all paths with exactly ``hops`` edges and no repeated nodes."""
    matching_paths = paths.simple_paths(inputs.read_timed_edges(spark, data_dir), hops)
    return paths.spell_paths(matching_paths).drop("nodes")


def shortest_path_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest recorded probe path for each source-destination pair."""
    shortest = paths.spell_paths(
        paths.shortest_path_per_pair(load(spark, data_dir, "probe_paths"))
    )
    return shortest.select("src", "dst", "path", length("nodes").alias("path_len"))


def _compute_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degrees(
        graph.deduplicate_edges(inputs.read_timed_edges(spark, data_dir))
    )
