"""Persisted sketches and Bloom filters that can be queried without rereading the events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockweave.operators import sketches
from lockweave.operators.graph import EDGE_KEYS
from lockweave.sources.tables import CommitTable

_SIZE_SCHEMA = "period string, " + ", ".join(
    f"{name} binary" for name in sketches.SIZE_METRICS
)
_FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("blocks", "block", *sketches.BLOOM_WORDS)
)


def store_size_sketches(timed_edges: DataFrame, path: str) -> None:
    """Append a batch's daily sketches to a table. Replaying a batch does not change estimates."""
    table = CommitTable(timed_edges.sparkSession, path, _SIZE_SCHEMA)
    table.append(sketches.size_sketches(timed_edges))


def load_size_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the graph size per period and overall from the stored sketches."""
    return sketches.estimate_graph_size(CommitTable(spark, path, _SIZE_SCHEMA).read())


def store_edge_filter(edges: DataFrame, path: str) -> None:
    """Store a Bloom filter sized for ``edges``, which may have duplicates and is scanned twice."""
    approx_edge_count = edges.agg(
        F.approx_count_distinct(F.xxhash64(*EDGE_KEYS))
    ).first()[0]
    num_blocks = sketches.get_bloom_block_count(approx_edge_count)
    bloom = sketches.edge_filter(edges, num_blocks).withColumn(
        "blocks", F.lit(num_blocks)
    )
    CommitTable(edges.sparkSession, path, _FILTER_SCHEMA).replace(bloom)


def probe_edge_filter(edges: DataFrame, path: str) -> DataFrame:
    """Flag each edge as ``maybe_known`` or definitely new using the stored Bloom filter."""
    bloom = CommitTable(edges.sparkSession, path, _FILTER_SCHEMA).read()
    size_row = bloom.select("blocks").first()
    return sketches.probe_bloom_filter(
        edges, bloom, size_row["blocks"] if size_row else 1
    )
