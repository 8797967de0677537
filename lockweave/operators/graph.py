"""Resource allocation graph operators: edges, nodes, degrees and hotspots.

The graph is cumulative. Logs do not record releases, so an edge persists once it has been seen.
Functions that take ``by`` treat each distinct value of those columns as a separate graph.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockweave.functions.ids import is_process, is_resource, node_kind
from lockweave.functions.rings import format_nodes
from lockweave.plans.checkpoints import MeasuredFrame, checkpoint_with_metrics
from lockweave.plans.joins import splittable_join
from lockweave.plans.ordering import top_n_per_key, split_hot_keys
from lockweave.plans.sieves import KeyFilter, can_broadcast_digests

EDGE_KEYS = ("src", "dst")
DEFAULT_TOP_N = 5
# Prefiltering stops once a pass retains more than this fraction of the links.
_PREFILTER_STOP_RATIO = 0.85


def deduplicate_edges(timed_edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate repeated events into the graph's distinct ``(src, dst)`` edges."""
    return timed_edges.select(*by, *EDGE_KEYS).distinct()


def get_first_seen_edges(timed_edges: DataFrame, time_col: str = "ts") -> DataFrame:
    """Return the distinct edges, each with its earliest timestamp as ``first_seen``."""
    return timed_edges.groupBy(*EDGE_KEYS).agg(F.min(time_col).alias("first_seen"))


def build_links(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group edges into links: one row per unordered pair of distinct nodes, ``low`` and ``high``.

    ``up`` flags an edge from low to high, and ``down`` an edge from high to low.
    """
    return build_links_with_self_loops(edges.filter("src <> dst"), by)


def build_links_with_self_loops(
    edges: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Like :func:`build_links`, but keep self-loops, with both ``up`` and ``down`` false."""
    low = F.least(*EDGE_KEYS).alias("low")
    high = F.greatest(*EDGE_KEYS).alias("high")
    return edges.groupBy(*by, low, high).agg(
        F.expr("bool_or(src < dst) AS up"), F.expr("bool_or(src > dst) AS down")
    )


def find_transit_nodes(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(node, degree)`` for nodes with an edge from one neighbour and to another."""
    return (
        links.selectExpr(
            *by, "stack(2, low, up, down, high, down, up) AS (node, leaves, enters)"
        )
        .groupBy(*by, "node")
        .agg(
            F.expr("count(1) AS degree"),
            F.expr("bool_or(leaves) AND bool_or(enters) AS through"),
        )
        .filter("through AND degree > 1")
        .drop("through")
    )


def prefilter_links(links: MeasuredFrame, by: Sequence[str] = ()) -> MeasuredFrame:
    """Drop most links of a large graph that are not on any cycle of three or more nodes.

    Links are filtered map-side, so each pass shuffles only the degree counts per node hash.
    Hash collisions can produce false-positive transit nodes, but never false negatives.
    """
    while not links.fits_broadcast():
        hash_cols = {
            f"_{endpoint}": F.hash(*by, endpoint) for endpoint in ("low", "high")
        }
        candidates = links.frame.withColumns(hash_cols)
        hashed_links = candidates.selectExpr(
            "_low AS low", "_high AS high", "up", "down"
        )
        transit_filter = KeyFilter(
            find_transit_nodes(hashed_links), ["node"], links.rows
        )
        candidates = transit_filter.keep(
            transit_filter.keep(candidates, ["_low"]), ["_high"]
        ).drop(*hash_cols)
        is_large = not can_broadcast_digests(candidates.sparkSession, links.rows)
        links, previous_rows = (
            checkpoint_with_metrics(candidates, columnar=is_large),
            links.rows,
        )
        if not 0 < links.rows <= _PREFILTER_STOP_RATIO * previous_rows:
            break
    return links


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert links back into directed ``(src, dst)`` edges."""
    candidate_edges = links.selectExpr(
        "stack(2, low, high, up, high, low, down) AS (src, dst, present)"
    )
    return candidate_edges.filter("present").drop("present")


def join_node_labels(
    edges: DataFrame, labels: MeasuredFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by ``node`` to both edge endpoints, as ``src_*`` and ``dst_*``."""
    can_broadcast = labels.fits_broadcast()
    for endpoint in EDGE_KEYS:
        column_names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in labels.frame.columns
        ]
        edges = splittable_join(
            edges,
            labels.frame.toDF(*column_names),
            [endpoint],
            how,
            right_fits=can_broadcast,
        )
    return edges


def extract_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct edge endpoint as ``node``, with its ``kind``."""
    nodes = edges.select(F.explode(F.array(*EDGE_KEYS)).alias("node")).distinct()
    return nodes.withColumn("kind", node_kind("node"))


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``(node, in_degree, out_degree)`` from distinct edges in a single aggregation."""
    endpoints = edges.selectExpr(
        *by, "stack(2, src, true, dst, false) AS (node, leaves)"
    )
    return endpoints.groupBy(*by, "node").agg(
        F.expr("count_if(NOT leaves) AS in_degree"),
        F.expr("count_if(leaves) AS out_degree"),
    )


def unpivot_degrees(node_degrees: DataFrame) -> DataFrame:
    """Unpivot :func:`degrees` output to ``(node, direction, degree)``, dropping zero degrees."""
    return node_degrees.selectExpr(
        "node", "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    ).filter("degree > 0")


def compute_graph_size(node_degrees: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``processes``, ``resources`` and ``edges`` from the output of :func:`degrees`."""
    return node_degrees.groupBy(*by).agg(
        F.count_if(is_process("node")).alias("processes"),
        F.count_if(is_resource("node")).alias("resources"),
        F.expr("coalesce(sum(out_degree), 0) AS edges"),
    )


def compute_contention(node_degrees: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(kind, node, degree)``: waiters per resource and resources requested per process."""
    degree = F.when(is_resource("node"), F.col("in_degree")).when(
        is_process("node"), F.col("out_degree")
    )
    return node_degrees.select(
        *by, node_kind("node").alias("kind"), "node", degree.alias("degree")
    ).filter("degree > 0")


def get_top_nodes(
    contention: DataFrame, kind: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return ``(pos, node, degree)`` for the ``top_n`` nodes of the given kind.

    Nodes are ranked by their :func:`compute_contention` degree, with ties broken by id.
    """
    top_nodes = (
        contention.filter(F.col("kind") == kind)
        .orderBy(F.desc("degree"), "node")
        .limit(top_n)
    )
    ranking = top_nodes.selectExpr(
        "sort_array(collect_list(struct(-degree, node, degree))) AS ranking"
    )
    return ranking.select(F.posexplode("ranking")).selectExpr(
        "pos + 1L AS pos", "col.node", "col.degree"
    )


def find_daily_hotspots(
    timed_edges: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top resources and processes by contention, using a separate graph per day."""
    by = ["day"]
    daily_edges = timed_edges.filter("ts IS NOT NULL").withColumn(
        "day", F.col("ts").cast("date")
    )
    contention = compute_contention(degrees(deduplicate_edges(daily_edges, by), by), by)
    top_nodes = top_n_per_key(
        contention, ["day", "kind"], [F.desc("degree"), "node"], top_n
    )
    return top_nodes.select("day", "kind", "pos", "node", "degree")


def compute_daily_growth(timed_edges: DataFrame) -> DataFrame:
    """Count the new edges, processes and resources per day, with running totals."""
    edges = get_first_seen_edges(timed_edges.filter("ts IS NOT NULL"))
    edges = edges.withColumn("day", F.col("first_seen").cast("date"))
    nodes = (
        edges.select("day", F.explode(F.array(*EDGE_KEYS)).alias("node"))
        .groupBy("node")
        .agg(F.min("day").alias("day"))
    )
    daily_counts = (
        nodes.unionByName(edges.select("day"), allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.count_if(F.col("node").isNull()).alias("new_edges"),
            F.count_if(is_process("node")).alias("new_processes"),
            F.count_if(is_resource("node")).alias("new_resources"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per calendar day.
    cumulative_window = Window.orderBy("day")
    return daily_counts.withColumns(
        {
            f"total_{name}": F.sum(f"new_{name}").over(cumulative_window)
            for name in ("edges", "processes", "resources")
        }
    )


def build_adjacency_lists(edges: DataFrame, chunked: bool = False) -> DataFrame:
    """Return ``(src, neighbors, neighbor_count)``, with neighbours sorted and space-separated.

    A hot key's list is sorted and formatted in chunks across many tasks, and only the formatted
    strings are concatenated into the final row. With ``chunked``, the chunks remain separate rows
    ordered by an extra ``piece`` column, so row size does not grow with a hub's degree.
    Duplicate edges are allowed.
    """
    list_aggs = [
        format_nodes(F.sort_array(F.collect_list("dst"))).alias("neighbors"),
        F.count("*").alias("neighbor_count"),
    ]
    regular_edges, hot_edges = split_hot_keys(
        edges.select(*EDGE_KEYS), ["src"], ["dst"]
    )
    regular_lists = regular_edges.groupBy("src").agg(*list_aggs)
    if chunked:
        regular_lists = regular_lists.withColumn("piece", F.lit(0))
    if hot_edges is None:
        return regular_lists
    chunks = hot_edges.groupBy("src", F.col("_chunk").alias("piece")).agg(*list_aggs)
    if chunked:
        return regular_lists.unionByName(chunks)
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece", "neighbors")))[
        "neighbors"
    ]
    merge_aggs = [
        format_nodes(sorted_chunks).alias("neighbors"),
        F.sum("neighbor_count").alias("neighbor_count"),
    ]
    return regular_lists.unionByName(chunks.groupBy("src").agg(*merge_aggs))
