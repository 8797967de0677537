"""Compute the exact number of processes that can reach each target node.

The naive approach lists every reachable target for each node, which pairs all waiters of a hot
resource with everything downstream of it. Instead, paths are split at hubs: a node lists only what
it reaches without crossing one, and nodes with the same route to the hubs share downstream results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.operators.propagation import SHORTEST_DISTANCE, propagate
from lockweave.plans.checkpoints import MeasuredFrame, checkpoint, union_all
from lockweave.plans.joins import (
    find_hot_keys,
    splittable_join,
    tiled_join,
    with_hot_key_counts,
)

# Prefix for the copy of a hub that its outgoing links start from. IDs never contain whitespace.
_OUTLET = " "


def processes_behind(links: DataFrame, nodes: MeasuredFrame) -> DataFrame:
    """Count the processes that reach each target, including itself, and their maximum distance.

    Returns ``(target, processes, farthest)``.
    ``links`` are ``(src, dst, weight)`` and are read more than once. ``nodes`` are
    ``(node, is_target, processes)``, where ``processes`` is how many processes the node represents.
    """
    targets = nodes.frame.filter("is_target").selectExpr(
        "node", "node AS target", "0L AS value"
    )
    process_counts = nodes.frame.filter("processes > 0").select("node", "processes")

    def join_process_counts(distances: DataFrame) -> DataFrame:
        return splittable_join(
            distances, process_counts, ["node"], right_fits=nodes.fits_broadcast()
        )

    links = links.select("src", "dst", "weight")
    hubs = find_hot_keys(links, ["dst"])
    if hubs.rows:
        local_distances, hub_distances = _compute_hub_distances(hubs, links, targets)
        reachability = _aggregate_by_route(
            join_process_counts(local_distances), hub_distances
        )
    else:
        reachability = join_process_counts(
            propagate(links, targets, SHORTEST_DISTANCE, topics=["target"])
        )
    return reachability.groupBy("target").agg(
        F.sum("processes").alias("processes"), F.max("value").alias("farthest")
    )


def _compute_hub_distances(
    hubs: MeasuredFrame, links: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute distances from nodes to targets and hubs without crossing a hub, and from hubs to targets."""
    with_src_counts, with_dst_counts = (
        with_hot_key_counts(links, [endpoint], hubs, "crowd")
        for endpoint in ("src", "dst")
    )
    is_hub = F.col("crowd").isNotNull()
    split_src = F.when(is_hub, F.concat(F.lit(_OUTLET), "src")).otherwise(F.col("src"))
    hub_seeds = with_dst_counts.filter(is_hub).selectExpr(
        "dst AS node", "dst AS target", "0L AS value"
    )
    seeds = [
        targets.withColumn("is_hub", F.lit(False)),
        hub_seeds.withColumn("is_hub", F.lit(True)),
    ]
    local_distances = checkpoint(
        propagate(
            with_src_counts.withColumn("src", split_src),
            union_all(seeds).distinct(),
            SHORTEST_DISTANCE,
            topics=["target", "is_hub"],
        )
    )

    is_hub_copy = F.col("node").startswith(_OUTLET)
    from_hubs = local_distances.filter(is_hub_copy).withColumn("node", F.ltrim("node"))
    hub_links = (
        from_hubs.filter("is_hub")
        .select("node", "target", "value")
        .toDF(*links.columns)
    )
    hub_distances = propagate(
        hub_links, from_hubs.filter("NOT is_hub"), SHORTEST_DISTANCE, topics=["target"]
    )
    return local_distances.filter(~is_hub_copy), checkpoint(
        hub_distances.toDF("hub", "target", "onward")
    )


def _aggregate_by_route(
    local_distances: DataFrame, hub_distances: DataFrame
) -> DataFrame:
    """Return the number of ``processes`` and their maximum distance for each route and target."""
    route_hubs = F.sort_array(
        F.collect_list(F.struct(F.col("target").alias("hub"), "value"))
    )
    routes = checkpoint(
        local_distances.filter("is_hub")
        .groupBy("node", "processes")
        .agg(route_hubs.alias("route"))
    )
    route_counts = routes.groupBy("route").agg(F.sum("processes").alias("on_route"))
    hub_paths = tiled_join(
        checkpoint(route_counts).select("*", F.inline("route")), hub_distances, ["hub"]
    )
    direct_paths = splittable_join(
        local_distances.filter("NOT is_hub"), routes.drop("processes"), ["node"], "left"
    )
    paths = union_all(
        [
            hub_paths.selectExpr(
                "route", "target", "on_route", "value + onward AS via_hub"
            ),
            direct_paths.select("route", "target", "processes", "value"),
        ]
    )
    # The hub path is the shortest for some process unless all on the route have a shorter direct path.
    max_distance_sql = "if(max(on_route) > sum(processes), min(via_hub), least(min(via_hub), max(value)))"
    return paths.groupBy("route", "target").agg(
        F.expr("coalesce(max(on_route), sum(processes)) AS processes"),
        F.expr(max_distance_sql).alias("value"),
    )
