"""Find the nodes on cycles, and the shortest cycle through each, without enumerating all cycles.

As in the exact search, a cycle is rooted at its best-connected node and paths from that root visit
only lower-ranked nodes. However, this search is breadth-first, with one row per root and node, so
it runs in polynomial time on any graph. The shortest paths to and from a node form a closed walk,
and a node's shortest closed walk is a simple cycle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockweave.functions.rings import rotate_to_min_node
from lockweave.operators.cycles import (
    BELOW_ROOT,
    MAX_CYCLE_LEN,
    repartition_by_root,
    validate_max_len,
    build_core_steps,
    build_initial_paths,
    get_required_hops,
    join_steps,
    build_opposite_frontier_filter,
    can_broadcast_steps,
    trim_to_core,
    find_two_node_cycles,
)
from lockweave.operators.graph import build_links
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint_with_metrics,
    union_all,
)
from lockweave.plans.sieves import KeyFilter

_STATE_COLUMNS = ("root", "root_rank", "depth", "head")
_ENDPOINT_KEYS = ("root", "head")
_DIRECTION_PREDICATES = {"out": "forward", "back": "NOT forward"}
_HOPS_PER_CHECKPOINT = 6


def find_nodes_on_cycles(edges: DataFrame, max_len: int = MAX_CYCLE_LEN) -> DataFrame:
    """Return each ``node`` on a cycle of up to ``max_len`` nodes. Duplicate edges are allowed."""
    links = checkpoint_with_metrics(build_links(edges))
    walks = _find_closed_walks(trim_to_core(links), max_len, with_routes=False)
    endpoints = walks.selectExpr("array(root, head) AS nodes").union(
        find_two_node_cycles(links.frame)
    )
    return endpoints.selectExpr("explode(nodes) AS node").distinct()


def find_shortest_cycles(edges: DataFrame, max_len: int = MAX_CYCLE_LEN) -> DataFrame:
    """Return each node's shortest cycle as ``(node, nodes)``, breaking ties lexicographically."""
    links = checkpoint_with_metrics(build_links(edges))
    longer_cycles = (
        _find_closed_walks(trim_to_core(links), max_len, with_routes=True)
        .withColumn("there", F.explode("out_routes"))
        .withColumn("home", F.explode("back_routes"))
        .withColumn("nodes", F.expr("concat(array(root), there, slice(home, 2, back))"))
        .select(
            F.expr("explode(array(root, head)) AS node"), rotate_to_min_node("nodes")
        )
    )
    two_node_cycles = find_two_node_cycles(links.frame).selectExpr(
        "explode(nodes) AS node", "nodes"
    )
    shortest = F.expr("min(struct(size(nodes), nodes)).nodes AS nodes")
    return two_node_cycles.union(longer_cycles).groupBy("node").agg(shortest)


def _find_closed_walks(
    core: MeasuredFrame, max_len: int, with_routes: bool
) -> DataFrame:
    """Find ``(root, head)`` pairs whose ``out`` and ``back`` distances sum to at most ``max_len``."""
    validate_max_len(max_len)
    initial_paths = build_initial_paths(core).selectExpr(
        "*", "1 AS depth", "array(array(head)) AS routes"
    )
    known = initial_paths.selectExpr(
        *_STATE_COLUMNS,
        *(
            f"if({predicate}, 1, NULL) AS {direction}"
            for direction, predicate in _DIRECTION_PREDICATES.items()
        ),
        *(
            f"if({predicate}, routes, NULL) {direction}_routes"
            for direction, predicate in _DIRECTION_PREDICATES.items()
            if with_routes
        ),
    )
    search = _search_by_root if can_broadcast_steps(core) else _search_by_frontier
    return search(known, core, max_len, with_routes).filter(
        f"out + back <= {max_len:d}"
    )


def _search_by_root(
    known: DataFrame, core: MeasuredFrame, max_len: int, with_routes: bool
) -> DataFrame:
    """Run the BFS partitioned by root, with broadcast steps and several hops per checkpoint."""
    steps = F.broadcast(build_core_steps(core))
    join_keys = ["origin", "forward"]
    hops_per_batch = _HOPS_PER_CHECKPOINT
    directions_sql = _build_directions_sql(max_len)
    is_frontier = F.expr(f"coalesce({directions_sql}) IS NOT NULL")
    # A null direction never matches in the join, which preserves each row. Frontier rows also expand.
    explode_directions_sql = (
        f"explode(array_distinct(array(NULL, {directions_sql}))) AS forward"
    )
    aggregates = _build_merge_aggregates(with_routes)
    estimated_rows = core.rows
    finished = []
    for depth in range(1, max(max_len - 1, 2), hops_per_batch):
        known = repartition_by_root(known, estimated_rows)
        for _ in range(min(hops_per_batch, max_len - 1 - depth)):
            candidate_hops = known.selectExpr(
                "*", "head AS origin", explode_directions_sql
            ).join(steps, join_keys, "left")
            known = (
                _advance_frontier(candidate_hops, with_routes)
                .groupBy(*_STATE_COLUMNS)
                .agg(*aggregates)
            )
        # Roots with an empty frontier are finished and excluded from later iterations.
        is_root_active = F.bool_or(is_frontier).over(Window.partitionBy("root"))
        state = checkpoint_with_metrics(
            known.withColumn("goes_on", is_root_active), tips=F.count_if(is_frontier)
        )
        finished.append(state.frame.filter("NOT goes_on"))
        known = state.frame.filter("goes_on").drop("goes_on")
        estimated_rows = state.metrics["tips"] * hops_per_batch
        if not estimated_rows:
            break
    return union_all([*finished, known])


def _search_by_frontier(
    arrivals: DataFrame, core: MeasuredFrame, max_len: int, with_routes: bool
) -> DataFrame:
    """Run the BFS by layer, checkpointing only newly reached nodes and looking up their earlier distances.

    Each row in a layer holds the routes for its own depth, plus any previously known distance.
    """
    directions_sql = _build_directions_sql(max_len)
    closes_cycle = f"out + back <= {max_len:d}"
    aggregates = _build_merge_aggregates(with_routes)
    layers = []
    current_depth_routes = {
        f"{direction}_routes": F.expr(
            f"if({direction} = depth, {direction}_routes, NULL)"
        )
        for direction in (_DIRECTION_PREDICATES if with_routes else ())
    }
    for depth in range(1, max_len):
        newly_reached = (
            arrivals.groupBy(*_STATE_COLUMNS)
            .agg(*aggregates)
            .filter("depth IN (out, back)")
        )
        layer = checkpoint_with_metrics(
            newly_reached.withColumns(current_depth_routes),
            tips=F.expr(f"count(coalesce({directions_sql}))"),
            closed=F.expr(f"count_if({closes_cycle})"),
        )
        layers.append(layer)
        known = union_all(saved_layer.frame for saved_layer in layers)
        if not layer.metrics["tips"] or depth == max_len - 1:
            break
        frontier = layer.frame.selectExpr(
            "*", "head AS origin", f"explode(array({directions_sql})) AS forward"
        )
        frontier = frontier.dropna(subset="forward")
        can_broadcast = layer.fits_broadcast()
        if not can_broadcast and depth < get_required_hops(max_len):
            # Once a root is exhausted in one direction, only nodes reached in it can close a cycle.
            opposite_filter = build_opposite_frontier_filter(
                frontier, layer.metrics["tips"]
            )
            is_one_way = F.expr("out IS NULL OR back IS NULL")
            frontier = opposite_filter.keep(frontier.filter(is_one_way)).unionByName(
                frontier.filter(~is_one_way)
            )
        expanded = checkpoint_with_metrics(
            _advance_frontier(
                join_steps(frontier, layer.metrics["tips"], core, few=can_broadcast),
                with_routes,
            )
        )
        previous_distances = KeyFilter(
            expanded.frame, _ENDPOINT_KEYS, expanded.rows
        ).keep(known.select(*_STATE_COLUMNS, *_DIRECTION_PREDICATES))
        arrivals = union_all(
            [expanded.frame, previous_distances.withColumn("depth", F.lit(depth + 1))]
        )
    if not with_routes:
        return known
    closed_walk_filter = KeyFilter(
        known.filter(closes_cycle),
        _ENDPOINT_KEYS,
        sum(layer.metrics["closed"] for layer in layers),
    )
    return closed_walk_filter.keep(known).groupBy(*_ENDPOINT_KEYS).agg(*aggregates)


def _build_directions_sql(max_len: int) -> str:
    """Build two SQL values: ``true`` for a forward frontier row, and ``false`` for a backward one.

    Beyond half of ``max_len``, the return distance is already known, so a row is expanded only if
    its closed walk is within the limit.
    """
    can_expand = f"(depth < {get_required_hops(max_len)} OR out + back <= {max_len:d})"
    return f"if(out = depth AND {can_expand}, true, NULL), if(back = depth AND {can_expand}, false, NULL)"


def _advance_frontier(candidate_hops: DataFrame, with_routes: bool) -> DataFrame:
    """Advance one hop to nodes ranked below the root. Routes omit the root and follow edge direction."""
    extended_route_sql = {
        "out": "array_append(route, next)",
        "back": "array_prepend(route, next)",
    }
    columns = []
    for direction, predicate in _DIRECTION_PREDICATES.items():
        updates = {direction: f"{direction} + 1"}
        if with_routes:
            updates[f"{direction}_routes"] = (
                f"transform({direction}_routes, route -> {extended_route_sql[direction]})"
            )
        columns += [
            f"CASE WHEN forward IS NULL THEN {name} WHEN {predicate} THEN {value} END AS {name}"
            for name, value in updates.items()
        ]
    return candidate_hops.filter(f"forward IS NULL OR {BELOW_ROOT}").selectExpr(
        "root",
        "root_rank",
        "depth + 1 AS depth",
        "coalesce(next, head) AS head",
        *columns,
    )


def _build_merge_aggregates(with_routes: bool) -> list[Column]:
    """Build aggregates for each direction's minimum distance and, optionally, two tie-breaking routes.

    A cycle's canonical form starts at its smallest node. If that node is on a route, the best route
    is the lexicographically smallest from that node on; otherwise, it is the smallest from its start.
    """
    aggregates = [
        F.min(direction).alias(direction) for direction in _DIRECTION_PREDICATES
    ]
    for direction in _DIRECTION_PREDICATES if with_routes else ():
        routes = F.col(f"{direction}_routes")
        rotated_routes = F.transform(
            routes, lambda route: F.array(rotate_to_min_node(route), route)
        )
        best_from_start, best_from_min_node = (
            F.min(
                F.when(
                    routes.isNotNull(),
                    F.struct(direction, F.array_min(candidates).alias("best")),
                )
            )["best"]
            for candidates in (routes, rotated_routes)
        )
        best_routes = F.when(
            best_from_start.isNotNull(),
            F.array_distinct(F.array(best_from_start, best_from_min_node[1])),
        )
        aggregates.append(best_routes.alias(f"{direction}_routes"))
    return aggregates
