"""Cycle detection for resource allocation graphs.

A cycle is a closed directed path of two or more distinct nodes, stored as an array ``nodes`` that
starts at its smallest node. It is a circular wait in the cumulative graph: a wait that was later
granted is a two-node cycle, and the edges of a cycle need not have existed at the same time.

The exact search has four stages:

1. Two-node cycles are found by grouping the edges into links, one per unordered node pair.
2. Nodes that cannot be on a cycle of three or more nodes are trimmed, which leaves a small core.
3. Each cycle is rooted at its highest-ranked node by degree, and paths from a root visit only
   lower-ranked nodes. Each cycle is therefore found once, and paths start at hubs instead of
   crossing them, which would join every waiter to every holder (Chiba and Nishizeki, 1985).
4. The search is bidirectional: a cycle is a forward path and a backward path that meet opposite
   the root. This halves both the number of joins and the depth to which paths fan out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.rings import rotate_to_min_node
from lockweave.operators.graph import (
    EDGE_KEYS,
    links_to_edges,
    join_node_labels,
    build_links,
    find_transit_nodes,
    prefilter_links,
)
from lockweave.operators.groups import find_core_groups
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
    union_all,
)
from lockweave.plans.joins import splittable_join, get_tile_size, tiled_join
from lockweave.plans.sieves import KeyFilter, can_broadcast_digests

MAX_CYCLE_LEN = 25
# When the core is small enough to broadcast, hops need no shuffle and this many run as one query.
HOPS_PER_CHECKPOINT = 4
RANKS_PER_DEGREE = 65_536
# Trimming stops once a pass retains more than this fraction of the links. A core that is shuffled
# on every hop justifies more trimming than one that is broadcast.
_ENOUGH_WHEN_BROADCAST = 0.55
_ENOUGH_WHEN_SHUFFLED = 0.85
# A graph counts as dense once the mean degree of its links' lower-degree endpoints reaches this.
_ORDINARY_BRANCHING = 5
# Estimated number of paths generated per link when searching a typical core.
_PATHS_PER_LINK = 4
BELOW_ROOT = "(next_rank < root_rank OR next_rank = root_rank AND next < root)"


class PathLimitExceededError(RuntimeError):
    """Raised when enumerating all cycles requires more than ``max_paths`` paths."""


def find_cycles(
    edges: DataFrame,
    max_len: int = MAX_CYCLE_LEN,
    by: Sequence[str] = (),
    max_paths: int | None = None,
) -> DataFrame:
    """Return each cycle of up to ``max_len`` nodes exactly once, as ``(*by, nodes)``.

    Duplicate edges are allowed. A dense graph can contain exponentially many cycles. If
    ``max_paths`` is set, the search raises :class:`PathLimitExceededError` once the path count
    exceeds it; it never returns a partial result.
    """
    validate_max_len(max_len)
    return find_cycles_from_links(
        checkpoint_with_metrics(build_links(edges, by)), max_len, by, max_paths
    )


def find_cycles_from_links(
    links: MeasuredFrame,
    max_len: int = MAX_CYCLE_LEN,
    by: Sequence[str] = (),
    max_paths: int | None = None,
) -> DataFrame:
    """Run :func:`find_cycles` on edges already grouped by :func:`build_links`."""
    validate_max_len(max_len)
    two_node_cycles = find_two_node_cycles(links.frame, by)
    if max_len == 2:
        return two_node_cycles
    return two_node_cycles.unionByName(
        _search_exact(trim_to_core(links, by), max_len, by, max_paths)
    )


def find_cycles_pruned(edges: DataFrame, max_len: int = MAX_CYCLE_LEN) -> DataFrame:
    """Find a subset of the cycles in polynomial time, regardless of graph density.

    Among equal-length paths between two nodes, only the lexicographically smallest is extended.
    Some cycles are missed, but at least one shortest cycle through each node is found, so every
    deadlocked node appears in the result. Duplicate edges are allowed.
    """
    validate_max_len(max_len)
    links = checkpoint_with_metrics(build_links(edges))
    return find_two_node_cycles(links.frame).unionByName(
        _search_pruned(trim_to_core(links), max_len)
    )


def find_two_node_cycles(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the links that have an edge in both directions as two-node cycles."""
    return links.filter("up AND down").selectExpr(*by, "array(low, high) AS nodes")


def trim_once(links: MeasuredFrame, by: Sequence[str] = ()) -> MeasuredFrame:
    """Keep only the links whose endpoints are both transit nodes.

    Adds ``low_rank`` and ``high_rank``: the node's degree, with ties broken by a hash so that
    sequential ids along a cycle do not cause every node to traverse all of it.
    """
    rank_expr = f"degree * {RANKS_PER_DEGREE} + pmod(hash(node), {RANKS_PER_DEGREE})"
    transit_nodes = find_transit_nodes(links.frame, by).selectExpr(
        *by, "node", rank_expr
    )
    trimmed = links.frame.drop("low_rank", "high_rank")
    can_broadcast = links.fits_broadcast()
    for endpoint in ("low", "high"):
        ranks = transit_nodes.toDF(*by, endpoint, f"{endpoint}_rank")
        trimmed = splittable_join(
            trimmed, ranks, [*by, endpoint], right_fits=can_broadcast
        )
    return checkpoint_core(trimmed)


def checkpoint_core(ranked_links: DataFrame) -> MeasuredFrame:
    """Checkpoint trimmed links with the metrics used to choose a search strategy."""
    avg_min_degree = (
        f"coalesce(avg(least(low_rank, high_rank)), 0) / {RANKS_PER_DEGREE}"
    )
    return checkpoint_with_metrics(ranked_links, branching=F.expr(avg_min_degree))


def trim_to_core(links: MeasuredFrame, by: Sequence[str] = ()) -> MeasuredFrame:
    """Repeat :func:`trim_once` until a pass removes too few links to justify another.

    All cycles of three or more nodes are preserved.
    """
    links = prefilter_links(links, by)
    while True:
        core = trim_once(links, by)
        stop_ratio = (
            _ENOUGH_WHEN_BROADCAST
            if can_broadcast_steps(core)
            else _ENOUGH_WHEN_SHUFFLED
        )
        if not core.rows or core.rows > stop_ratio * links.rows:
            return core
        links = core


def build_core_steps(core: MeasuredFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the ``forward`` and backward traversal steps from ``origin`` to ``next``."""
    steps = core.frame.selectExpr(
        *by,
        """stack(4,
            up,   true,  low,  high, low_rank,  high_rank,
            up,   false, high, low,  high_rank, low_rank,
            down, true,  high, low,  high_rank, low_rank,
            down, false, low,  high, low_rank,  high_rank
        ) AS (present, forward, origin, next, origin_rank, next_rank)""",
    )
    return steps.filter("present")


def can_broadcast_steps(core: MeasuredFrame) -> bool:
    """Return whether the steps can be broadcast. Each link produces at most four steps."""
    return core.fits_broadcast(copies=4)


def join_steps(
    tips: DataFrame,
    rows: int,
    core: MeasuredFrame,
    by: Sequence[str] = (),
    *,
    few: bool = False,
) -> DataFrame:
    """Join the frontier paths in ``tips`` on ``origin`` to steps too large to broadcast.

    ``rows`` is the frontier's row count. Unmatched steps are filtered out before the shuffle.
    Set ``few`` if the frontier is small enough to broadcast, so that no steps are shuffled.
    """
    steps = build_core_steps(core, by)
    join_keys = ["origin", "forward", *by]
    if not few:
        steps = KeyFilter(tips, join_keys, rows).keep(steps)
    return tiled_join(
        tips, steps, join_keys, left_fits=few, rows=max(rows, 2 * core.rows)
    )


def build_opposite_frontier_filter(
    tips: DataFrame, rows: int, by: Sequence[str] = ()
) -> KeyFilter:
    """Build a filter for frontier paths whose root also has one in the opposite direction.

    ``tips`` is the frontier and ``rows`` is its row count.
    """
    return KeyFilter(
        tips.withColumn("forward", ~F.col("forward")), ["root", "forward", *by], rows
    )


def repartition_by_root(paths: DataFrame, rows: int) -> DataFrame:
    """Repartition by ``root``. Paths are pruned per root, so one shuffle serves many hops."""
    return paths.repartition(_get_path_partition_count(paths, rows), "root")


def validate_max_len(max_len: int) -> None:
    """Raise ``ValueError`` if ``max_len`` is below the minimum cycle length of two."""
    if max_len < 2:
        raise ValueError("a cycle has at least two nodes")


def get_required_hops(cycle_len: int) -> int:
    """Return the hops needed in each direction to close cycles of up to ``cycle_len`` nodes."""
    return (cycle_len + 1) // 2


def build_initial_paths(core: MeasuredFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the one-hop paths. A path runs from ``root`` through the ``via`` nodes to ``head``."""
    descending_steps = build_core_steps(core, by).filter(
        "(next_rank, next) < (origin_rank, origin)"
    )
    # If ``via`` were a literal, Spark would filter the steps by it and broadcast them twice.
    return descending_steps.selectExpr(
        *by,
        "forward",
        "origin AS root",
        "origin_rank AS root_rank",
        "slice(array(origin), 1, 0) AS via",
        "next AS head",
    )


def extend_paths(
    tips: DataFrame,
    core: MeasuredFrame,
    hops: int,
    by: Sequence[str] = (),
    max_paths: int | None = None,
) -> DataFrame:
    """Return the equal-length paths in ``tips`` and their extensions by up to ``hops`` hops.

    Expansion stops early when the frontier is empty in either direction, since no longer cycle
    can then close. When paths must be shuffled, this check is also applied per root.
    """
    broadcast_steps = can_broadcast_steps(core)
    steps = build_core_steps(core, by)
    join_keys = ["origin", "forward", *by]
    # With a high branching factor, count and rebalance the paths after every hop.
    stride = (
        HOPS_PER_CHECKPOINT
        if broadcast_steps and core.metrics["branching"] < _ORDINARY_BRANCHING
        else 1
    )
    paths = [tips]
    path_count = 0
    broadcast_frontier = False
    frontier_rows = 0 if broadcast_steps else tips.count()
    for completed_hops in range(0, hops if core.rows else 0, stride):
        tips = tips.selectExpr("*", "head AS origin")
        needs_shuffle = not (broadcast_steps or broadcast_frontier)
        if needs_shuffle:
            tips = build_opposite_frontier_filter(tips, frontier_rows, by).keep(tips)
        if broadcast_steps:
            extended = _extend_one_hop(tips.join(F.broadcast(steps), join_keys), by)
        else:
            extended = _extend_one_hop(
                join_steps(tips, frontier_rows, core, by, few=broadcast_frontier), by
            )
        for _ in range(1, min(stride, hops - completed_hops)):
            # Emit each frontier path twice: with a null join key to retain it, and to extend it.
            origin_expr = (
                "explode(if(is_tip, array(NULL, head), array(NULL))) AS origin"
            )
            extended = _extend_one_hop(
                extended.selectExpr("*", origin_expr).join(
                    F.broadcast(steps), join_keys, "left"
                ),
                by,
            )
        checkpointed = checkpoint_with_metrics(
            extended,
            columnar=needs_shuffle
            and not can_broadcast_digests(
                extended.sparkSession, frontier_rows * (completed_hops + 2)
            ),
            forward=F.expr("count_if(is_tip AND forward)"),
            backward=F.expr("count_if(is_tip AND NOT forward)"),
        )
        paths.append(checkpointed.frame)
        path_count += checkpointed.rows
        if max_paths is not None and path_count > max_paths:
            raise PathLimitExceededError(
                f"{path_count} paths exceed the budget of {max_paths}; "
                "lower max_len or use find_cycles_pruned"
            )
        if not all(checkpointed.metrics.values()):
            break
        frontier_rows = sum(checkpointed.metrics.values())
        tips = checkpointed.subset("is_tip", frontier_rows)
        broadcast_frontier = checkpointed.fits_broadcast()
    return union_all(paths).drop("is_tip")


def join_paths_into_cycles(
    paths: DataFrame, min_len: int, max_len: int, by: Sequence[str] = (), rows: int = 0
) -> DataFrame:
    """Form cycles by joining forward paths to backward paths of equal length or one hop shorter.

    ``rows`` is the estimated path count. For a large search, paths are prefiltered by join key so
    that only those that may have a match are materialized.
    """
    join_keys = ["head", "root", *by]
    forward = paths.filter("forward AND size(via) > 0").selectExpr(
        *join_keys, "via", "size(via) AS out"
    )
    backward = paths.filter("NOT forward").selectExpr(
        *join_keys, "via AS back", "explode(array(size(via), size(via) + 1)) AS out"
    )
    backward = backward.filter(
        f"out > 0 AND out + size(back) + 2 BETWEEN {min_len:d} AND {max_len:d}"
    )
    if is_large := not can_broadcast_digests(paths.sparkSession, rows):
        forward = KeyFilter(backward, [*join_keys, "out"], rows).keep(forward)
    checkpointed = checkpoint_with_metrics(forward)
    can_broadcast = checkpointed.fits_broadcast()
    if is_large or not can_broadcast:
        backward = KeyFilter(
            checkpointed.frame, [*join_keys, "out"], checkpointed.rows
        ).keep(backward)
    if can_broadcast:
        backward = backward.repartition(
            _get_path_partition_count(backward, checkpointed.rows), *join_keys, "back"
        )
    return (
        tiled_join(
            checkpointed.frame, backward, [*join_keys, "out"], left_fits=can_broadcast
        )
        .filter("NOT arrays_overlap(via, back)")
        .selectExpr(
            *by, "concat(array(root), via, array(head), reverse(back)) AS nodes"
        )
        .withColumn("nodes", rotate_to_min_node("nodes"))
    )


def _search_exact(
    core: MeasuredFrame,
    max_len: int,
    by: Sequence[str] = (),
    max_paths: int | None = None,
) -> DataFrame:
    """Find all cycles of three to ``max_len`` nodes."""
    paths = extend_paths(
        build_initial_paths(core, by),
        core,
        get_required_hops(max_len) - 1,
        by,
        max_paths,
    )
    return join_paths_into_cycles(paths, 3, max_len, by, _PATHS_PER_LINK * core.rows)


def _get_path_partition_count(paths: DataFrame, rows: int) -> int:
    return min(
        rows // get_tile_size(paths.sparkSession) + 1,
        get_shuffle_partitions(paths.sparkSession),
    )


def _extend_one_hop(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Extend each path from its ``origin`` to the unvisited nodes that rank below its root."""
    return candidates.filter(
        f"origin IS NULL OR {BELOW_ROOT} AND NOT array_contains(via, next)"
    ).selectExpr(
        *by,
        "forward",
        "root",
        "root_rank",
        "if(origin IS NULL, via, concat(via, array(head))) AS via",
        "coalesce(next, head) AS head",
        "origin IS NOT NULL AS is_tip",
    )


def _search_pruned(core: MeasuredFrame, max_len: int) -> DataFrame:
    """Find the cycles of three or more nodes for :func:`find_cycles_pruned`."""
    steps = links_to_edges(core.frame)
    broadcast_steps = can_broadcast_steps(core)
    seed_edges = steps
    if not broadcast_steps:
        steps, seed_edges = _get_intra_group_edges(steps)
    steps = steps.toDF("head", "next")
    paths = seed_edges.selectExpr(
        "src AS root", "dst AS head", "array(src, dst) AS nodes"
    )
    stride = HOPS_PER_CHECKPOINT if broadcast_steps else 1
    path_batches = [paths.limit(0)]
    frontier_rows = core.rows
    broadcast_frontier = False
    for completed_hops in range(1, max_len, stride):
        if not frontier_rows:
            break
        if broadcast_steps:
            paths = repartition_by_root(paths, frontier_rows)
            for _ in range(min(stride, max_len - completed_hops)):
                paths = _extend_and_prune(
                    paths.join(F.broadcast(steps), "head", "left")
                )
        else:
            candidate_steps = (
                steps
                if broadcast_frontier
                else KeyFilter(paths, ["head"], frontier_rows).keep(steps)
            )
            rows = max(frontier_rows, core.rows)
            paths = _extend_and_prune(
                tiled_join(
                    paths,
                    candidate_steps,
                    ["head"],
                    left_fits=broadcast_frontier,
                    rows=rows,
                )
            )
        checkpointed = checkpoint_with_metrics(paths, open=F.count("head"))
        path_batches.append(checkpointed.frame)
        paths = checkpointed.frame.filter("head IS NOT NULL")
        frontier_rows = checkpointed.metrics["open"]
        broadcast_frontier = checkpointed.fits_broadcast()
    cycles = union_all(path_batches).filter("head IS NULL AND size(nodes) > 2")
    return cycles.select(rotate_to_min_node("nodes").alias("nodes")).distinct()


def _get_intra_group_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges within deadlock groups and the subset that seeds the pruned search.

    This avoids joining a hub's waiters to holders that cannot reach them. A group with as many
    edges as nodes is a single cycle, discoverable from any node, so only its smallest is seeded.
    """
    members = checkpoint_with_metrics(find_core_groups(edges))
    group_edges = join_node_labels(edges, members).filter("src_group_id = dst_group_id")
    group_edges = checkpoint(
        group_edges.selectExpr(
            *EDGE_KEYS, "src_group_id group_id", "src_group_size size"
        )
    )
    ring_flags = group_edges.groupBy("group_id").agg(
        F.expr("count(1) = max(size) AS is_ring")
    )
    flagged_edges = splittable_join(
        group_edges, ring_flags, ["group_id"], right_fits=members.fits_broadcast()
    )
    seed_edges = flagged_edges.filter("NOT is_ring OR src = group_id")
    return group_edges.select(*EDGE_KEYS), checkpoint(seed_edges.select(*EDGE_KEYS))


def _extend_and_prune(candidates: DataFrame) -> DataFrame:
    """Extend paths by one hop, keeping the smallest path per ``(root, head)``.

    Completed cycles have a null ``head`` and are all retained.
    """
    return (
        candidates.filter(
            "head IS NULL OR next = root OR NOT array_contains(nodes, next)"
        )
        .selectExpr("root", "nullif(next, root) AS head", "nodes")
        .groupBy("root", "head", F.expr("if(head IS NULL, nodes, NULL) AS cycle"))
        .agg(F.min("nodes").alias("nodes"))
        .selectExpr(
            "root", "head", "coalesce(cycle, array_append(nodes, head)) AS nodes"
        )
    )
