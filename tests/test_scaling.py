"""Check that shuffle volume and rows per task stay bounded as the input grows."""

import random
from pathlib import Path

import pytest
from lockweave.operators import groups
from lockweave.operators.communities import detect_communities
from lockweave.operators.cycles import (
    join_paths_into_cycles,
    find_cycles,
    find_cycles_pruned,
    build_initial_paths,
    extend_paths,
    trim_to_core,
)
from lockweave.operators.deadlocks import compute_formation_times
from lockweave.operators.graph import build_links
from lockweave.operators.ranking import compute_blocking_rank
from lockweave.operators.shortest_cycles import (
    find_nodes_on_cycles,
    find_shortest_cycles,
)
from lockweave.operators.spans import join_overlapping_spans
from lockweave.plans.checkpoints import checkpoint_with_metrics
from lockweave.plans.sieves import KeyFilter
from lockweave.queries import contention, deadlocks, estimates
from lockweave.session import overridden
from tests import brute_force
from tests.support import (
    make_alternating_node_ids,
    timestamp_at,
    collect_multiset,
    make_edge_df,
    make_event_rows,
    ring,
    collect_rows,
    write_datasets,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def run_with_stage_metrics(spark, query, settings):
    """Run a query and return its sorted rows and per-stage metrics."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    with overridden(spark, settings):
        rows = sorted(collect_rows(query()))
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return rows, [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def run_with_shuffle_count(spark, query, settings=NO_BROADCAST_SETTINGS):
    """Run a query and return its sorted rows and the number of shuffle records written."""
    rows, stages = run_with_stage_metrics(spark, query, settings)
    return rows, sum(stage.shuffleWriteRecords() for stage in stages)


def test_community_iterations_skip_leaf_nodes_in_large_graph(spark):
    star_edges = [(f"P{n % 10}_{n // 10}", f"R{n % 10}") for n in range(50_000)]
    edges = make_edge_df(
        spark, [*star_edges, *ring(*(f"R{n}" for n in range(10))), ("Pa", "Ra")]
    )
    labels, shuffle_records = run_with_shuffle_count(
        spark, lambda: detect_communities(edges), {}
    )
    labels = dict(labels)
    assert (labels.pop("Pa"), labels.pop("Ra")) == ("Pa", "Pa")
    assert labels == {node: f"P{node[1]}_0" for edge in star_edges for node in edge}
    assert shuffle_records < 4 * len(star_edges)


def make_unrelated_edges(count):
    return [(f"Pby{i}", f"Rby{i}") for i in range(count)]


@pytest.mark.parametrize(
    "keys, estimate", [(0, 0), (500, 500), (5000, 5000), (5000, 2000)]
)
def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, keys, estimate
):
    with overridden(spark, NO_BROADCAST_SETTINGS):
        key_filter = KeyFilter(
            spark.range(keys).selectExpr("nullif(id, 7) AS key"), ["key"], estimate
        )
        matches = collect_multiset(
            key_filter.keep(
                spark.range(20_000).selectExpr("nullif(id, 7) AS id"), ["id"]
            )
        )
    assert all(matches[(None if key == 7 else key,)] == 1 for key in range(keys))
    assert matches.total() < keys + 1500


def test_trimming_does_not_reshuffle_edges(spark):
    edges = make_edge_df(
        spark, make_unrelated_edges(30_000) + ring(*make_alternating_node_ids(4))
    )
    cycles, shuffle_records = run_with_shuffle_count(
        spark, lambda: find_cycles(edges, max_len=4)
    )
    assert (
        cycles == [(tuple(make_alternating_node_ids(4)),)]
        and shuffle_records < 3.5 * 30_000
    )


def test_unmatched_spans_are_not_shuffled(spark):
    left = spark.range(3000).selectExpr("id", "0L AS begins", "1000 * id * id AS ends")
    right = spark.range(2900, 6000).selectExpr("id", "5L AS begins", "id AS ends")
    overlaps, shuffle_records = run_with_shuffle_count(
        spark, lambda: join_overlapping_spans(left, right, ["id"])
    )
    assert (
        overlaps == [(key, 5, key) for key in range(2900, 3000)]
        and shuffle_records < 3000
    )


def make_hub_cycles_and_long_cycle(count=600):
    """Return the cycles and edges of a graph with many 4-node hub cycles and one 10-node cycle.

    A search finds the hub cycles well before it finds the long one.
    """
    hub_cycles = [(f"P{n}a", f"R{n}", f"P{n}b", "Rhub") for n in range(count)]
    cycles = [*hub_cycles, tuple(make_alternating_node_ids(10, "ring"))]
    return sorted(cycles), [edge for cycle in cycles for edge in ring(*cycle)]


def test_shortest_cycles_are_not_reshuffled_once_found(spark):
    cycles, edges = make_hub_cycles_and_long_cycle()
    actual, shuffle_records = run_with_shuffle_count(
        spark, lambda: find_shortest_cycles(make_edge_df(spark, edges), 10)
    )
    assert dict(actual) == {node: cycle for cycle in reversed(cycles) for node in cycle}
    assert shuffle_records < 10 * len(edges)


def test_windowed_cycle_search_shuffles_only_traversed_edges(spark):
    cycles, edges = make_hub_cycles_and_long_cycle()
    edges_df = make_edge_df(spark, edges).selectExpr(
        "explode(array(1, 2)) AS window", "*"
    )
    actual, shuffle_records = run_with_shuffle_count(
        spark, lambda: find_cycles(edges_df, 10, by=["window"])
    )
    assert actual == [(window, cycle) for window in (1, 2) for cycle in cycles]
    assert shuffle_records < 18 * len(edges)


def test_formation_times_do_not_shuffle_unrelated_edges(spark):
    edges = make_edge_df(spark, make_unrelated_edges(3000) + ring("P1", "R22"))
    edges = edges.selectExpr("*", "length(src) AS first_seen")
    cycles = spark.range(2).selectExpr("array('P1', 'R22') AS nodes")
    formation_times, shuffle_records = run_with_shuffle_count(
        spark, lambda: compute_formation_times(cycles, edges)
    )
    assert formation_times == [(("P1", "R22"), 3)] and shuffle_records < 100


def test_ranking_does_not_cross_join_processes_sharing_a_resource(spark):
    edges = [edge for n in range(420) for edge in ring(f"P{n}", f"R{n // 14}")]
    edges += [
        ("P0", "P20"),
        ("P1", "P1"),
        ("R2", "R3"),
        ("R4", "Pend"),
        ("P70", "other"),
    ]
    edges += [("Pstart", "R6"), *ring(*make_alternating_node_ids(6, "ring"))]
    scores, shuffle_records = run_with_shuffle_count(
        spark, lambda: compute_blocking_rank(make_edge_df(spark, edges))
    )
    assert dict(scores) == pytest.approx(brute_force.compute_page_rank(edges), rel=1e-3)
    assert shuffle_records < 20 * len(edges)


def count_widest_stage_tasks(spark, output_dir, query):
    """Return the highest task count of any query stage, with a target of 50 rows per task."""
    events = [
        (n, ("WAIT", "HOLD")[n % 2], f"P{n // 2}", f"R{n // 4}") for n in range(1000)
    ]
    data_dir = write_datasets(output_dir, lock_events=make_event_rows(events))
    _, stages = run_with_stage_metrics(
        spark, lambda: query(spark, data_dir), {"spark.lockweave.rowsPerTask": "50"}
    )
    return max(stage.numTasks() for stage in stages)


def test_active_span_task_count_scales_with_row_count(spark, tmp_path):
    assert (
        count_widest_stage_tasks(spark, tmp_path, deadlocks.concurrent_deadlocks) >= 20
    )


def test_nodes_on_cycles_are_not_reshuffled_once_found(spark):
    _, edges = make_hub_cycles_and_long_cycle()
    actual, shuffle_records = run_with_shuffle_count(
        spark, lambda: find_nodes_on_cycles(make_edge_df(spark, edges), 10)
    )
    assert actual == sorted(
        {(src,) for src, _ in edges}
    ) and shuffle_records < 10 * len(edges)


def test_two_node_cycles_are_grouped_without_traversal(spark):
    pairs = [(f"Pown{i}", f"Rown{i}") for i in range(1500)]
    edges = [
        edge
        for cycle in [*pairs, make_alternating_node_ids(4), ("R1", "Pside")]
        for edge in ring(*cycle)
    ]
    actual, shuffle_records = run_with_shuffle_count(
        spark, lambda: groups.find_deadlock_groups(make_edge_df(spark, edges))
    )
    expected = [*pairs, (*make_alternating_node_ids(4), "Pside")]
    assert actual == sorted(
        (node, min(group), len(group)) for group in expected for node in group
    )
    assert shuffle_records < 7 * len(edges)


def test_pruned_search_traverses_each_isolated_ring_once(spark):
    rings = sorted(tuple(make_alternating_node_ids(8, f"{i}_")) for i in range(200))
    edges = [edge for nodes in rings for edge in ring(*nodes)]
    actual, shuffle_records = run_with_shuffle_count(
        spark, lambda: find_cycles_pruned(make_edge_df(spark, edges), 8)
    )
    assert actual == [(nodes,) for nodes in rings] and shuffle_records < 60 * len(edges)


def test_holder_lookup_task_count_scales_with_row_count(spark, tmp_path):
    assert count_widest_stage_tasks(spark, tmp_path, contention.holder_at_wait) >= 20


def test_columnar_checkpoint_preserves_rows_and_metrics(spark):
    df = spark.range(2000).selectExpr(
        "string(id) AS node", "nullif(id % 3, 0) AS value"
    )
    default = checkpoint_with_metrics(df)
    columnar = checkpoint_with_metrics(df, columnar=True)
    assert columnar.frame.inputFiles() and collect_multiset(
        columnar.frame
    ) == collect_multiset(default.frame)
    assert (columnar.rows, columnar.size_bytes) == (default.rows, default.size_bytes)
    assert (
        checkpoint_with_metrics(
            df.filter("node IS NULL").distinct(), columnar=True
        ).rows
        == 0
    )


def test_grant_time_task_count_scales_with_row_count(spark, tmp_path):
    assert count_widest_stage_tasks(spark, tmp_path, contention.wait_grant_times) >= 20


def test_mark_knots_shuffles_only_group_member_edges(spark):
    edges = make_edge_df(
        spark, [*make_unrelated_edges(3000), *ring("Pa", "Ra"), ("Pa", "Rby0")]
    )
    members = spark.range(1).selectExpr(
        "explode(array('Pa', 'Ra')) AS node", "'Pa' AS group_id"
    )
    actual, shuffle_records = run_with_shuffle_count(
        spark, lambda: groups.mark_knots(members, edges)
    )
    assert (
        actual == [("Pa", "Pa", False), ("Ra", "Pa", False)] and shuffle_records < 100
    )


def test_queue_depth_task_count_scales_with_row_count(spark, tmp_path):
    assert count_widest_stage_tasks(spark, tmp_path, contention.peak_queue_depth) >= 20


def test_wait_quantile_task_count_scales_with_row_count(spark, tmp_path):
    assert (
        count_widest_stage_tasks(spark, tmp_path, estimates.approx_wait_quantiles) >= 20
    )


def test_paths_are_pruned_when_root_has_none_in_opposite_direction(spark):
    rings = sorted(tuple(make_alternating_node_ids(10, f"{i}_")) for i in range(300))
    edges = make_edge_df(spark, [edge for nodes in rings for edge in ring(*nodes)])
    with overridden(spark, NO_BROADCAST_SETTINGS):
        core = trim_to_core(checkpoint_with_metrics(build_links(edges)))
        paths = extend_paths(build_initial_paths(core), core, 4)
        assert paths.count() < 2.5 * core.rows
        cycles = join_paths_into_cycles(paths, 3, 10, rows=core.rows)
        assert sorted(collect_rows(cycles)) == [(nodes,) for nodes in rings]


def test_pruning_roots_exhausted_in_one_direction_preserves_cycle_nodes(spark):
    rng = random.Random(0)
    edges = {
        tuple(f"P{subgraph}_{rng.randrange(9)}" for _ in range(2))
        for subgraph in range(300)
        for _ in range(13)
    }
    edges_df = make_edge_df(spark, edges)
    expected = {
        (node,) for (nodes,) in collect_rows(find_cycles(edges_df, 7)) for node in nodes
    }
    with overridden(spark, NO_BROADCAST_SETTINGS):
        assert sorted(collect_rows(find_nodes_on_cycles(edges_df, 7))) == sorted(
            expected
        )


def run_with_small_tasks(spark, output_dir, query, events):
    """Run a query with a target of 100 rows per task.

    Return its sorted rows and the highest per-stage average of shuffle records read per task.
    """
    settings = {
        "spark.lockweave.rowsPerTask": "100",
        "spark.lockweave.hotKeyRows": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    data_dir = write_datasets(output_dir, lock_events=make_event_rows(events))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    rows, stages = run_with_stage_metrics(
        spark, lambda: query(spark, data_dir), settings
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    return rows, max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


def test_holder_lookup_task_size_is_bounded_for_hot_resource(spark, tmp_path):
    events = [(n, ("HOLD", "WAIT")[n % 2], f"P{n}", "Rhot") for n in range(1500)]
    rows, records_per_task = run_with_small_tasks(
        spark, tmp_path, contention.holder_at_wait, events
    )
    assert rows == [
        (n + 1, f"P{n}", "Rhot", f"P{n - 1}", timestamp_at(n - 1))
        for n in range(1, 1500, 2)
    ]
    assert records_per_task <= 100


def make_retry_events(count):
    """Create events for one process that requests a resource every second, then acquires it."""
    return [(n, "WAIT" if n < count else "HOLD", "P1", "R1") for n in range(count + 1)]


def test_grant_time_task_size_is_bounded_with_many_retries(spark, tmp_path):
    rows, records_per_task = run_with_small_tasks(
        spark, tmp_path, contention.wait_grant_times, make_retry_events(1500)
    )
    assert (
        rows == [("P1", "R1", timestamp_at(0), timestamp_at(1500), 1500, 1500)]
        and records_per_task <= 100
    )


def test_queue_depth_task_size_is_bounded_with_many_queue_changes(spark, tmp_path):
    events = [(n, "WAIT", f"P{n}", f"R{n // 45}") for n in range(900)]
    events += [(n, "WAIT", f"P{n}", "Rhot") for n in range(300)]
    events += [(n + 10, "HOLD", f"P{n}", "Rhot") for n in range(300)]
    rows, records_per_task = run_with_small_tasks(
        spark, tmp_path, contention.peak_queue_depth, events
    )
    expected = [(f"R{n}", 45, timestamp_at(45 * n + 44), 45) for n in range(20)]
    assert (
        rows == sorted([*expected, ("Rhot", 10, timestamp_at(9), 0)])
        and records_per_task <= 200
    )


def test_wait_quantile_task_size_is_bounded_with_many_retries(spark, tmp_path):
    rows, records_per_task = run_with_small_tasks(
        spark, tmp_path, estimates.approx_wait_quantiles, make_retry_events(1500)
    )
    assert (
        rows == [(timestamp_at(0).date(), 1, 1500, 1500, 1500)]
        and records_per_task <= 100
    )
