"""Check that each estimate is within its error bound of the exact result."""

from collections import Counter

import pytest

from lockweave.jobs import summaries
from lockweave.operators import sketches
from lockweave.queries import estimates
from lockweave.queries.contention_sql import WAIT_GRANT_TIMES
from lockweave.queries.inputs_sql import LOCKS_CTE
from lockweave.session import overridden
from tests import brute_force
from tests.support import (
    LARGE_INPUT_SETTINGS,
    make_diamond_ring,
    make_edge_df,
    collect_rows,
    run_sql,
)

EXACT_SIZES_SQL = f"""
WITH {LOCKS_CTE},
periods AS (SELECT unnest([coalesce(ts::DATE::VARCHAR, 'undated'), 'all']) AS period, * FROM arcs)
SELECT period, count(DISTINCT node) FILTER (node LIKE 'P%'),
       count(DISTINCT node) FILTER (node LIKE 'R%'), count(DISTINCT (src, dst))
FROM (SELECT *, unnest([src, dst]) AS node FROM periods) GROUP BY period
"""


@pytest.mark.parametrize("dataset", ["odd_dir", "medium_dir"])
def test_graph_size(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact = sorted(collect_rows(run_sql(data_dir, EXACT_SIZES_SQL)))
    estimated = sorted(collect_rows(estimates.approx_graph_size(spark, data_dir)))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[1:] == pytest.approx(exact_row[1:], rel=0.05, abs=2)


def test_graph_size_returns_zeros_for_empty_input(spark, empty_dir):
    assert collect_rows(estimates.approx_graph_size(spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    resource_expr = """CASE WHEN id % 3 = 1 THEN 'Rhot' WHEN id % 198 = 0 THEN 'Rover'
                       WHEN id % 252 = 2 THEN 'Runder' ELSE concat('R', id) END"""
    events = spark.range(99_000).selectExpr(
        "'wait' AS level", "'P' AS process_id", f"{resource_expr} AS resource_id"
    )
    assert sorted(collect_rows(sketches.find_heavy_hitter_resources(events))) == [
        ("Rhot", pytest.approx(33_000, abs=99), 99_000),
        ("Rover", pytest.approx(500, abs=99), 99_000),
    ]


@pytest.mark.parametrize("dataset", ["odd_dir", "medium_dir"])
def test_wait_quantiles(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    daily_sql = f"""SELECT first_wait::DATE, list(wait_seconds) FROM ({WAIT_GRANT_TIMES})
                WHERE granted_at IS NOT NULL GROUP BY 1"""
    exact = dict(collect_rows(run_sql(data_dir, daily_sql)))
    estimated = collect_rows(estimates.approx_wait_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (day, len(delays)) for day, delays in exact.items()
    }
    for day, grant_count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in exact[day]
            assert (
                sum(delay < value for delay in exact[day])
                <= (probability + 0.005) * grant_count
            )
            assert (
                sum(delay <= value for delay in exact[day])
                >= (probability - 0.005) * grant_count
            )


def test_edge_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    known_edges = spark.range(20_000).selectExpr(
        "concat('P', id) AS src", "concat('R', id % 7) AS dst"
    )
    summaries.store_edge_filter(known_edges.union(known_edges), str(tmp_path))

    def count_matches(edges):
        return (
            summaries.probe_edge_filter(edges, str(tmp_path))
            .filter("maybe_known")
            .count()
        )

    assert count_matches(known_edges) == 20_000
    assert count_matches(known_edges.toDF("dst", "src")) <= 200
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("*.parquet"))
        < 5 * 20_000
    )


def test_estimates_cycle_counts_in_dense_graph_when_most_paths_are_merged(spark):
    edges = brute_force.generate_random_graphs(seed=5, islands=3, nodes=14, edges=70)
    counts_by_length = Counter(map(len, brute_force.cycles(edges)))
    edges_df = make_edge_df(spark, edges)
    estimated = collect_rows(sketches.estimate_cycles(edges_df, slots=64))
    assert estimated == [
        (
            low,
            high,
            pytest.approx(
                sum(counts_by_length[length] for length in range(low, high + 1)),
                rel=0.1,
            ),
        )
        for low, high in sketches.CYCLE_BANDS
    ]
    assert (
        collect_rows(sketches.estimate_cycles(edges_df.repartition(4), slots=64))
        == estimated
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_SETTINGS | {"spark.lockweave.hotKeyRows": "50000"}]
)
def test_counts_rare_cycles_and_overlapping_cycles_among_many_rings(spark, settings):
    def make_rings(count, size):
        return spark.range(count * size).selectExpr(
            f"concat('P{size}_', id) AS src",
            f"concat('P{size}_', id - id % {size} + (id + 1) % {size}) AS dst",
        )

    num_processes = 4 if settings else 12
    diamond_rings = make_edge_df(
        spark,
        [
            edge
            for n in range(10)
            for edge in make_diamond_ring(num_processes, f"d{n}_")
        ],
    )
    edges = make_rings(6000, 3).union(make_rings(7, 5)).union(diamond_rings)
    with overridden(spark, settings):
        counts = sketches.estimate_cycles(edges, [(3, 4), (5, 5), (6, 6), (7, 25)])
    assert [row[2] for row in collect_rows(counts)] == [
        6000,
        7,
        0,
        10 * 2**num_processes,
    ]
