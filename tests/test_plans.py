"""Check that skew handling and partitioning change the query plan but never the result."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from lockweave.operators.cycles import find_cycles
from lockweave.operators.graph import build_adjacency_lists
from lockweave.plans.checkpoints import (
    checkpoint_with_metrics,
    new_scratch_path,
    get_shared_folder,
)
from lockweave.plans.joins import salted_join, splittable_join, tiled_join
from lockweave.plans.ordering import (
    with_global_row_number,
    scan_in_order,
    split_hot_keys,
)
from lockweave.queries import contention, graph
from lockweave.session import overridden
from tests.support import (
    LARGE_INPUT_SETTINGS,
    collect_multiset,
    make_edge_df,
    frame,
    collect_rows,
)

SKEW_SPLIT_SETTINGS = LARGE_INPUT_SETTINGS | {
    "spark.sql.shuffle.partitions": "16",
    "spark.lockweave.hotKeyRows": "50",
}


def make_skewed_df(spark, num_rows):
    """Create a DataFrame in which a third of the rows share one key."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def get_max_partition_share(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = make_skewed_df(spark, 600)
    right = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS other")
    with overridden(spark, SKEW_SPLIT_SETTINGS):
        assert collect_multiset(
            salted_join(left, right, ["key"], how)
        ) == collect_multiset(left.join(right, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    with overridden(spark, SKEW_SPLIT_SETTINGS):
        joined_df = salted_join(
            make_skewed_df(spark, 6000), spark.range(6000).toDF("key"), ["key"]
        )
        assert get_max_partition_share(joined_df) < 0.15


def test_tiled_join_distributes_many_to_many_output_across_partitions(spark):
    left = make_skewed_df(spark, 150)
    right = make_skewed_df(spark, 90).toDF("key", "other")
    with overridden(spark, SKEW_SPLIT_SETTINGS):
        joined_df = tiled_join(left, right, ["key"])
        assert collect_multiset(joined_df) == collect_multiset(left.join(right, "key"))
        assert get_max_partition_share(joined_df) < 0.15


def test_splits_all_hot_keys_when_there_are_many(spark):
    df = spark.range(6005).selectExpr(
        "least(id div 5, 1200) + greatest(id - 6000, 0) key", "id"
    )
    with overridden(spark, LARGE_INPUT_SETTINGS):
        unskewed_df, hot_chunks_df = split_hot_keys(df, ["key"], ["id"])
        assert (
            unskewed_df.count(),
            hot_chunks_df.select("key").distinct().count(),
        ) == (5, 1200)


@pytest.mark.parametrize("plan", [{}, LARGE_INPUT_SETTINGS])
def test_cycles_between_two_hubs_are_distributed_across_partitions(spark, plan):
    edges = [
        edge
        for i in range(200)
        for src_hub, dst_hub in (("Ra", "Rb"), ("Rb", "Ra"))
        for edge in ((src_hub, f"P{src_hub}{i}"), (f"P{src_hub}{i}", dst_hub))
    ]
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.lockweave.hotKeyRows": "250",
    }
    with overridden(spark, plan | settings):
        cycles = find_cycles(make_edge_df(spark, edges), max_len=4).checkpoint()
    assert cycles.count() == 40_000 and get_max_partition_share(cycles) < 0.15


def test_splittable_join_enables_aqe_skew_handling_for_aggregate_self_join(spark):
    df = make_skewed_df(spark, 30_000)
    counts = df.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, {**SKEW_SPLIT_SETTINGS, **low_skew_thresholds}):
        assert "skew=true" not in get_final_plan(df.join(counts, "key"))
        assert "skew=true" in get_final_plan(splittable_join(df, counts, ["key"]))


def test_running_aggregates_carry_across_hot_key_chunks(spark):
    rng = random.Random(0)
    values = [rng.choice([None] * 60 + [1, 5, 9]) for _ in range(400)]
    rows = [("hot", pos, value) for pos, value in enumerate(values)] + [("cold", 0, 3)]

    def add_running_aggregates(df, history):
        return history.look_back(df, total=(F.sum, "value"), most=(F.max, "value"))

    def accumulate_values(agg_func):
        def step(acc, value):
            return agg_func((acc, value)) if acc and value else acc or value

        return accumulate([None, *values], step)

    with overridden(spark, SKEW_SPLIT_SETTINGS):
        input_df = frame(
            spark, rows + rows[:9], "key string, place bigint, value bigint"
        )
        result = sorted(
            collect_rows(
                scan_in_order(input_df, ["key"], ["place"], add_running_aggregates)
            )
        )
    expected = [
        (*row, *aggregates)
        for row, *aggregates in zip(
            rows[:-1], accumulate_values(sum), accumulate_values(max)
        )
    ]
    assert result == [("cold", 0, 3, None, None), *expected]


def test_hub_adjacency_list_is_split_into_chunks(spark):
    neighbors = sorted(f"P{i}" for i in range(400))
    with overridden(spark, SKEW_SPLIT_SETTINGS):
        chunks_df = build_adjacency_lists(
            make_edge_df(spark, [("Rhub", neighbor) for neighbor in neighbors]), True
        )
        chunks = [row.neighbors for row in chunks_df.orderBy("piece").collect()]
    assert len(chunks) > 10 and " ".join(chunks).split() == neighbors


def test_global_row_number_avoids_single_partition(spark):
    with overridden(spark, SKEW_SPLIT_SETTINGS):
        numbered_df = with_global_row_number(spark.range(1000), [F.desc("id")])
        assert collect_rows(numbered_df) == [
            (1000 - pos, pos) for pos in range(1, 1001)
        ]
        assert get_max_partition_share(numbered_df) < 0.15


def test_broadcast_decision_uses_measured_size_in_bytes(spark):
    small, large = (
        checkpoint_with_metrics(
            spark.range(100).selectExpr(f"array(repeat('x', {width})) AS ids")
        )
        for width in (1, 5000)
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert small.fits_broadcast() and not large.fits_broadcast()
    with overridden(spark, LARGE_INPUT_SETTINGS):
        assert not small.fits_broadcast()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(graph.top_resources(spark, small_dir))
    assert (
        "ReadSchema: struct<level:string,process_id:string,resource_id:string>" in plan
    )
    assert "In(level" in plan and "IsNotNull(process_id)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [
        contention.wait_grant_times,
        contention.holder_at_wait,
        contention.resource_tenures,
        contention.contention_episodes,
    ],
)
def test_ordered_queries_shuffle_unskewed_keys_once(spark, small_dir, query):
    assert get_final_plan(query(spark, small_dir)).count("Exchange") == 1
