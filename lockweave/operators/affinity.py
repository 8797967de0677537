"""Resource co-occurrence, process similarity and frequent itemset mining.

``waits`` contains distinct ``(process_id, resource_id)`` pairs. All results are exact: candidate
pruning never drops a qualifying pair, and the remaining candidates are fully verified.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.hashing import multiset_digest
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)
from lockweave.plans.joins import splittable_join, tiled_join
from lockweave.plans.ordering import RunningAggregator, top_n_per_key, scan_in_order

_EPSILON = 1e-9


def with_key_count(
    source: MeasuredFrame, key: str, count_col: str, min_count: int = 1
) -> MeasuredFrame:
    """Add the row count per key as ``count_col`` and drop keys with under ``min_count`` rows."""
    counts = (
        source.frame.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) >= min_count)
    )
    return checkpoint_with_metrics(
        splittable_join(source.frame, counts, [key], right_fits=source.fits_broadcast())
    )


def co_awaited_resources(waits: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return pairs of resources with at least ``min_shared`` waiters in common.

    A self-join on ``process_id`` is quadratic for the few processes that await many resources. To
    limit this skew, each resource's ``min_shared - 1`` highest-degree waiters are excluded from
    the join. A qualifying pair is still found through its lowest-degree common waiter, and the
    excluded waiters are then counted with lookup joins.
    """
    eligible_waits = with_key_count(
        checkpoint_with_metrics(waits), "resource_id", "waiters", min_shared
    )
    eligible_waits = with_key_count(eligible_waits, "process_id", "demand", 2)
    demand_order = [F.desc("demand"), "process_id"]
    excluded_waiters = (
        top_n_per_key(
            eligible_waits.frame, ["resource_id"], demand_order, min_shared - 1
        )
        .groupBy("resource_id")
        .agg(F.sort_array(F.collect_list("process_id")).alias("aside"))
    )
    pruned_waits = checkpoint(
        splittable_join(
            eligible_waits.frame,
            excluded_waiters,
            ["resource_id"],
            "left",
            right_fits=eligible_waits.fits_broadcast(),
        )
        .filter("aside IS NULL OR NOT array_contains(aside, process_id)")
        .select("process_id", "resource_id", "waiters", "aside")
    )
    join_sides = (
        pruned_waits.toDF(
            "process_id", f"resource_{side}", f"waiters_{side}", f"aside_{side}"
        )
        for side in "ab"
    )
    candidates = (
        tiled_join(*join_sides, ["process_id"])
        .filter("resource_a < resource_b")
        .groupBy(
            "resource_a",
            "resource_b",
            F.expr("waiters_a + waiters_b AS waiters"),
            F.expr("array_union(aside_a, aside_b) AS aside"),
        )
        .agg(F.count("*").alias("met"))
    )

    probes = candidates.withColumn("process_id", F.explode_outer("aside"))
    for side in "ab":
        wait_lookup = eligible_waits.frame.selectExpr(
            "process_id", f"resource_id AS resource_{side}", f"true AS awaits_{side}"
        )
        join_keys = ["process_id", f"resource_{side}"]
        probes = splittable_join(
            probes,
            wait_lookup,
            join_keys,
            "left",
            right_fits=eligible_waits.fits_broadcast(),
        )
    return (
        probes.groupBy("resource_a", "resource_b", "waiters", "met")
        .agg(F.expr("met + count_if(awaits_a AND awaits_b) AS shared_waiters"))
        .filter(F.col("shared_waiters") >= min_shared)
        .selectExpr(
            "resource_a",
            "resource_b",
            "shared_waiters",
            "shared_waiters / (waiters - shared_waiters) AS jaccard",
        )
    )


def similar_processes(
    waits: DataFrame, min_jaccard: float = 0.8, min_shared: int = 3
) -> DataFrame:
    """Return process pairs whose awaited resource sets meet the Jaccard and overlap thresholds.

    Processes with identical sets are grouped into a ``family`` and compared once. Prefix and size
    filtering (Bayardo, Ma and Srikant, 2007) require two sets to share one of their rarest
    resources and have similar sizes, so very common resources generate few candidates.
    """
    waits = checkpoint(waits)
    set_digests = checkpoint_with_metrics(
        waits.groupBy("process_id")
        .agg(F.count("*").alias("size"), multiset_digest("resource_id").alias("digest"))
        .filter(F.col("size") >= min_shared)
    )
    can_broadcast = set_digests.fits_broadcast()
    families = set_digests.frame.groupBy("digest").agg(
        F.min("process_id").alias("family")
    )
    members = checkpoint(
        splittable_join(
            set_digests.frame, families, ["digest"], right_fits=can_broadcast
        ).drop("digest")
    )
    representatives = members.filter("process_id = family")
    items = checkpoint_with_metrics(
        splittable_join(
            waits, representatives, ["process_id"], right_fits=can_broadcast
        ).drop("process_id")
    )
    similar_pairs = _find_similar_sets(items, min_jaccard).filter(
        F.col("shared_resources") >= min_shared
    )
    identical_pairs = representatives.selectExpr(
        "family", "family AS other", "size AS shared_resources", "1D jaccard"
    )

    left_members = members.selectExpr("family", "process_id AS first")
    right_members = members.selectExpr("family AS other", "process_id AS second")
    left_expanded = checkpoint(
        splittable_join(
            similar_pairs.unionByName(identical_pairs), left_members, ["family"]
        )
    )
    return (
        tiled_join(left_expanded, right_members, ["other"])
        .filter("family <> other OR first < second")
        .selectExpr(
            "least(first, second) AS process_a",
            "greatest(first, second) AS process_b",
            "shared_resources",
            "jaccard",
        )
    )


def frequent_resource_sets(
    waits: DataFrame, min_processes: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Return sorted frequent itemsets of two or more resources as ``(resources, processes)``.

    Infrequent resources are dropped before baskets are collected. This bounds every basket to
    ``1 / min_share`` times the mean basket size, even for a process that awaits every resource.
    """
    pairs = checkpoint_with_metrics(waits)
    process_count = pairs.frame.select("process_id").distinct().count()
    min_support_count = max(
        min_processes, math.ceil(process_count * min_share - _EPSILON)
    )
    baskets = checkpoint_with_metrics(
        with_key_count(pairs, "resource_id", "waiters", min_support_count)
        .frame.groupBy("process_id")
        .agg(F.collect_list("resource_id").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    if baskets.rows < min_support_count:
        itemsets = baskets.frame.limit(0).selectExpr("items", "0L AS freq")
    else:
        fp_growth = FPGrowth(
            minSupport=(min_support_count - 0.5) / baskets.rows,
            numPartitions=get_shuffle_partitions(waits.sparkSession),
        )
        itemsets = fp_growth.fit(baskets.frame).freqItemsets
    return itemsets.filter(F.size("items") > 1).selectExpr(
        "sort_array(items) AS resources", "freq AS processes"
    )


def _find_similar_sets(items: MeasuredFrame, min_jaccard: float) -> DataFrame:
    """Run a Jaccard similarity self-join on distinct sets given as ``(family, size, resource_id)``."""
    threshold = min_jaccard - _EPSILON

    def add_suffix_length(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        ranked = aggregator.look_back(df, skipped=(F.sum, F.lit(1))).fillna(
            {"skipped": 0}
        )
        return ranked.selectExpr(
            "resource_id", "family", "size", "size - skipped AS left"
        )

    items_with_frequency = with_key_count(items, "resource_id", "families")
    ordered_items = scan_in_order(
        items_with_frequency.frame,
        ["family"],
        ["families", "resource_id"],
        add_suffix_length,
    )
    # ``left`` is an upper bound on the overlap if this is the rarest shared resource.
    prefixes = checkpoint(ordered_items.filter(f"left >= {threshold} * size"))
    larger_set_prefixes = prefixes.filter(f"size - 1 >= {threshold} * size")
    smaller_set_prefixes = prefixes.toDF(
        "resource_id", "other", "other_size", "other_left"
    )
    max_overlap_sql = "least(left, other_left, size - 1)"
    candidates = (
        tiled_join(larger_set_prefixes, smaller_set_prefixes, ["resource_id"])
        .filter("(other_size, other) < (size, family)")
        .filter(
            f"{max_overlap_sql} >= {threshold} * (size + other_size - {max_overlap_sql})"
        )
        .select("family", "size", "other", "other_size")
        .distinct()
    )

    can_broadcast = items.fits_broadcast()
    family_resources = items.frame.select("family", "resource_id")
    probes = splittable_join(
        candidates,
        family_resources.toDF("other", "resource_id"),
        ["other"],
        right_fits=can_broadcast,
    )
    return (
        splittable_join(
            probes,
            family_resources,
            ["family", "resource_id"],
            right_fits=can_broadcast,
        )
        .groupBy("family", "other", F.expr("size + other_size AS sizes"))
        .agg(F.count("*").alias("shared_resources"))
        .selectExpr(
            "* EXCEPT (sizes)",
            "shared_resources / (sizes - shared_resources) AS jaccard",
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
