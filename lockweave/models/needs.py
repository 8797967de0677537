"""Predict the resources a process will need next, based on processes with similar waits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.operators.events import PAIR_KEYS
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
)
from lockweave.plans.joins import splittable_join
from lockweave.plans.ordering import RunningAggregator, top_n_per_key, scan_in_order

# Added to each cohort's size so that very small cohorts do not produce overconfident scores.
_SMOOTHING = 2
_RANKS_PER_PAGE = 1000


def predict_needs(waits: DataFrame, top_n: int = 5, num_hashes: int = 3) -> DataFrame:
    """Return each process's likeliest new resources as ``(process_id, pos, resource_id)``.

    MinHash assigns each process to ``num_hashes`` cohorts. For each hash, two processes share a
    cohort with probability equal to the Jaccard similarity of their resource sets (Das et al.,
    2007). An extra global cohort contains all processes. A resource's score is the highest share
    of members awaiting it in any of the process's cohorts; resources the process already awaited
    are excluded. There are no pairwise comparisons, and cost is linear in the distinct ``waits``.
    """
    waits = checkpoint(waits)
    signature = (
        F.min(F.xxhash64(F.lit(seed), "resource_id")) for seed in range(num_hashes)
    )
    members = checkpoint_with_metrics(
        waits.groupBy("process_id")
        .agg(
            F.count("*").alias("awaited"),
            F.array(F.lit(0), *signature).alias("cohorts"),
        )
        .select("process_id", "awaited", F.explode("cohorts").alias("cohort"))
    )
    ranked_resources = checkpoint_with_metrics(_rank_cohort_resources(waits, members))

    # At most ``awaited`` resources are excluded, so the top N new ones fall within this rank.
    max_rank_sql = f"awaited + {top_n - 1}"
    candidate_ranks = members.frame.selectExpr(
        "*", f"explode(sequence(0, {max_rank_sql}, {_RANKS_PER_PAGE})) AS page"
    ).selectExpr(
        "process_id",
        "cohort",
        f"explode(sequence(page, least(page + {_RANKS_PER_PAGE - 1}, {max_rank_sql}))) AS place",
    )
    can_broadcast = ranked_resources.fits_broadcast()
    candidates = (
        splittable_join(
            candidate_ranks,
            ranked_resources.frame,
            ["cohort", "place"],
            right_fits=can_broadcast,
        )
        .groupBy(*PAIR_KEYS)
        .agg(F.max("share").alias("share"))
        .join(waits, list(PAIR_KEYS), "anti")
    )
    top_candidates = top_n_per_key(
        candidates, ["process_id"], [F.desc("share"), "resource_id"], top_n
    )
    return top_candidates.select("process_id", "pos", "resource_id")


def _rank_cohort_resources(waits: DataFrame, members: MeasuredFrame) -> DataFrame:
    """Rank each cohort's awaited resources by ``share``, with the zero-based rank in ``place``."""

    def add_rank(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        return aggregator.look_back(df, place=(F.sum, F.lit(1))).fillna({"place": 0})

    can_broadcast = members.fits_broadcast()
    cohort_sizes = members.frame.groupBy("cohort").agg(F.count("*").alias("size"))
    waiter_counts = (
        splittable_join(waits, members.frame, ["process_id"], right_fits=can_broadcast)
        .groupBy("cohort", "resource_id")
        .count()
    )
    shares = splittable_join(
        waiter_counts, cohort_sizes, ["cohort"], right_fits=can_broadcast
    ).selectExpr("cohort", "resource_id", f"count / (size + {_SMOOTHING}) AS share")
    return scan_in_order(
        checkpoint(shares), ["cohort"], [F.desc("share"), "resource_id"], add_rank
    )
