"""Attribute wait time to the lock holders that caused it, directly or through wait chains.

Joining every waiter on a hot resource to every hold interval would be quadratic, so waiters are
grouped into queues. Processes waiting for a single resource share that resource's queue, and a
process waiting for several gets its own. Wait chains are resolved between queues, and intervals
are weighted by queue length only in the final step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.functions.clock import MICROS_PER_SECOND
from lockweave.functions.lines import HOLD, WAIT
from lockweave.operators.events import PAIR_KEYS
from lockweave.operators.spans import join_overlapping_spans, compute_state_periods
from lockweave.operators.spells import DURATION_SQL
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
    union_all,
)
from lockweave.plans.ordering import RunningAggregator, scan_in_order

_INTERVAL_COLUMNS = ("begins", "ends")


def wait_time_blame(spans: DataFrame) -> DataFrame:
    """Return wait time per blocker as ``(process_id, direct_seconds, total_seconds, root_seconds)``.

    ``root_seconds`` covers time when the blocker was not itself waiting. Self-blocking is excluded,
    and concurrent blocking paths count once. ``spans`` is read multiple times.
    """
    waits = spans.filter(F.col("kind") == WAIT).select(*PAIR_KEYS, *_INTERVAL_COLUMNS)
    holds = spans.filter(F.col("kind") == HOLD).select(*PAIR_KEYS, *_INTERVAL_COLUMNS)
    holds = holds.withColumnRenamed("process_id", "holder")
    wait_states = compute_state_periods(
        waits, ["process_id"], lambda num_active: F.when(num_active > 0, num_active > 1)
    )
    queue_sql = "if(state, concat('p', process_id), concat('r', resource_id)) AS queue"
    queued_waits = checkpoint(
        join_overlapping_spans(
            waits, checkpoint(wait_states), ["process_id"]
        ).selectExpr("*", queue_sql)
    )

    queue_members = _merge_intervals(queued_waits, "process_id", "queue").frame
    queue_resources = _merge_intervals(queued_waits, "queue", "resource_id").frame
    direct_blockers = _merge_intervals(
        join_overlapping_spans(queue_resources, holds, ["resource_id"]),
        "queue",
        "holder",
    ).frame
    holder_waits = queue_members.toDF("holder", "onward", *_INTERVAL_COLUMNS)
    wait_chains = _transitive_closure(
        join_overlapping_spans(direct_blockers, holder_waits, ["holder"])
    )
    indirect_blockers = join_overlapping_spans(
        wait_chains,
        direct_blockers.toDF("onward", "holder", *_INTERVAL_COLUMNS),
        ["onward"],
    )
    all_blockers = _merge_intervals(
        union_all([direct_blockers, indirect_blockers]), "queue", "holder"
    ).frame

    waiting_blockers = join_overlapping_spans(all_blockers, holder_waits, ["holder"])
    blocking_spans = checkpoint(
        union_all(
            df.withColumn("account", F.lit(category))
            for category, df in (
                ("direct", direct_blockers),
                ("behind", all_blockers),
                ("waiting", waiting_blockers),
            )
        )
    )
    self_blocking = blocking_spans.filter("queue = onward").selectExpr(
        "holder", "'own' account", f"{DURATION_SQL} time"
    )
    sum_time_sql = "coalesce(sum(time) FILTER (WHERE account = '{}'), 0)".format
    return (
        _weight_by_queue_length(blocking_spans, queue_members)
        .union(self_blocking)
        .groupBy("holder")
        .agg(
            F.expr(f"{sum_time_sql('direct')} AS direct"),
            F.expr(f"{sum_time_sql('behind')} - {sum_time_sql('own')} AS total"),
            F.expr(f"{sum_time_sql('behind')} - {sum_time_sql('waiting')} AS root"),
        )
        .filter("total > 0")
        .selectExpr(
            "holder AS process_id",
            *(
                f"{metric} div {MICROS_PER_SECOND} AS {metric}_seconds"
                for metric in ("direct", "total", "root")
            ),
        )
    )


def _merge_intervals(spans: DataFrame, *keys: str) -> MeasuredFrame:
    return checkpoint_with_metrics(
        compute_state_periods(spans, keys).drop("state"),
        time=F.expr(f"sum({DURATION_SQL})"),
    )


def _transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the intervals in which ``onward`` is reachable from ``queue``, using path doubling."""
    closure = _merge_intervals(edges, "queue", "onward")
    previous_duration = None
    while closure.metrics["time"] != previous_duration:
        left_paths = closure.frame.withColumnRenamed("onward", "via")
        right_paths = closure.frame.withColumnRenamed("queue", "via")
        extended_paths = union_all(
            [closure.frame, join_overlapping_spans(left_paths, right_paths, ["via"])]
        )
        closure, previous_duration = (
            _merge_intervals(extended_paths, "queue", "onward"),
            closure.metrics["time"],
        )
    return closure.frame


def _weight_by_queue_length(
    blocking_spans: DataFrame, queue_members: DataFrame
) -> DataFrame:
    """Return ``(holder, account, time)`` rows that sum to the members' wait time within the spans.

    A queue's cumulative wait time is the sum of each length change multiplied by the time elapsed
    since that change. A span contributes the cumulative value at its end minus that at its start.
    """

    def compute_cumulative_wait(
        df: DataFrame, aggregator: RunningAggregator
    ) -> DataFrame:
        instant = F.col("instant").cast("decimal(18)")
        weighted_change = instant * F.col("change").cast("decimal(9)")
        df = aggregator.look_back(
            df, length=(F.sum, "change"), moments=(F.sum, weighted_change)
        )
        signed_wait_time = (instant * F.col("length") - F.col("moments")) * F.col(
            "sign"
        )
        return df.filter("holder IS NOT NULL").select(
            "holder", "account", signed_wait_time.alias("time")
        )

    timeline = union_all(
        [
            queue_members.selectExpr(
                "queue", "stack(2, begins, 1, ends, -1) AS (instant, change)"
            ),
            blocking_spans.selectExpr(
                "*", "stack(2, begins, -1, ends, 1) AS (instant, sign)"
            ),
        ]
    )
    net_changes = timeline.groupBy("queue", "instant", "holder", "account")
    net_changes = checkpoint(
        net_changes.agg(F.sum("change").alias("change"), F.sum("sign").alias("sign"))
    )
    return scan_in_order(
        net_changes,
        ["queue"],
        ["instant", "holder", "account"],
        compute_cumulative_wait,
    )
