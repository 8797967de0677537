"""Lock contention over time: waits and grants, queue depth, ownership periods, episodes and spikes.

All functions take raw events. They use WAITs and HOLDs with both a process id and a resource id,
count each ``event_id`` once, and do not depend on arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockweave.functions.clock import (
    SECONDS_PER_HOUR,
    floor_time,
    seconds,
    seconds_between,
    to_micros,
)
from lockweave.operators.events import PAIR_KEYS, get_timestamped_events, lock_events
from lockweave.plans.checkpoints import checkpoint
from lockweave.plans.ordering import RunningAggregator, scan_in_order

_RESOURCE_KEY = ["resource_id"]


def wait_grants(events: DataFrame) -> DataFrame:
    """Return each pair's first WAIT, the first HOLD at or after it, and ``attempts`` until then."""

    def aggregate_grants(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        with_wait_count = aggregator.look_back(
            df, asked=(F.sum, F.col("is_wait").cast("long"))
        )
        grant_filter_sql = "FILTER (WHERE NOT is_wait AND asked > 0)"
        return with_wait_count.groupBy(*PAIR_KEYS).agg(
            F.expr("min(ts) FILTER (WHERE is_wait) AS first_wait"),
            F.expr(f"min(ts) {grant_filter_sql} AS granted_at"),
            F.expr(
                f"coalesce(min(asked) {grant_filter_sql}, count_if(is_wait)) AS attempts"
            ),
        )

    order_by = ["ts", F.desc("is_wait"), "event_id"]
    pairs = scan_in_order(
        get_timestamped_events(events), PAIR_KEYS, order_by, aggregate_grants
    )
    return pairs.filter("first_wait IS NOT NULL").select(
        *PAIR_KEYS,
        "first_wait",
        "granted_at",
        seconds_between("first_wait", "granted_at").alias("wait_seconds"),
        "attempts",
    )


def starved_resources(events: DataFrame) -> DataFrame:
    """Return resources with a waiter that never holds them. Includes events without a timestamp."""
    pair_stats = (
        lock_events(events)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("bool_or(is_wait) AS waits"),
            F.expr("bool_or(NOT is_wait) AS holds"),
            F.min("ts").alias("since"),
        )
    )
    resource_stats = pair_stats.groupBy("resource_id").agg(
        F.expr("count_if(waits) AS waiters"),
        F.expr("count_if(NOT holds) AS starved"),
        F.expr("count_if(holds) AS holders"),
        F.expr("min(since) FILTER (WHERE NOT holds) AS starved_since"),
    )
    return resource_stats.filter("starved > 0")


def holder_at_wait(events: DataFrame) -> DataFrame:
    """As-of join each WAIT to its resource's latest HOLD, adding ``holder`` and ``held_at``."""

    def add_latest_holder(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        hold = F.when(~F.col("is_wait"), F.struct("ts", "event_id", "process_id"))
        return (
            aggregator.look_back(df, hold=(F.max, hold))
            .filter("is_wait")
            .selectExpr(
                "event_id",
                *PAIR_KEYS,
                "hold.process_id AS holder",
                "hold.ts AS held_at",
            )
        )

    return scan_in_order(
        get_timestamped_events(events),
        _RESOURCE_KEY,
        ["ts", "is_wait", "event_id"],
        add_latest_holder,
    )


def resource_ownership_periods(events: DataFrame) -> DataFrame:
    """Group each resource's consecutive HOLDs by one process into periods numbered by ``turn``."""

    def aggregate_periods(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        df = aggregator.look_back(
            df, previous=(F.max, F.struct("ts", "event_id", "process_id"))
        )
        is_new_owner = ~F.col("process_id").eqNullSafe(F.col("previous.process_id"))
        df = df.withColumn("takes_over", is_new_owner.cast("long"))
        df = aggregator.look_back(df, turns=(F.sum, "takes_over"))
        # A HOLD that changes the owner is also emitted for the previous period to set its end time.
        return (
            df.withColumn("own_turn", F.expr("coalesce(turns, 0) + takes_over"))
            .withColumn(
                "turn", F.expr("explode(sequence(coalesce(turns, 1), own_turn))")
            )
            .groupBy("resource_id", "turn")
            .agg(
                F.expr("min(process_id) FILTER (WHERE turn = own_turn) AS process_id"),
                F.expr("min(ts) AS started_at"),
                F.expr("min(ts) FILTER (WHERE turn < own_turn) AS ended_at"),
                F.expr("count_if(turn = own_turn) AS holds"),
            )
        )

    holds = get_timestamped_events(events).filter("NOT is_wait").drop("is_wait")
    return scan_in_order(holds, _RESOURCE_KEY, ["ts", "event_id"], aggregate_periods)


def peak_queue_depth(events: DataFrame) -> DataFrame:
    """Return each resource's peak number of concurrent waiters, counted from first wait to grant."""

    def aggregate_peak_depth(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        df = aggregator.look_back(df, before=(F.sum, "change"))
        return df.groupBy("resource_id").agg(
            F.expr(
                "min(struct(-coalesce(before, 0) - change AS shortfall, instant)) AS peak"
            ),
            F.sum("change").alias("final_depth"),
        )

    def compute_net_changes(df: DataFrame) -> DataFrame:
        changes_sql = "stack(2, first_wait, 1, granted_at, -1) AS (instant, change)"
        return (
            df.selectExpr("resource_id", changes_sql)
            .filter("instant IS NOT NULL")
            .groupBy("resource_id", "instant")
            .agg(F.sum("change").alias("change"))
        )

    wait_intervals = checkpoint(
        wait_grants(events).select("resource_id", "first_wait", "granted_at")
    )
    return scan_in_order(
        wait_intervals,
        _RESOURCE_KEY,
        ["instant"],
        aggregate_peak_depth,
        compute_net_changes,
    ).selectExpr(
        "resource_id",
        "-peak.shortfall AS peak_depth",
        "if(peak.shortfall < 0, peak.instant, NULL) AS peak_at",
        "final_depth",
    )


def contention_episodes(events: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessionise each resource's WAITs on gaps over ``gap_seconds``, keeping multi-process episodes."""

    def sessionise_waits(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        df = aggregator.look_back(df, previous=(F.max, "ts"))
        is_within_gap = F.col("ts") <= F.col("previous") + seconds(gap_seconds)
        df = df.withColumn("start", F.when(is_within_gap, None).otherwise(F.col("ts")))
        df = aggregator.look_back(df, running_since=(F.max, "start"))
        started_at = F.coalesce("start", "running_since").alias("started_at")
        return df.groupBy("resource_id", started_at).agg(
            F.max("ts").alias("ended_at"),
            F.count("*").alias("waits"),
            F.count_distinct("process_id").alias("waiters"),
        )

    waits = get_timestamped_events(events).filter("is_wait").drop("is_wait")
    return scan_in_order(
        waits, _RESOURCE_KEY, ["ts", "event_id"], sessionise_waits
    ).filter("waiters > 1")


def detect_contention_spikes(
    events: DataFrame, min_waits: int = 20, factor: int = 3, lookback_hours: int = 24
) -> DataFrame:
    """Return hours when a resource's WAIT count exceeds ``factor`` times its trailing hourly mean."""
    hourly_waits = (
        get_timestamped_events(events)
        .filter("is_wait")
        .groupBy("resource_id", floor_time("ts", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(F.count_distinct("event_id").alias("waits"))
    )
    # Hot resources cannot skew this window, since each has at most one row per hour.
    hour_number = F.floor(to_micros("hour_start") / (SECONDS_PER_HOUR * 1e6))
    resource_window = Window.partitionBy("resource_id").orderBy(hour_number)
    lookback_window = resource_window.rangeBetween(-lookback_hours, -1)
    with_baseline = hourly_waits.withColumn(
        "prior_waits", F.coalesce(F.sum("waits").over(lookback_window), F.lit(0))
    )
    return with_baseline.filter(
        f"waits >= {min_waits} AND waits * {lookback_hours} > prior_waits * {factor}"
    )


def aggregate_hourly_traffic(events: DataFrame) -> DataFrame:
    """Count WAITs, HOLDs, distinct waiting processes and distinct awaited resources per clock hour."""
    return (
        get_timestamped_events(events)
        .distinct()
        .groupBy(floor_time("ts", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.expr("count_if(is_wait) AS waits"),
            F.expr("count_if(NOT is_wait) AS holds"),
            F.expr(
                "count(DISTINCT if(is_wait, process_id, NULL)) AS waiting_processes"
            ),
            F.expr(
                "count(DISTINCT if(is_wait, resource_id, NULL)) AS awaited_resources"
            ),
        )
    )
