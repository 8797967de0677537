"""Temporal deadlock analysis: concurrent, recurring and currently active cycles."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockweave.functions.clock import SECONDS_PER_HOUR, floor_time
from lockweave.functions.lines import HOLD, RELEASE, TIMEOUT, WAIT
from lockweave.functions.rings import ring_edges
from lockweave.operators.contention import aggregate_hourly_traffic
from lockweave.operators.cycles import MAX_CYCLE_LEN, find_cycles
from lockweave.operators.deadlocks import compute_formation_times
from lockweave.operators.events import (
    PAIR_KEYS,
    get_timestamped_events,
    build_event_edges,
)
from lockweave.operators.graph import EDGE_KEYS, deduplicate_edges, get_first_seen_edges
from lockweave.operators.spans import compute_state_periods
from lockweave.plans.checkpoints import checkpoint
from lockweave.plans.joins import tiled_join
from lockweave.plans.ordering import RunningAggregator, scan_in_order


def find_cycles_with_formation_times(
    timed_edges: DataFrame, max_len: int = MAX_CYCLE_LEN
) -> DataFrame:
    """Return ``(nodes, formed_at)`` for every cycle."""
    edges = checkpoint(get_first_seen_edges(timed_edges))
    return compute_formation_times(find_cycles(edges, max_len), edges)


def find_recurring_cycles(
    timed_edges: DataFrame, min_days: int = 2, max_len: int = MAX_CYCLE_LEN
) -> DataFrame:
    """Find cycles whose edges were all logged on the same day, on at least ``min_days`` days.

    Edges seen on fewer days are filtered out before the search, which prunes most of the graph.
    """
    dated_edges = timed_edges.filter("ts IS NOT NULL").withColumn(
        "day", F.col("ts").cast("date")
    )
    daily_edges = deduplicate_edges(dated_edges, ["day"])
    with_day_counts = daily_edges.withColumn(
        "days", F.count("*").over(Window.partitionBy(*EDGE_KEYS))
    )
    return (
        find_cycles(
            with_day_counts.filter(F.col("days") >= min_days), max_len, by=["day"]
        )
        .groupBy("nodes")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("days") >= min_days)
    )


def get_current_edges(events: DataFrame) -> DataFrame:
    """Return the edges at the end of the log: pending waits and each resource's latest holder."""
    latest_by_pair = checkpoint(
        get_timestamped_events(events)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("max(ts) FILTER (WHERE is_wait) AS waited_at"),
            F.expr("max(struct(ts, event_id)) FILTER (WHERE NOT is_wait) AS hold"),
        )
    )
    pending_waits = latest_by_pair.filter("hold IS NULL OR waited_at > hold.ts").select(
        *PAIR_KEYS
    )
    holds = latest_by_pair.filter("hold IS NOT NULL")
    latest_holders = holds.groupBy("resource_id").agg(F.max_by("process_id", "hold"))
    return pending_waits.toDF(*EDGE_KEYS).unionByName(latest_holders.toDF(*EDGE_KEYS))


def build_active_spans(events: DataFrame) -> DataFrame:
    """Return the active span ``(src, dst, begins, ends)`` of each wait and hold in a collector feed.

    A wait lasts until the pair's next HOLD or TIMEOUT. Few releases are logged, so a hold lasts
    until its RELEASE or until the next HOLD on the resource. ``ends`` is null if none follows.
    """

    def make_span_builder(
        start_level: str, end_condition: str, edge_columns: Sequence[str]
    ) -> Callable[..., DataFrame]:
        def build_spans(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
            start_event = F.when(
                F.col("level") == start_level, F.struct("ts", "event_id", *PAIR_KEYS)
            )
            df = aggregator.look_back(
                df.withColumn("opens", start_event), open=(F.max, "opens")
            )
            boundaries_sql = f"stack(2, opens, NULL, if({end_condition}, open, NULL), ts) AS (spell, ends)"
            return (
                df.selectExpr(*aggregator.keys, boundaries_sql)
                .filter("spell IS NOT NULL")
                .groupBy(*aggregator.keys, "spell")
                .agg(F.min("ends").alias("ends"))
                .select(
                    *(f"spell.{column}" for column in edge_columns), "spell.ts", "ends"
                )
                .toDF(*EDGE_KEYS, "begins", "ends")
            )

        return build_spans

    valid_events = events.select(
        "event_id", "ts", F.upper("level").alias("level"), *PAIR_KEYS
    ).dropna()
    waits = scan_in_order(
        valid_events.filter(F.col("level").isin(WAIT, HOLD, TIMEOUT)),
        PAIR_KEYS,
        ["ts", F.col("level") == HOLD, "event_id"],
        make_span_builder(WAIT, "true", PAIR_KEYS),
    )
    holds = scan_in_order(
        valid_events.filter(F.col("level").isin(HOLD, RELEASE)),
        ["resource_id"],
        ["ts", "event_id"],
        make_span_builder(
            HOLD, "opens IS NOT NULL OR process_id = open.process_id", PAIR_KEYS[::-1]
        ),
    )
    return waits.union(holds)


def find_concurrent_cycles(spans: DataFrame, max_len: int = MAX_CYCLE_LEN) -> DataFrame:
    """Return ``(nodes, started_at, ended_at)`` for each period when all of a cycle's edges were active.

    ``spans`` are ``(src, dst, begins, ends)``. ``ended_at`` is null if the deadlock is still active.
    """
    active_periods = checkpoint(compute_state_periods(spans, EDGE_KEYS))
    cycle_edges = checkpoint(find_cycles(active_periods, max_len)).select(
        "nodes", F.inline(ring_edges("nodes"))
    )
    edge_periods = tiled_join(cycle_edges, active_periods, EDGE_KEYS)
    cycle_periods = compute_state_periods(
        edge_periods,
        ["nodes"],
        lambda edge_count: F.when(edge_count == F.size("nodes"), True),
    )
    return cycle_periods.selectExpr("nodes", "begins AS started_at", "ends AS ended_at")


def compute_hourly_congestion(
    events: DataFrame, max_len: int = MAX_CYCLE_LEN
) -> DataFrame:
    """Return hourly lock traffic with the number of ``deadlocks_formed`` in each hour."""
    hourly_deadlocks = (
        find_cycles_with_formation_times(
            build_event_edges(events).filter("ts IS NOT NULL"), max_len
        )
        .groupBy(floor_time("formed_at", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(F.count("*").alias("deadlocks_formed"))
    )
    return (
        aggregate_hourly_traffic(events)
        .join(hourly_deadlocks, "hour_start", "left")
        .fillna(0)
    )
