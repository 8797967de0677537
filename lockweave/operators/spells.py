"""Wait and hold intervals, derived from a trace that also logs RELEASE and TIMEOUT events.

Each process-resource pair is a state machine that starts idle. WAIT moves it from idle to waiting,
TIMEOUT from waiting to idle, HOLD from either state to holding, and RELEASE from holding to idle.
Any other event leaves the state unchanged. Events are ordered by ``ts`` and ``event_id``. A lock
interval (spell) is one continuous period in a state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.functions.clock import MICROS_PER_SECOND, to_micros
from lockweave.functions.lines import HOLD, RELEASE, TIMEOUT, WAIT
from lockweave.operators.events import PAIR_KEYS
from lockweave.operators.spans import compute_state_periods
from lockweave.plans.checkpoints import checkpoint
from lockweave.plans.ordering import RunningAggregator, scan_in_order

IS_COMPLETE = "ts IS NOT NULL AND process_id IS NOT NULL AND resource_id IS NOT NULL"
# Use decimal because summing microseconds for a heavily used resource can overflow a bigint.
DURATION_SQL = "CAST(ends - begins AS decimal(28))"


def build_transitions(trace: DataFrame) -> DataFrame:
    """Return distinct, complete lock events with the intervals each ``opens`` and ``closes``."""

    def apply_state_machine(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        level = F.col("level")
        event = F.struct("ts", "event_id", "level")
        df = aggregator.look_back(
            df, tenure=(F.max, F.when(level.isin(HOLD, RELEASE), event))
        )
        is_holding = F.col("tenure.level").eqNullSafe(HOLD)
        df = aggregator.look_back(
            df, plea=(F.max, F.when((level != RELEASE) & ~is_holding, event))
        )
        is_waiting = F.col("plea.level").eqNullSafe(WAIT)
        opens_interval = ~is_holding & ((level == HOLD) | (level == WAIT) & ~is_waiting)
        closes_interval = is_holding & (level == RELEASE) | is_waiting & level.isin(
            HOLD, TIMEOUT
        )
        df = aggregator.look_back(df, current=(F.max, F.when(opens_interval, event)))
        return df.select(
            *events.columns,
            F.when(opens_interval, event).alias("opens"),
            F.when(closes_interval, F.col("current")).alias("closes"),
        )

    events = trace.select("event_id", "ts", F.upper("level").alias("level"), *PAIR_KEYS)
    events = events.filter(IS_COMPLETE).filter(
        F.col("level").isin(WAIT, HOLD, RELEASE, TIMEOUT)
    )
    return scan_in_order(events, PAIR_KEYS, ["ts", "event_id"], apply_state_machine)


def build_lock_intervals(transitions: DataFrame) -> DataFrame:
    """Build lock intervals from the output of :func:`build_transitions`.

    Returns ``(*PAIR_KEYS, kind, started_at, ended_at, ended_by)``. The last two columns are null
    for open intervals.
    """
    boundaries_sql = "stack(2, opens, NULL, closes, struct(ts, level)) AS (spell, end)"
    return (
        transitions.selectExpr(*PAIR_KEYS, boundaries_sql)
        .filter("spell IS NOT NULL")
        .groupBy(*PAIR_KEYS, "spell")
        .agg(F.max("end").alias("end"))
        .select(*PAIR_KEYS, "spell.level", "spell.ts", "end.ts", "end.level")
        .toDF(*PAIR_KEYS, "kind", "started_at", "ended_at", "ended_by")
    )


def intervals_to_spans(intervals: DataFrame, trace: DataFrame) -> DataFrame:
    """Add ``begins`` and ``ends`` in microseconds. Open intervals run to the end of the trace."""
    trace_end = trace.filter(IS_COMPLETE).agg(F.max(to_micros("ts"))).first()[0]
    ends = F.coalesce(to_micros("ended_at"), F.lit(trace_end))
    return intervals.withColumns({"begins": to_micros("started_at"), "ends": ends})


def compute_usage_profile(spans: DataFrame) -> DataFrame:
    """Compute hold and wait counts and durations per resource. Reads the spans multiple times."""

    def sum_seconds(condition: str) -> Column:
        return F.expr(
            f"coalesce(sum({DURATION_SQL}) FILTER (WHERE {condition}), 0) div {MICROS_PER_SECOND}"
        )

    is_hold = f"kind = '{HOLD}'"
    is_wait = f"kind = '{WAIT}'"
    totals = spans.groupBy("resource_id").agg(
        F.expr(f"count_if({is_hold}) AS holds"),
        sum_seconds(is_hold).alias("hold_seconds"),
        F.expr(f"count_if({is_hold} AND ended_by IS NULL) AS open_holds"),
        F.expr(f"count_if({is_wait}) AS waits"),
        sum_seconds(is_wait).alias("wait_seconds"),
        F.expr(f"count_if(ended_by = '{TIMEOUT}') AS timeouts"),
    )
    busy_periods = compute_state_periods(spans.filter(is_hold), ["resource_id"])
    busy_time = busy_periods.groupBy("resource_id").agg(
        sum_seconds("state").alias("busy_seconds")
    )
    medians = _compute_median_durations(spans.filter(F.col("ended_by") == RELEASE))
    profile = totals.join(medians, "resource_id", "left").join(
        busy_time, "resource_id", "left"
    )
    output_cols = [
        *totals.columns[:4],
        "median_hold_seconds",
        "busy_seconds",
        *totals.columns[4:],
    ]
    return profile.fillna(0, "busy_seconds").select(*output_cols)


def _compute_median_durations(spans: DataFrame) -> DataFrame:
    """Compute the lower median duration per resource from a histogram.

    The running sum starts at minus half the spans' total weight and reaches zero at the median.
    """

    def find_median(df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        upper_half = aggregator.look_back(df, before=(F.sum, "halves")).filter(
            "before + halves >= 0"
        )
        return upper_half.groupBy("resource_id").agg(
            F.min("seconds").alias("median_hold_seconds")
        )

    entries_sql = f"stack(2, -1L, -1, (ends - begins) div {MICROS_PER_SECOND}, 2) AS (seconds, halves)"
    histogram = spans.selectExpr("resource_id", entries_sql).groupBy(
        "resource_id", "seconds"
    )
    histogram = checkpoint(histogram.agg(F.sum("halves").alias("halves")))
    return scan_in_order(histogram, ["resource_id"], ["seconds"], find_median)
