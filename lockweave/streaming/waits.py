"""Streaming jobs that evaluate each wait once the watermark rules out further relevant events.

State is stored as a table of recent events rather than per process or resource, so it can be
pre-aggregated and partitioned like any batch input when traffic is skewed towards one hot key.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lockweave.functions.clock import floor_time, from_micros, seconds, to_micros
from lockweave.operators.events import PAIR_KEYS, get_timestamped_events
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
    union_all,
)
from lockweave.plans.joins import prefilter_by_keys, splittable_join, tiled_join
from lockweave.plans.ordering import RunningAggregator, scan_in_order
from lockweave.streaming.feed import CLOCK_TOLERANCE, DELIVERY_SLACK, is_timely
from lockweave.streaming.job import StreamJob

_PENDING_SCHEMA = "event_id bigint, ts timestamp_ntz, is_wait boolean, process_id string, resource_id string"


class WatermarkBufferedJob(StreamJob):
    """Buffers on-time events until the watermark guarantees that no earlier event can arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pending = self.table("pending", _PENDING_SCHEMA)

    @abstractmethod
    def settle(
        self, events: MeasuredFrame, watermark: Column, batch_id: int
    ) -> DataFrame:
        """Write results for events before the watermark and return the events to keep in state."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._advance)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        max_received_micros = batch_df.agg(F.max(to_micros("received_at"))).first()[0]
        if max_received_micros is None:
            return
        watermark = from_micros(F.lit(max_received_micros)) - seconds(
            CLOCK_TOLERANCE + DELIVERY_SLACK
        )
        new_events = get_timestamped_events(batch_df.filter(is_timely()))
        events = self.pending.read(before=batch_id).unionByName(new_events).distinct()
        retained = self.settle(
            checkpoint_with_metrics(events.filter(F.col("ts") < watermark)),
            watermark,
            batch_id,
        )
        self.pending.replace(
            events.filter(F.col("ts") >= watermark).unionByName(retained), batch_id
        )


class WaitTimeouts(WatermarkBufferedJob):
    """Emits an alert for each wait interval that is not closed by a HOLD within the timeout.

    An interval starts at a WAIT and ends at the next HOLD for the same process and resource;
    retries do not restart it. Alerts are append-only. Intervals still open after their alert are
    stored in a separate state table, where each batch looks up only its own keys.
    """

    SPELL_SCHEMA = "process_id string, resource_id string, waited_from timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str, timeout_seconds: int = 300):
        super().__init__(spark, folder)
        self.timeout = seconds(timeout_seconds)
        self.alerts = self.table("alerts", f"{self.SPELL_SCHEMA}, attempts bigint")
        self.open_spells = self.table(
            "open_spells",
            self.SPELL_SCHEMA,
            key=PAIR_KEYS,
            clustered_by="process_id",
            deleted="waited_from IS NULL",
        )

    def settle(
        self, events: MeasuredFrame, watermark: Column, batch_id: int
    ) -> DataFrame:
        can_broadcast = events.fits_broadcast()
        batch_keys = events.frame.select(*PAIR_KEYS).distinct()
        state = prefilter_by_keys(
            self.open_spells.read(before=batch_id), events, PAIR_KEYS
        )
        alerted_waits = splittable_join(
            state, batch_keys, PAIR_KEYS, "semi", right_fits=can_broadcast
        ).selectExpr(
            *PAIR_KEYS, "waited_from AS ts", "true AS is_wait", "true AS alerted"
        )
        timeline = checkpoint(union_all([events.frame, alerted_waits]))
        order_by = ["ts", F.desc("is_wait"), "event_id"]
        intervals = checkpoint(
            scan_in_order(timeline, PAIR_KEYS, order_by, self._spells)
        )

        timed_out = (
            F.coalesce("granted_at", watermark) > F.col("waited_from") + self.timeout
        )
        is_open = F.col("granted_at").isNull()
        was_alerted = F.col("was_alerted")
        self.alerts.append(intervals.filter(timed_out & ~was_alerted), batch_id)
        state_changes = intervals.filter(timed_out & (is_open != was_alerted)).groupBy(
            *PAIR_KEYS
        )
        open_since = F.max(F.when(is_open, F.col("waited_from"))).alias("waited_from")
        self.open_spells.append(state_changes.agg(open_since), batch_id)

        pending_intervals = intervals.filter(is_open & ~timed_out).select(
            *PAIR_KEYS, "waited_from"
        )
        pending_events = splittable_join(
            events.frame, pending_intervals, PAIR_KEYS, right_fits=can_broadcast
        )
        return pending_events.filter("is_wait AND ts >= waited_from").drop(
            "waited_from"
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _spells(self, df: DataFrame, aggregator: RunningAggregator) -> DataFrame:
        is_wait, ts = F.col("is_wait"), F.col("ts")
        df = aggregator.look_back(
            df, previous=(F.max, F.struct(ts, (~is_wait).alias("held")))
        )
        was_waiting = F.col("previous.held").eqNullSafe(False)
        df = df.withColumn("opening", F.when(is_wait & ~was_waiting, ts))
        df = aggregator.look_back(df, opened=(F.max, "opening"))
        df = df.withColumn("waited_from", F.coalesce("opening", "opened"))
        df = df.filter(is_wait | was_waiting)
        is_wait_within_timeout = is_wait & (ts <= F.col("waited_from") + self.timeout)
        return df.groupBy(*PAIR_KEYS, "waited_from").agg(
            F.count_if(is_wait_within_timeout).alias("attempts"),
            F.min(F.when(~is_wait, ts)).alias("granted_at"),
            F.max("alerted").isNotNull().alias("was_alerted"),
        )


class LockConflicts(WatermarkBufferedJob):
    """Joins each WAIT to recent HOLDs on the same resource by other processes."""

    SCHEMA = "event_id bigint, holder string, waiter string, resource_id string, held_at timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str, within_seconds: int = 60):
        super().__init__(spark, folder)
        self.within_seconds = within_seconds
        self.conflicts = self.table("conflicts", self.SCHEMA)

    def settle(
        self, events: MeasuredFrame, watermark: Column, batch_id: int
    ) -> DataFrame:
        lookback = seconds(self.within_seconds)
        time_bucket = floor_time("ts", self.within_seconds)
        waits = events.frame.filter("is_wait").select(
            "resource_id",
            time_bucket.alias("slot"),
            "event_id",
            F.col("process_id").alias("waiter"),
            "ts",
        )
        holds = events.frame.filter("NOT is_wait")
        # A hold only matches waits in its own time bucket or the next, which allows an equi-join.
        bucketed_holds = holds.select(
            "resource_id",
            F.explode(F.array(time_bucket, time_bucket + lookback)).alias("slot"),
            F.col("process_id").alias("holder"),
            F.col("ts").alias("held_at"),
        ).distinct()
        conflicts = (
            tiled_join(waits, bucketed_holds, ["resource_id", "slot"])
            .filter(F.col("held_at").between(F.col("ts") - lookback, F.col("ts")))
            .filter("holder <> waiter")
            .groupBy("event_id", "holder", "waiter", "resource_id")
            .agg(F.max("held_at").alias("held_at"))
        )
        self.conflicts.append(conflicts, batch_id)
        return holds.filter(F.col("ts") >= watermark - lookback)

    def result(self) -> DataFrame:
        return self.conflicts.read()
