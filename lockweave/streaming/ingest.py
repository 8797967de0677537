"""Streaming jobs that incrementally maintain log edge, clean event, graph and dashboard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lockweave.functions.clock import seconds
from lockweave.functions.ids import is_process, is_resource
from lockweave.functions.lines import HOLD, WAIT, has_level
from lockweave.jobs.loading import unseen, with_stored
from lockweave.operators import graph
from lockweave.operators.events import build_event_edges
from lockweave.operators.graph import EDGE_KEYS
from lockweave.operators.logs import parse_line_edges
from lockweave.plans.checkpoints import checkpoint, checkpoint_with_metrics, union_all
from lockweave.streaming.feed import CLOCK_TOLERANCE
from lockweave.streaming.job import StreamJob


class LogIngest(StreamJob):
    """Parse incoming WAIT and HOLD log lines and append the timestamped edges to a table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = self.table(
            "edges", "log_file string, src string, dst string, ts string"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        edges = parse_line_edges(stream).select("log_file", *EDGE_KEYS, "ts")
        return edges.writeStream.foreachBatch(self.edges.append)

    def result(self) -> DataFrame:
        return self.edges.read()


def event_route() -> Column:
    """Return each event's first matching quarantine reason, or ``accepted`` if none applies."""
    has_null_fields = F.expr(
        "ts IS NULL OR level IS NULL OR process_id IS NULL OR resource_id IS NULL"
    )
    tolerance = seconds(CLOCK_TOLERANCE)
    return (
        F.when(has_null_fields, "invalid")
        .when(~has_level("level", WAIT, HOLD), "ignored")
        .when(F.col("ts") < F.col("received_at") - tolerance, "late")
        .when(F.col("ts") > F.col("received_at") + tolerance, "early")
        .otherwise("accepted")
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    earliest_record = F.min(
        F.struct("received_at", *events.drop("event_id", "received_at").columns)
    )
    return (
        events.groupBy("event_id")
        .agg(earliest_record.alias("first"))
        .select("event_id", "first.*")
    )


class EventCleaner(StreamJob):
    """Deduplicate events and route them to the accepted or quarantine table.

    Event IDs are retained indefinitely in a clustered table, and each batch scans only its own
    ID range. Both duplicates and new events are therefore handled however late they arrive.
    """

    SCHEMA = (
        "event_id bigint, route string, ts timestamp_ntz, level string, process_id string, "
        "resource_id string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self.table("seen", "event_id bigint", clustered_by="event_id")
        self.accepted = self.table("accepted", self.SCHEMA)
        self.quarantine = self.table("quarantine", self.SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.filter("event_id IS NOT NULL").writeStream.foreachBatch(
            self._route
        )

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = _deduplicate_events(batch_df.withColumn("route", event_route()))
        new_events = checkpoint(unseen(deduplicated, self.seen, ["event_id"], batch_id))
        self.seen.append(new_events, batch_id)
        self.accepted.append(new_events.filter("route = 'accepted'"), batch_id)
        self.quarantine.append(new_events.filter("route <> 'accepted'"), batch_id)


class EdgeUpsert(StreamJob):
    """Upsert each edge's first-seen time, last-seen time and event count.

    Events may arrive out of order and arbitrarily late. Each batch looks up its event IDs and
    edges in clustered tables and writes only the changed edges.
    """

    SCHEMA = "src string, dst string, first_seen timestamp_ntz, last_seen timestamp_ntz, events bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self.table("seen", "event_id bigint", clustered_by="event_id")
        self.edges = self.table("edges", self.SCHEMA, key=EDGE_KEYS, clustered_by="src")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        edges = build_event_edges(stream).select(
            "event_id", *EDGE_KEYS, "ts", "received_at"
        )
        return edges.writeStream.foreachBatch(self._upsert)

    def result(self) -> DataFrame:
        return self.edges.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = checkpoint(
            unseen(_deduplicate_events(batch_df), self.seen, ["event_id"], batch_id)
        )
        self.seen.append(new_events, batch_id)
        edge_stats = new_events.groupBy(*EDGE_KEYS).agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.count("*").alias("events"),
        )
        merged_edges = with_stored(edge_stats, self.edges, batch_id).selectExpr(
            *EDGE_KEYS,
            "least(first, stored.first_seen) AS first_seen",
            "greatest(last, stored.last_seen) AS last_seen",
            "events + coalesce(stored.events, 0) AS events",
        )
        self.edges.append(merged_edges, batch_id)


class GraphDashboard(StreamJob):
    """Publish a full snapshot of the graph's size and hotspots after each batch.

    Degrees never decrease, so the only top-N candidates are the previous top N and the nodes
    updated by the batch. Snapshot cost scales with batch size rather than graph size.
    """

    SCHEMA = "metric string, pos bigint, node string, value bigint"
    DEGREE_SCHEMA = "node string, in_degree bigint, out_degree bigint"

    def __init__(
        self, spark: SparkSession, folder: str, top: int = graph.DEFAULT_TOP_N
    ):
        super().__init__(spark, folder)
        self.top = top
        self.edges = self.table(
            "edges", "src string, dst string", key=EDGE_KEYS, clustered_by="src"
        )
        self.degrees = self.table(
            "degrees", self.DEGREE_SCHEMA, key=["node"], clustered_by="node"
        )
        self.snapshot = self.table("snapshot", self.SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            build_event_edges(stream)
            .select(*EDGE_KEYS)
            .writeStream.foreachBatch(self._publish)
        )

    def result(self) -> DataFrame:
        return self.snapshot.read()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        new_edges = checkpoint_with_metrics(
            unseen(batch_df.distinct(), self.edges, EDGE_KEYS, batch_id)
        )
        updated_degrees = checkpoint(
            with_stored(
                graph.degrees(new_edges.frame), self.degrees, batch_id
            ).selectExpr(
                "node",
                "in_degree + coalesce(stored.in_degree, 0) AS in_degree",
                "out_degree + coalesce(stored.out_degree, 0) AS out_degree",
                "stored IS NULL AS is_new",
            )
        )
        self.edges.append(new_edges.frame, batch_id)
        self.degrees.append(updated_degrees, batch_id)
        prev_snapshot = self.snapshot.read(before=batch_id)
        top_nodes = (
            self._leaders(updated_degrees, prev_snapshot, kind)
            for kind in ("resource", "process")
        )
        counts = self._sizes(updated_degrees, prev_snapshot, new_edges.rows)
        self.snapshot.replace(union_all([counts, *top_nodes]), batch_id)

    @staticmethod
    def _sizes(
        updated_degrees: DataFrame, prev_snapshot: DataFrame, new_edge_count: int
    ) -> DataFrame:
        def get_prev_count(metric: str) -> Column:
            return F.expr(f"coalesce(max(value) FILTER (WHERE metric = '{metric}'), 0)")

        is_new = F.col("is_new")
        counts = union_all([updated_degrees, prev_snapshot]).agg(
            (
                get_prev_count("processes") + F.count_if(is_new & is_process("node"))
            ).alias("processes"),
            (
                get_prev_count("resources") + F.count_if(is_new & is_resource("node"))
            ).alias("resources"),
            (get_prev_count("edges") + new_edge_count).alias("edges"),
        )
        return counts.unpivot(F.lit(1).alias("pos"), counts.columns, "metric", "value")

    def _leaders(
        self, updated_degrees: DataFrame, prev_snapshot: DataFrame, kind: str
    ) -> DataFrame:
        metric = f"top_{kind}"
        prev_top_nodes = prev_snapshot.filter(F.col("metric") == metric)
        candidates = (
            graph.compute_contention(updated_degrees)
            .unionByName(
                prev_top_nodes.selectExpr(
                    f"'{kind}' AS kind", "node", "value AS degree"
                )
            )
            .groupBy("kind", "node")
            .agg(F.max("degree").alias("degree"))
        )
        top_nodes = graph.get_top_nodes(candidates, kind, self.top)
        return top_nodes.selectExpr(
            f"'{metric}' AS metric", "pos", "node", "degree AS value"
        )
