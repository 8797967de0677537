"""Base class for streaming jobs, covering storage, query lifecycle and results."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lockweave.plans.checkpoints import (
    is_local,
    get_shuffle_partitions,
    spill_to_parquet,
    spooling_to,
)
from lockweave.session import overridden
from lockweave.sources.files import exists, make_folder, temporary_folder
from lockweave.sources.tables import CommitTable

# Keep state off-heap and checkpoint only its changelog, so state can scale with the graph.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedClosedError(RuntimeError):
    """Raised when events arrive for a period that the job has already finalised and published."""


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in one folder.

    Batch ``n`` reads the table versions preceding commit ``n`` and writes commit ``n``. Replaying
    a batch after a restart is therefore idempotent: no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._closed_marker = f"{folder}/closed"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        if exists(self.spark, self._closed_marker):
            raise FeedClosedError(
                f"the feed of {self.folder} has ended; use a new folder"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        # A query copies the session's settings when it starts.
        with overridden(self.spark, _get_state_store_settings(self.spark)):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        state_operators = (
            op for progress in query.recentProgress for op in progress["stateOperators"]
        )
        if dropped_count := sum(
            op["numRowsDroppedByWatermark"] for op in state_operators
        ):
            raise FeedClosedError(
                f"{dropped_count} rows came after the feed's clock had passed them"
            )

    def mark_closed(self) -> None:
        """Mark the feed as closed to prevent the job from restarting."""
        make_folder(self.spark, self._closed_marker)

    def table(self, name: str, schema: str, **options) -> CommitTable:
        """Return a :class:`CommitTable` in the job's folder, configured with ``options``."""
        return CommitTable(self.spark, f"{self.folder}/{name}", schema, **options)

    def in_batch_session(
        self, process_batch: Callable[[DataFrame, int], None]
    ) -> Callable[[DataFrame, int], None]:
        """Wrap a batch handler to materialise each batch and reload it in the job's session.

        Use this for handlers that reuse or join a stateful query's batches. Such a batch must be
        computed exactly once, and its session disables AQE and therefore skew join handling.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_folder(self.spark) as folder, spooling_to(folder):
                process_batch(
                    spill_to_parquet(
                        batch_df, self.spark, f"{folder}/batch", compression="zstd"
                    ),
                    batch_id,
                )

        return handle_batch

    def with_scratch(
        self, process_batch: Callable[[DataFrame, int], None]
    ) -> Callable[[DataFrame, int], None]:
        """Wrap a batch handler to delete its columnar checkpoints after each batch."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_folder(self.spark) as folder, spooling_to(folder):
                process_batch(batch_df, batch_id)

        return handle_batch


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state settings, plus a shuffle partition cap in local mode."""
    # Merge session windows map-side to avoid shuffling all retries for one pair to a single task.
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    defaults["spark.sql.streaming.stateStore.compression.codec"] = "zstd"
    if not is_local(spark):
        defaults |= ROCKSDB_STATE_SETTINGS
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        # Each state partition writes files in every batch, and a single machine gains nothing
        # from having more partitions than cores.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings
