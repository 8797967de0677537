"""Persisted graph and deadlock tables, updated incrementally with each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockweave.functions.rings import format_nodes
from lockweave.operators.cycles import MAX_CYCLE_LEN, find_cycles
from lockweave.operators.deadlocks import aggregate_cycle_edges
from lockweave.plans.checkpoints import MeasuredFrame, checkpoint_with_metrics
from lockweave.plans.joins import prefilter_by_keys
from lockweave.sources.tables import CommitTable

DEADLOCK_SCHEMA = (
    "cycle string, nodes array<string>, formed_at timestamp_ntz, "
    "previous_formed_at timestamp_ntz, change string"
)
# Above this fraction of changed edges, their downstream subgraph covers most candidate cycles,
# and computing it costs more than searching the full graph.
_MAX_INCREMENTAL_CHANGE_RATIO = 0.05
_STORED_BYTES_PER_EDGE = 16
