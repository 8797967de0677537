"""Checkpointed cycle search that can resume after a scheduler interrupts it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockweave.operators import cycles
from lockweave.operators.graph import build_links
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint_with_metrics,
    union_all,
)
from lockweave.sources.tables import CommitTable

_CORE_SCHEMA = "low string, high string, up boolean, down boolean, low_rank bigint, high_rank bigint"
_STAGE_SCHEMA = (
    "run bigint, nodes array<string>, path struct<forward: boolean, root: string, "
    "root_rank: bigint, via: array<string>, head: string>"
)
_LENGTHS_PER_STAGE = 8


class ResumableSearch:
    """Finds cycles in stages of increasing length, persisting all state in one directory.

    Each stage is a single commit, numbered by the maximum cycle length it covers. It contains the
    cycles found and the frontier paths to resume from, so results and progress commit atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_len: int = cycles.MAX_CYCLE_LEN
    ):
        self.spark = spark
        self.max_len = max_len
        self.core = CommitTable(spark, f"{folder}/core", _CORE_SCHEMA)
        self.stages = CommitTable(spark, f"{folder}/stages", _STAGE_SCHEMA)

    def covered(self) -> int:
        """Return the length up to which all cycles are committed, or 0 before the first stage."""
        return max(self.stages.last_commit(), 0)

    def run(self, edges: DataFrame | None = None, stop_at: int | None = None) -> None:
        """Start or resume the search, up to the smaller of ``max_len`` and ``stop_at`` nodes.

        ``edges`` is only required, and only read, when there is no saved progress.
        """
        target_len = min(stop_at or self.max_len, self.max_len)
        completed_len = self.covered()
        if completed_len >= target_len:
            return
        if completed_len:
            run = self._stage(completed_len).agg(F.max("run")).first()[0] + 1
            core = cycles.checkpoint_core(self.core.read())
        elif edges is None:
            raise ValueError(
                "there is no saved progress, so the search needs edges to start from"
            )
        else:
            run = 1
            core = self._begin(edges)
            completed_len = 2
        while completed_len < target_len:
            longest = min(
                target_len,
                (completed_len // _LENGTHS_PER_STAGE + 1) * _LENGTHS_PER_STAGE,
            )
            completed_len = self._advance(core, completed_len, longest, run)

    def cycles(self) -> DataFrame:
        """Return ``(nodes, found_in_run)`` for all committed cycles."""
        cycles_df = self.stages.read().filter("nodes IS NOT NULL")
        return cycles_df.selectExpr("nodes", "run AS found_in_run")

    def _begin(self, edges: DataFrame) -> MeasuredFrame:
        links = checkpoint_with_metrics(build_links(edges))
        core = cycles.trim_to_core(links)
        self.core.replace(core.frame)
        self._save(
            cycles.find_two_node_cycles(links.frame),
            cycles.build_initial_paths(core),
            longest=2,
            run=1,
        )
        return core

    def _advance(
        self, core: MeasuredFrame, completed_len: int, longest: int, run: int
    ) -> int:
        frontier = (
            self._stage(completed_len).filter("path IS NOT NULL").select("path.*")
        )
        hops = cycles.get_required_hops(longest)
        paths = cycles.extend_paths(
            frontier, core, hops - cycles.get_required_hops(completed_len)
        )
        cycles_df = cycles.join_paths_into_cycles(paths, completed_len + 1, longest)
        return self._save(
            cycles_df, paths.filter(F.size("via") == hops - 1), longest, run
        )

    def _save(
        self, cycles_df: DataFrame, frontier: DataFrame, longest: int, run: int
    ) -> int:
        # The marker row records the run even when a stage has no cycles or paths.
        marker_df = self.spark.range(1, numPartitions=1).select()
        dfs = [marker_df, cycles_df, frontier.select(F.struct("*").alias("path"))]
        return self.stages.append(union_all(dfs).withColumn("run", F.lit(run)), longest)

    def _stage(self, longest: int) -> DataFrame:
        return self.stages.read_with_commit().filter(F.col("commit") == longest)
