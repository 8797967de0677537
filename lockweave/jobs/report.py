"""Build the deadlock report, a single text file with ten unlabelled sections.

1-3. Process, resource and edge counts.
4.   Cycle search duration in seconds.
5-6. The number of cycles, then each cycle, shortest first.
7-8. The number of deadlocked processes, then their ids on one line.
9.   ``date count`` for each day on which cycles formed.
10.  ``id degree`` for the top resources by contention, then the top processes.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.operators import graph
from lockweave.operators.cycles import find_cycles
from lockweave.operators.deadlocks import (
    compute_formation_times,
    count_deadlocks_by_date,
    deadlocked_processes,
)
from lockweave.operators.logs import parse_line_edges
from lockweave.plans.checkpoints import checkpoint, checkpoint_with_metrics, union_all
from lockweave.plans.ordering import with_global_row_number
from lockweave.sources import files

TIMING_SECTION = 4
PROCESS_SECTION = 8


@dataclass(frozen=True)
class Report:
    """A report with sorted ``(section, pos, line)`` rows. Each deadlocked process is one row."""

    lines: DataFrame
    deadlocked_processes: int

    def write(self, path: str) -> None:
        """Write the report to a single file, replacing any existing file only once complete.

        Executors write part files in parallel, which are then concatenated byte for byte.
        """
        spark = self.lines.sparkSession
        with files.temporary_folder(spark) as temp_dir:
            files.concat_and_publish(spark, self.write_parts(temp_dir), path)

    def write_parts(self, output_dir: str) -> list[str]:
        """Write part files to a new directory in parallel and return their paths in order."""
        spark = self.lines.sparkSession
        sort_key = F.expr("struct(section, pos)")
        first_key, last_key = (
            F.expr(f"struct({PROCESS_SECTION}L AS section, {pos}L AS pos)")
            for pos in (1, max(1, self.deadlocked_processes))
        )
        if self.deadlocked_processes:
            process_segment = (
                self.lines.filter((sort_key >= first_key) & (sort_key < last_key)),
                " ",
            )
        else:
            process_segment = (spark.sql("SELECT '' AS line"), "\n")
        head = self.lines.filter(sort_key < first_key)
        tail = self.lines.filter(sort_key >= last_key)

        part_files = []
        for index, (df, separator) in enumerate(
            [(head, "\n"), process_segment, (tail, "\n")]
        ):
            segment_dir = f"{output_dir}/{index}"
            df.select("line").write.text(
                segment_dir, compression="none", lineSep=separator
            )
            part_files += files.list_part_files(spark, segment_dir)
        return part_files


def build_report(
    lines: DataFrame,
    search_fn: Callable[[DataFrame], DataFrame] = find_cycles,
    top_n: int = graph.DEFAULT_TOP_N,
) -> Report:
    """Build a report, parsing log lines once and reusing the checkpointed edges in each section."""
    edges = checkpoint(graph.get_first_seen_edges(parse_line_edges(lines)))
    start_time = time.perf_counter()
    cycles = checkpoint_with_metrics(search_fn(edges))
    search_seconds = time.perf_counter() - start_time

    processes = checkpoint_with_metrics(deadlocked_processes(cycles.frame))
    degrees = checkpoint(graph.degrees(edges))
    sections = [
        graph.compute_graph_size(degrees).selectExpr(f"""stack(6,
                1L, string(processes), 2L, string(resources), 3L, string(edges),
                4L, '{search_seconds:.2f}', 5L, '{cycles.rows}', 7L, '{processes.rows}'
            ) AS (section, word)""").selectExpr("section", "array(word) AS words"),
        cycles.frame.selectExpr(
            "6L AS section", "size(nodes) AS rank", "nodes AS words"
        ),
        processes.frame.selectExpr("8L AS section", "array(process_id) AS words"),
        count_deadlocks_by_date(
            compute_formation_times(cycles.frame, edges)
        ).selectExpr("9L AS section", "array(formed_date, string(deadlocks)) AS words"),
        *(
            graph.get_top_nodes(
                graph.compute_contention(degrees), kind, top_n
            ).selectExpr(
                "10L AS section",
                f"pos + {offset} AS rank",
                "array(node, string(degree)) AS words",
            )
            for kind, offset in (("resource", 0), ("process", top_n))
        ),
    ]
    return Report(_number_sections(union_all(sections)), processes.rows)


def _number_sections(df: DataFrame) -> DataFrame:
    numbered_df = with_global_row_number(df, ["section", "rank", "words"])
    section_starts = numbered_df.groupBy("section").agg(F.min("pos")).collect()
    offsets = ", ".join(
        f"{section}L, {start - 1}L" for section, start in section_starts
    )
    return numbered_df.selectExpr(
        "section",
        f"pos - map({offsets})[section] AS pos",
        "array_join(words, ' ') AS line",
    )
