"""The command line. Every path may be on any file system that Spark can reach."""

import argparse
import inspect
import sys
import traceback
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from lockweave.jobs import loading
from lockweave.jobs.registry import DeadlockRegistry
from lockweave.jobs.report import build_report
from lockweave.jobs.resumable import ResumableSearch
from lockweave.operators.cycles import MAX_CYCLE_LEN, find_cycles, find_cycles_pruned
from lockweave.operators.events import build_event_edges
from lockweave.operators.graph import DEFAULT_TOP_N
from lockweave.operators.logs import parse_line_edges
from lockweave.queries.catalog import all_queries
from lockweave.session import get_session
from lockweave.sources.datasets import EVENT_SCHEMA
from lockweave.sources.generator import DEFAULT_STEPS, write_ring_log
from lockweave.sources.textlogs import follow_logs, read_logs
from lockweave.streaming import alerts, ingest, waits, windows
from lockweave.streaming.feed import read_feed

STREAM_JOBS = {
    "log-ingest": (ingest.LogIngest, follow_logs),
    "event-dedup": (ingest.EventCleaner, read_feed),
    "edge-upsert": (ingest.EdgeUpsert, read_feed),
    "graph-dashboard": (ingest.GraphDashboard, read_feed),
    "deadlock-alerts": (alerts.DeadlockAlerts, read_feed),
    "early-warnings": (alerts.EarlyWarnings, read_feed),
    "window-deadlocks": (windows.WindowDeadlocks, read_feed),
    "window-contention": (windows.WindowContention, read_feed),
    "retry-storms": (windows.RetryStorms, read_feed),
    "wait-timeouts": (waits.WaitTimeouts, read_feed),
    "lock-conflicts": (waits.LockConflicts, read_feed),
}

_LOGS_HELP = "a log file, a folder of logs or a pattern"
_EVENTS_HELP = "Parquet events"


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the deadlock report for text logs."""
    if args.pruned:
        search = partial(find_cycles_pruned, max_len=args.max_len)
    else:
        search = partial(find_cycles, max_len=args.max_len, max_paths=args.max_paths)
    build_report(read_logs(spark, args.logs), search, args.top).write(args.output)


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a synthetic log with one known deadlock for every ten steps."""
    write_ring_log(spark, args.output, args.steps)


def ingest_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text logs into a table of events and a table of rejected lines."""
    loading.ingest_logs(spark, args.logs, args.folder)


def build_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the distinct edges of text logs."""
    loading.build_graph(spark, args.logs, args.table)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery into the stored events, edges and deadlocks."""
    delivery = spark.read.schema(EVENT_SCHEMA).parquet(args.delivery)
    loading.merge_events(loading.event_table(spark, f"{args.folder}/events"), delivery)
    DeadlockRegistry(spark, args.folder).merge(build_event_edges(delivery))


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search text logs for cycles, saving progress; run it again to carry on."""
    job = ResumableSearch(spark, args.folder, args.max_len)
    job.run(
        None if job.covered() else parse_line_edges(read_logs(spark, args.logs)),
        args.stop_at,
    )


def learn_warnings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare the folder of an early-warnings stream from earlier events."""
    history = spark.read.schema(EVENT_SCHEMA).parquet(args.history)
    alerts.EarlyWarnings(spark, args.folder).learn(history)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job, source = STREAM_JOBS[args.job]
    arriving = source(spark, args.source, args.files_per_batch)
    job(spark, args.folder).start(arriving, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and write its result as Parquet."""
    all_queries()[args.name](spark, args.data).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="lockweave", description="Find deadlocks in lock logs."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    parser.add_argument(
        "--traceback", action="store_true", help="show where a failure arose"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, **paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        for path, meaning in paths.items():
            sub.add_argument(path, help=meaning)
        return sub

    longest = {"type": int, "default": MAX_CYCLE_LEN, "help": "most nodes in a cycle"}

    sub = command(
        report, logs=_LOGS_HELP, output="the report file, replaced if it is there"
    )
    sub.add_argument("--max-len", **longest)
    sub.add_argument(
        "--top", type=int, default=DEFAULT_TOP_N, help="hotspots of each kind to list"
    )
    effort = sub.add_mutually_exclusive_group()
    effort.add_argument(
        "--max-paths", type=int, help="fail rather than hold more paths than this"
    )
    effort.add_argument(
        "--pruned", action="store_true", help="bound the work; may omit cycles"
    )

    sub = command(generate, output="a new folder")
    sub.add_argument(
        "--steps", type=int, default=DEFAULT_STEPS, help="default: %(default)s"
    )

    command(ingest_logs, logs=_LOGS_HELP, folder="where the two tables are kept")
    command(build_graph, logs=_LOGS_HELP, table="where the edge table is kept")
    command(merge, delivery=_EVENTS_HELP, folder="where the three tables are kept")
    command(learn_warnings, history=_EVENTS_HELP, folder="a new folder for the stream")

    sub = command(search, logs=_LOGS_HELP, folder="where cycles and progress are kept")
    sub.add_argument("--max-len", **longest)
    sub.add_argument(
        "--stop-at", type=int, help="stop after the cycles of this many nodes"
    )

    sub = command(stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument("source", help="the folder in which events or text logs arrive")
    sub.add_argument("folder", help="where the job keeps its progress and tables")
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    sub.add_argument(
        "--files-per-batch", type=int, help="most files to read in one batch"
    )

    sub = command(query)
    sub.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    sub.add_argument("data", help="the folder that holds the datasets")
    sub.add_argument("output", help="a new folder")
    sub.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    try:
        settings = {"spark.master": f"local[{args.cores}]"} if args.cores else {}
        args.run(get_session(settings=settings), args)
    except Exception as failure:
        if args.traceback:
            traceback.print_exc()
        print(f"lockweave: {failure}", file=sys.stderr)
        return 1
    return 0
