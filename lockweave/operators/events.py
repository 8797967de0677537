"""Parse log lines into lock events and convert lock events into directed edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.functions.lines import NUM_FIELDS, HOLD, WAIT, has_level, tokenize_line

PAIR_KEYS = ("process_id", "resource_id")


def tokenized(lines: DataFrame) -> DataFrame:
    """Add a ``tokens`` column by tokenizing each ``line``."""
    # Exploding a one-element array stops Spark from inlining the regex into every filter.
    return lines.withColumn("tokens", F.explode(F.array(tokenize_line("line"))))


def parse_events(lines: DataFrame) -> DataFrame:
    """Add ``ts``, ``level``, ``process_id`` and ``resource_id`` to lines that have all five fields.

    Extra tokens are ignored. ``ts`` remains an unvalidated string, so a malformed timestamp does
    not drop the edge.
    """
    date, time, level, process, resource = (
        F.get("tokens", index) for index in range(NUM_FIELDS)
    )
    fields = {
        "ts": F.concat_ws(" ", date, time),
        "level": level,
        "process_id": process,
        "resource_id": resource,
    }
    return (
        tokenized(lines)
        .filter(F.size("tokens") >= NUM_FIELDS)
        .withColumns(fields)
        .drop("tokens")
    )


def get_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_events` drops for having too few fields."""
    return lines.filter(F.size(tokenize_line("line")) < NUM_FIELDS)


def is_lock_event() -> Column:
    """Match WAIT or HOLD events (case-insensitive) with non-null process and resource ids."""
    has_ids = F.expr("process_id IS NOT NULL AND resource_id IS NOT NULL")
    return has_level("level", WAIT, HOLD) & has_ids


def is_wait() -> Column:
    """Match WAIT events (case-insensitive)."""
    return has_level("level", WAIT)


def lock_events(events: DataFrame) -> DataFrame:
    """Filter to WAIT and HOLD rows that have both ids, and add an ``is_wait`` flag."""
    return events.filter(is_lock_event()).withColumn("is_wait", is_wait())


def get_timestamped_events(events: DataFrame) -> DataFrame:
    """Return ``(event_id, ts, is_wait, process_id, resource_id)`` for timestamped lock events.

    Duplicate deliveries are not removed. They are identical rows, so ``distinct`` deduplicates
    them, including map-side.
    """
    return (
        lock_events(events)
        .filter("ts IS NOT NULL")
        .select("event_id", "ts", "is_wait", *PAIR_KEYS)
    )


def with_edge_columns(events: DataFrame) -> DataFrame:
    """Add each lock event's edge: a WAIT points from ``src`` process to ``dst`` resource.

    A HOLD points the other way, so that following edges always leads to what is being waited on.
    """
    return events.selectExpr(
        "*",
        "if(is_wait, process_id, resource_id) AS src",
        "if(is_wait, resource_id, process_id) AS dst",
    )


def build_event_edges(events: DataFrame) -> DataFrame:
    """Build one timed edge per WAIT or HOLD row, preserving all other columns."""
    return with_edge_columns(lock_events(events))


def get_wait_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct ``(process_id, resource_id)`` pairs that have a WAIT event."""
    return lock_events(events).filter("is_wait").select(*PAIR_KEYS).distinct()


def count_events_per_pair(events: DataFrame) -> DataFrame:
    """Count the distinct ``waits`` and ``holds`` per ``(process_id, resource_id)`` pair."""
    deduplicated = (
        lock_events(events).select("event_id", "is_wait", *PAIR_KEYS).distinct()
    )
    return deduplicated.groupBy(*PAIR_KEYS).agg(
        F.expr("count_if(is_wait) AS waits"), F.expr("count_if(NOT is_wait) AS holds")
    )
