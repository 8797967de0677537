"""Interleave sources by target weight using proportionate-fair (Pfair) scheduling.

Each source is a stream of fixed-size document blocks, and the mix is a sequence of slots holding
one block each. Block ``j`` (zero-based) of a source with weight ``w`` is released at slot
``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Every slot takes the released block with
the earliest deadline. This meets all deadlines (Baruah et al., 1996), so in every prefix of the mix
each source deviates from its target share by less than one block.

The schedule repeats once every source's share is a whole number of blocks. This period depends only
on the weights, so each document's slots are computed arithmetically, without a global sort.
"""

import heapq
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockweave.llm.batches import deterministic_uniform
from lockweave.plans.checkpoints import get_shuffle_partitions

BLOCK_DOCS = 8
MAX_SOURCES = 10_000
# If the schedule's period would exceed this, weights are rounded to multiples of 1 / MAX_PERIOD.
MAX_PERIOD = 100_000
_BASIS_POINTS = 10_000
_RANGES_PER_TASK = 8

_PLAN_SCHEMA = pa.schema(
    [("source", pa.string())]
    + [(name, pa.int64()) for name in ("stream", "size", "quota", "draws", "ranges")]
)
_PERIOD_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("stream", "turn", "first_slot")]
)
_RANGE_OFFSETS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("stream", "range", "start")]
)


def temperature_sampling_weights(
    docs: DataFrame, exponent: float = 0.5
) -> dict[str | None, int]:
    """Return source weights in basis points, proportional to document count raised to ``exponent``.

    An exponent of 1 preserves the corpus proportions, and 0 weights all sources equally.
    """
    weights = {
        source: size**exponent for source, size in _count_docs_by_source(docs).items()
    }
    scale = _BASIS_POINTS / (sum(weights.values()) or 1)
    return {source: max(1, round(weight * scale)) for source, weight in weights.items()}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    block_docs: int = BLOCK_DOCS,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave rows with ``doc_id`` and ``source`` by weight, returning one row per draw.

    Adds ``position`` (the contiguous, zero-based read order), the block's ``slot``, its index
    ``block`` within the source, its ``release`` and ``deadline``, the source's ``target_weight``,
    and ``epoch``. Documents are sampled in a seeded random order, and an exhausted source starts
    its next epoch. The mix has ``slots`` blocks; by default, enough to sample every document.

    Weights are relative, and the null source uses the key ``None``. Sources without a positive
    weight are excluded, and the weight of empty sources is redistributed. Duplicate rows and rows
    with a null id are sampled normally. Text is never read. Empty input produces empty output.
    """
    if block_docs < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_docs must be positive, and weights finite and not negative"
        )
    spark = docs.sparkSession
    sizes = {
        source: size
        for source, size in _count_docs_by_source(docs).items()
        if weights.get(source)
    }
    quotas = compute_integer_quotas([weights[source] for source in sizes])
    slots_by_source = earliest_deadline_first(quotas)
    period = sum(quotas)
    if slots is None:
        last_blocks = (
            divmod((size - 1) // block_docs, n)
            for size, n in zip(sizes.values(), quotas)
        )
        ends = (
            cycle * period + source_slots[i] + 1
            for (cycle, i), source_slots in zip(last_blocks, slots_by_source)
        )
        slots = max(ends, default=0)

    ranges_per_doc = (
        _RANGES_PER_TASK * get_shuffle_partitions(spark) / max(1, sum(sizes.values()))
    )
    plan_rows, schedule_rows = [], []
    for stream, ((source, size), source_slots) in enumerate(
        zip(sizes.items(), slots_by_source)
    ):
        n_blocks = slots // period * len(source_slots) + bisect_left(
            source_slots, slots % period
        )
        n_ranges = math.ceil(size * ranges_per_doc)
        plan_rows.append(
            (source, stream, size, len(source_slots), n_blocks * block_docs, n_ranges)
        )
        schedule_rows.extend(
            (stream, turn, slot) for turn, slot in enumerate(source_slots)
        )

    sampled_df = (
        _rank_within_source(
            docs, _create_broadcast_df(spark, plan_rows, _PLAN_SCHEMA), seed
        )
        .filter("rank < draws")
        .withColumn("draw", F.expr("explode(sequence(rank, draws - 1, size))"))
        .withColumn("block", F.expr(f"draw div {block_docs}"))
        .withColumn("turn", F.expr("block % quota"))
        .join(
            _create_broadcast_df(spark, schedule_rows, _PERIOD_SCHEMA),
            ["stream", "turn"],
        )
    )
    slot_expr = f"(block div quota * {period} + first_slot)"
    derived_cols = {
        "position": f"{slot_expr} * {block_docs} + draw % {block_docs}",
        "slot": slot_expr,
        "block": "block",
        "release": f"block * {period} div quota",
        "deadline": f"((block + 1) * {period} + quota - 1) div quota",
        "target_weight": f"quota / {max(period, 1)}",
        "epoch": "draw div size",
    }
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in derived_cols
    ]
    return sampled_df.select(
        *input_cols, *(F.expr(expr).alias(name) for name, expr in derived_cols.items())
    )


def compute_integer_quotas(weights: Sequence[float]) -> list[int]:
    """Return the smallest per-period block counts proportional to the given positive weights."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [
        (weight / total).limit_denominator(MAX_PERIOD**2) for weight in exact_weights
    ]
    period = min(math.lcm(*(share.denominator for share in shares)), MAX_PERIOD)
    return [max(1, round(share * period)) for share in shares]


def earliest_deadline_first(quotas: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period. Deadline ties go to the lower source index."""
    period = sum(quotas)
    slots_by_source: list[list[int]] = [[] for _ in quotas]
    unreleased = [(0, source) for source in range(len(quotas))]
    ready = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            deadline = -(-(len(slots_by_source[source]) + 1) * period // quotas[source])
            heapq.heappush(ready, (deadline, source))
        _, source = heapq.heappop(ready)
        slots_by_source[source].append(slot)
        heapq.heappush(
            unreleased,
            (len(slots_by_source[source]) * period // quotas[source], source),
        )
    return slots_by_source


def _count_docs_by_source(docs: DataFrame) -> dict[str | None, int]:
    sizes = dict(docs.groupBy("source").count().orderBy("source").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return sizes


def _create_broadcast_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema
) -> DataFrame:
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
    return F.broadcast(spark.createDataFrame(table))


def _rank_within_source(docs: DataFrame, plan_df: DataFrame, seed: int) -> DataFrame:
    """Return each document as ``row``, with its source's plan and zero-based per-source ``rank``.

    Each source's random order is split into a number of ranges proportional to its size. Ranges
    are ranked independently, which avoids skew by spreading a dominant source across tasks.
    """
    sort_key = deterministic_uniform("doc_id", F.lit(seed)).alias("lot")
    bucketed_df = (
        docs.select(
            F.struct("*").alias("row"),
            "doc_id",
            F.col("source").alias("origin"),
            sort_key,
        )
        .join(plan_df, F.expr("origin <=> source"))
        .withColumn("range", F.expr("floor(lot * ranges)"))
    )
    # Safe to collect: there are only a few ranges per shuffle partition, plus one per source.
    range_offsets, running_counts = [], Counter()
    for stream, range_id, size in sorted(
        bucketed_df.groupBy("stream", "range").count().collect()
    ):
        range_offsets.append((stream, range_id, running_counts[stream]))
        running_counts[stream] += size
    row_num = F.row_number().over(
        Window.partitionBy("stream", "range").orderBy("lot", "doc_id")
    )
    return bucketed_df.join(
        _create_broadcast_df(docs.sparkSession, range_offsets, _RANGE_OFFSETS_SCHEMA),
        ["stream", "range"],
    ).select(
        "row",
        "stream",
        "size",
        "quota",
        "draws",
        (F.col("start") + row_num - 1).alias("rank"),
    )
