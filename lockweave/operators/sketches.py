"""Approximate metrics from small, mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.functions.ids import is_process, is_resource
from lockweave.operators.cycles import (
    BELOW_ROOT,
    HOPS_PER_CHECKPOINT,
    repartition_by_root,
    build_core_steps,
    build_initial_paths,
    can_broadcast_steps,
    trim_to_core,
)
from lockweave.operators.events import lock_events
from lockweave.operators.graph import EDGE_KEYS, extract_nodes, build_links
from lockweave.operators.propagation import PropagationRule, propagate
from lockweave.plans.checkpoints import checkpoint_with_metrics
from lockweave.plans.joins import tiled_join

CYCLE_BANDS = ((2, 2), (3, 4), (5, 8), (9, 25))
SIZE_METRICS = ("processes", "resources", "edges")
# HyperLogLog standard error is 0.8% with 2**14 registers and 2.3% with 2**11 registers (2 KB).
_HLL_BITS = 14
_REACH_BITS = 11
PATH_SLOTS = 512

# A Bloom filter block has four 64-bit words, and each edge sets two bits per word. Ten edges per
# block costs 3.2 bytes per edge and gives a false positive rate of about 0.02%.
BLOOM_WORDS = ("word_0", "word_1", "word_2", "word_3")
_EDGES_PER_BLOCK = 10


def size_sketches(timed_edges: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of processes, resources and edges for each daily ``period``."""
    period = F.coalesce(F.col("ts").cast("date").cast("string"), F.lit("undated"))
    endpoints = timed_edges.select(
        period.alias("period"),
        F.xxhash64(*EDGE_KEYS).alias("edge"),
        F.explode(F.array(*EDGE_KEYS)),
    )
    node = F.col("col")
    sketch_cols = (
        F.when(is_process(node), node),
        F.when(is_resource(node), node),
        F.col("edge"),
    )
    return endpoints.groupBy("period").agg(
        *(
            F.hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in zip(SIZE_METRICS, sketch_cols)
        )
    )


def estimate_graph_size(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per period, plus overall counts under the period ``all``."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in SIZE_METRICS
    ]
    overall = sketches.agg(F.lit("all").alias("period"), *estimates)
    return sketches.groupBy("period").agg(*estimates).unionByName(overall)


def find_heavy_hitter_resources(
    events: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find resources with at least ``min_share`` of all WAIT rows, in one pass and fixed memory.

    Count error is at most ``error`` times the total row count. Resources with a share below
    ``min_share - error`` are never reported.
    """
    top_k = math.ceil(1 / (min_share - error))
    # The frequent-items sketch error is at most 3.5 / num_counters and must stay under error / 2.
    num_counters = math.ceil(7 / error)
    summary = (
        lock_events(events)
        .filter("is_wait")
        .agg(
            F.expr(
                f"approx_top_k(resource_id, {top_k}, {max(num_counters, top_k)}) AS top"
            ),
            F.count("*").alias("total_waits"),
        )
    )
    candidates = summary.selectExpr(
        "inline(top) AS (resource_id, waits)", "total_waits"
    )
    return candidates.filter(
        F.col("waits") >= F.col("total_waits") * (min_share - error / 2)
    )


def estimate_wait_quantiles(
    grants: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily quantiles of ``wait_seconds`` with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "wait_seconds", [pct / 100 for pct in percentiles], 10_000
    )
    return (
        grants.filter("granted_at IS NOT NULL")
        .groupBy(F.col("first_wait").cast("date").alias("day"))
        .agg(
            F.count("*").alias("grants"),
            *(
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def estimate_cycles(
    edges: DataFrame,
    bands: Sequence[tuple[int, int]] = CYCLE_BANDS,
    slots: int = PATH_SLOTS,
) -> DataFrame:
    """Estimate the number of ``cycles`` with ``min_len`` to ``max_len`` nodes for each band.

    As in the exact search, paths are extended from every root to cover the whole graph. Paths with
    the same endpoints and length are hashed into ``slots`` buckets. Weighted sampling keeps one
    path per bucket and assigns it the bucket's total weight. The estimate is unbiased, takes
    polynomial work where enumeration would be exponential, and is exact when no paths collide.
    Sampling is hash-based, so results are deterministic. Counts are capped at the bigint maximum.
    """
    links = checkpoint_with_metrics(
        build_links(edges), pairs=F.expr("count_if(up AND down)")
    )
    core = trim_to_core(links)
    max_len = max(high for _, high in bands)
    broadcast_steps = can_broadcast_steps(core)
    steps = (
        build_core_steps(core)
        .filter("forward")
        .selectExpr("origin AS head", "next", "next_rank")
    )
    paths = build_initial_paths(core).filter("forward")
    paths = paths.selectExpr(
        "root", "root_rank", "head", "array(head) via", "2 len", "1D weight"
    )
    band_weight_sql = "sum(if(head IS NULL AND len BETWEEN {} AND {}, weight, 0))"
    band_metrics = {str(band): F.expr(band_weight_sql.format(*band)) for band in bands}
    totals = {band: links.metrics["pairs"] if band[0] <= 2 else 0 for band in bands}
    stride = HOPS_PER_CHECKPOINT if broadcast_steps else 1
    num_open_paths = core.rows
    broadcast_paths = False
    for depth in range(1, max_len, stride):
        if not num_open_paths:
            break
        if broadcast_steps:
            paths = repartition_by_root(paths, num_open_paths * stride)
            for _ in range(min(stride, max_len - depth)):
                paths = _resample(paths.join(F.broadcast(steps), "head", "left"), slots)
        else:
            paths = _resample(
                tiled_join(paths, steps, ["head"], left_fits=broadcast_paths), slots
            )
        extended = checkpoint_with_metrics(paths, open=F.count("head"), **band_metrics)
        totals = {
            band: total + (extended.metrics[str(band)] or 0)
            for band, total in totals.items()
        }
        paths = extended.frame.filter("head IS NOT NULL")
        num_open_paths = extended.metrics["open"]
        broadcast_paths = extended.fits_broadcast()

    # Round to 12 significant digits, as the last digits of a large sum depend on summation order.
    counts = {
        band: min(int(float(f"{total:.12g}")), 2**63 - 1)
        for band, total in totals.items()
    }
    values_sql = ", ".join(
        f"({low}L, {high}L, {count}L)" for (low, high), count in counts.items()
    )
    return edges.sparkSession.sql(
        f"VALUES {values_sql} AS bands(min_len, max_len, cycles)"
    )


def estimate_upstream_reach(edges: DataFrame) -> DataFrame:
    """Estimate how many ``processes`` can reach each resource. Reads the edges multiple times.

    Nodes propagate a sketch of their upstream processes instead of the full set. A sketch stores
    individual hashes at low cardinality and never exceeds about 2 KB.
    """

    def get_fingerprint(sketch: Column) -> Column:
        """Return the registers or the hash count. The remaining bytes depend on merge order."""
        num_registers = 1 << _REACH_BITS
        hash_count = F.hll_sketch_estimate(sketch).cast("string").cast("binary")
        registers = F.substring(sketch, -num_registers, num_registers)
        return F.when(F.length(sketch) > num_registers, registers).otherwise(hash_count)

    nodes = extract_nodes(edges)
    seeds = (
        nodes.filter("kind = 'process'")
        .groupBy("node")
        .agg(F.hll_sketch_agg("node", _REACH_BITS).alias("value"))
    )
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst", "true AS weight")
    rule = PropagationRule(merge=F.hll_union_agg, identity=get_fingerprint)
    reached = propagate(reversed_edges, seeds, rule).filter(is_resource("node"))
    estimates = reached.select(
        "node", F.hll_sketch_estimate("value").alias("processes")
    )
    return (
        nodes.filter("kind = 'resource'")
        .join(estimates, "node", "left")
        .selectExpr("node AS resource_id", "coalesce(processes, 0) AS processes")
    )


def get_bloom_block_count(edge_count: int) -> int:
    """Return the number of Bloom filter blocks needed for ``edge_count`` edges."""
    return edge_count // _EDGES_PER_BLOCK + 1


def edge_filter(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Build an edge Bloom filter as a table of blocks, so it need not fit on one machine."""
    return edges.groupBy(_block(num_blocks).alias("block")).agg(
        *(
            F.bit_or(mask).alias(word)
            for word, mask in zip(BLOOM_WORDS, _build_edge_bitmasks())
        )
    )


def probe_bloom_filter(
    edges: DataFrame, bloom: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``maybe_known``, which is false only for edges that are definitely not in the filter."""
    all_bits_set = F.lit(True)
    for word, mask in zip(BLOOM_WORDS, _build_edge_bitmasks()):
        all_bits_set &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)
    joined = edges.withColumn("block", _block(num_blocks)).join(bloom, "block", "left")
    return joined.select(*edges.columns, all_bits_set.alias("maybe_known"))


def _resample(candidates: DataFrame, slots: int) -> DataFrame:
    """Extend paths by one hop and sample one per slot. Completed cycles have a null ``head``."""
    can_extend = f"{BELOW_ROOT} AND NOT array_contains(via, next)"
    # Weighted sampling: draw an exponential key with the path's weight as its rate. The minimum
    # key selects each path with probability proportional to its weight.
    sample_key = (
        "-ln((shiftrightunsigned(xxhash64(root, via), 11) + 1) / pow(2, 53)) / weight"
    )
    return (
        candidates.filter(f"head IS NULL OR next = root AND len > 2 OR {can_extend}")
        .selectExpr(
            "root", "root_rank", "nullif(next, root) AS head", "via", "len", "weight"
        )
        .withColumn("via", F.expr("nvl2(head, array_append(via, head), NULL)"))
        .withColumn("len", F.expr("len + nvl2(head, 1, 0)"))
        .groupBy(
            "root",
            "root_rank",
            "head",
            "len",
            F.expr(f"pmod(hash(via), {slots}) AS slot"),
        )
        .agg(
            F.expr(f"min_by(via, {sample_key}) AS via"), F.expr("sum(weight) AS weight")
        )
        .drop("slot")
    )


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), *EDGE_KEYS), F.lit(num_blocks))


def _build_edge_bitmasks() -> list[Column]:
    """Build one mask per word, setting two bits each indexed by six bits of the edge hash."""
    bit_sql = "shiftleft(1L, int(shiftright(xxhash64(src, dst), {}) & 63))"
    return [
        F.expr(
            f"{bit_sql.format(12 * word_index)} | {bit_sql.format(12 * word_index + 6)}"
        )
        for word_index in range(len(BLOOM_WORDS))
    ]
