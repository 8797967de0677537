"""Near-duplicate detection using SimHash and exact neighbour search in vantage-point trees.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of exact duplicates costs the same as one document. Near duplicates are clustered within each shard
first, so the number of cross-shard edges grows linearly with cluster size, not quadratically.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lockweave.llm.batches import annotate, share, deterministic_uniform
from lockweave.llm.vantage import (
    BITS,
    ShardTree,
    find_close_pairs,
    hamming_distances,
    label_components,
)
from lockweave.operators.components import connected_components
from lockweave.plans.checkpoints import MeasuredFrame, checkpoint_with_metrics
from lockweave.plans.joins import salted_join, splittable_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHARD_POINTS = 20_000
# Fingerprints sampled per shard to fit the top of the tree, capped at TREE_SAMPLE_SIZE in total.
# The sample only affects shard balance, never the results.
_SAMPLE_PER_SHARD = 64
TREE_SAMPLE_SIZE = 1_000_000
_HASH_BATCH_SIZE = (1 << 16) - 1


def add_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle
    is treated as a single shingle. Null or blank text has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[tuple[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [(_compute_simhash(text, shingle_words),) for text in encoded]

    return annotate(docs, text_col, "fingerprint long", fingerprint_batch)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Null and blank texts form one group. Duplicate rows
    are preserved. Rows with a null id add no edges and have a null ``component_id``. Empty input
    produces empty output.
    """
    fingerprints = checkpoint_with_metrics(
        add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    points = checkpoint_with_metrics(
        fingerprints.frame.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"), F.count("*").alias("copies"))
    )
    components_df = connected_components(
        find_spanning_edges(points, max_distance, shard_points)
    )
    groups = checkpoint_with_metrics(
        points.frame.join(components_df, "node", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component_id, node) AS first")
    )
    if groups.fits_broadcast():
        joined_df = fingerprints.frame.join(
            F.broadcast(groups.frame), "fingerprint", "left"
        )
    else:
        joined_df = salted_join(
            fingerprints.frame, groups.frame, ["fingerprint"], "left"
        )
    return joined_df.selectExpr(
        "doc_id",
        "fingerprint",
        "nvl2(doc_id, coalesce(first, doc_id), NULL) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id count as one document and are deduplicated. Rows with a null id are kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = checkpoint_with_metrics(
        groups_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS stays"),
            F.expr("count(1) AS copies"),
        )
        .filter("NOT stays OR copies > 1")
        .drop("copies"),
        repeated=F.count_if("stays"),
    )
    can_broadcast = duplicate_ids.fits_broadcast()
    rows_df = docs.select(F.struct("*").alias("row"), "doc_id")
    deduped_df = splittable_join(
        rows_df, duplicate_ids.frame, ["doc_id"], "anti", right_fits=can_broadcast
    )
    if duplicate_ids.metrics["repeated"]:
        canonical_ids_df = duplicate_ids.frame.filter("stays")
        canonical_df = splittable_join(
            rows_df, canonical_ids_df, ["doc_id"], "semi", right_fits=can_broadcast
        )
        deduped_df = deduped_df.unionByName(canonical_df.dropDuplicates(["doc_id"]))
    return deduped_df.select("row.*")


def find_near_duplicate_pairs(
    points: MeasuredFrame,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return one ``(src, dst, distance)`` row per pair of points within ``max_distance`` bits.

    ``points`` holds distinct ``(fingerprint, node)`` rows.
    """

    def find_tile_pairs(key: tuple, tile: pa.Table) -> pa.Table:
        fingerprints = _to_uint64(tile["fingerprint"])
        node, replica_mask, bucket = (
            tile[name].to_numpy() for name in ("node", "guest", "piece")
        )
        left, right = find_close_pairs(fingerprints, max_distance)
        on_diagonal = key[1].as_py() == key[2].as_py()
        owns_pair = (replica_mask[left] & replica_mask[right] == 0) & (
            on_diagonal | (bucket[left] != bucket[right])
        )
        left, right = left[owns_pair], right[owns_pair]
        distances = hamming_distances(fingerprints[left], fingerprints[right]).astype(
            np.int32
        )
        return pa.table({"src": node[left], "dst": node[right], "distance": distances})

    tiles = _group_by_shard(points, max_distance, shard_points)
    return tiles.applyInArrow(find_tile_pairs, "src long, dst long, distance int")


def find_spanning_edges(
    points: MeasuredFrame,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connectivity as :func:`find_near_duplicate_pairs`.

    To emit fewer rows, each shard finds all its near-duplicate pairs, then links each point only
    to the smallest node in its local component.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node = tile["node"].to_numpy()
        fingerprints = _to_uint64(tile["fingerprint"])
        root = node[
            label_components(len(node), *find_close_pairs(fingerprints, max_distance))
        ]
        return pa.table({"src": root[root != node], "dst": node[root != node]})

    return _group_by_shard(points, max_distance, shard_points).applyInArrow(
        find_tile_edges, "src long, dst long"
    )


def _group_by_shard(
    points: MeasuredFrame, max_distance: int, shard_points: int
) -> GroupedData:
    """Assign points to bounded-size groups so that every near-duplicate pair shares at least one.

    The top of a vantage-point tree routes each point to its primary shard and replicates it to
    shards whose boundary it overlaps. Each task builds the subtree for its own shard.
    """
    shard_points = max(
        shard_points, math.ceil(points.rows * _SAMPLE_PER_SHARD / TREE_SAMPLE_SIZE)
    )
    sample_rate = min(1.0, _SAMPLE_PER_SHARD / shard_points)
    sample = (
        points.frame.filter(deterministic_uniform("fingerprint") < sample_rate)
        .select("fingerprint")
        .toArrow()
    )
    tree = ShardTree.fit(
        np.sort(_to_uint64(sample["fingerprint"])),
        round(sample_rate * shard_points),
        max_distance,
    )
    broadcast_tree = share(points.frame.sparkSession, tree)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, shard, replica_mask in broadcast_tree.value.route(
                _to_uint64(batch["fingerprint"])
            ):
                routed_batch = batch.take(row_idx).append_column(
                    "shard", pa.array(shard)
                )
                yield routed_batch.append_column("guest", pa.array(replica_mask))

    routed_df = points.frame.select("fingerprint", "node").mapInArrow(
        route_batches, "fingerprint long, node long, shard long, guest long"
    )
    return _split_oversized_shards(routed_df, 2 * shard_points).groupBy(
        "shard", "low", "high"
    )


def _split_oversized_shards(routed_df: DataFrame, max_points: int) -> DataFrame:
    """Hash-partition shards too dense for any vantage point to split, then pair the buckets."""
    bucket_counts_df = routed_df.groupBy("shard").agg(
        F.ceil(F.count("*") / max_points).alias("pieces")
    )
    # Safe to broadcast: at most one row per leaf, and TREE_SAMPLE_SIZE bounds the tree size.
    oversized_df = F.broadcast(bucket_counts_df.filter("pieces > 1"))
    return (
        routed_df.join(oversized_df, "shard", "left")
        .fillna(1, "pieces")
        .withColumn("piece", F.expr("pmod(hash(fingerprint), pieces)"))
        .withColumn("other", F.expr("explode(sequence(0, pieces - 1))"))
        .withColumns(
            {"low": F.least("piece", "other"), "high": F.greatest("piece", "other")}
        )
        .drop("pieces", "other")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
