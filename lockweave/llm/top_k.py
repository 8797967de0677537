"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Vectors are hash-partitioned into shards. Each shard stores one list per dimension, sorted by
descending magnitude, so the entry at the cursor bounds all unread entries. Scanning the lists in
lockstep gives a lower and an upper bound on every vector's score. A query terminates once no vector
outside its top k has an upper bound above the k-th best lower bound. Batches of queries share one
scan, and only each shard's top results are shuffled. Nothing is broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.llm.text import segment_ids, segment_positions
from lockweave.plans.checkpoints import checkpoint_with_metrics
from lockweave.plans.ordering import top_n_per_key

SCALE = 1024
SHARD_ROWS = 4096
QUERY_BLOCK_ROWS = 4096

_QUERY_BATCH_SIZE = 64
# Each scan step reads half of the remaining entries, but at least this fraction of the list length.
_MIN_SCAN_FRACTION = 1 / 32
# If both squared norms are below this, the inner product fits in a long.
_MAX_SQUARED_LENGTH = float(2**63 - 2**20)


def quantise(vector: Column, scale: int = SCALE) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is non-finite or would overflow."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float(2**63), F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` largest inner products.

    Both inputs are ``(vec_id, vector)`` with integer components. Self-matches are excluded, ties
    go to the smaller id, and all candidates are returned if there are fewer than ``k``. Shorter
    vectors are zero-padded. Inputs are deduplicated by id, keeping the smallest vector. Rows are
    dropped if the id, the vector or a component is null, or if the vector's squared norm would
    overflow a long. If either input is empty, the result is empty.
    """
    shards, n_shards = _partition_vectors(candidates, "shard", shard_rows)
    blocks, n_blocks = _partition_vectors(queries, "block", block_rows)
    index = shards.groupBy("shard").applyInArrow(
        _build_sorted_lists, "shard int, ids binary, rows binary, values binary"
    )

    def search(shard_index: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard_index, query_block, k + 1)

    index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    blocks = blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    shard_results = (
        index.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
        .filter("query_id <> vec_id")
    )
    top_k = top_n_per_key(shard_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "CAST(pos AS int) AS rank", "vec_id", "score")


def no_random_access(
    rows: np.ndarray, values: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` rows, their scores, and the scan depth at termination.

    ``rows[d]`` and ``values[d]`` form the sorted list of dimension ``d``. Ties go to the lower row.
    """
    n_rows = rows.shape[1]
    k = min(k, n_rows)
    seen = np.zeros_like(values)
    unread = np.ones_like(values)
    top_rows = np.empty((len(queries), k), np.intp)
    pending = np.arange(len(queries))
    candidates = np.arange(n_rows)
    depth = 0
    while len(pending):
        stop = min(
            n_rows,
            depth + max((n_rows - depth) // 2, math.ceil(n_rows * _MIN_SCAN_FRACTION)),
        )
        np.put_along_axis(seen, rows[:, depth:stop], values[:, depth:stop], axis=1)
        np.put_along_axis(unread, rows[:, depth:stop], 0, axis=1)
        depth = stop
        unread_bound = np.abs(values[:, min(depth, n_rows - 1)])

        partial = queries[pending] @ seen[:, candidates]
        margin = (np.abs(queries[pending]) * unread_bound) @ unread[:, candidates]
        # Encode the row index as a low-order tie-breaker so that no two rows' bounds are equal.
        lower = (partial - margin) * n_rows - candidates
        upper = (partial + margin) * n_rows - candidates
        top_idx = np.argpartition(lower, -k, axis=1)[:, -k:]
        may_qualify = upper >= np.take_along_axis(lower, top_idx[:, :1], axis=1)
        resolved = may_qualify.sum(axis=1) == k
        top_rows[pending[resolved]] = candidates[top_idx[resolved]]
        pending = pending[~resolved]
        candidates = candidates[may_qualify[~resolved].any(axis=0)]

    # Compute exact scores by filling in the remaining entries for the top-k rows only.
    dimension, offset = np.nonzero(np.isin(rows[:, depth:], top_rows))
    seen[dimension, rows[dimension, depth + offset]] = values[dimension, depth + offset]
    return top_rows, (seen.T[top_rows] * queries[:, None, :]).sum(axis=2), depth


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Hash-partition the valid, deduplicated vectors by id; return them and the partition count."""
    squared_norm = F.expr(
        "aggregate(vector, 0D, (total, x) -> total + CAST(x AS double) * x)"
    )
    valid_vectors = checkpoint_with_metrics(
        vectors.selectExpr(
            "CAST(vec_id AS long) vec_id", "CAST(vector AS array<long>) vector"
        )
        .filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    n_partitions = valid_vectors.rows // target_rows + 1
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    return valid_vectors.frame.withColumn(partition_col, partition_id), n_partitions


def _build_sorted_lists(shard: pa.Table) -> pa.Table:
    ids, matrix = _to_ids_and_matrix(shard.sort_by("vec_id"))
    rows = np.argsort(-np.abs(matrix.T), axis=1).astype(np.int32)
    arrays = {
        "ids": ids,
        "rows": rows,
        "values": np.take_along_axis(matrix.T, rows, axis=1),
    }
    columns = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"shard": shard["shard"][:1], **columns})


def _search_shard(shard_index: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard_index) and len(query_block):
        (packed,) = shard_index.to_pylist()
        ids = np.frombuffer(packed["ids"], np.int64)
        query_ids, queries = _to_ids_and_matrix(query_block)
        rows = np.frombuffer(packed["rows"], np.int32).reshape(-1, len(ids))[
            : queries.shape[1]
        ]
        values = np.frombuffer(packed["values"], np.int64).reshape(-1, len(ids))[
            : len(rows)
        ]
        # Doubles are fast and exact up to 2**53. Beyond that, fall back to Python integers.
        score_bound = int(np.abs(queries).sum(axis=1).max()) * int(
            np.abs(values).max(initial=0)
        )
        dtype = np.float64 if (score_bound + 1) * len(ids) < 2**53 else object
        values = values.astype(dtype)
        queries = queries[:, : len(rows)].astype(dtype)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            top_rows, scores, _ = no_random_access(rows, values, queries[batch], k)
            result_query_ids = np.repeat(query_ids[batch], top_rows.shape[1])
            results.append(
                np.stack(
                    (
                        result_query_ids,
                        ids[top_rows.ravel()],
                        scores.ravel().astype(np.int64),
                    )
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[segment_ids(lengths), segment_positions(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy(), matrix
