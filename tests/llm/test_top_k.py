"""Test no-random-access (NRA) top-k search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lockweave.llm import queries, queries_sql
from lockweave.llm.top_k import no_random_access, quantise, top_k_search
from tests.llm.support import run_sql
from tests.support import collect_multiset, collect_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    results = []
    for query_id, query in query_vectors:
        candidates = (row for row in vectors if row[0] != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [1, 1000, 10**9])
def test_multiple_shards_and_blocks_with_ties_and_large_scores(spark, largest):
    rng = random.Random(largest)
    lengths = rng.choices((0, 3, 6, 6, 6), k=200)
    random_vectors = (
        [rng.randint(-largest, largest) for _ in range(length)] for length in lengths
    )
    rows = list(enumerate(random_vectors, -50))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, shard_rows=70, block_rows=8
    )
    assert sorted(collect_rows(result_df)) == brute_force_top_k(rows[::10], rows, 7)


def test_scan_terminates_early_on_heavy_tailed_values():
    rng = np.random.default_rng(0)
    matrix = np.floor(rng.normal(size=(8, 2000)) ** 5 * 100)
    query_vectors = np.ones((1, 8))
    sort_order = np.argsort(-np.abs(matrix), axis=1)
    top_indices, scores, depth = no_random_access(
        sort_order, np.take_along_axis(matrix, sort_order, 1), query_vectors, 5
    )
    assert depth <= 1000
    assert sorted(scores[0]) == sorted(matrix.sum(axis=0))[-5:]
    assert list(scores[0]) == list(matrix.sum(axis=0)[top_indices[0]])


def test_nearest_vectors_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, queries_sql.NEAREST_VECTORS)
    assert collect_multiset(
        queries.nearest_vectors(spark, medium_dir)
    ) == collect_multiset(expected)


def test_edge_case_rows_and_empty_input(spark):
    valid_rows = [(1, [1.0, -0.0001]), (2, [0.5, 1.0]), (2, [0.5, 1.0])]
    invalid_embeddings = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_embeddings, 10)]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    conflicting_columns = dict.fromkeys(("score", "shard", "rank"), F.lit("other"))
    vectors_df = embeddings_df.withColumns(
        {"vector": quantise(F.col("embedding")), **conflicting_columns}
    )
    score = 1024 * 512 - 1024
    assert sorted(collect_rows(top_k_search(vectors_df, vectors_df))) == [
        (1, 1, 2, score),
        (2, 1, 1, score),
    ]
    assert collect_rows(top_k_search(vectors_df, vectors_df.limit(0))) == []
    assert collect_rows(top_k_search(vectors_df.limit(0), vectors_df)) == []
