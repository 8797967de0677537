"""Test the language model's normalisation, gradient and held-out fit, and its counts against SQL."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lockweave.llm import queries, queries_sql
from lockweave.llm.language_model import fit_language_model, score_texts
from lockweave.llm.maxent import FIRST_RARE_RANK, MaxEnt
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    run_sql,
)
from tests.support import collect_rows

UNIGRAM_PROBS = 0.09 / np.arange(1, 5001)


@pytest.fixture
def maxent():
    model = MaxEnt.untrained(UNIGRAM_PROBS, hash_bits=10)
    weights = np.random.default_rng(0).normal(0, 0.5, model.weights.shape)
    return replace(model, weights=weights.astype(np.float32))


def test_next_word_probabilities_sum_to_one(maxent):
    texts = np.array([(7, 300, 4000, word) for word in range(FIRST_RARE_RANK + 1)])
    gains = maxent.log_gains(texts.ravel(), np.full(len(texts), 4))[3::4]
    unigram = np.append(
        UNIGRAM_PROBS[:FIRST_RARE_RANK], 1 - UNIGRAM_PROBS[:FIRST_RARE_RANK].sum()
    )
    assert unigram @ np.exp(gains) == pytest.approx(1, abs=1e-5)


def test_log_likelihood_gradient_matches_finite_difference(maxent):
    tokens = np.array([0, 5, 300, 4000, 5, 17, 0]), np.array([4, 3])
    counts = np.zeros((2, *maxent.weights.shape), np.float32)
    maxent.count_features(counts, *tokens)
    delta = (
        np.random.default_rng(1)
        .normal(0, 0.01, maxent.weights.shape)
        .astype(np.float32)
    )
    model_plus, model_minus = (
        replace(maxent, weights=maxent.weights + step) for step in (delta, -delta)
    )
    finite_difference = (
        model_plus.log_gains(*tokens) - model_minus.log_gains(*tokens)
    ).sum() / 2
    assert ((counts[0] - counts[1]) * delta).sum() == pytest.approx(
        finite_difference, rel=0.01
    )


def test_learns_word_order_regardless_of_partitioning(spark):
    phrase = "the early bird catches a worm"
    docs = documents(
        spark, [f"{prose(n, 10)} {phrase} {prose(-n, 10)}" for n in range(300)]
    )
    model, repartitioned_model = (
        fit_language_model(df, hash_bits=14) for df in (docs, docs.repartition(3))
    )
    assert np.allclose(
        model.maxent.weights, repartitioned_model.maxent.weights, atol=1e-4
    )
    held_out_docs = documents(
        spark, [f"ka {phrase}", "ka worm the catches early a bird"]
    )
    ordered, permuted = score_texts(held_out_docs, model).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(permuted.base_score)
    assert ordered.score > ordered.base_score + 3 > permuted.score + 3


def test_counts_match_sql_and_held_out_scores_beat_unigram_baseline(spark, medium_dir):
    results = (
        queries.language_model_scores(spark, medium_dir).orderBy("doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in results
    )
    training = pa.table({"doc_id": [row.doc_id for row in results if not row.held_out]})
    expected = sorted(
        collect_rows(run_sql(medium_dir, queries_sql.UNIGRAM_SCORES, training=training))
    )
    assert [(row[0], *row[2:5]) for row in results] == [row[:4] for row in expected]
    assert [row.base_score for row in results] == pytest.approx(
        [row[4] for row in expected]
    )
    assert (
        np.mean([row.score > row.base_score for row in results if row.held_out]) > 0.9
    )


def test_edge_case_scores_match_reference_when_most_words_use_join_lookup(spark):
    docs = make_edge_case_documents(spark, "score", "word", "count")
    model = fit_language_model(
        docs.filter("doc_id < 100"), steps=1, hash_bits=10, common_words=20
    )
    tokens = {
        row[0]: [*(row[1] or "").encode().lower().split(), None]
        for row in make_edge_case_rows()
    }
    counts = Counter(token for doc_id in range(100) for token in tokens.get(doc_id, ()))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    results = score_texts(docs, model).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    for row in results:
        doc_tokens = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        log_probs = (
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(sum(log_probs))
        assert -math.inf < row.score < 0


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []), steps=1, hash_bits=10)
    assert collect_rows(score_texts(documents(spark, []), model)) == []
    assert collect_rows(score_texts(documents(spark, ["new words"]), model)) == [
        (0, 3, 0, 0, 0)
    ]


def test_frequent_long_word_is_broadcast_without_prefix_collision(spark):
    frequent = "u" * 200 + "a"
    same_prefix = "u" * 200 + "b"
    model = fit_language_model(
        documents(spark, [f"{frequent} w{n}" for n in range(9)]), 1, 8, 2
    )
    assert model.common.value["count"].to_pylist() == [9, 9]
    assert max(map(len, model.common.value["word"].to_pylist())) <= 64
    scored = score_texts(
        documents(spark, [frequent.upper(), same_prefix, f"w1 {same_prefix} w1"]), model
    )
    assert sorted(row[:3] for row in scored.collect()) == [
        (0, 2, 2),
        (1, 2, 1),
        (2, 4, 3),
    ]
