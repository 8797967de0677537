"""Test SVD and LCS against reference implementations, and retrieval against brute force."""

import os
import re
from collections import Counter
from functools import reduce
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lockweave.llm import decontamination, latent, queries
from lockweave.llm.decontamination import (
    MatchCriteria,
    lcs_positions,
    drop_contaminated,
    find_leaks,
)
from lockweave.llm.latent import (
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_passage_idf,
)
from lockweave.llm.phrases import PhraseIndex
from lockweave.llm.text import Words, chained, mix_hash64
from lockweave.session import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    run_sql,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    SimulatedCrash,
    collect_multiset,
    collect_rows,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_IDS_STRATEGY = st.lists(st.integers(0, 4), max_size=80)


def pairs(leaks_df):
    return set(collect_rows(leaks_df.select("doc_id", F.explode("leaks.item_id"))))


@settings(database=None, deadline=None)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_lcs_length_matches_dynamic_programming(item, words):
    lcs_lengths = [0] * (len(item) + 1)
    for word in words:
        previous = list(lcs_lengths)
        for i, item_word in enumerate(item):
            lcs_lengths[i + 1] = (
                previous[i] + 1
                if item_word == word
                else max(lcs_lengths[i], previous[i + 1])
            )
    assert len(lcs_positions(item, words)) == lcs_lengths[-1]


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 4), min_size=1, max_size=4)),
    st.lists(WORD_IDS_STRATEGY, max_size=4),
)
def test_phrase_index_matches_linear_scan(phrases, texts):
    phrase_words, text_words = (
        Words(pa.array([str(row) for row in rows], pa.string()))
        for rows in (phrases, texts)
    )
    index = PhraseIndex(
        phrase_words.hashes, phrase_words.bounds[:-1], np.diff(phrase_words.bounds)
    )
    assert sorted(hit for hits in index.find(text_words) for hit in zip(*hits)) == [
        (row, offset, phrase_id)
        for row, text in enumerate(texts)
        for offset in range(len(text))
        for phrase_id, phrase in enumerate(phrases)
        if text[offset : offset + len(phrase)] == phrase
    ]


def test_randomised_svd_matches_exact_singular_values(spark):
    texts = [prose(seed % 10, 20) for seed in range(55) if seed % 10 <= seed // 5]
    docs = (
        documents(spark, texts)
        .select("text", F.lit(1.0).alias("weight"))
        .repartition(3)
    )
    idf = compute_passage_idf(docs, term_bits=10)
    terms = Passages(Words(pa.array(texts)), 10).terms
    matrix = np.array([np.bincount(row, minlength=len(idf)) * idf for row in terms])
    exact = np.linalg.svdvals(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    assert fit_latent_space(docs, idf, rank=6).singular_values == pytest.approx(
        exact[:6], rel=1e-3
    )


def test_recall_of_copies_and_paraphrases_against_brute_force(spark):
    items = [prose(f"item {i}", 15 + i % 45) for i in range(150)]
    injected = [
        replace_random_words(item, i % 4 / 10, i) for i, item in enumerate(items[:80])
    ]
    texts = [
        f"{prose(n, n)} {leak.upper()} {prose(-n - 0.5, 30)}"
        for n, leak in enumerate(injected)
    ]
    docs = documents(spark, texts + [prose(f"clean {seed}") for seed in range(40)])
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    brute_force_pairs = pairs(
        find_leaks(docs, benchmark, criteria=MatchCriteria(min_cosine=-100), rank=2)
    )
    actual = pairs(find_leaks(docs, benchmark, block_bytes=15_000))
    assert actual <= brute_force_pairs <= {(i, i) for i in range(80)}
    assert len(brute_force_pairs) >= 76 and len(actual) >= 0.95 * len(brute_force_pairs)


def test_finds_all_exact_matches_of_short_items_in_large_benchmark(spark):
    def normalise(texts):
        return [" ".join(["", *re.findall(r"\w+", text), ""]) for text in texts]

    items = [prose(f"item {i}", 3 + i % 12) for i in range(3000)]
    texts = [
        f"{prose(n, 200 + n // 12)} {items[n]} {prose(-n - 0.5, n % 97)}"
        for n in range(240)
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    actual = pairs(find_leaks(documents(spark, texts), benchmark))
    indexed_items = list(enumerate(normalise(items)))
    exact_matches = {
        (n, i)
        for n, text in enumerate(normalise(texts))
        for i, item in indexed_items
        if item in text
    }
    assert len(exact_matches) >= len(texts) and exact_matches <= actual
    assert all(
        len(items[i].split()) >= MatchCriteria().short_item_words
        for _, i in actual - exact_matches
    )


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    # The question and its answer are synthetic test data.
    question = "Which river of the northern plain carries the most water to the grey sea in spring"
    paraphrase = "which stream on this northern plain brings the most water into the grey ocean in May"
    injected = (f"{paraphrase}? The Old Varn.", paraphrase, question)
    texts = [f"{prose(1)} {text} {prose(2)}" for text in injected]
    benchmark = spark.createDataFrame(
        [(5, question, "old varn")], f"{ITEM_SCHEMA}, solution string"
    )
    results = find_leaks(
        documents(spark, texts), benchmark, answer="solution"
    ).collect()
    assert [[leak.has_answer for leak in row.leaks] for row in results] == [
        [True],
        [],
        [False],
    ]
    (exact_match,) = results[2].leaks
    assert (texts[2][exact_match.start : exact_match.end], exact_match.overlap) == (
        question,
        1,
    )


def test_benchmark_leaks_query_matches_substring_search(spark, medium_dir):
    def load_normalised_texts(table, key):
        rows = collect_rows(run_sql(medium_dir, f"SELECT {key}, text FROM {table}"))
        return {
            row_id: " ".join(["", *re.findall(r"\w+", text.lower()), ""])
            for row_id, text in rows
        }

    items = load_normalised_texts("benchmark", "item_id")
    expected = [
        (
            doc_id,
            tuple(sorted(item_id for item_id, item in items.items() if item in text)),
        )
        for doc_id, text in load_normalised_texts("documents", "doc_id").items()
    ]
    actual = queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_ids")
    assert any(item_ids for _, item_ids in expected) and collect_multiset(
        actual
    ) == Counter(expected)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "leaks")
    suffix = EDGE_CASE_TEXTS[-1][-200:]
    items = [
        (1, None),
        (2, ""),
        (3, suffix),
        (3, suffix),
        (None, "two words"),
        (4, "words two"),
    ]
    clean_docs = drop_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    assert collect_multiset(clean_docs) == Counter(
        row for row in collect_rows(docs) if row[0] not in (4, 8)
    )


def test_blockwise_search_matches_single_broadcast(spark):
    docs = make_edge_case_documents(spark, "leaks", "digest", "row", "_key")
    long_text = EDGE_CASE_TEXTS[-1]
    items = [(-n, long_text[n * 500 : n * 500 + 200]) for n in range(6)] + [
        (None, "two words")
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)

    def search(**options):
        """Return rows and cosines separately, since cosines are subject to rounding error."""
        leaks_df = find_leaks(docs, benchmark, term_bits=12, **options)
        without_cosine = F.transform("leaks", lambda leak: leak.dropFields("cosine"))
        leaks_df = leaks_df.withColumns(
            {"cosines": F.col("leaks.cosine"), "leaks": without_cosine}
        )
        rows = sorted(leaks_df.collect(), key=repr)
        assert {leak.item_id for row in rows for leak in row.leaks} == {
            item_id for item_id, _ in items
        }
        return [row[:-1] for row in rows], [
            cosine for row in rows for cosine in row.cosines
        ]

    rows, cosines = search()
    with overridden(spark, LARGE_INPUT_SETTINGS):
        assert search(block_bytes=500) == (rows, pytest.approx(cosines, abs=1e-5))


@pytest.mark.parametrize("block_bytes", [100, 10_000])
def test_items_are_embedded_on_executors(spark, monkeypatch, block_bytes):
    original_embed = LatentSpace.embed
    driver_pid = os.getpid()

    def embed_on_executor(space, terms):
        if os.getpid() == driver_pid:
            raise AssertionError("passages were embedded outside a task")
        return original_embed(space, terms)

    monkeypatch.setattr(LatentSpace, "embed", embed_on_executor)
    item = prose("item", 30)
    docs = documents(spark, [item, prose(1)])
    benchmark = spark.createDataFrame([(7, item)], ITEM_SCHEMA)
    assert pairs(find_leaks(docs, benchmark, term_bits=8, block_bytes=block_bytes)) == {
        (0, 7)
    }


def test_cosine_after_edits_is_independent_of_other_passages():
    coordinates = np.random.default_rng(0).standard_normal((257, 8), np.float32)
    space = LatentSpace(8, np.ones(257), coordinates, np.ones(8))
    terms = Passages(Words(pa.array([prose(1, 200)])), 8).terms
    fractions = np.full(len(terms), 0.5)
    batch_cosines = space.cosine_after_edits(terms, fractions)
    assert space.cosine_after_edits(terms[::-2], fractions[::-2]) == pytest.approx(
        batch_cosines[::-2]
    )


def test_detects_leaks_of_very_long_item(spark):
    item = prose("long item", 6000)
    texts = [f"{prose(1)} {replace_random_words(item, 0.1)} {prose(2)}", item[:2000]]
    docs = documents(spark, [*texts, f"{prose(3, 3000)} {item[:160]} {prose(4, 3000)}"])
    assert pairs(find_leaks(docs, spark.createDataFrame([(7, item)], ITEM_SCHEMA))) == {
        (0, 7),
        (1, 7),
    }


def test_detects_excerpt_of_long_item(spark):
    item = prose("excerpted", 200)
    spans = [(50, 80), *((start, 48) for start in (*range(12), 152)), (60, 47)]
    quotes = [" ".join(item.split()[start : start + length]) for start, length in spans]
    quotes.append(replace_random_words(quotes[0], 0.1, lang="or"))
    texts = [
        f"{prose(n, 50 + n, 'or')} {quote} {prose(0, 50, 'or')}"
        for n, quote in enumerate(quotes)
    ]
    results = find_leaks(
        documents(spark, texts), spark.createDataFrame([(7, item)], ITEM_SCHEMA)
    ).collect()
    overlaps = [[leak.overlap for leak in row.leaks] for row in results]
    assert overlaps == [[0.4], *[[0.24]] * 13, [], [0.36]]
    (excerpt,) = results[0].leaks
    assert texts[0][excerpt.start : excerpt.end] == quotes[0].rstrip(".,")


def test_handles_empty_benchmark_and_empty_input(spark):
    docs = documents(spark, ["some text"])
    benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    assert collect_multiset(
        drop_contaminated(docs, benchmark, term_bits=8)
    ) == collect_multiset(docs)
    assert collect_rows(drop_contaminated(docs.limit(0), benchmark, term_bits=8)) == []


def test_latent_space_is_fitted_on_all_documents(spark):
    texts = [prose(seed, 10) for seed in range(1500)]
    benchmark = spark.createDataFrame([(0, prose("item", 20))], ITEM_SCHEMA)
    fit_patch = mock.patch.object(
        decontamination, "fit_latent_space", side_effect=SimulatedCrash
    )
    with fit_patch as mock_fit, pytest.raises(SimulatedCrash):
        find_leaks(documents(spark, texts), benchmark)
    weights = dict(collect_rows(mock_fit.call_args.args[0]))
    assert weights == pytest.approx(
        {prose("item", 20): 1} | dict.fromkeys(texts, 0.25 / 1500)
    )


def test_reads_each_text_once_for_fit_and_once_for_search(spark):
    read_count = spark.sparkContext.accumulator(0)
    item = prose("item", 30)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = documents(spark, [item, *map(prose, range(9))]).withColumn(
        "text", count_reads("text")
    )
    results = find_leaks(
        docs, spark.createDataFrame([(7, item)], ITEM_SCHEMA), term_bits=8
    ).collect()
    assert [row.doc_id for row in results if row.leaks] == [0]
    assert read_count.value == 2 * len(results)


@pytest.mark.parametrize("term_bits", [7, 9])
def test_fit_matches_dense_matrix_reference(spark, monkeypatch, term_bits):
    monkeypatch.setattr(latent, "_PASSAGES_PER_RUN", 50)
    monkeypatch.setattr(latent, "_PASSAGES_AT_ONCE", 7)
    texts = [prose(n, n) for n in (0, 1, 11, 12, 13, 24, 25, 0, 36, 2000, 90)] + [
        "echo " * 40
    ]
    weights = np.arange(1.0, len(texts) + 1)
    docs = spark.createDataFrame(
        list(zip(texts, weights.tolist())), "text string, weight double"
    )
    space = fit_latent_space(docs, rank=5, term_bits=term_bits)

    passages = Passages(Words(pa.array(texts)), term_bits)
    counts = np.array(
        [np.bincount(row, minlength=2**term_bits + 1) for row in passages.terms]
    )
    idf = np.append(
        np.log((len(counts) + 2) / ((counts[:, :-1] > 0).sum(axis=0) + 1)), 0
    )
    row_scales = (
        weights[passages.text] / np.bincount(passages.text)[passages.text]
    ) ** 0.5
    matrix = counts * idf * (row_scales / np.linalg.norm(counts * idf, axis=1))[:, None]
    random_projection = np.random.default_rng(0).standard_normal(
        (len(idf), 13), np.float32
    )
    basis = np.linalg.qr(matrix.T @ (matrix @ random_projection)).Q
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix @ basis, full_matrices=False
    )
    expected = left_vectors[:, :5] / np.linalg.norm(
        left_vectors[:, :5], axis=1, keepdims=True
    )

    vectors = np.vstack([batch for _, batch in space.embed_in_parts(passages)])
    assert space.idf == pytest.approx(idf, rel=1e-6)
    assert space.singular_values == pytest.approx(singular_values[:5], rel=1e-5)
    assert np.abs(vectors @ vectors.T - expected @ expected.T).max() < 1e-3
    assert np.abs(space.embed(passages.terms) - vectors).max() < 1e-5


def test_word_hash_is_independent_of_position():
    def hash_word(word):
        code_points = np.array([ord(char) for char in reversed(word)], np.uint64)
        return mix_hash64(reduce(chained, code_points, np.zeros(1, np.uint64)))[0]

    texts = [prose(1, 3000, "žé"), "", "x" * 9000, prose(2)]
    expected = [hash_word(word) for text in texts for word in re.findall(r"\w+", text)]
    assert Words(pa.array(texts)).hashes.tolist() == expected
