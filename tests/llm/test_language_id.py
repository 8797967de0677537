"""Test language identification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lockweave.llm import language_id, queries
from lockweave.llm.language_id import (
    fit_language_classifier,
    identify_language,
    filter_by_language,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    run_sql,
)
from tests.support import collect_rows

LANGS = ["ka"] * 300 + ["or"] * 60 + ["žé"] * 5


def corpus(spark):
    return documents(
        spark, [prose(seed, 30, lang) for seed, lang in enumerate(LANGS)], LANGS
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_classifier(corpus(spark), max_labelled=100)


def test_features_are_per_word_char_ngrams_independent_of_adjacent_texts():
    ngram_counts = Counter(
        f" {word} "[start : start + size]
        for word in ("banana", "a", "žé")
        for size in range(1, 5)
        for start in range(len(word) + 3 - size)
    )
    del ngram_counts[" "]
    expected = 1 + np.log(sorted(ngram_counts.values()))
    idf = np.ones(1 << language_id.HASH_BITS)
    single = language_id.tf_idf(pa.array(["BaNana, 7 a Žé"]), idf)
    batched = language_id.tf_idf(pa.array(["xy", "BaNana, 7 a Žé", "z"]), idf)
    assert np.sort(single.values) == pytest.approx(expected / np.linalg.norm(expected))
    assert list(single.features) == list(batched.features[batched.rows == 1])


def test_learns_rare_language_from_bounded_sample(spark, model):
    texts = [
        prose(f"new {seed}", 20, lang) for lang in model.languages for seed in range(10)
    ]
    predictions = identify_language(documents(spark, texts), model).collect()
    assert [row.lang_pred for row in predictions] == [
        lang for lang in model.languages for _ in range(10)
    ]
    assert np.mean([row.score for row in predictions]) > 0.7
    assert model.temperature != 1


def test_regularisation_produces_sparse_weights(model):
    seen_mask = model.idf < model.idf.max()
    assert 0.05 < (model.weights[:, seen_mask] != 0).mean() < 0.9


def test_fit_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit_language_classifier(
        corpus(spark).repartition(5), max_labelled=100
    )
    assert np.allclose(repartitioned_model.weights, model.weights, atol=1e-5)


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    metrics = run_sql(
        medium_dir,
        """SELECT avg((lang = lang_pred)::INT), avg(score)
           FROM found JOIN documents USING (doc_id) WHERE held_out""",
        found=queries.document_languages(spark, medium_dir).toArrow(),
    )
    ((accuracy, confidence),) = collect_rows(metrics)
    assert accuracy >= 0.98 and abs(accuracy - confidence) < 0.06


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark, "score", "lang_pred")
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys((0, 1, 2, 5), 0)
    filtered_rows = collect_rows(filter_by_language(docs, model, wanted=("ka",)))
    assert set(filtered_rows) <= set(collect_rows(docs))
    assert (
        {8, 100, 101, None}
        <= {row[0] for row in filtered_rows}
        <= {3, 4, 6, 7, 8, 100, 101, None}
    )


def test_handles_unlabelled_and_empty_input(spark):
    docs = documents(spark, ["some text"])
    empty_model = fit_language_classifier(docs)
    assert collect_rows(
        identify_language(docs, empty_model).select("lang_pred", "score")
    ) == [("und", 0)]
    assert (
        collect_rows(
            filter_by_language(docs.limit(0), fit_language_classifier(docs.limit(0)))
        )
        == []
    )
