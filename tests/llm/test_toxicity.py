"""Test the clause grammar on handwritten cases and the model on held-out data. All abusive text is synthetic."""

import pyarrow as pa
import pytest

from lockweave.llm import queries
from lockweave.llm.abuse_grammar import ClauseMatcher, Match, Weights
from lockweave.llm.text import Characters
from lockweave.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from lockweave.llm.transducers import Transducer
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    run_sql,
)
from tests.support import collect_multiset, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def matcher():
    return ClauseMatcher(ToxicityModel().insults, Weights())


def test_composition_pairs_states_and_multiplies_weights():
    parity = Transducer(0, lambda state, bit: (state ^ bit, state ^ bit, 2.0))
    delay = Transducer(0, lambda state, bit: (bit, state, 3.0))
    transitions, state, outputs = parity.then(delay).tabulate((0, 1)), 0, []
    for bit in (1, 0, 1, 1):
        state, symbol, weight = transitions[state][bit]
        outputs.append((symbol, weight))
    assert outputs == [(0, 6.0), (1, 6.0), (1, 6.0), (0, 6.0)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Take out the trash", [Match("insult")]),
        ("You are an IDIOT", [Match("insult", aimed=True)]),
        ("You’re not an idiot", [Match("insult", aimed=True, negated=True)]),
        ("No. You idiot", [Match("insult", aimed=True)]),
        ("Not a fool but a moron", [Match("insult", negated=True), Match("insult")]),
        ("A witness called the judge a clown", [Match("insult", reported=True)]),
        ('The word "idiot" is rude', [Match("insult", reported=True)]),
        ("I will kill you", [Match("threat", aimed=True)]),
        ("You should die", [Match("threat", aimed=True)]),
        ("I will never hurt you", [Match("threat", aimed=True, negated=True)]),
        ("Kill the process and take a trashcan", []),
    ],
)
def test_clauses_are_matched_in_context(matcher, text, expected):
    clauses = matcher.clauses(Characters(pa.array([text])))
    assert [match for clause in clauses for match, _ in clause.matches] == expected


def test_term_score_depends_on_clause_context(spark):
    toxic_texts = ["Hello. You are an idiot.", "I am going to kill you!"]
    benign_texts = [
        "You are not an idiot.",
        "Sam said you are an idiot.",
        "The battery will die.",
    ]
    scored_rows = score_toxicity(
        documents(spark, toxic_texts + benign_texts), ToxicityModel()
    ).collect()
    assert [row.text for row in scored_rows if row.score >= 0.7] == toxic_texts
    (clause,) = scored_rows[0].clauses
    assert toxic_texts[0][clause.start : clause.end] == " You are an idiot"


def test_learns_stems_without_overfitting_to_near_duplicates(spark):
    def make_toxic_text(seed):
        return " ".join(
            f"{prose(seed + part, 30)} grr{prose(seed + part, 1)}" for part in "abc"
        )

    toxic_texts = [make_toxic_text(str(seed)) for seed in range(20)]
    toxic_texts += [
        f"{replace_random_words(prose('much', 40), 0.05, seed)} grrka grrmu"
        for seed in range(40)
    ]
    texts = toxic_texts + [prose(seed) for seed in range(400)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels = spark.createDataFrame(
        [*labels, labels[0], (None, 1), (70, None)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels)
    assert "grr*" in model.insults
    assert (
        len(model.insults.keys() - ToxicityModel().insults)
        < len(toxic_texts[-1].split()) / 4
    )

    benign_texts = [prose(f"new {seed}") for seed in range(10)]
    filtered_df = drop_toxic(
        documents(spark, [make_toxic_text("new"), *benign_texts]), model
    )
    assert [row.text for row in filtered_df.collect()] == benign_texts


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium_dir):
    metrics = run_sql(
        medium_dir,
        """SELECT avg(predicted) FILTER (toxic = 1 AND quality = 1),
                  avg(predicted) FILTER (toxic = 0)
           FROM scores JOIN labels USING (doc_id) WHERE held_out""",
        scores=queries.toxicity_scores(spark, medium_dir).toArrow(),
    )
    ((recall, false_positive_rate),) = collect_rows(metrics)
    assert recall >= 0.8 and false_positive_rate <= 0.02


def test_edge_case_rows_and_single_class_labels(spark):
    docs = make_edge_case_documents(spark, "score", "clauses")
    model = fit_toxicity(
        docs, spark.createDataFrame([(0, 0), (100, 0), (999, 1)], LABEL_SCHEMA)
    )
    assert model == ToxicityModel()
    ((score, clauses),) = set(
        collect_rows(score_toxicity(docs, model).select("score", "clauses"))
    )
    assert 0 < score < 0.1 and clauses == ()
    assert collect_multiset(drop_toxic(docs, model)) == collect_multiset(docs)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        collect_rows(
            drop_toxic(
                docs, fit_toxicity(docs, spark.createDataFrame([], LABEL_SCHEMA))
            )
        )
        == []
    )
