"""Test token attribution against a reference loop over offsets from the ``tokenizers`` library."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lockweave.llm.token_counts import (
    ATTRIBUTION_RULES,
    field_token_counts,
    section_token_counts,
    span_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_multiset, collect_rows

SPANS_SCHEMA = (
    "doc_id long, text string, spans array<struct<label: string, a: int, b: int>>"
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR"
)


@pytest.fixture(scope="module")
def token_spans():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_sections_follow_attribution_rule(spark, token_spans, rule):
    texts = [
        prose(1),
        prose(2, lang="žé"),
        EDGE_CASE_TEXTS[6] * 3,
        "international <|endoftext|> " * 3,
    ]
    rows, expected = [], {}
    for doc_id, text in enumerate(texts):
        boundaries = [
            0,
            *sorted(random.Random(doc_id).choices(range(len(text)), k=40)),
            len(text),
        ]
        sections = list(zip(boundaries, boundaries[1:]))
        rows.append((doc_id, text, [("part", *section) for section in sections]))
        expected |= {(doc_id, section_no): 0 for section_no in range(len(sections))}
        for start, end in token_spans(text):
            overlaps = [
                max(0, min(end, high) - max(start, low)) for low, high in sections
            ]
            overlapping_sections = [
                section_no for section_no, overlap in enumerate(overlaps) if overlap
            ]
            shares_by_rule = {
                "first": {overlapping_sections[0]: 1},
                "majority": {overlaps.index(max(overlaps)): 1},
                "proportional": {
                    section_no: overlaps[section_no] / (end - start)
                    for section_no in overlapping_sections
                },
            }
            for section_no, share in shares_by_rule[rule].items():
                expected[doc_id, section_no] += share
    counts_df = span_token_counts(
        spark.createDataFrame(rows, SPANS_SCHEMA), F.col("spans"), rule
    )
    actual = {(row.doc_id, row.section_no): row.n_tokens for row in counts_df.collect()}
    assert actual == pytest.approx(expected)


def test_token_spanning_two_fields_is_counted_once(spark):
    schema = "doc_id int, a string, b string, c string"
    df = spark.createDataFrame([(7, "inter", "national", None)], schema)
    assert collect_rows(field_token_counts(df, ["a", "b", "c"], separator="")) == [
        (7, 0, "a", 0, 5, 0, 1, 1),
        (7, 1, "b", 5, 13, 1, 1, 1),
        (7, 2, "c", 13, 13, 0, 0, 1),
    ]


def test_invalid_spans_are_clipped_and_gaps_are_preserved(spark):
    spans = [("late", 9, 99), None, ("open", 1, None), ("a", 2, 6), ("b", 4, 7)]
    docs = spark.createDataFrame(
        [(0, "one two three", spans), (1, "x", None)], SPANS_SCHEMA
    )
    actual = collect_rows(
        span_token_counts(docs, F.col("spans")).select("section", "start", "end")
    )
    expected_sections = [
        (None, 0, 2),
        ("a", 2, 6),
        ("b", 6, 7),
        (None, 7, 9),
        ("late", 9, 13),
    ]
    assert actual == [*expected_sections, (None, 0, 1)]


def test_paragraph_token_counts_sum_to_document_total(spark, token_spans):
    text = "\nA title\n\nFirst one.\nSecond"
    sections = section_token_counts(documents(spark, [text])).collect()
    assert [(row.section, text[row.start : row.end]) for row in sections] == [
        ("lead", "\nA title\n\n"),
        ("paragraph", "First one.\n"),
        ("paragraph", "Second"),
    ]
    assert (
        sum(row.n_tokens for row in sections)
        == sections[0].doc_tokens
        == len(token_spans(text))
    )


def test_edge_case_rows(spark, token_spans):
    counts_df = section_token_counts(
        make_edge_case_documents(spark, "n_tokens", "spans")
    )
    expected = Counter(
        (row[0], len(token_spans(row[1]))) for row in make_edge_case_rows()
    )
    assert (
        collect_multiset(
            counts_df.filter("section_no = 0").select("doc_id", "doc_tokens")
        )
        == expected
    )


def test_long_whitespace_run_and_empty_input(spark):
    docs = documents(spark, [" " * 1_200_000 + "x"])
    assert collect_rows(section_token_counts(docs).select("n_tokens")) == [(1_200_000,)]
    assert collect_rows(section_token_counts(docs.limit(0))) == []
