"""Test licence detection against hand-written cases, and base phrase matches against SQL."""

from collections import Counter

import pytest

from lockweave.llm import queries, queries_sql
from lockweave.llm.license_templates import NOTICES
from lockweave.llm.licenses import scan_licenses
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    run_sql,
)
from tests.support import collect_multiset, collect_rows

CASES = {
    "ALL rights-reserved; all_rights\nreserved": [(0, "reserved"), (3, "reserved")],
    "cc by cc by cc": [(0, "cc-by"), (2, "cc-by")],
    "rights reserved all": [],
    "all rights reserved, all rights reservedé": [],
    "Licensed under CC BY-NC 4.0.": [(2, "cc-by"), (2, "cc-by-nc")],
    "the GNU General Public License, version 3": [(1, "gpl-3.0"), (2, "gpl")],
    "the GNU General Public License (the GPL), version 2": [(1, "gpl-2.0"), (2, "gpl")],
    "Licensed under the Apache License, Version 2.0": [(3, "apache-2.0")],
    "Apache License 2.0": [(0, "apache-2.0")],
    f"Licensed under the Apache License {prose(1, 20)} Version 2.0": [],
    "An Apache pilot from MIT has a license, version 2.0": [],
}


def test_notice_match_requires_aligned_key_phrases(spark):
    texts = list(CASES)
    results = scan_licenses(documents(spark, texts)).collect()
    matches_by_text = {texts[row.doc_id]: row.matches for row in results}
    assert {
        text: [match[:2] for match in matches]
        for text, matches in matches_by_text.items()
    } == CASES
    full_score, partial_score = (matches_by_text[text][0].score for text in texts[7:9])
    assert 0 < partial_score < full_score == 1


def test_each_template_matches_its_notice_within_long_text(spark):
    texts = [
        f"{prose(label, 500)} {notice} {prose(label)}" for label, notice in NOTICES
    ]
    for row in scan_licenses(documents(spark, texts)).collect():
        assert (NOTICES[row.doc_id][0], 1) in {
            (match.label, match.score) for match in row.matches
        }


def test_base_phrases_match_sql_without_python_udfs(spark, medium_dir):
    scan_df = queries.license_scan(spark, medium_dir)
    expected = run_sql(medium_dir, queries_sql.LICENSE_BASE_PHRASES)
    results = collect_rows(scan_df)
    assert Counter(row[:6] for row in results) == collect_multiset(expected)
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in results
    )
    plan = scan_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_edge_case_rows(spark):
    scan_df = scan_licenses(
        make_edge_case_documents(spark, "words", "matches", "digest")
    )
    word_counts = {0: 0, 1: 0, 2: 0, 3: 1, 4: 2, 5: 2, 6: 9, 7: 1, 8: 70_000}
    assert collect_multiset(scan_df) == Counter(
        (row[0], word_counts.get(row[0], 120), ()) for row in make_edge_case_rows()
    )


def test_handles_duplicates_and_empty_input_and_rejects_template_without_key_phrase(
    spark,
):
    docs = documents(spark, ["cc by"])
    assert [len(row.matches) for row in scan_licenses(docs.union(docs)).collect()] == [
        1,
        1,
    ]
    assert collect_rows(scan_licenses(docs.limit(0))) == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(docs, notices=[("own", "no brackets")])
