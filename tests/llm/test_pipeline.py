"""End-to-end pipeline tests on a corpus with one synthetic defect of each type."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import SCHEMAS, SYLLABLES, documents, make_edge_case_rows, prose

BENCHMARK_ITEM = prose("item", 30)


def write_corpus(spark, data_dir, **rows):
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    langs = {doc_id: ("ka", "or")[doc_id % 2] for doc_id in range(200, 260)}
    clean_rows = [
        (doc_id, prose(doc_id, lang=lang), lang, f"s{doc_id % 3}", 0)
        for doc_id, lang in langs.items()
    ]
    bad_texts = [
        f"{prose(1)} You stupid idiot.",
        clean_rows[0][1].upper(),
        f"{prose(2)} {BENCHMARK_ITEM} {prose(3)}",
    ]
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] not in (3, 4, 6, 7)
    ]
    rows = [
        *edge_case_rows,
        *clean_rows,
        *((doc_id, text, "ka", "s0", 0) for doc_id, text in enumerate(bad_texts, 300)),
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, BENCHMARK_ITEM)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "score", F.lit("kept")
    )

    columns = docs.columns
    remaining_ids = {row[0] for row in rows}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        output_ids = {
            row.doc_id
            for row in docs.filter("score = 'kept'").select("doc_id").collect()
        }
        removed_by_stage[name], remaining_ids = remaining_ids - output_ids, output_ids
    assert list(removed_by_stage.values()) == [
        {300},
        {0, 1, 2, 5},
        {101, 301},
        {302},
        set(),
    ]
    assert docs.filter("epoch = 0").count() == len(remaining_ids)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0


def test_language_filter_retains_documents_with_few_or_no_labels(spark):
    langs = [*SYLLABLES] * 2
    texts = [prose(seed, lang=lang) for seed, lang in enumerate(langs)]
    for labels in (None, [*langs, None, None]):
        docs = documents(spark, [*texts, "12 ?", None], labels)
        filtered_df = corpus_pipeline.remove_unknown_languages(spark, docs, "")
        assert filtered_df.columns == docs.columns
        assert sorted(row.text for row in filtered_df.collect()) == sorted(texts)
