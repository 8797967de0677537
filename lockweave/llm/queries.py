"""Predefined jobs over a corpus directory, each a function of ``(spark, data_dir)``.

Jobs that train a model hold out one fold of the documents and flag it, so the model can be
evaluated directly from the job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockweave.llm.datasets import in_fold, load
from lockweave.llm.decontamination import find_leaks
from lockweave.llm.html_text import extract_main_text
from lockweave.llm.language_id import fit_language_classifier, identify_language
from lockweave.llm.language_model import fit_language_model, score_texts
from lockweave.llm.licenses import scan_licenses
from lockweave.llm.mixing import mix_sources, temperature_sampling_weights
from lockweave.llm.simhash import near_duplicate_groups
from lockweave.llm.token_counts import section_token_counts
from lockweave.llm.top_k import quantise, top_k_search
from lockweave.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave documents, weighting each source by the square root of its document count."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, temperature_sampling_weights(docs))


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the byte-level BPE tokens in each paragraph of each document."""
    return section_token_counts(load(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best match score and base phrase positions."""
    scanned_df = scan_licenses(load(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.expr("filter(matches, match -> match.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "CAST(array_min(base.word) AS long) AS first_word",
        "CAST(array_max(base.word) AS long) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding."""
    embeddings_df = load(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    return top_k_search(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity, training on 80% of the corpus."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("power(10, -score / n_tokens) AS perplexity"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    text_df = extract_main_text(load(spark, data_dir, "pages"))
    return text_df.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched item ids and maximum similarity."""
    leaks_df = find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "sort_array(array_distinct(leaks.item_id)) AS item_ids",
        "coalesce(array_max(leaks.overlap), 0D) AS overlap",
        "coalesce(array_max(leaks.cosine), 0D) AS cosine",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on 75% of the corpus."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions_df = identify_language(
        docs, fit_language_classifier(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
