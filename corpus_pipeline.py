"""Build a cleaned, deduplicated and source-balanced training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` datasets. Stages fit any models on their own input, and all but the last only filter
rows. Extra columns pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lockweave.llm.datasets import load
from lockweave.llm.decontamination import drop_contaminated
from lockweave.llm.language_id import fit_language_classifier, filter_by_language
from lockweave.llm.mixing import mix_sources, temperature_sampling_weights
from lockweave.llm.simhash import drop_near_duplicates
from lockweave.llm.toxicity import drop_toxic, fit_toxicity
from lockweave.plans.checkpoints import new_scratch_path, spill_to_parquet
from lockweave.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity(docs, load(spark, sf_dir, "labels")))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are unlikely to be in a labelled language or contain no letters.

    If no document has a ``lang`` label, every document containing a letter is kept.
    """
    return filter_by_language(docs, fit_language_classifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave all documents using temperature sampling weights. Null is a separate source."""
    return mix_sources(docs, temperature_sampling_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spill_to_parquet(
            stage(spark, docs, sf_dir), spark, new_scratch_path(spark, name)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the mixed corpus, as Parquet")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
