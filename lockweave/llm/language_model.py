"""Train a maximum-entropy language model on a full corpus and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The
vocabulary is open, with exact counts stored in a distributed table. Only the most frequent words
and the fixed-size weight table are broadcast; rare words are looked up with a join. Words longer
than 64 bytes are replaced by a digest, so they can still be broadcast if they are frequent.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.llm.batches import (
    limit_arrow_batch_size,
    lent,
    share,
    split_batches,
    aggregate_array,
    sanitize_text,
)
from lockweave.llm.maxent import FEATURES, MaxEnt
from lockweave.llm.text import offsets
from lockweave.plans.checkpoints import new_scratch_path, spill_to_parquet

END = ""
SMOOTHING = 0.5
COMMON_WORDS = 1 << 18
HASH_BITS = 17
STEPS = 4

# Longer words are replaced by digests, which also bounds the broadcast vocabulary's size in bytes.
_MAX_WORD_LENGTH = 64
# Arrow rebuilds its vocabulary lookup for every slice, so use larger slices than usual.
_SLICE_BYTES = 3 << 20
_MAX_BUFFERED_COUNTS = 1_000_000
# Pseudocount added to observed and expected counts, which keeps rare features' weights near zero.
_PRIOR_COUNT = 10.0
# Finer precision is negligible relative to the prior, and quantised gradients compress well.
_COUNT_RESOLUTION = 2.0**-12
# All features of a token are updated at once, so divide the step by the number of features.
_STEP_SIZE = 1.5 / len(FEATURES)
_MAX_WEIGHT = 8.0
_METRIC_TYPES = {
    "n_tokens": "long",
    "n_common": "long",
    "common_score": "double",
    "gain": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``counts`` holds ``(word, count)`` for every training word. ``common`` is a broadcast of the
    most frequent words, ordered by rank.
    """

    counts: DataFrame
    common: Broadcast
    train_tokens: int
    distinct_words: int
    maxent: MaxEnt

    @property
    def denominator(self) -> float:
        """The sum of all smoothed counts, including one entry for out-of-vocabulary words."""
        return self.train_tokens + SMOOTHING * (self.distinct_words + 1)


def fit_language_model(
    docs: DataFrame,
    steps: int = STEPS,
    hash_bits: int = HASH_BITS,
    common_words: int = COMMON_WORDS,
) -> LanguageModel:
    """Fit a language model on all ``(doc_id, text)`` rows, treating null texts as empty.

    Rows are hashed into one mini-batch per step. In each step, all tasks compute the log-likelihood
    gradient at the same weights, and the results are summed into one update. The model is therefore
    independent of the input partitioning, up to rounding. Empty input produces a uniform model.
    """
    spark = docs.sparkSession
    texts = limit_arrow_batch_size(docs.select("doc_id", sanitize_text("text")))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    counts = spill_to_parquet(counts, spark, new_scratch_path(spark, "word-counts"))
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    top_words = _select_top_words(counts, common_words)
    top_words_bc = share(spark, top_words)
    unigram_probs = (top_words["count"].to_numpy() + SMOOTHING) / (
        n_tokens + SMOOTHING * (vocab_size + 1)
    )
    maxent = MaxEnt.untrained(unigram_probs, hash_bits)

    # Each task emits a full gradient, so give it as much text as a task in a full scan would get.
    n_partitions = texts.rdd.getNumPartitions()
    n_tasks = max(spark.sparkContext.defaultParallelism, n_partitions // max(steps, 1))
    for step in range(steps):
        batch = texts.filter(F.pmod(F.xxhash64("doc_id"), steps) == step).select("text")
        maxent = _gradient_step(batch.coalesce(n_tasks), top_words_bc, maxent)
    return LanguageModel(counts, top_words_bc, n_tokens, vocab_size, maxent)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for each ``(doc_id, text)`` row.

    ``score`` is the model's log10 probability of the full text, ``base_score`` is that of the
    smoothed unigram model, and ``n_known`` is the number of tokens seen in training. A null or
    blank text contains only the end-of-text token. Duplicate rows and null IDs are preserved.
    The input is scanned once.
    """
    # Explode each text into one row per rare word plus one row for its metrics. The metrics row's
    # join key contains a space so it never matches a word, and is salted per text to avoid skew.
    join_keys = "array_prepend(rare, concat(hash(doc_id, digest), ' '))"
    exploded = (
        _compute_partial_scores(docs, model)
        .selectExpr(
            "doc_id", "digest", "own", f"posexplode({join_keys}) AS (place, word)"
        )
        .selectExpr("doc_id", "digest", "word", "if(place = 0, own, NULL) AS own")
    )
    log_prob = F.log10((F.coalesce("count", F.lit(0)) + SMOOTHING) / model.denominator)
    totals = (
        exploded.join(model.counts, "word", "left")
        .groupBy("doc_id", "digest")
        .agg(
            *(F.max(f"own.{name}").alias(name) for name in _METRIC_TYPES),
            F.count("own").alias("copies"),
            F.count("count").alias("rare_known"),
            F.sum(F.when(F.isnull("own"), log_prob).otherwise(0.0)).alias("rare_score"),
        )
    )
    base_score_expr = "common_score + rare_score / copies"
    return totals.withColumn("copy", F.expr("explode(sequence(1, copies))")).selectExpr(
        "doc_id",
        "n_tokens",
        "n_common + rare_known div copies AS n_known",
        f"{base_score_expr} AS base_score",
        f"least({base_score_expr} + gain, 0) AS score",
    )


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's metrics (``own``) from broadcast data and list its ``rare`` words.

    Duplicate rows share a ``digest`` only within a partition, which bounds the group size.
    """
    top_words_bc = model.common
    denominator = model.denominator
    maxent_bc = share(docs.sparkSession, model.maxent)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probs = np.log10(
            (top_words_bc.value["count"].to_numpy() + SMOOTHING) / denominator
        )
        for batch in split_batches(batches, _SLICE_BYTES):
            words, ranks, lengths = _tokenise_and_rank(
                batch["text"], top_words_bc.value
            )
            is_common, token_scores = ranks < len(log_probs), np.zeros(len(ranks))
            token_scores[is_common] = log_probs[ranks[is_common]]
            gains = maxent_bc.value.log_gains(ranks, lengths) / math.log(10)
            sums = [
                np.add.reduceat(x, offsets(lengths)[:-1])
                for x in (1 * is_common, token_scores, gains)
            ]
            metrics = pa.StructArray.from_arrays([lengths, *sums], list(_METRIC_TYPES))
            rare_words = pa.ListArray.from_arrays(
                offsets(lengths - sums[0]), words.filter(~is_common)
            )
            yield batch.drop_columns("text").append_column(
                "own", metrics
            ).append_column("rare", rare_words)

    digest = F.xxhash64("text", F.spark_partition_id()).alias("digest")
    metric_fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in _METRIC_TYPES.items()
    )
    return limit_arrow_batch_size(
        docs.select("doc_id", digest, sanitize_text("text"))
    ).mapInArrow(
        score_batches,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest long, "
        f"own struct<{metric_fields}>, rare array<string>",
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count of each text.

    A space is appended to each text so that splitting produces ``END`` as its last token.
    """
    empty = pa.scalar(END, texts.type)
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    words = token_lists.flatten()
    is_too_long = pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)
    if is_too_long.true_count:
        digests = (
            hashlib.sha224(word.encode())
            for word in words.filter(is_too_long).to_pylist()
        )
        replacements = pa.array(
            [f" {digest.hexdigest()}" for digest in digests], words.type
        )
        words = pc.replace_with_mask(words, is_too_long, replacements)
    return words, token_lists.value_lengths().to_numpy().astype(np.int64)


def _tokenise_and_rank(
    texts: pa.Array, top_words: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return tokens, their frequency ranks (int32 max for rare words) and per-text token counts."""
    words, lengths = _words(texts)
    ranks = pc.index_in(words, top_words["word"]).fill_null(np.iinfo(np.int32).max)
    return words, ranks.to_numpy().astype(np.intp), lengths


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a partition, flushing whenever the buffer is full."""

    def merge_counts() -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer).group_by("values", use_threads=False)
        return (
            grouped.aggregate([("counts", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer = []
    for batch in split_batches(batches, _SLICE_BYTES):
        counts = _words(batch["text"])[0].value_counts()
        buffer.append(pa.RecordBatch.from_struct_array(counts))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from merge_counts()
            buffer.clear()
    if buffer:
        yield from merge_counts()


def _select_top_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` words by descending count, keeping or dropping ties as a group.

    N tokens have fewer than sqrt(2N) distinct counts, so finding the cutoff needs no large sort.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(max_words).toArrow()
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= max_words
    ]
    top_words = counts.filter(
        F.col("count") >= int(top_counts.min(initial=np.iinfo(np.int64).max))
    )
    return top_words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _gradient_step(batch: DataFrame, top_words_bc: Broadcast, maxent: MaxEnt) -> MaxEnt:
    """Update each weight by its gradient-to-curvature ratio, log-scaled to avoid overshooting."""
    with lent(batch.sparkSession, maxent) as maxent_bc:

        def accumulate(counts: np.ndarray, rows: pa.RecordBatch) -> None:
            # Sum each slice separately, since float32 loses small terms in a long running sum.
            slice_counts = np.zeros_like(counts)
            maxent_bc.value.count_features(
                slice_counts, *_tokenise_and_rank(rows["text"], top_words_bc.value)[1:]
            )
            counts += np.rint(slice_counts / _COUNT_RESOLUTION) * _COUNT_RESOLUTION

        shape = (2, *maxent.weights.shape)
        observed, expected = aggregate_array(
            batch, accumulate, shape, np.float32, _SLICE_BYTES
        )
    gradient = observed.astype(float) - expected
    curvature = expected.astype(float) + _PRIOR_COUNT
    new_weights = maxent.weights + _STEP_SIZE * np.log1p(gradient / curvature)
    return replace(
        maxent,
        weights=np.clip(new_weights, -_MAX_WEIGHT, _MAX_WEIGHT).astype(np.float32),
    )
