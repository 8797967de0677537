"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed within-word n-grams, weighted by TF-IDF. The model is trained with
FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty keeps most weights at zero.
Probabilities are calibrated by temperature scaling on held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.llm.batches import (
    BLOCK_SCHEMA,
    sum_blocks,
    annotate,
    array_to_blocks,
    bounded_sample,
    lent,
    share,
    aggregate_array,
    sanitize_text,
    deterministic_uniform,
)
from lockweave.llm.text import Characters
from lockweave.plans.checkpoints import checkpoint_with_metrics

UNDETERMINED = "und"
MAX_LABELLED = 20_000
MAX_LANGUAGES = 250
MIN_CONFIDENCE = 0.5
LONGEST_NGRAM = 4
# A feature index and the 12-bit row index within a slice together fit in a 32-bit sort key.
HASH_BITS = 17

_FEATURES = 1 << HASH_BITS
# Knuth's multiplier for 32-bit hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
_TEXTS_PER_SHARD = 1250
_TEXTS_PER_UPDATE = 8
# Hold out one in N texts for calibration, but only for languages with at least N texts.
_CALIBRATION_INTERVAL = 8
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. Its state array holds per-weight accumulators ``z`` and ``n``."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the regularised weights, which are zero wherever ``abs(z) <= l1``."""
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, state: np.ndarray, vectors: "Vectors", labels: np.ndarray) -> None:
        """Apply one mini-batch update in place, only to the features present in the batch."""
        active_features, columns = np.unique(vectors.features, return_inverse=True)
        dense = np.zeros((len(labels), len(active_features)), np.float32)
        dense[vectors.rows, columns] = vectors.values
        z, n = active_state = state[:, active_features]
        weights = self.weights(active_state)
        errors = np.exp(_log_softmax(dense @ weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = dense.T @ errors
        new_n = n + gradient**2
        state[0, active_features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, active_features] = new_n


class Vectors(NamedTuple):
    """A sparse COO matrix with one row per text, plus a mask of texts that contain a letter."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    has_letter: np.ndarray


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model, with one row of ``weights`` for each language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: Vectors) -> np.ndarray:
        """Return uncalibrated logits with one row per text and one column per language."""
        rows, features, values, has_letter = vectors
        class_logits = [
            np.bincount(rows, values * w[features], len(has_letter))
            for w in self.weights
        ]
        return np.stack(class_logits, axis=1).astype(float)


def identify_language(
    docs: DataFrame, model: LanguageClassifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text and no shuffle.

    Returns one row per input row. Ties are broken by language name. Texts that are null or contain
    no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    model_bc = share(docs.sparkSession, model)

    def predict(texts: pa.Array) -> Iterator[tuple[str, float]]:
        classifier = model_bc.value
        vectors = tf_idf(texts, classifier.idf)
        probs = np.exp(
            _log_softmax(classifier.logits(vectors) / classifier.temperature)
        )
        for has_letter, label, prob in zip(
            vectors.has_letter, probs.argmax(1), probs.max(1)
        ):
            yield (
                (classifier.languages[label], prob)
                if has_letter
                else (UNDETERMINED, 0.0)
            )

    return annotate(docs, text_col, "lang_pred string, score double", predict)


def filter_by_language(
    docs: DataFrame,
    model: LanguageClassifier,
    wanted: tuple[str, ...] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language with at least ``min_confidence``.

    Rows are returned unchanged, and ``wanted`` defaults to all of the model's languages. Texts that
    are null or contain no letters are always dropped. A model with no languages cannot classify the
    remaining rows, so they are kept unless ``wanted`` is given.
    """
    if not model.languages and wanted is None:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_wanted = F.col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    return predictions.filter(is_wanted & (F.col("score") >= min_confidence)).select(
        "row.*"
    )


def fit_language_classifier(
    docs: DataFrame, max_labelled: int = MAX_LABELLED, optimiser: Ftrl = Ftrl()
) -> LanguageClassifier:
    """Fit a classifier on the ``(text, lang)`` rows where both columns are non-null.

    Document frequencies are computed over all such rows. Training uses at most ``max_labelled``
    distinct rows, sampled evenly across languages so that rare languages are represented.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        sanitize_text("text"), "lang"
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; map them to language codes first"
        )
    if not lang_counts:
        return LanguageClassifier((), np.ones(_FEATURES), np.zeros((0, _FEATURES)))

    doc_freqs = aggregate_array(
        labelled.select("text"), _accumulate_doc_frequencies, (_FEATURES,), np.int64
    )
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    )

    label = (
        (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1)
        .cast("int")
        .alias("label")
    )
    class_size = F.lit(list(lang_counts.values()))[F.col("label")]
    priority = deterministic_uniform("text", "label") * class_size
    sample = checkpoint_with_metrics(
        bounded_sample(labelled.select("text", label), priority, max_labelled)
    )
    is_holdout = (F.pmod(F.hash("text"), _CALIBRATION_INTERVAL) == 0) & (
        class_size >= _CALIBRATION_INTERVAL
    )
    n_shards = sample.rows // _TEXTS_PER_SHARD + 1
    state = _train(
        sample.frame.filter(~is_holdout), n_shards, idf, len(lang_counts), optimiser
    )
    model = LanguageClassifier(
        tuple(lang_counts), idf, np.ascontiguousarray(optimiser.weights(state).T)
    )
    return replace(
        model, temperature=_fit_temperature(sample.frame.filter(is_holdout), model)
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> Vectors:
    """Compute L2-normalised TF-IDF vectors of character n-grams, with sublinear term frequency."""
    counts = _ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(np.bincount(counts.rows, values * values))
    return counts._replace(values=values / norms[counts.rows])


def _ngram_counts(texts: pa.Array) -> Vectors:
    """Count the hashed n-grams of space-padded words. Only Unicode letters and marks form words."""
    characters = Characters(texts)
    in_word = characters.in_categories("LM")
    codes = np.where(in_word, characters.codes, ord(" ")).astype(np.uint32)
    row_keys = np.arange(len(texts), dtype=np.uint32) << HASH_BITS
    row_keys = np.repeat(row_keys, np.diff(characters.bounds))
    # The batch ends with a space, which np.roll wraps around to pad the first text.
    follows_letter = np.roll(in_word, 1)
    hashes = np.zeros_like(codes)
    valid = in_word
    keys = []
    for length in range(1, LONGEST_NGRAM + 1):
        hashes = (np.roll(hashes, 1) + codes) * _HASH_MULTIPLIER
        keys.append((row_keys | hashes >> (32 - HASH_BITS))[valid])
        valid = (
            in_word | follows_letter
            if length == 1
            else np.roll(valid, 1) & follows_letter
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    unique_keys = unique_keys.astype(np.intp)
    has_letter = np.logical_or.reduceat(
        characters.in_categories("L"), characters.bounds[:-1]
    )
    return Vectors(
        unique_keys >> HASH_BITS, unique_keys & (_FEATURES - 1), counts, has_letter
    )


def _accumulate_doc_frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
    np.add.at(total, _ngram_counts(batch["text"]).features, 1)


def _train(
    examples: DataFrame, n_shards: int, idf: np.ndarray, n_classes: int, optimiser: Ftrl
) -> np.ndarray:
    """Train shards in parallel from a broadcast state, averaging their deltas after each epoch.

    Shard assignment and row order come from a content hash, so the result is independent of the
    input partitioning.
    """
    sharded = examples.withColumn("order", F.xxhash64("label", "text"))
    sharded = sharded.withColumn("shard", F.pmod("order", F.lit(n_shards))).groupBy(
        "shard"
    )
    state = np.zeros((2, _FEATURES, n_classes), np.float32)
    for _ in range(optimiser.epochs):
        with lent(examples.sparkSession, state) as state_bc:

            def train_shard(shard: pa.Table) -> pa.Table:
                local_state = state_bc.value.copy()
                for batch in shard.sort_by("order").to_batches(_TEXTS_PER_UPDATE):
                    optimiser.update(
                        local_state,
                        tf_idf(batch["text"], idf),
                        batch["label"].to_numpy(),
                    )
                return pa.table(array_to_blocks(local_state - state_bc.value))

            delta_sum = sum_blocks(
                sharded.applyInArrow(train_shard, BLOCK_SCHEMA), state.shape, np.float32
            )
        state = state + delta_sum / n_shards
    return state


def _fit_temperature(holdout: DataFrame, model: LanguageClassifier) -> float:
    """Return the temperature that minimises log loss on the held-out texts.

    Targets are smoothed as in Platt scaling to avoid overconfidence when the model makes no errors.
    """
    with lent(holdout.sparkSession, model) as model_bc:

        def compute_logits(texts: pa.Array) -> Iterator[tuple]:
            return zip(
                model_bc.value.logits(tf_idf(texts, model_bc.value.idf)).tolist()
            )

        table = (
            annotate(holdout, "text", "logits array<double>", compute_logits)
            .drop("text")
            .toArrow()
        )
    if not len(table):
        return 1.0
    logits = np.array(table["logits"].to_pylist())
    n_classes = len(model.languages)
    targets = (np.eye(n_classes)[table["label"].to_numpy()] * len(table) + 1) / (
        len(table) + n_classes
    )
    losses = [
        -(targets * _log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
