"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The default grammar handles English without training. Fitting on labelled documents extends the
insult lexicon, tunes the weights for targeting, negation and reported speech, and calibrates the
mapping from evidence to probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.llm.abuse_grammar import (
    SUFFIX_WILDCARD,
    LONGEST_STEM,
    SHORTEST_STEM,
    WORD_PATTERN,
    WORD_CLASSES,
    ClauseMatcher,
    Weights,
    lexicon_lookup_keys,
)
from lockweave.llm.batches import (
    annotate,
    bounded_sample,
    share,
    sanitize_text,
    deterministic_uniform,
)
from lockweave.llm.text import Characters
from lockweave.plans.checkpoints import checkpoint, checkpoint_with_metrics

THRESHOLD = 0.7
MAX_LABELLED = 30_000
MAX_CUES = 20_000
SCORE_SCHEMA = (
    "score double, clauses array<struct<start: long, end: long, weight: double, kind: string, "
    "aimed: boolean, negated: boolean, reported: boolean>>"
)

# A learned cue must multiply the odds of toxicity by at least _MIN_LIFT at its Wilson lower bound
# (z = _STANDARD_ERRORS), and rank among the top cues of at least _MIN_VOTES toxic documents.
_MIN_LIFT, _STANDARD_ERRORS = 8.0, 2.6
_VOTES_PER_DOCUMENT, _MIN_VOTES = 3, 2
# Smoothing prior: each built-in insult starts with this many toxic document occurrences.
_BUILT_IN_PSEUDOCOUNT = 3
# Density is evidence per this many characters. Half as many are added to smooth short texts.
_DENSITY_CHARS = 600
# Every combination of the aimed, negated and reported flags.
_CONTEXTS = list(product((False, True), repeat=3))
# Regularisation strength towards the defaults: three link coefficients, then three log weights.
_PRIOR_PRECISION = np.array([0.1, 0.1, 0.1, 2.0, 2.0, 2.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar lexicon and weights, plus logistic link coefficients (bias, evidence, density)."""

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(WORD_CLASSES["insult"].split(), 1.0)
    )
    weights: Weights = Weights()
    link: tuple[float, float, float] = (-3.0, 2.5, 0.6)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``clauses``, each with its strongest match.

    Processes full texts in a single pass without a shuffle, returning one row per input row. Null
    or empty text gets no clauses and the same baseline score as any text without a match.
    """
    matcher = share(docs.sparkSession, ClauseMatcher(model.insults, model.weights))
    coefs = np.array(model.link)

    def score_batch(texts: pa.Array) -> Iterator[tuple]:
        characters = Characters(texts)
        evidence = np.zeros(len(texts))
        clauses = [[] for _ in range(len(texts))]
        for row, start, end, matches in matcher.value.clauses(characters):
            weight = sum(weight for _, weight in matches)
            best_match, _ = max(matches, key=lambda match: match[1])
            evidence[row] += weight
            clauses[row].append((start, end, weight, *best_match))
        scores = _sigmoid(
            _link_features(evidence, _length_norm(np.diff(characters.bounds))) @ coefs
        )
        return zip(scores.tolist(), clauses)

    return annotate(docs, text_col, SCORE_SCHEMA, score_batch)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` documents with ``(doc_id, toxic)`` labels.

    Adds at most ``max_cues`` words and stems to the lexicon. Null ids and labels are ignored,
    examples are deduplicated by text and label, and an id with conflicting labels counts as toxic.
    Returns the built-in model unless both classes are present.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(doc_labels, deterministic_uniform("doc_id"), max_labelled)
    )
    texts = docs.select("doc_id", sanitize_text("text"))
    examples = checkpoint(
        texts.join(sampled_labels, "doc_id").select("text", "toxic").distinct()
    )
    if not examples.agg(F.expr("bool_or(toxic) AND bool_or(NOT toxic)")).first()[0]:
        return ToxicityModel()
    return _fit_weights(
        examples, ToxicityModel(_learn_insult_lexicon(examples, max_cues))
    )


def _learn_insult_lexicon(examples: DataFrame, max_cues: int) -> dict[str, float]:
    """Return built-in and learned cues, weighted by their smoothed rate of toxic occurrences."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )
    vocabulary = checkpoint_with_metrics(
        examples.select(F.explode(words).alias("word"), "toxic")
        .groupBy("word")
        .agg(F.count_if("toxic").alias("hits"), F.count("*").alias("uses")),
        base_odds=(F.sum("hits") + 1) / (F.sum("uses") - F.sum("hits") + 1),
    )
    stems = (
        F.when(
            F.length("word") >= size,
            F.concat(F.left("word", F.lit(size)), F.lit(SUFFIX_WILDCARD)),
        )
        for size in range(SHORTEST_STEM, LONGEST_STEM + 1)
    )
    built_in = ToxicityModel().insults
    min_odds = _MIN_LIFT * (vocabulary.metrics["base_odds"] or 1.0)
    cues = (
        vocabulary.frame.select(
            F.explode(F.array("word", *stems)).alias("cue"), "hits", "uses"
        )
        .filter("cue IS NOT NULL")
        .groupBy("cue")
        .agg(F.sum("hits").alias("hits"), F.sum("uses").alias("uses"))
        .withColumn("floor", _wilson_lower_bound(F.col("hits"), F.col("uses")))
        .withColumn("built_in", F.col("cue").isin(list(built_in)))
        .filter(F.col("built_in") | (F.col("floor") >= min_odds / (1 + min_odds)))
        .orderBy(F.desc("built_in"), F.desc("floor"), F.desc(F.length("cue")), "cue")
        .limit(len(built_in) + max_cues)
        .collect()
    )
    selected = _select_cues_by_vote(
        examples.filter("toxic"), [row.cue for row in cues if not row.built_in]
    )
    learned = {
        row.cue: row.hits / (row.uses + 1) for row in cues if row.cue in selected
    }
    reweighted = {
        row.cue: (row.hits + _BUILT_IN_PSEUDOCOUNT) / (row.uses + _BUILT_IN_PSEUDOCOUNT)
        for row in cues
        if row.built_in
    }
    return built_in | learned | reweighted


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes / trials``."""
    z = _STANDARD_ERRORS
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _select_cues_by_vote(toxic_docs: DataFrame, candidates: list[str]) -> set[str]:
    """Select the candidates that rank among the top cues of enough toxic documents.

    ``candidates`` must be sorted best first. Without this filter, every word of a toxic text with
    many near-duplicates would be learned as an insult.
    """
    ranks = {cue: rank for rank, cue in enumerate(candidates)}
    prefixes = {cue[:SHORTEST_STEM] for cue in candidates}

    def vote(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            best_ranks = {
                min(
                    (ranks[key] for key in lexicon_lookup_keys(word) if key in ranks),
                    default=None,
                )
                for word in set(regex.findall(WORD_PATTERN, text.lower()))
                if word[:SHORTEST_STEM] in prefixes
            }
            yield (sorted(best_ranks - {None})[:_VOTES_PER_DOCUMENT],)

    votes = annotate(toxic_docs, "text", "ranks array<int>", vote).selectExpr(
        "explode(ranks) AS rank"
    )
    selected = votes.groupBy("rank").count().filter(F.col("count") >= _MIN_VOTES)
    return {candidates[row["rank"]] for row in selected.collect()}


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the link coefficients and context weights, collecting only ten values per example."""
    neutral_weights = replace(model.weights, aimed=1.0, negated=1.0, reported=1.0)
    matcher = ClauseMatcher(model.insults, neutral_weights)

    def extract_features(texts: pa.Array) -> Iterator[tuple]:
        characters = Characters(texts)
        evidence = np.zeros((len(texts), len(_CONTEXTS)))
        for clause in matcher.clauses(characters):
            for match, weight in clause.matches:
                evidence[clause.row, _CONTEXTS.index(match[1:])] += weight
        return zip(evidence.tolist(), np.diff(characters.bounds).tolist())

    features = annotate(
        examples, "text", "evidence array<double>, chars long", extract_features
    )
    table = features.select("evidence", "chars", "toxic").toArrow()
    weights = model.weights
    prior = np.array(
        [*model.link, *np.log([weights.aimed, weights.negated, weights.reported])]
    )
    params = _fit_map_estimate(
        np.array(table["evidence"].to_pylist()),
        _length_norm(table["chars"].to_numpy()),
        table["toxic"].to_numpy(),
        prior,
    )
    aimed, negated, reported = np.exp(params[3:]).tolist()
    weights = replace(weights, aimed=aimed, negated=negated, reported=reported)
    return replace(model, weights=weights, link=tuple(params[:3].tolist()))


def _fit_map_estimate(
    context_evidence: np.ndarray,
    length_norm: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Minimise the log loss under a Gaussian prior, using Gauss-Newton steps with backtracking."""
    contexts = np.array(_CONTEXTS, float)

    def compute_loss_and_step(params: np.ndarray) -> tuple[float, np.ndarray]:
        weighted = context_evidence * np.exp(contexts @ params[3:])
        evidence = weighted.sum(axis=1)
        features = _link_features(evidence, length_norm)
        logits = features @ params[:3]
        slope = params[1] / (1 + evidence) + params[2] / (length_norm + evidence)
        jacobian = np.hstack((features, slope[:, None] * (weighted @ contexts)))
        probs = _sigmoid(logits)
        prior_grad = _PRIOR_PRECISION * (params - prior)
        hessian = (jacobian.T * probs * (1 - probs)) @ jacobian + np.diag(
            _PRIOR_PRECISION
        )
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + prior_grad @ (
            params - prior
        ) / 2
        step = np.linalg.solve(hessian, jacobian.T @ (probs - labels) + prior_grad)
        return loss, step / max(1.0, np.abs(step).max())

    params, (loss, step) = prior, compute_loss_and_step(prior)
    while np.abs(step).max() > 1e-6:
        trial_loss, trial_step = compute_loss_and_step(params - step)
        if trial_loss < loss:
            params, loss, step = params - step, trial_loss, trial_step
        else:
            step = step / 2
    return params


def _length_norm(n_chars: np.ndarray) -> np.ndarray:
    return n_chars / _DENSITY_CHARS + 0.5


def _link_features(evidence: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
    return np.stack(
        (np.ones_like(evidence), np.log1p(evidence), np.log1p(evidence / length_norm)),
        1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
