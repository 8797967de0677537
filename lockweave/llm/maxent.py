"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

Each word is predicted by three 16-way softmaxes: class, subclass and index within the subclass.
Classes are ranges of frequency rank. The last class covers all rare words, which share its
probability in proportion to their counts. Each softmax reweights the unigram distribution by the
context's feature weights, so zero weights give the unigram model. Each (feature, softmax) pair is
hashed to one row of the weight table, which keeps its weights contiguous in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lockweave.llm.text import chained, segment_positions, mix_hash64

BRANCHES, LEVELS = 16, 3
# Words at or beyond this rank belong to the last class.
FIRST_RARE_RANK = (BRANCHES - 1) * BRANCHES ** (LEVELS - 1)
# Context lags for each feature: the bigram, the trigram, and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Context vocabulary size. Features map all rarer words to a single token.
_CONTEXT_WORDS = 1 << 14
_BOS_TOKEN = _CONTEXT_WORDS + 1
# Sized so that a batch's probabilities fit in the CPU cache.
_TOKEN_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MaxEnt:
    """A model with unigram ``priors[level][node, outcome]`` and a hashed ``weights`` table."""

    priors: tuple[np.ndarray, ...]
    weights: np.ndarray

    @classmethod
    def untrained(cls, unigram_probs: np.ndarray, hash_bits: int) -> "MaxEnt":
        """Create a zero-weight model from the most frequent words' probabilities, in rank order."""
        leaf_probs = np.zeros(BRANCHES**LEVELS)
        leaf_probs[: min(len(unigram_probs), FIRST_RARE_RANK)] = unigram_probs[
            :FIRST_RARE_RANK
        ]
        leaf_probs[FIRST_RARE_RANK] = max(1 - leaf_probs.sum(), np.finfo(float).eps)
        priors = []
        for level in range(LEVELS):
            outcome_probs = leaf_probs.reshape(BRANCHES**level, BRANCHES, -1).sum(
                axis=2
            )
            totals = outcome_probs.sum(axis=1, keepdims=True)
            priors.append(
                (outcome_probs / np.where(totals > 0, totals, 1)).astype(np.float32)
            )
        return cls(tuple(priors), np.zeros((1 << hash_bits, BRANCHES), np.float32))

    def log_gains(self, ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return ln(model probability / unigram probability) per token of concatenated texts."""
        gains = np.zeros(len(ranks))
        for token_idx, outcome, prior, _, scores, total in self._softmaxes(
            ranks, lengths
        ):
            gains[token_idx] += np.log(
                scores[np.arange(len(token_idx)), outcome] / total / prior
            )
        return gains

    def count_features(
        self, counts: np.ndarray, ranks: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Accumulate observed and expected counts per weight. Their difference is the gradient."""
        # View the expected counts as complex numbers to add two values at a time.
        observed = counts[0].ravel()
        expected = counts[1].ravel().view(np.complex64)
        n_pairs = BRANCHES // 2
        pair_idx = np.tile(np.arange(n_pairs), _TOKEN_BATCH_SIZE)
        for _, outcome, _, rows, scores, total in self._softmaxes(ranks, lengths):
            np.add.at(observed, (rows * BRANCHES + outcome).ravel(), np.float32(1))
            probs = (scores / total[:, None]).ravel().view(np.complex64)
            for row in rows:
                np.add.at(
                    expected,
                    np.repeat(row * n_pairs, n_pairs) + pair_idx[: len(probs)],
                    probs,
                )

    def _softmaxes(self, ranks: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield batches of (token indices, outcomes, their priors, weight rows, scores, totals)."""
        contexts = _hash_contexts(ranks, lengths)
        leaves = np.minimum(ranks, FIRST_RARE_RANK)
        shift = np.uint64(65 - len(self.weights).bit_length())
        exp_weights = np.exp(self.weights)
        for level, priors in enumerate(self.priors):
            active = (
                np.flatnonzero(leaves < FIRST_RARE_RANK)
                if level
                else np.arange(len(ranks))
            )
            for start in range(0, len(active), _TOKEN_BATCH_SIZE):
                token_idx = active[start : start + _TOKEN_BATCH_SIZE]
                path = leaves[token_idx] // BRANCHES ** (LEVELS - 1 - level)
                node = path // BRANCHES
                softmax_id = (node * LEVELS + level).astype(np.uint64)
                rows = (
                    chained(contexts.take(token_idx, axis=1), softmax_id) >> shift
                ).view(np.int64)
                scores = priors.take(node, axis=0)
                for row in rows:
                    scores *= exp_weights.take(row, axis=0)
                total = np.einsum("ij->i", scores)
                yield token_idx, path - node * BRANCHES, priors.take(
                    path
                ), rows, scores, total


def _hash_contexts(ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row of context hashes per feature. Contexts never cross text boundaries."""
    words = np.minimum(ranks, _CONTEXT_WORDS).astype(np.uint64)
    positions = segment_positions(lengths)
    lagged_words = {
        lag: np.where(positions >= lag, np.roll(words, lag), np.uint64(_BOS_TOKEN))
        for lag in {lag for feature in FEATURES for lag in feature}
    }
    contexts = np.empty((len(FEATURES), len(ranks)), np.uint64)
    for feature_idx, feature in enumerate(FEATURES):
        hashes = np.array([(feature_idx + 1) << 32], np.uint64)
        for lag in feature:
            hashes = chained(hashes, lagged_words[lag])
        contexts[feature_idx] = mix_hash64(hashes)
    return contexts
