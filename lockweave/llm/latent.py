"""Latent semantic analysis (LSA) using a distributed randomised SVD of TF-IDF passages.

The matrix has a row per passage and a column per hashed term. It is never materialised: each task
multiplies its own passages by a thin basis, and Spark sums the products (Halko et al., 2011).
Products are computed per stride, so a word shared by two passages needs only one row lookup.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockweave.llm.batches import annotate, lent, aggregate_array
from lockweave.llm.strips import (
    STRIP_WIDTH,
    RowSums,
    matrix_to_strips,
    strips_to_matrix,
    build_transposed_sums,
)
from lockweave.llm.text import (
    Words,
    chained,
    offsets,
    segment_ids,
    segment_positions,
    mix_hash64,
)
from lockweave.plans.checkpoints import checkpoint

# A passage spans two strides of words, so adjacent passages overlap by half.
STRIDE = 12
TERM_BITS = 14
RANK = 128

_OVERSAMPLING = 8
_POWER_ITERATIONS = 1
_PASSAGES_AT_ONCE = 512
# Each run scans every term's row, so it should be large enough to reuse most rows many times.
_BYTES_PER_RUN = 640 << 10
_PASSAGES_PER_RUN = 32_768
# Each task returns a multi-megabyte matrix, so prefer large partitions unless cores would be idle.
_LEAST_TASK_BYTES = 640 << 10
_TASK_BYTES = 20 << 20
_EDIT_TRIALS = 16


class Passages:
    """Overlapping windows covering every word in a batch of texts. A text with no words has none.

    ``terms`` has a row of hashed words per passage, padded with the term ``2 ** term_bits``.
    ``text`` and ``start`` hold each passage's text index and starting word offset.
    """

    def __init__(self, words: "Words | _Terms", term_bits: int):
        lengths = np.diff(words.bounds)
        stride_counts = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE), 2), 0)
        first_stride = offsets(stride_counts)[:-1]
        counts = np.maximum(stride_counts - 1, 0)
        grid = np.full(
            (stride_counts.sum(), STRIDE), 1 << term_bits, _term_dtype(term_bits)
        )
        run_lengths = np.column_stack(
            (lengths, stride_counts * STRIDE - lengths)
        ).ravel()
        word_mask = np.repeat(np.tile((True, False), len(lengths)), run_lengths)
        grid.ravel()[word_mask] = _words_to_terms(words, term_bits)
        self.text = segment_ids(counts)
        self.start = segment_positions(counts) * STRIDE
        self._grid, self._left = grid, first_stride[self.text] + segment_positions(
            counts
        )
        self.terms = np.hstack(
            (grid.take(self._left, axis=0), grid.take(self._left + 1, axis=0))
        )

    def holding(self, text_ids: np.ndarray, word_positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each (text, word position) pair."""
        first, end = (
            np.searchsorted(self.text, text_ids, side) for side in ("left", "right")
        )
        return np.minimum(first + word_positions // STRIDE, end - 1)

    def runs(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield runs of passages as (slice, terms per stride, each passage's left stride index)."""
        for start in range(0, len(self.terms), _PASSAGES_PER_RUN):
            run = slice(start, start + _PASSAGES_PER_RUN)
            left = self._left[run]
            yield run, self._grid[left[0] : left[-1] + 2], left - left[0]

    def sums(
        self, strips: np.ndarray, width: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the sum of each passage's term vectors, in chunks sized for dense arithmetic."""
        for run, strides, left_indices in self.runs():
            stride_sums = RowSums(strides).of(strips)
            for start in range(0, len(left_indices), _PASSAGES_AT_ONCE):
                left = left_indices[start : start + _PASSAGES_AT_ONCE]
                chunk = slice(run.start + start, run.start + start + len(left))
                chunk_sums = strips_to_matrix(
                    stride_sums[:, left[0] : left[-1] + 2], width
                )
                yield chunk, (chunk_sums[:-1] + chunk_sums[1:]).take(
                    left - left[0], axis=0
                )

    def squared_lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each TF-IDF vector.

        The n-th occurrence of a term contributes 2n - 1 times its squared IDF.
        """
        idf_sq, (positions, terms) = idf**2, _find_repeated_terms(self.terms)
        stride_sums = idf_sq.take(self._grid) @ np.ones(STRIDE, idf_sq.dtype)
        run_ends = np.flatnonzero(np.diff(positions, append=-1) != 1)
        extra = (
            idf_sq.take(terms)
            * 2
            * (segment_positions(np.diff(run_ends, prepend=-1)) + 1)
        )
        repeat_correction = np.bincount(
            positions // (2 * STRIDE), extra, len(self.terms)
        )
        return stride_sums[self._left] + stride_sums[self._left + 1] + repeat_correction


class LatentSpace:
    """An LSA model: each term's IDF and IDF-scaled coordinates along the right singular vectors.

    Coordinates are divided by the singular values, as in standard LSA fold-in. Otherwise a few
    components dominated by frequent words would make all passages in a language look similar.
    """

    def __init__(
        self,
        term_bits: int,
        idf: np.ndarray,
        coordinates: np.ndarray,
        singular_values: np.ndarray,
    ):
        self.term_bits = term_bits
        self.idf = idf
        self.singular_values = singular_values
        self._strips = matrix_to_strips(coordinates)
        self._rank = coordinates.shape[1]

    @property
    def coordinates(self) -> np.ndarray:
        """The coordinate matrix, with one row per term."""
        return strips_to_matrix(self._strips, self._rank)

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Embed each row of terms as a unit vector, so dot products are cosine similarities."""
        return _l2_normalise(
            strips_to_matrix(RowSums(terms).of(self._strips), self._rank)
        )

    def embed_in_parts(self, passages: Passages) -> Iterator[tuple[slice, np.ndarray]]:
        """Embed passages in chunks, reusing shared strides to halve the work of :meth:`embed`."""
        return (
            (chunk, _l2_normalise(sums))
            for chunk, sums in passages.sums(self._strips, self._rank)
        )

    def cosine_after_edits(
        self, terms: np.ndarray, edit_rate: np.ndarray
    ) -> np.ndarray:
        """Return each passage's lower-quartile cosine similarity to randomly edited copies.

        Each trial replaces the padding and a fraction ``edit_rate`` of the terms with random terms.
        Edits are seeded by the passage's own terms, so the result does not depend on other rows.
        """
        original = self.embed(terms)
        cosines = []
        padding = 1 << self.term_bits
        cum_weights = np.cumsum(np.exp(-self.idf[:-1].astype(float)))
        seeds = reduce(
            chained, terms.T.astype(np.uint64), np.zeros(len(terms), np.uint64)
        )
        rng_state = chained(seeds[:, None], np.arange(terms.shape[1], dtype=np.uint64))
        for trial in range(_EDIT_TRIALS):
            rng_state = mix_hash64(chained(rng_state, np.uint64(trial)))
            term_draws, edit_draws = (
                bits / 2**32 for bits in np.divmod(rng_state, 2**32)
            )
            noise = np.searchsorted(cum_weights, term_draws * cum_weights[-1])
            keep_mask = (terms != padding) & (edit_draws >= edit_rate[:, None])
            cosines.append(
                np.einsum(
                    "ij,ij->i", original, self.embed(np.where(keep_mask, terms, noise))
                )
            )
        return np.quantile(cosines, 0.25, axis=0)

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the IDF of each word hash."""
        return self.idf[hashes >> (64 - self.term_bits)]


def compute_passage_idf(texts_df: DataFrame, term_bits: int = TERM_BITS) -> np.ndarray:
    """Compute each term's IDF over all passages in the ``text`` column, with 0 for padding."""
    return _compute_idf(_encode_terms(texts_df.select("text"), term_bits), term_bits)


def fit_latent_space(
    texts_df: DataFrame,
    idf: np.ndarray | None = None,
    rank: int = RANK,
    ridge: float = 0.0,
    seed: int = 0,
    term_bits: int = TERM_BITS,
) -> LatentSpace:
    """Fit an LSA model to the passages of ``(text, weight)`` rows, computing ``idf`` if omitted.

    Passage vectors are normalised, then scaled so each text's squared norms sum to its weight.
    Components with less weight than ``ridge`` are damped instead of amplified.

    Texts are read and tokenised once. The IDF and multiplication passes read terms from a
    checkpoint, which uses two bytes per word by default. If ``idf`` is provided, its length
    determines ``term_bits``.
    """
    term_bits = term_bits if idf is None else len(idf).bit_length() - 1
    encoded_df = _coalesce_by_size(
        checkpoint(_encode_terms(texts_df.select("text", "weight"), term_bits))
    )
    idf = _compute_idf(encoded_df, term_bits) if idf is None else idf

    def sum_products(
        basis: np.ndarray, accumulate: Callable[..., None], *shape: int
    ) -> np.ndarray:
        with lent(
            texts_df.sparkSession, matrix_to_strips(idf[:, None] * basis)
        ) as broadcast_basis:

            def multiply_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
                passages = Passages(_EncodedTexts(batch["text"], term_bits), term_bits)
                weights = batch["weight"].to_numpy()[passages.text]
                weights = weights / np.bincount(passages.text)[passages.text]
                scales = (weights / passages.squared_lengths(idf)).astype(np.float32)
                accumulate(total, passages, broadcast_basis.value, scales[:, None])

            return aggregate_array(
                encoded_df, multiply_batch, shape, np.float32, _BYTES_PER_RUN
            )

    width = min(rank + _OVERSAMPLING, len(idf))
    basis = np.random.default_rng(seed).standard_normal((len(idf), width), np.float32)
    for _ in range(_POWER_ITERATIONS):
        product = sum_products(
            basis,
            _accumulate_term_vectors,
            -(-width // STRIP_WIDTH),
            len(idf),
            STRIP_WIDTH,
        )
        basis = np.linalg.qr(idf[:, None] * strips_to_matrix(product, width)).Q
    eigvals, eigvecs = np.linalg.eigh(
        sum_products(basis, _accumulate_outer_products, width, width)
    )
    top_indices = np.flatnonzero(eigvals > 1e-5 * eigvals.max())[::-1][:rank]
    singular_values = np.sqrt(eigvals[top_indices])
    components = (
        basis @ eigvecs[:, top_indices] * singular_values / (singular_values**2 + ridge)
    )
    return LatentSpace(term_bits, idf, idf[:, None] * components, singular_values)


def _term_dtype(term_bits: int) -> np.dtype:
    return np.min_scalar_type(1 << term_bits)


def _words_to_terms(words: "Words | _Terms", term_bits: int) -> np.ndarray:
    return (words.hashes >> (64 - term_bits)).astype(_term_dtype(term_bits))


def _encode_terms(texts_df: DataFrame, term_bits: int) -> DataFrame:
    """Replace each ``text`` with its binary-encoded term IDs, read by :class:`_EncodedTexts`."""

    def encode_batch(texts: pa.Array) -> Iterator[tuple]:
        words = Words(texts)
        terms = _words_to_terms(words, term_bits)
        return (
            (terms[start:end].tobytes(),)
            for start, end in pairwise(words.bounds.tolist())
        )

    return annotate(texts_df, "text", "text binary", encode_batch)


class _EncodedTexts:
    """A ``Words``-like view of encoded texts, whose hashes retain only the term bits."""

    def __init__(self, texts: pa.Array, term_bits: int):
        encoded = texts.to_pylist()
        dtype = _term_dtype(term_bits)
        self.bounds = offsets([len(text) // dtype.itemsize for text in encoded])
        self.hashes = np.frombuffer(b"".join(encoded), dtype).astype(np.uint64) << (
            64 - term_bits
        )


def _coalesce_by_size(df: DataFrame) -> DataFrame:
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = min(
        size // _LEAST_TASK_BYTES + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.coalesce(parallelism * (size // (parallelism * _TASK_BYTES) + 1))


def _compute_idf(encoded_df: DataFrame, term_bits: int) -> np.ndarray:
    padding = 1 << term_bits

    def count_passages(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        terms = Passages(_EncodedTexts(batch["text"], term_bits), term_bits).terms
        totals[:padding] += np.bincount(terms.ravel(), minlength=padding)[:padding]
        totals[:padding] -= np.bincount(
            _find_repeated_terms(terms)[1], minlength=padding
        )[:padding]
        totals[padding] += len(terms)

    doc_freqs = aggregate_array(
        encoded_df.select("text"), count_passages, (padding + 1,), np.int64
    )
    idf = np.log((doc_freqs[padding] + 2) / (doc_freqs + 1)).astype(np.float32)
    idf[padding] = 0
    return idf


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length in place, leaving zero vectors unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors *= 1 / np.maximum(norms, np.finfo(np.float32).tiny)[:, None]
    return vectors


def _find_repeated_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find every occurrence of a term after its first in the same row.

    Return their flat indices into the row-sorted array, and their term IDs.
    """
    sorted_terms = np.sort(terms, axis=1).ravel()
    is_repeat = sorted_terms[1:] == sorted_terms[:-1]
    is_repeat[terms.shape[1] - 1 :: terms.shape[1]] = False
    positions = np.flatnonzero(is_repeat) + 1
    return positions, sorted_terms.take(positions)


def _accumulate_term_vectors(
    total: np.ndarray, passages: Passages, basis: np.ndarray, scales: np.ndarray
) -> None:
    """Sum the scaled passage vectors by stride, then accumulate them by term into ``total``."""
    for run, strides, left in passages.runs():
        by_stride, (by_term, term_rows) = RowSums(strides), build_transposed_sums(
            strides, total.shape[1]
        )
        # Adjacent strides from different texts do not form a passage, so their weight stays zero.
        weights = np.zeros((len(strides) - 1, STRIP_WIDTH), np.float32)
        weights[left] = scales[run]
        vectors = np.zeros((len(strides) + 2, STRIP_WIDTH), np.float32)
        for strip, term_sums in zip(basis, total):
            stride_sums = by_stride.of(strip)
            np.multiply(stride_sums[:-1] + stride_sums[1:], weights, out=vectors[1:-2])
            term_sums += by_term.of(vectors[:-1] + vectors[1:]).take(term_rows, axis=0)


def _accumulate_outer_products(
    total: np.ndarray, passages: Passages, basis: np.ndarray, scales: np.ndarray
) -> None:
    """Add the scaled outer product of each passage vector with itself to ``total``."""
    products = np.zeros_like(total)
    for chunk, vectors in passages.sums(basis, len(total)):
        vectors *= np.sqrt(scales[chunk])
        products += vectors.T @ vectors
    total += products
