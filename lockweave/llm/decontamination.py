"""Detect exact and paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document passage is embedded in a latent space and compared with the benchmark passages by
cosine similarity, inside the task that reads it. The same task also runs an exact phrase lookup,
since surrounding text can dilute the similarity of a short quote. Each candidate is then verified
by its longest common subsequence (LCS) with the item. The corpus is scanned once to fit the IDF and
latent space, and once per benchmark block, so no process ever holds more than one block.
"""

import math
import pickle
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.llm.batches import annotate, lent, share, sanitize_text
from lockweave.llm.latent import (
    RANK,
    STRIDE,
    TERM_BITS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from lockweave.llm.phrases import PhraseIndex
from lockweave.llm.text import Words
from lockweave.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_path,
    spill_to_parquet,
    union_all,
)
from lockweave.plans.joins import splittable_join

BLOCK_BYTES = 4 << 20
LEAK_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, overlap: double, cosine: double, "
    "has_answer: boolean>>"
)

# Total weight of the corpus in the SVD, relative to a benchmark weight of 1.
_CORPUS_WEIGHT = 0.25
# Components below this fraction of one item's weight carry no signal about the benchmark.
_RIDGE = 0.25
_ITEM_BYTES_PER_TASK = 2 << 20
_BENCHMARK_PASSAGES_AT_ONCE = 4096
# Embedding scans the coordinates of every term, so use large batches to amortize the cost.
_SEARCH_BYTES = 2 << 20
# Parquet is read in batches of thousands of rows, so store each index in small chunks.
_PIECE_BYTES = 8 << 10


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a document span to a benchmark item.

    A passage is a candidate if its similarity to an item passage reaches ``min_cosine``. The
    threshold is lowered when simulated edits of the item show that a paraphrase would miss it, and
    is ignored where an exact quote of a whole item or passage begins.

    A span around a candidate, at most twice the item's length, is a copy if it contains
    ``copy_overlap`` of the item's words in order. It is a paraphrase if it contains
    ``paraphrase_overlap`` of them in order and the answer is also present. For items without an
    answer, ``key_word_share`` of the rarer half of their words is required instead. Items with
    fewer than ``short_item_words`` words must match exactly.

    Regardless of item length, ``excerpt_words`` words matched in order also count as a leak if they
    are close together in both the item and the document.
    """

    min_cosine: float = 0.7
    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.45
    key_word_share: float = 0.6
    short_item_words: int = 8
    excerpt_words: int = 4 * STRIDE


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    criteria: MatchCriteria = MatchCriteria(),
    rank: int = RANK,
    term_bits: int = TERM_BITS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each benchmark item found in a document.

    ``docs`` needs ``doc_id`` and ``text``. ``benchmark`` needs ``item_id``, ``text`` and the column
    named by ``answer``, if given. Each leak contains the item ID, the character offsets ``start``
    and ``end`` (exclusive), the fraction of item words matched in order (``overlap``), the
    candidate's ``cosine`` similarity and a ``has_answer`` flag.

    The IDF and latent space are fitted on all passages of both tables, and every document is
    searched. A benchmark of at most ``block_bytes`` is broadcast, so the search needs no shuffle.
    A larger one is searched block by block with identical results, and the leaks are joined back
    to the documents.

    Returns one row per input row. Null texts and texts without words never match on either side.
    Items are deduplicated, and ties resolve to the earliest match.
    """
    corpus = docs.select("doc_id", sanitize_text("text"))
    answer_col = sanitize_text(answer or F.lit("")).alias("answer")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text"), answer_col
    )
    items = checkpoint_with_metrics(items.distinct())
    ridge = _RIDGE / max(items.rows, 1)
    space = fit_latent_space(
        _build_weighted_corpus(items, corpus),
        rank=rank,
        ridge=ridge,
        term_bits=term_bits,
    )

    spark = docs.sparkSession
    n_blocks = math.ceil(items.size_bytes / block_bytes)
    if not n_blocks:
        return docs.withColumn("leaks", F.array().cast(LEAK_SCHEMA))
    space_bc = share(spark, space)
    indexes = _build_block_indexes(items.frame, n_blocks, space_bc, criteria)
    if n_blocks == 1:
        return _search_block(docs, space_bc, share(spark, _SerializedIndex(indexes)))
    indexes = spill_to_parquet(
        indexes, spark, new_scratch_path(spark, "benchmark-index")
    )
    match_dfs = []
    for (block,) in indexes.select("block").distinct().collect():
        with lent(
            spark, _SerializedIndex(indexes.filter(F.col("block") == block))
        ) as index_bc:
            matches_df = _search_block(corpus, space_bc, index_bc).select(
                _digest(), F.explode_outer("leaks")
            )
            match_dfs.append(
                checkpoint(matches_df.toDF("digest", "leak").dropna().distinct())
            )
    return _join_leaks(docs, union_all(match_dfs))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows without leaks, unchanged. ``options`` are passed to :func:`find_leaks`."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return (
        find_leaks(wrapped_df, benchmark, **options)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def lcs_positions(item: Sequence[int], words: Sequence[int]) -> list[int]:
    """Return the positions in ``words`` where the longest common subsequence with ``item`` grows.

    Uses a bit-parallel algorithm with one bit per item word (Crochemore et al., 2001).
    """
    return _lcs_positions_from_masks(_match_bitmasks(item, words), len(item))


def _match_bitmasks(item: Sequence[int], words: Sequence[int]) -> list[int]:
    """Return a bitmask for each word in ``words``, marking its positions in ``item``."""
    masks = dict.fromkeys(item, 0)
    for pos, word in enumerate(item):
        masks[word] |= 1 << pos
    return [masks.get(word, 0) for word in words]


def _lcs_positions_from_masks(masks: list[int], size: int) -> list[int]:
    """Compute :func:`lcs_positions` from precomputed bitmasks for an item of ``size`` words."""
    positions, carry = [], 1 << size
    unmatched = carry - 1
    for pos, mask in enumerate(masks):
        if mask and (matched := unmatched & mask):
            unmatched = (unmatched + matched) | (unmatched - matched)
            if unmatched >= carry:
                unmatched -= carry
                positions.append(pos)
    return positions


def _build_block_indexes(
    items: DataFrame, n_blocks: int, space_bc: Broadcast, criteria: MatchCriteria
) -> DataFrame:
    """Build and pickle each block's index in a task, returning ``(block, start, piece)`` rows."""

    def build_index(block_items: pa.Table) -> pa.Table:
        serialized = cloudpickle.dumps(
            _ItemIndex(block_items, space_bc.value, criteria)
        )
        offsets = range(0, len(serialized), _PIECE_BYTES)
        chunks = [serialized[offset : offset + _PIECE_BYTES] for offset in offsets]
        block_ids = pa.repeat(block_items["block"][0], len(chunks))
        return pa.table({"block": block_ids, "start": list(offsets), "piece": chunks})

    return (
        items.withColumn("block", F.pmod(F.xxhash64(*items.columns), n_blocks))
        .repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(build_index, "block long, start long, piece binary")
    )


class _SerializedIndex:
    """One block's pickled index, which deserializes to the index when its broadcast is read."""

    def __init__(self, chunks_df: DataFrame):
        rows = sorted(chunks_df.select("start", "piece").collect())
        self._bytes = b"".join(row.piece for row in rows)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._bytes,)


def _search_block(
    docs: DataFrame, space_bc: Broadcast, index_bc: Broadcast
) -> DataFrame:
    """Add a ``leaks`` column with the matches for one block of benchmark items."""

    def process_batch(texts: pa.Array) -> Iterator[tuple]:
        words = Words(texts)
        leaks = [[] for _ in range(len(texts))]
        passages = Passages(words, space_bc.value.term_bits)
        candidates = defaultdict(dict)
        exact_matches = index_bc.value.quotes(words, passages)
        for chunk, vectors in space_bc.value.embed_in_parts(passages):
            rows = passages.text[chunk].tolist()
            starts = passages.start[chunk].tolist()
            low, high = np.searchsorted(exact_matches[0], (chunk.start, chunk.stop))
            chunk_matches = (
                exact_matches[0][low:high] - chunk.start,
                exact_matches[1][low:high],
            )
            for passage_idx, item_idx, item_start, cosine in index_bc.value.search(
                vectors, *chunk_matches
            ):
                candidates[rows[passage_idx], item_idx][
                    starts[passage_idx], item_start
                ] = cosine
        for (row, item_idx), scores in candidates.items():
            leaks[row].extend(index_bc.value.verify(words, row, item_idx, scores))
        return ((doc_leaks,) for doc_leaks in leaks)

    annotated_df = annotate(
        docs, "text", f"leaks {LEAK_SCHEMA}", process_batch, _SEARCH_BYTES
    )
    return annotated_df.withColumn("leaks", _sort_leaks_by_position(F.col("leaks")))


def _join_leaks(docs: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Add ``leaks`` from ``(digest, leak)`` rows, joining on the text hash since IDs may repeat."""
    temp_col = f"_{uuid.uuid4().hex}"
    grouped = checkpoint_with_metrics(
        matches_df.groupBy("digest").agg(
            _sort_leaks_by_position(F.collect_list("leak")).alias(temp_col)
        )
    )
    keyed_df = docs.select(F.struct("*").alias("row"), _digest())
    can_broadcast = grouped.fits_broadcast()
    return (
        splittable_join(
            keyed_df, grouped.frame, ["digest"], "left", right_fits=can_broadcast
        )
        .select("row.*", temp_col)
        .withColumn("leaks", F.coalesce(temp_col, F.array().cast(LEAK_SCHEMA)))
        .drop(temp_col)
    )


def _digest() -> Column:
    return F.unhex(F.sha2(sanitize_text("text"), 256)).alias("digest")


def _sort_leaks_by_position(leaks: Column) -> Column:
    keyed_leaks = F.transform(
        leaks, lambda leak: F.struct(leak["start"], leak.alias("leak"))
    )
    return F.sort_array(keyed_leaks)["leak"]


def _build_weighted_corpus(items: MeasuredFrame, corpus: DataFrame) -> DataFrame:
    """Build the SVD input, weighted so that the corpus does not dominate a small benchmark."""
    benchmark = items.frame.select(
        "text", F.lit(1 / max(items.rows, 1)).alias("weight")
    )
    benchmark = benchmark.repartition(items.size_bytes // _ITEM_BYTES_PER_TASK + 1)
    return benchmark.union(
        corpus.select("text", F.lit(_CORPUS_WEIGHT / max(corpus.count(), 1)))
    )


# Cosine similarities, keyed by the starting word offsets of the document and item passages.
_CandidateScores = dict[tuple[int, int], float]


class _Leak(NamedTuple):
    item_id: int | None
    start: int
    end: int
    overlap: float
    cosine: float
    has_answer: bool


class _ItemIndex:
    """Search index over the words, answers and passage embeddings of one benchmark block."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: MatchCriteria):
        self._ids = items["item_id"].to_pylist()
        self._criteria = criteria
        self._words = Words(items["text"])
        self._answers = Words(items["answer"])
        words_per_item = map(self._words.of, range(len(self._ids)))
        self._key_words = [
            _select_rare_words(words, space.rarity(words)) for words in words_per_item
        ]
        passages = Passages(self._words, space.term_bits)
        self._items = passages.text
        self._vectors = space.embed(passages.terms)
        self._places = passages.start
        allows_edits = (
            np.diff(self._words.bounds)[passages.text] >= criteria.short_item_words
        )
        edit_fraction = allows_edits * (1 - criteria.paraphrase_overlap)
        edited_cosines = space.cosine_after_edits(passages.terms, edit_fraction)
        self._needed = np.minimum(criteria.min_cosine, edited_cosines, dtype=np.float32)
        offsets = self._words.bounds[passages.text] + passages.start
        lengths = np.minimum(
            self._words.bounds[passages.text + 1] - offsets, 2 * STRIDE
        )
        self._phrases = PhraseIndex(self._words.hashes, offsets, lengths)

    def quotes(self, words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return exact matches as parallel arrays of document and item passage indices.

        Matches are sorted by the document passage in which they begin.
        """
        pairs = [np.empty((2, 0), np.intp)]
        for rows, offsets, item_passages in self._phrases.find(words):
            pairs.append(np.vstack((passages.holding(rows, offsets), item_passages)))
        doc_passages, item_passages = np.hstack(pairs)
        order = np.argsort(doc_passages)
        return doc_passages[order], item_passages[order]

    def search(
        self,
        vectors: np.ndarray,
        exact_doc_passages: np.ndarray,
        exact_item_passages: np.ndarray,
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(vector index, item index, word offset, cosine)`` per candidate item passage.

        A passage is a candidate if it meets its similarity threshold or matches exactly.
        """
        for start in range(0, len(self._items), _BENCHMARK_PASSAGES_AT_ONCE):
            batch = slice(start, start + _BENCHMARK_PASSAGES_AT_ONCE)
            cosines = vectors @ self._vectors[batch].T
            is_candidate = cosines >= self._needed[batch]
            in_batch = (exact_item_passages >= start) & (
                exact_item_passages < batch.stop
            )
            is_candidate[
                exact_doc_passages[in_batch], exact_item_passages[in_batch] - start
            ] = True
            rows, columns = np.divmod(np.flatnonzero(is_candidate), cosines.shape[1])
            candidates = rows, self._items[batch][columns], self._places[batch][columns]
            yield from zip(
                *(array.tolist() for array in (*candidates, cosines[rows, columns]))
            )

    def verify(
        self, words: Words, row: int, item_idx: int, scores: _CandidateScores
    ) -> list[_Leak]:
        """Check the spans around the candidates and return the best accepted match, if any."""
        item_words = self._words.of(item_idx).tolist()
        doc_words = words.of(row)
        criteria = self._criteria
        size, accepted = len(item_words), []

        def evaluate_match(
            first: int, last: int, n_matched: int, cosine: float, threshold: float
        ) -> None:
            has_answer = self._answered(item_idx, doc_words, first, last)
            if has_answer or n_matched >= threshold:
                metrics = n_matched / size, min(cosine, 1.0), has_answer
                accepted.append(
                    _Leak(self._ids[item_idx], *words.span(row, first, last), *metrics)
                )

        min_matched = max(1, math.ceil(criteria.paraphrase_overlap * size))
        max_span = 2 * size
        if size < criteria.short_item_words:
            min_matched = max_span = size
        # Bucket candidates by item length so that nearby ones are checked together.
        regions = {
            offsets[0] - offsets[0] % size: scores[offsets]
            for offsets in sorted(scores, key=scores.get)
        }
        for start, cosine in regions.items():
            for match in _find_alignments_near(
                item_words, doc_words, start, min_matched, max_span
            ):
                evaluate_match(*match, cosine, criteria.copy_overlap * size)
        has_copy = any(leak.overlap >= criteria.copy_overlap for leak in accepted)
        if not has_copy and criteria.excerpt_words < criteria.copy_overlap * size:
            for excerpt in _find_excerpts(
                item_words, doc_words, scores, criteria.excerpt_words
            ):
                evaluate_match(*excerpt, criteria.excerpt_words)
        accepted.sort(
            key=lambda leak: (-leak.overlap, leak.end, -leak.start, -leak.cosine)
        )
        return accepted[:1]

    def _answered(
        self, item_idx: int, doc_words: np.ndarray, first: int, last: int
    ) -> bool:
        """Check in and near a match for the item's answer, or enough keywords if it has none."""
        item_words = self._words.of(item_idx)
        answer = self._answers.of(item_idx).tolist()
        margin = len(item_words) + len(answer)
        context = doc_words[max(0, first - margin) : last + 1 + margin].tolist()
        if answer:
            return any(
                context[i : i + len(answer)] == answer for i in range(len(context))
            )
        keywords = set(self._key_words[item_idx].tolist())
        return len(
            keywords.intersection(context)
        ) >= self._criteria.key_word_share * len(keywords)


def _select_rare_words(words: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return words[rarity >= np.median(rarity)] if len(words) else words


def _find_excerpts(
    item: list[int], doc_words: np.ndarray, scores: _CandidateScores, min_matched: int
) -> Iterator[tuple[int, int, int, float]]:
    """Yield ``(first, last, n_matched, cosine)`` for spans copying at least ``min_matched`` words.

    The item is compared in chunks, since any two long texts share that many scattered words.
    Chunks overlap by ``min_matched`` words, so every run of that length fits within one chunk.
    """
    chunk_size = min_matched + STRIDE
    regions = {
        (doc_start - doc_start % chunk_size, chunk_start): scores[doc_start, item_start]
        for doc_start, item_start in sorted(scores, key=scores.get)
        for chunk_start in range(item_start, max(item_start - min_matched, -1), -STRIDE)
    }
    matches = []
    for (doc_start, chunk_start), cosine in regions.items():
        alignments = _find_alignments_near(
            item[chunk_start : chunk_start + chunk_size],
            doc_words,
            doc_start,
            min_matched,
            2 * chunk_size,
        )
        matches += [(first, last, chunk_start, cosine) for first, last, _ in alignments]
    overlap_groups, end = [], -1
    for match in sorted(matches):
        if match[0] > end:
            overlap_groups.append([])
        overlap_groups[-1].append(match)
        end = max(end, match[1])
    for group in overlap_groups:
        starts, ends, chunk_starts, cosines = zip(*group)
        first, last, item_span = (
            min(starts),
            max(ends),
            item[min(chunk_starts) : max(chunk_starts) + chunk_size],
        )
        n_matched = len(lcs_positions(item_span, doc_words[first : last + 1].tolist()))
        yield first, last, n_matched, max(cosines)


def _find_alignments_near(
    item: list[int], doc_words: np.ndarray, start: int, min_matched: int, longest: int
) -> Iterator[tuple[int, int, int]]:
    """Yield alignments near the passages that begin within one item length after ``start``."""
    offset = max(0, start - len(item))
    context = doc_words[offset : start + 2 * (STRIDE + len(item))].tolist()
    vocabulary = set(context)
    if sum(word in vocabulary for word in item) >= min_matched:
        for first, last, n_matched in _find_alignments(
            item, context, min_matched, longest
        ):
            yield offset + first, offset + last, n_matched


def _find_alignments(
    item: list[int], words: list[int], min_matched: int, longest: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(first, last, n_matched)`` for spans of at most ``longest`` words.

    Each span matches at least ``min_matched`` of the item's words in order.
    """
    forward_masks = _match_bitmasks(item, words)
    size = len(item)
    if len(_lcs_positions_from_masks(forward_masks, size)) < min_matched:
        return
    reverse_masks = _match_bitmasks(item[::-1], words)
    for start in range(0, len(words) - min_matched + 1, max(1, (longest - size) // 2)):
        positions = _lcs_positions_from_masks(
            forward_masks[start : start + longest], size
        )
        if len(positions) >= min_matched:
            last = start + positions[-1]
            reverse_positions = _lcs_positions_from_masks(
                reverse_masks[start : last + 1][::-1], size
            )
            yield last - reverse_positions[-1], last, len(positions)
