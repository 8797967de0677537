"""Token counts per section or field, computed by tokenising each document once.

Tokenising sections separately gives counts that do not add up to what a model sees, because
tokens merge across section boundaries. Instead, the whole document is encoded, each token is mapped
to its character offsets, and those spans are interval-joined to the sections within the task, so
tokens are never shuffled. A token that crosses a boundary is allocated by one of these rules:

``first``         to the section containing its first character;
``majority``      to the section containing most of its characters (the earlier one on a tie);
``proportional``  to each section in proportion to the character overlap.

Under every rule, section counts sum to the document total. All counting functions return
``doc_id``, ``section_no`` (zero-based), ``section``, ``start`` and ``end`` (zero-based code point
offsets, end exclusive), ``n_tokens`` (a double under ``proportional``), ``n_crossing`` (tokens that
only partly overlap the section) and ``doc_tokens``. Text outside any section forms sections with a
null name. Null text is treated as empty and yields at least one section with zero tokens. Rows are
processed independently, so duplicate rows and null ids are preserved. Special token strings are
encoded as ordinary text.
"""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockweave.llm.batches import (
    limit_arrow_batch_size,
    share,
    split_batches,
    sanitize_text,
)
from lockweave.llm.text import offsets, segment_ids, segment_positions

ATTRIBUTION_RULES = ("first", "majority", "proportional")
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches the first line, then each subsequent line, including trailing blank lines.
PARAGRAPH_PATTERN = r"(?P<lead>\A\n*[^\n]+\n*)|(?P<paragraph>[^\n]+\n*)"

Span = tuple[str | None, int, int]


def section_token_counts(
    docs: DataFrame,
    pattern: str = PARAGRAPH_PATTERN,
    rule: str = "majority",
    vocabulary: str | None = None,
) -> DataFrame:
    """Count tokens per regex match in ``text``, naming each section after its last matched group.

    ``vocabulary`` is the path to a tiktoken rank file (default: the 50k file in ``TOKENIZER_DIR``).
    """
    section_regex = re.compile(pattern)

    def find_spans(row: dict) -> Iterator[Span]:
        matches = section_regex.finditer(row["text"])
        return ((match.lastgroup or "section", *match.span()) for match in matches)

    return _count_tokens_by_section(
        docs.select("doc_id", sanitize_text("text")), find_spans, rule, vocabulary
    )


def span_token_counts(
    docs: DataFrame,
    spans: Column,
    rule: str = "majority",
    vocabulary: str | None = None,
) -> DataFrame:
    """Count tokens for an array of ``(name, start, end)`` spans of ``text``.

    Spans are clipped to the text, and overlapping characters belong to the span that starts
    first. Null spans and spans with a null bound are ignored.
    """

    def get_sorted_spans(row: dict) -> list[Span]:
        row_spans = (tuple(span.values()) for span in row["spans"] or () if span)
        return sorted(
            (span for span in row_spans if None not in span[1:]),
            key=lambda span: span[1:],
        )

    spans_col = spans.cast("array<struct<name: string, start: long, end: long>>").alias(
        "spans"
    )
    return _count_tokens_by_section(
        docs.select("doc_id", sanitize_text("text"), spans_col),
        get_sorted_spans,
        rule,
        vocabulary,
    )


def field_token_counts(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
    vocabulary: str | None = None,
) -> DataFrame:
    """Count tokens per field after concatenating the ``fields`` columns with ``separator``."""
    values = [sanitize_text(name) for name in fields]
    spans = []
    start = F.lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value)
        spans.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs = records.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*spans).alias("spans"),
    )
    return span_token_counts(docs, F.col("spans"), rule, vocabulary)


def read_ranks(vocabulary: str | None = None) -> dict[bytes, int]:
    """Read BPE merge ranks from a tiktoken file, which only needs to exist on the driver."""
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    entries = (line.split() for line in path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _OffsetEncoder:
    """Tokeniser that maps each token to its character offsets."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks, self._by_piece = ranks, None
        self._whole = self._encoding(SPLIT_PATTERN)
        self._chars_begun = np.zeros(max(ranks.values()) + 1, np.int64)
        self._begins_inside = np.zeros_like(self._chars_begun)
        ids = list(ranks.values())
        continuation_bytes = bytes(range(0x80, 0xC0))
        self._chars_begun[ids] = [
            len(token.translate(None, continuation_bytes)) for token in ranks
        ]
        self._begins_inside[ids] = [b"\x80" <= token < b"\xc0" for token in ranks]

    def spans(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end offsets in the concatenated texts, and token counts per text.

        If a multi-byte character is split across tokens, each of their spans includes it.
        """
        encoded = [self._encode(text) for text in texts]
        tokens = np.concatenate(encoded)
        char_offsets = offsets(self._chars_begun[tokens])
        starts = char_offsets[:-1] - self._begins_inside[tokens]
        return starts, char_offsets[1:], np.array([len(ids) for ids in encoded])

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._whole.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million characters.
            self._by_piece = self._by_piece or self._encoding(r"(?s).+")
            pieces = map(
                self._by_piece.encode_ordinary, regex.findall(SPLIT_PATTERN, text)
            )
            return np.array([token for piece in pieces for token in piece], np.uint32)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _count_tokens_by_section(
    docs: DataFrame,
    get_spans: Callable[[dict], Iterable[Span]],
    rule: str,
    vocabulary: str | None,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    ranks = share(docs.sparkSession, read_ranks(vocabulary))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _OffsetEncoder(ranks.value)
        for batch in split_batches(batches):
            rows = batch.to_pylist()
            starts, ends, doc_totals = encoder.spans(row["text"] for row in rows)
            doc_spans = [
                _normalise_spans(get_spans(row), len(row["text"])) for row in rows
            ]
            section_counts = [len(spans) for spans in doc_spans]
            names, span_starts, span_ends = zip(
                *(span for spans in doc_spans for span in spans)
            )
            doc_idx = segment_ids(section_counts)
            bounds = offsets(np.subtract(span_ends, span_starts))
            n_tokens, n_crossing = _allocate_tokens(starts, ends, bounds, rule)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "section_no": segment_positions(section_counts),
                    "section": pa.array(names, pa.string()),
                    "start": list(span_starts),
                    "end": list(span_ends),
                    "n_tokens": n_tokens,
                    "n_crossing": n_crossing,
                    "doc_tokens": doc_totals[doc_idx],
                }
            )

    return limit_arrow_batch_size(docs).mapInArrow(
        count_tokens,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, section_no long, section string, "
        f"start long, end long, n_tokens {'double' if rule == 'proportional' else 'long'}, "
        "n_crossing long, doc_tokens long",
    )


def _normalise_spans(spans: Iterable[Span], length: int) -> list[Span]:
    """Clip sorted spans and fill the gaps so that they cover the text without overlapping."""
    normalised, cursor = [], 0
    for name, start, end in spans:
        start = min(max(start, cursor), length)
        if start > cursor:
            normalised.append((None, cursor, start))
        cursor = min(max(end, start), length)
        normalised.append((name, start, cursor))
    if cursor < length or not normalised:
        normalised.append((None, cursor, length))
    return normalised


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return allocated and boundary-crossing token counts per section delimited by ``bounds``."""
    n_sections = len(bounds) - 1
    assigned = np.searchsorted(bounds, starts, "right") - 1
    is_crossing = ends > bounds[assigned + 1]
    n_contained = np.bincount(assigned[~is_crossing], minlength=n_sections)

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    assigned = assigned[is_crossing]
    n_spanned = np.searchsorted(bounds, ends, "left") - assigned
    token_idx = segment_ids(n_spanned)
    section_idx = assigned[token_idx] + segment_positions(n_spanned)
    overlap_start = np.maximum(starts[token_idx], bounds[section_idx])
    overlap = np.minimum(ends[token_idx], bounds[section_idx + 1]) - overlap_start
    n_crossing = np.bincount(section_idx[overlap > 0], minlength=n_sections)
    if rule == "proportional":
        fractions = np.bincount(
            section_idx, overlap / (ends - starts)[token_idx], n_sections
        )
        return n_contained + fractions.astype(float), n_crossing
    if rule == "majority":
        assigned = section_idx[
            np.lexsort((-overlap, token_idx))[offsets(n_spanned)[:-1]]
        ]
    return n_contained + np.bincount(assigned, minlength=n_sections), n_crossing
