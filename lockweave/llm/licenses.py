"""Licence scanning with a positional index of rare words, using only built-in Spark functions.

1. Weight each template's words by their inverse document frequency in the corpus.
2. Index the template's rarest words, and the rarest word of each key phrase, with their offsets.
3. Look up each document's rare words. Every posting implies a start position for its template, and
   postings whose start positions agree to within a few edited words form an alignment.
4. Accept an alignment as a match if it contains all of the template's key phrases verbatim.

Only the hits from step 3 are shuffled, keyed by document. Words are runs of digits, letters and
non-ASCII characters, compared in lower case.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockweave.llm.license_templates import BASE_PHRASES, NOTICES

WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
RARE_WORDS = 8
MAX_DRIFT = 3
# Minimum IDF for indexing a non-anchor word, as a fraction of the template's highest IDF.
_RARITY_THRESHOLD = 0.5
_FILE_COLUMNS = ["doc_id", "digest", "n_words"]
_POSTINGS_TYPE = (
    "array<struct<word: string, template: int, offset: int, share: double, phrase: string, "
    "before: int, length: int, key: int, keys: int, label: string, base: boolean>>"
)


@dataclass(frozen=True)
class _Template:
    label: str
    base: bool
    words: list[str]
    phrases: list[range]

    @classmethod
    def parse(cls, label: str, text: str, base: bool) -> "_Template":
        words, phrases = [], []
        for index, part in enumerate(re.split(r"[\[\]]", text.lower())):
            tokens = re.findall(WORD_PATTERN, part)
            if index % 2 and tokens:
                phrases.append(range(len(words), len(words) + len(tokens)))
            words += tokens
        if not phrases:
            raise ValueError(f"the template for {label} marks no [key phrase]")
        return cls(label, base, words, phrases)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    base_phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
    max_rare_words: int = RARE_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for each ``(doc_id, text)`` row.

    Each match contains ``word`` (the zero-based position of its first key phrase), ``label``,
    ``base`` (whether it is a base phrase) and ``score`` (the IDF-weighted fraction of the
    template's rare words that are aligned). Matches are sorted by those fields. Null texts are
    treated as empty and have no matches. Duplicate rows and null IDs are preserved.
    """
    templates = [_Template.parse(*entry, base=True) for entry in base_phrases]
    templates += [_Template.parse(*entry, base=False) for entry in notices]
    text = F.coalesce("text", F.lit(""))
    # The Kelvin sign is the only non-ASCII character that lowercases to ASCII.
    lowercased = F.lower(
        F.replace(text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}"))
    )
    tokenised = docs.select(
        "doc_id",
        F.xxhash64(text).alias("digest"),
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    postings = list(
        _build_postings(templates, _compute_idf(tokenised, templates), max_rare_words)
    )
    return _match_templates(_join_postings(tokenised, postings), max_drift)


def _compute_idf(docs: DataFrame, templates: Sequence[_Template]) -> dict[str, float]:
    """Compute the IDF of each template word over all documents and templates.

    The empty string is a sentinel whose frequency is the total number of documents and templates.
    """
    doc_freqs = Counter(
        word for template in templates for word in {"", *template.words}
    )
    matched_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(list(doc_freqs)))
    )
    by_word = docs.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    ).groupBy("word")
    doc_freqs.update(dict(by_word.count().collect()))
    return {
        word: math.log(1 + doc_freqs[""] / count) for word, count in doc_freqs.items()
    }


def _build_postings(
    templates: Sequence[_Template], idf: dict[str, float], max_rare_words: int
) -> Iterator[dict]:
    """Yield the postings of the positional index.

    The rarest word of each key phrase is its anchor. An anchor's posting holds the phrase to verify
    and, in ``key``, the phrase's index within the template.
    """
    for template_id, template in enumerate(templates):
        weights = [idf[word] for word in template.words]
        anchors = {
            max(phrase, key=weights.__getitem__): phrase for phrase in template.phrases
        }
        rare_offsets = sorted(range(len(weights)), key=lambda offset: -weights[offset])[
            :max_rare_words
        ]
        indexed_offsets = {
            i for i in rare_offsets if weights[i] >= _RARITY_THRESHOLD * max(weights)
        } | set(anchors)
        for offset in sorted(indexed_offsets):
            phrase = anchors.get(offset, range(offset, offset + 1))
            yield {
                "word": template.words[offset],
                "template": template_id,
                "offset": offset,
                "share": weights[offset] / sum(weights[i] for i in indexed_offsets),
                "phrase": " ".join(template.words[phrase.start : phrase.stop]),
                "before": offset - phrase.start,
                "length": len(phrase),
                "key": template.phrases.index(phrase) if offset in anchors else -1,
                "keys": len(anchors),
                "label": template.label,
                "base": template.base,
            }


def _join_postings(docs: DataFrame, postings: Sequence[dict]) -> DataFrame:
    """Join each document's rare words to their postings.

    A document with no hits keeps a single row with null posting fields.
    """
    rare_words = sorted({posting["word"] for posting in postings})
    max_phrase_length = max(posting["length"] for posting in postings)

    def build_hit(position: Column) -> Column:
        context_start = F.greatest(position - max_phrase_length, F.lit(0))
        context = F.slice("words", context_start + 1, 2 * max_phrase_length).alias(
            "context"
        )
        word = F.col("words")[position].alias("word")
        return F.struct(
            word, position.alias("place"), context_start.alias("origin"), context
        )

    positions = F.array_compact(
        F.transform("words", lambda word, i: F.when(word.isin(rare_words), i))
    )
    hits = docs.select(
        "doc_id",
        "digest",
        F.size("words").cast("long").alias("n_words"),
        F.transform(positions, build_hit).alias("hits"),
    ).select(*_FILE_COLUMNS, F.inline_outer("hits"))

    # The index is safe to broadcast: it has a few rows per template regardless of corpus size.
    postings_array = F.from_json(F.lit(json.dumps(postings)), _POSTINGS_TYPE)
    index = F.broadcast(
        docs.sparkSession.range(1, numPartitions=1).select(F.inline(postings_array))
    )
    phrase_expr = "array_join(slice(context, greatest(place - before - origin, 0) + 1, length), ' ')"
    return hits.join(index, "word", "left").selectExpr(
        *_FILE_COLUMNS,
        "template",
        "place - offset AS alignment",
        "place - before AS word",
        "struct(offset, share) AS posting",
        f"if(key >= 0 AND place >= before AND {phrase_expr} = phrase, key, NULL) AS key",
        "keys",
        "label",
        "base",
    )


def _match_templates(hits: DataFrame, max_drift: int) -> DataFrame:
    """Collect matches where all key phrases align to within ``max_drift`` words of the first."""
    alignment_window = Window.partitionBy(*_FILE_COLUMNS, "template").orderBy(
        "alignment"
    )
    alignment_window = alignment_window.rangeBetween(-max_drift, max_drift)
    aligned = (
        hits.groupBy(*hits.columns)
        .agg(F.count("*").alias("copies"))
        .repartition(*_FILE_COLUMNS)
        .withColumns(
            {
                "verified": F.size(F.collect_set("key").over(alignment_window)),
                "postings": F.collect_set("posting").over(alignment_window),
            }
        )
    )
    score_expr = (
        "round(aggregate(postings, 0D, (total, posting) -> total + posting.share), 6)"
    )
    match_expr = f"if(key = 0 AND verified = keys, struct(word, label, base, {score_expr} AS score), NULL)"
    return (
        aligned.groupBy(*_FILE_COLUMNS)
        .agg(
            F.expr(f"sort_array(collect_list({match_expr})) AS matches"),
            F.expr("max(copies) copies"),
        )
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select("doc_id", "n_words", "matches")
    )
