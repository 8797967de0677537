"""Exact phrase matching over batches of texts using hashed word n-grams."""

from collections.abc import Iterator

import numpy as np

from lockweave.llm.text import Words, chained, segment_ids, segment_positions

_SLOTS_PER_WORD = 4


class PhraseIndex:
    """An index of phrases, each defined by a start offset and length in an array of word hashes.

    A prefix filter prunes most candidate positions after one or two words.
    """

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        hash_bits = max(16, (_SLOTS_PER_WORD * int(lengths.sum())).bit_length())
        self._begun = np.zeros(1 << hash_bits, bool)
        self._shift = 64 - hash_bits
        self._lengths = set(lengths.tolist())
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(max(self._lengths, default=0)):
            active = lengths > offset
            keys[active] = chained(keys[active], hashes[starts[active] + offset])
            self._begun[keys[active] >> self._shift] = True
        self._phrases = np.argsort(keys)
        self._keys = keys[self._phrases]

    def find(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text ids, start word offsets, phrase ids) for all matches, per phrase length."""
        starts = np.arange(len(words.hashes))
        keys = chained(np.uint64(0), words.hashes)
        for length in range(1, max(self._lengths, default=0) + 1):
            candidates = np.flatnonzero(self._begun[keys >> self._shift])
            if not len(candidates):
                return
            starts, keys = starts[candidates], keys[candidates]
            if length in self._lengths:
                low, high = (
                    np.searchsorted(self._keys, keys, side)
                    for side in ("left", "right")
                )
                text_ids = np.searchsorted(words.bounds, starts, "right") - 1
                counts = (high - low) * (starts + length <= words.bounds[text_ids + 1])
                hits = segment_ids(counts)
                offsets = starts[hits] - words.bounds[text_ids[hits]]
                yield text_ids[hits], offsets, self._phrases[
                    low[hits] + segment_positions(counts)
                ]
            keys = chained(keys, words.hashes.take(starts + length, mode="clip"))
