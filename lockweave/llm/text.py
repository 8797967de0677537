"""Vectorised NumPy text processing over batches concatenated into a single character array."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_POWERS_PER_RUN = 8192


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND)
    return values ^ (values >> 31)


def chained(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with one more value. Only the high bits of the result are well mixed."""
    return (hashes + values) * np.uint64(_GOLDEN)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element in concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    starts = offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


class Characters:
    """Concatenated lowercase, newline-terminated texts; text ``i`` starts at ``bounds[i]``.

    Lowercasing maps code points one-to-one, so offsets are also valid in the original texts.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).to_pylist()
        self.joined = "\n".join([*lowercased, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.bounds = offsets([len(text) + 1 for text in lowercased])
        self._beyond_ascii = np.flatnonzero(
            np.bincount(self.codes[self.codes > 127])
        ).tolist()

    def in_categories(self, categories: str) -> np.ndarray:
        """Return a mask of characters in these major Unicode categories, e.g. ``L`` for letters."""
        code_points = [*range(128), *self._beyond_ascii]
        lookup = np.zeros(code_points[-1] + 1, bool)
        lookup[code_points] = [
            unicodedata.category(chr(code))[0] in categories for code in code_points
        ]
        return lookup.take(self.codes)


class Words:
    """Word tokens (runs of letters, marks and digits), stored as 64-bit hashes and character spans.

    Text ``i`` has the word indices from ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
    """

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        edges = np.flatnonzero(np.diff(characters.in_categories("LMN"), prepend=False))
        self._starts = edges[::2]
        self._ends = edges[1::2]
        self._origins = characters.bounds
        self.bounds = np.searchsorted(self._starts, characters.bounds)
        self.hashes = _span_hashes(characters.codes, self._starts, self._ends)

    def of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def span(self, text_idx: int, first: int, last: int) -> tuple[int, int]:
        """Return the character span of a text's words ``first`` through ``last``, inclusive."""
        base = self.bounds[text_idx]
        origin = self._origins[text_idx]
        return int(self._starts[base + first] - origin), int(
            self._ends[base + last] - origin
        )


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial span hashes from prefix sums, rescaled to be position-independent."""
    prefix_sums = _hash_powers(len(codes) + 1)
    inverse_powers = prefix_sums.take(len(codes) - starts) * np.uint64(
        pow(_GOLDEN, -len(codes), 1 << 64)
    )
    prefix_sums[1:] *= codes.view(np.uint64)
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix_hash64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)


def _hash_powers(count: int) -> np.ndarray:
    """Compute the hash multiplier's powers 0 to ``count - 1`` as an outer product of two tables."""
    low = np.full(min(count, _POWERS_PER_RUN), _GOLDEN, np.uint64)
    high = np.full(-(-count // len(low)), pow(_GOLDEN, len(low), 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return np.multiply.outer(np.cumprod(high), np.cumprod(low)).ravel()[:count]
