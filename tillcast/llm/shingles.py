"""Hashed words and shingles of texts, for operators that compare texts in numpy batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x5851F42D4C957F2D
_CHUNK = 1 << 18  # bytes hashed at a time

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random number for each byte; A-Z share those of a-z.
_BYTE = np.random.default_rng(7).integers(1, 2**63, size=256, dtype=np.int64).astype(np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds besides its input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _FOLD
    return values ^ (values >> np.uint64(29))


class WordHasher:
    """64-bit hashes of the words of many texts at once, straight from an Arrow column.

    A-Z count as lower-case; words are separated by the bytes of ``blank``, ASCII white space by
    default. A word's hash is a polynomial of its bytes, taken as the difference of two running
    totals."""

    def __init__(self, blank: np.ndarray = WHITE_SPACE) -> None:
        self.blank = blank
        self._grow(_CHUNK)

    def _grow(self, size: int) -> None:
        self.powers = _powers(_BASE, size)
        self.inverses = _powers(pow(_BASE, -1, 2**64), size)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and where the words of each text begin (one more at the end)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        if not len(texts) or data is None:
            return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        signs = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        blank = np.ones(len(signs) + 2, dtype=bool)
        blank[1:-1] = self.blank[signs]
        inside = ~blank[1:-1]
        before, after = blank[:-2].copy(), blank[2:].copy()
        before[offsets[offsets < len(signs)]] = True
        after[offsets[offsets > 0] - 1] = True
        starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
        hashes = np.empty(len(starts), dtype=np.uint64)
        first = 0
        while first < len(starts):
            low = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, low + _CHUNK, "right")))
            size = int(ends[last - 1] - low)
            if size > len(self.powers):
                self._grow(size)
            totals = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE[signs[low : low + size]] * self.powers[:size], out=totals[1:])
            begin, end = starts[first:last] - low, ends[first:last] - low
            hashes[first:last] = (totals[end] - totals[begin]) * self.inverses[begin] + (end - begin).astype(np.uint64)
            first = last
        return mixed(hashes), np.searchsorted(starts, offsets)

    def of(self, text: str | None) -> np.ndarray:
        return self(pa.array([text], pa.string()))[0]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, in text order.

    A shorter text is one shingle as a whole; a text without words has none."""
    span = min(size, len(words))
    if span == 0:
        return np.empty(0, dtype=np.uint64)
    count = len(words) - span + 1
    total = np.full(count, span, dtype=np.uint64)
    for k in range(span):
        total = total * _MIX + words[k : k + count]
    return mixed(total)
