"""Range asymmetric numeral coding of token ids with one shared frequency table.

Tokens go to ``LANES`` interleaved coders. After every ``SEGMENT`` tokens stands a checkpoint: the
states from which the coders start and the place of their words. Segments therefore decode
independently, and numpy decodes all segments of many blocks side by side."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES, STEPS = 16, 256
SEGMENT = LANES * STEPS
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD, _SCALE = np.uint64(32), np.uint64(SCALE_BITS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a total of 2 ** SCALE_BITS, at least 1 for every token that occurs."""
    total, target = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        counts, total = np.eye(1, len(counts), dtype=np.int64)[0], 1
    scaled = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * target / total), 0).astype(np.int64)
    excess = int(scaled.sum()) - target
    for token in np.argsort(-scaled, kind="stable"):  # the most frequent tokens take up the rounding
        if excess <= 0:
            scaled[token] -= excess
            break
        taken = min(excess, int(scaled[token]) // 2)
        scaled[token] -= taken
        excess -= taken
    return scaled


@dataclass
class TokenCoder:
    """Encodes and decodes token ids under the frequencies of a table."""

    frequencies: np.ndarray

    def __post_init__(self) -> None:
        self.width = self.frequencies.astype(np.uint64)
        self.below = np.concatenate([[0], np.cumsum(self.width)[:-1]]).astype(np.uint64)
        self.padding = int(np.argmax(self.frequencies))

    def encode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(states, words per segment, words) of tokens that all have a frequency."""
        count = -(-len(tokens) // SEGMENT)
        padded = np.full(count * SEGMENT, self.padding, dtype=np.int64)
        padded[: len(tokens)] = tokens
        steps = padded.reshape(count, STEPS, LANES).transpose(1, 0, 2)
        states = np.full((count, LANES), _LOW, dtype=np.uint64)
        words = np.zeros((STEPS, count, LANES), dtype=np.uint32)
        sent = np.zeros((STEPS, count, LANES), dtype=bool)
        room = (_LOW >> _SCALE) << _WORD
        for step in range(STEPS - 1, -1, -1):
            width, below = self.width[steps[step]], self.below[steps[step]]
            full = states >= room * width
            words[step], sent[step] = states.astype(np.uint32), full
            states = np.where(full, states >> _WORD, states)
            whole = states // width
            states = (whole << _SCALE) + (states - whole * width) + below
        sent = sent.transpose(1, 0, 2)
        return states, sent.sum(axis=(1, 2), dtype=np.int64), words.transpose(1, 0, 2)[sent]

    def decode(self, states: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The tokens of all segments in order, padding included."""
        if not hasattr(self, "token_at"):
            self.token_at = np.repeat(np.arange(len(self.width), dtype=np.uint32), self.frequencies)
        tokens = np.empty((STEPS, len(states), LANES), dtype=np.uint32)
        place = np.cumsum(sizes) - sizes
        words = np.append(words, np.uint32(0))
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(STEPS):
            slot = states & mask
            tokens[step] = token = self.token_at[slot]
            states = self.width[token] * (states >> _SCALE) + slot - self.below[token]
            short = states < _LOW
            rank = np.cumsum(short, axis=1)
            read = words[np.minimum(place[:, None] + rank - 1, len(words) - 1)]
            states = np.where(short, (states << _WORD) | read, states)
            place = place + rank[:, -1]
        return tokens.transpose(1, 0, 2).ravel()
