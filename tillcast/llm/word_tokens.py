"""Fast tokenization of whole texts for tokenizers that drop white space.

Their tokens never span white space, so a text's ids are those of its words, one after another,
and a word that comes back need not be tokenized again."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

# Python's split also drops the control characters 1C to 1F, which tokenizers keep.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Letters up to here have one spelling in NFC and one lower-case form wherever they stand.
SIMPLE_LINES = re.compile("[\n\x21-\x7E\x80-ɏ]+")
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers, with a memory of words.

    Expects a byte-level BPE tokenizer that lower-cases, splits words by a pattern and drops white
    space. When the memory holds ``limit`` words it becomes the old one, and only words that come
    back are carried over; so memory stays below twice the limit and common words are kept."""

    def __init__(self, definition: str, limit: int = 300_000):
        parts = json.loads(definition)
        split = parts["pre_tokenizer"]["pretokenizers"][0]
        if [n["type"] for n in parts["normalizer"]["normalizers"]] != NORMALIZERS or not split["invert"]:
            raise ValueError("this tokenizer does not drop white space and case; tokenize whole texts instead")
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.bytes_of = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.limit = limit

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece of a word, as the pattern cuts it."""
        tokens = self.tokenizer.model.tokenize(piece if piece.isascii() else self.bytes_of(piece)[0][0])
        return b"".join([self.id_bytes[t.id] for t in tokens])

    def _learn(self, words: set[str]) -> None:
        known, old = self.known, self.old
        back = words & old.keys()
        known.update((w, old[w]) for w in back)
        new = list(words - back)
        if not SIMPLE_LINES.fullmatch("\n".join(new)) or self.special.search("\n".join(new)):
            odd = [w for w in new if not SIMPLE_LINES.fullmatch(w) or self.special.search(w)]
            known.update((w, self.whole(w)) for w in odd)
            new = list(set(new).difference(odd))
        lowered = "\n".join(new).lower().split("\n")
        cut = {w: self.pieces(w) for w in lowered if not w.isalpha()}  # letters alone are one piece
        for piece in set(chain(filter(str.isalpha, lowered), *cut.values())).difference(known):
            known[piece] = old.get(piece) or self._piece(piece)
        for word, low in zip(new, lowered):
            parts = cut.get(low)
            known[word] = known[low] if parts is None else b"".join([known[p] for p in parts])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        split = [None if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        if len(self.known) > self.limit:
            self.known, self.old = {}, self.known
        known = self.known
        self._learn(set(chain.from_iterable(filter(None, split))).difference(known))
        for text, words in zip(texts, split):
            yield self.whole(text) if words is None else b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One memory for all tasks that a Python worker runs with the same tokenizer."""
    return WordTokenizer(definition)
