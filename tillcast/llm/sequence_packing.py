"""Documents packed into training sequences of a fixed length, with as few sequences as possible.

Each task packs its documents by the sum-of-squares rule: of all open sequences with room, and a
new one, a document goes where the squares of the numbers of open sequences per remaining room add
up to the least. No room then collects many sequences that nothing fits into. Documents never
leave their task. Only sequences that could still be joined with another one meet in a second
round, where each counts as one document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import stored
from tillcast.llm.token_files import encoder

_SEQUENCE = "tokens binary, filled int, pieces array<struct<id: long, piece: int, start: long, length: long, offset: long>>"
_PIECES = pa.list_(pa.struct([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64())]))
# Tokens that wait in a task to be placed longest first, and tokens per task of the second round.
BUFFER_TOKENS = 4_000_000
ROUND_TOKENS = 32_000_000

Batches = Iterator[pa.RecordBatch]
Piece = tuple[int | None, int, int, int]  # document, number and start of the piece in it, length
Load = tuple[int, bytes, list[Piece]]  # length, tokens and pieces of what goes to one place


class Packer:
    """Open sequences of ``size`` tokens, grouped by the room left in them."""

    def __init__(self, size: int):
        self.size = size
        self.open: list[list[list[Load]]] = [[] for _ in range(size)]
        self.count = np.zeros(size)
        self.count[0] = -0.5  # a full sequence adds no square

    def room_for(self, length: int) -> int:
        """The room of the sequence to take; ``size`` stands for a new one."""
        rooms = np.flatnonzero(self.count[length:] > 0) + length
        if not len(rooms):
            return self.size
        change = 2 * (self.count[rooms - length] - self.count[rooms]) + 2
        best = int(np.argmin(change))
        return int(rooms[best]) if change[best] <= 2 * self.count[self.size - length] + 1 else self.size

    def place(self, load: Load) -> list[Load] | None:
        """Put ``load`` into a sequence; returns the sequence if that fills it."""
        room = self.room_for(load[0])
        sequence = [] if room == self.size else self.open[room].pop()
        if room < self.size:
            self.count[room] -= 1
        sequence.append(load)
        if room == load[0]:
            return sequence
        self.open[room - load[0]].append(sequence)
        self.count[room - load[0]] += 1
        return None

    def pack(self, loads: Iterator[Load]) -> Iterator[list[Load]]:
        """All sequences of ``loads``, full ones as soon as they are."""
        waiting: list[Load] = []
        tokens = 0
        for load in loads:
            waiting.append(load)
            tokens += load[0]
            if tokens >= BUFFER_TOKENS:
                yield from self._place_all(waiting)
                waiting, tokens = [], 0
        yield from self._place_all(waiting)
        for sequences in self.open:
            yield from sequences

    def _place_all(self, waiting: list[Load]) -> Iterator[list[Load]]:
        waiting.sort(key=lambda load: -load[0])
        yield from filter(None, map(self.place, waiting))


def _rows(sequences: Iterator[list[Load]], rows: int = 256) -> Batches:
    """Sequences as record batches, each piece with its place in the sequence."""

    def batch(found: list[list[Load]]) -> pa.RecordBatch:
        pieces = []
        for loads in found:
            offset, own = 0, []
            for piece in (p for load in loads for p in load[2]):
                own.append((*piece, offset))
                offset += piece[3]
            pieces.append([dict(zip(("id", "piece", "start", "length", "offset"), p)) for p in own])
        columns = [
            pa.array([b"".join(load[1] for load in loads) for loads in found], pa.binary()),
            pa.array([sum(load[0] for load in loads) for loads in found], pa.int32()),
            pa.array(pieces, _PIECES),
        ]
        return pa.RecordBatch.from_arrays(columns, ["tokens", "filled", "pieces"])

    waiting: list[list[Load]] = []
    for sequence in sequences:
        waiting.append(sequence)
        if len(waiting) == rows:
            yield batch(waiting)
            waiting = []
    if waiting:
        yield batch(waiting)


def _pack_texts(tokenizer_json: str, end_id: int, by_word: bool, size: int) -> Callable[[Batches], Batches]:
    def loads(batches: Batches) -> Iterator[Load]:
        encode, end = encoder(tokenizer_json, by_word), end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                keys, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                for key, tokens in zip(keys, encode(texts)):
                    tokens += end
                    for piece, start in enumerate(range(0, len(tokens) // 4, size)):
                        cut = tokens[4 * start : 4 * (start + size)]
                        yield len(cut) // 4, cut, [(key, piece, start, len(cut) // 4)]

    return lambda batches: _rows(Packer(size).pack(loads(batches)))


def _pack_again(size: int) -> Callable[[Batches], Batches]:
    def loads(batches: Batches) -> Iterator[Load]:
        for batch in batches:
            for row in batch.to_pylist():
                yield row["filled"], row["tokens"], [(p["id"], p["piece"], p["start"], p["length"]) for p in row["pieces"]]

    return lambda batches: _rows(Packer(size).pack(loads(batches)))


def pack_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int, size: int = 2048, key: str = "doc_id", text: str = "text", by_word: bool = False
) -> DataFrame:
    """Sequences of at most ``size`` tokens that hold every document once.

    Returns sequence_id, ``tokens`` (ids as little-endian 32-bit integers), ``filled`` (their
    number) and ``pieces``: the documents inside, each with id, piece, start in its document,
    length and offset in the sequence. Every document ends with ``end_id``; only those longer than
    ``size`` are cut. A null text is an empty one, a null key stays null, repeated rows are packed
    one by one, other columns are ignored, and an empty table gives no sequences. A task holds at
    most its open sequences and ``BUFFER_TOKENS`` waiting tokens."""
    source = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    packed = stored(source.mapInArrow(_pack_texts(tokenizer_json, end_id, by_word, size), _SEQUENCE), "packed")
    least = packed.agg(F.min("filled")).first()[0] or size
    # A sequence that has no room for even the emptiest one is finished.
    joinable = F.col("filled") <= size - least
    tokens = packed.where(joinable).agg(F.sum("filled")).first()[0] or 0
    rest = packed.where(joinable).repartition(1 + tokens // ROUND_TOKENS)
    again = stored(rest.mapInArrow(_pack_again(size), _SEQUENCE), "packed-again")
    return packed.where(~joinable).union(again).withColumn("sequence_id", F.monotonically_increasing_id())
