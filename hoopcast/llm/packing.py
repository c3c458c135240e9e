"""Harmonic packing of documents into fixed-length training sequences.

A piece of ``r`` tokens belongs to class ``k = capacity // r``: any ``k`` such
pieces fill one sequence.  Each task packs its own documents, a class at a
time, so nothing is shuffled and a document of any length is just more pieces:

1. A document is cut into full sequences; its rest is kept whole when ``k`` of
   its kind leave at most ``SLACK`` tokens each unused, and is otherwise cut
   at the largest ``capacity // k`` that fits, with what remains treated alike.
2. Each class closes a sequence with every ``k``-th piece.
3. At the end of a task, the pieces in unfinished sequences are laid end to
   end and cut at ``capacity``; the last stretch is cut into powers of two,
   which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hoopcast.llm import frames, wordpieces

SLACK = 2
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cuts(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces, in order."""
    whole, rest = divmod(tokens, capacity)
    lengths = [capacity] * whole
    while rest:
        fit = capacity // rest
        if capacity - fit * rest > SLACK * fit:
            lengths.append(capacity // (fit + 1))
        else:
            lengths.append(rest)
        rest -= lengths[-1]
    return lengths


class Packer:
    """Places pieces (doc_id, start, doc_tokens, ids) of one task into sequences."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in cuts(len(ids), self.capacity):
            kind = self.capacity // length
            held = self.open.setdefault(kind, [])
            held.append((doc_id, start, len(ids), ids[start:start + length]))
            start += length
            if len(held) == kind:
                yield from self._close(self.open.pop(kind))

    def finish(self) -> Iterator[tuple]:
        """Re-cut what is left, at most one unfinished sequence per class."""
        left = [piece for kind in sorted(self.open) for piece in self.open[kind]]
        self.open = {}
        total = sum(len(piece[3]) for piece in left)
        rooms = [self.capacity] * (total // self.capacity)
        rooms += [1 << bit for bit in reversed(range(self.capacity.bit_length())) if total % self.capacity >> bit & 1]
        left.reverse()
        for room in rooms:
            held = []
            while room:
                doc_id, start, tokens, ids = left.pop()
                if len(ids) > room:
                    left.append((doc_id, start + room, tokens, ids[room:]))
                held.append((doc_id, start, tokens, ids[:room]))
                room -= len(held[-1][3])
            yield from self._close(held)

    def _close(self, held: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, tokens, ids in held:
            yield doc_id, start, len(ids), tokens, self.sequence, offset, ids.tobytes()
            offset += len(ids)
        self.sequence += 1


def pack(docs: DataFrame, vocabulary: str, spaces: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text), each with its sequence and offset there.

    ``ids`` holds a piece's tokens as little-endian 32-bit integers.  Null
    texts are empty; every document ends with ``end_id``, so it has a piece.
    Sequence ids are unique but not gapless.  No documents give no rows.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = wordpieces.encoder(vocabulary, spaces)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, texts in frames.texts(batch):
                rows = [row for doc_id, text in zip(names[first:], texts)
                        for row in packer.add(doc_id, np.frombuffer(encoder.encode(text) + end, "<u4"))]
                if rows:
                    yield table(rows)
        if rows := list(packer.finish()):
            yield table(rows)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(packed, PIECES)
