"""Removing passages that other documents have too, whatever their number.

A window is ``width`` consecutive words of one document; it is a repeat if the
same words also stand in a document with a smaller doc_id.  Every word that a
repeat covers goes.

Most windows occur once, so a count-min sketch sorts those out before anything
is grouped:

1. Texts are written once, in blocks of some megabytes, bucketed by block: the
   two later passes join what was learned about a block without moving texts.
2. Each block sends its windows' cells to the sketch, which is cut into slices
   of bounded size by hash.  A slice adds up the blocks' sketches and tells each
   block which of its windows may occur elsewhere: an estimate is never too low,
   so no repeat is lost.
3. Only those windows are grouped exactly, by 128-bit fingerprint.  Again a slice
   answers with one bit a window: whether another block has it under a smaller id.

A block names a window once however often it holds it, so a passage that stands
in a third of all documents is no hot group, and blocks and slices exchange
arrays rather than a row for every window.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm import frames
from hoopcast.llm.phrases import Words, blocks

WIDTH = 13
SLICE_BYTES = 32 << 20
"""Text whose windows one slice of the sketch counts: some five million windows."""
SKETCH_BITS = 25
"""Each of the two rows of a slice's sketch has 2 ** 25 counters."""
NO_ID = -(1 << 63)
"""What stands for a missing doc_id: less than all others."""
ANSWER = "block long, slice int, bits binary"
PIECE = pa.schema([("block", pa.int64()), ("slice", pa.int32()), ("bits", pa.binary())])


class CountMin:
    """Two rows of counters that saturate; an estimate is the smaller of a key's two counters, never too low."""

    def __init__(self, bits: int = SKETCH_BITS):
        self.bits, self.rows = np.uint64(bits), np.zeros((2, 1 << bits), np.uint8)

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, factor in zip(self.rows, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
            yield row, keys.astype(np.uint64) * np.uint64(factor) >> np.uint64(64) - self.bits

    def merge(self, keys: np.ndarray) -> None:
        """Add another sketch that has counted each of ``keys`` once."""
        for row, cells in self._cells(keys):
            row[cells] = np.minimum(row[cells], 254) + 1

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.minimum(*(row[cells] for row, cells in self._cells(keys)))


class Windows:
    """The windows of a block's texts, by ``key``: the slice that counts them, then 32 bits of their hash."""

    def __init__(self, texts: list[bytes], width: int, slices: int):
        self.words = Words(texts)
        self.places, self.hashes = self.words.phrases(width)
        keys = (self.hashes >> np.uint64(32)) % np.uint64(slices) << np.uint64(32) | self.hashes & np.uint64(0xFFFFFFFF)
        self.keys, self.key, self.counts = np.unique(keys, return_inverse=True, return_counts=True)

    def groups(self, width: int, answers: list[dict], ids: np.ndarray) -> None:
        """Group exactly the windows that the sketch, or the block itself, found more than once.

        Sets ``chosen`` (those windows), and of their groups of equal ones:
        ``group`` (each window's), ``first`` (a window of each) and ``least``
        (each one's smallest doc_id).
        """
        often = (bits(answers, self.keys) | (self.counts > 1))[self.key]
        self.chosen = np.flatnonzero(often)
        self.second = self.words.phrases(width, 1)[1][self.chosen]
        self.ids = ids[self.words.text[self.places[self.chosen]]]
        key, first = self.keys[self.key[self.chosen]], self.hashes[self.chosen]
        order, new = grouped(key, first, self.second, self.ids)
        self.group = np.empty(len(order), np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.first = order[new]
        self.least, self.group_keys = self.ids[self.first], key[self.first]


def grouped(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by ``columns``, and where in it a row differs from the one before in any but the last."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns[:-1]], axis=0)
    return order, new


def by_slice(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each slice number in the sorted ``keys`` and where its keys stand."""
    numbers, starts = np.unique(keys >> np.uint64(32), return_index=True)
    for number, a, b in zip(numbers.tolist(), starts, [*starts[1:], len(keys)]):
        yield number, slice(a, b)


def bits(answers: list[dict] | None, keys: np.ndarray) -> np.ndarray:
    """The slices' answers as one boolean for each of the sorted ``keys``."""
    told, out = {a["slice"]: a["bits"] for a in answers or []}, np.zeros(len(keys), bool)
    for number, own in by_slice(keys):
        out[own] = np.unpackbits(np.frombuffer(told[number], np.uint8), count=own.stop - own.start)
    return out


def _in_blocks(docs: DataFrame, folder: str, most_bytes: int) -> DataFrame:
    """``docs`` as rows of many documents (block, ids, texts, size), bucketed by block."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in blocks(batch.column(1), most_bytes):
                ids = batch.column(0).slice(start, len(texts)).to_pylist()
                yield pa.RecordBatch.from_pylist([{"block": number, "ids": ids, "texts": texts, "size": sum(map(len, texts))}],
                                                 schema=kind)
                number += 1

    kind = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("texts", pa.list_(pa.binary())), ("size", pa.int64())])
    read = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    made = read.mapInArrow(task, "block long, ids array<long>, texts array<binary>, size long")
    spark, name = docs.sparkSession, f"blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made.write.bucketBy(buckets, "block").option("path", f"{folder}/blocks").option("compression", "zstd").saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only: its files stay in the work folder
    return table


def _with_answers(texts: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``texts`` with what the slices told each block."""
    told = answers.groupBy("block").agg(F.collect_list(F.struct("slice", "bits")).alias(name))
    return texts.join(told.hint("shuffle_hash"), "block", "left")


def _answered(pieces: DataFrame, answer: Callable[[list[dict]], Iterator[np.ndarray]]) -> DataFrame:
    """What ``answer`` tells each block's piece, having seen all pieces of a slice."""
    def task(table: pa.Table) -> pa.Table:
        told = [np.packbits(own).tobytes() for own in answer(table.to_pylist())]
        return pa.table([table["block"], table["slice"], pa.array(told, pa.binary())], PIECE)

    return pieces.groupBy("slice").applyInArrow(task, ANSWER)


def _estimated(pieces: list[dict]) -> Iterator[np.ndarray]:
    sketch, keys = CountMin(), [np.frombuffer(p["bits"], "<u4") for p in pieces]
    for own in keys:
        sketch.merge(own)
    for own in keys:
        yield sketch.estimate(own) > 1


def _earlier(pieces: list[dict]) -> Iterator[np.ndarray]:
    """For each window of each piece, whether any piece has it under a smaller id."""
    first, second, ids = (np.concatenate([np.frombuffer(p[c], kind) for p in pieces])
                          for c, kind in (("first", "<u8"), ("second", "<u8"), ("least", "<i8")))
    order, new = grouped(first, second, ids)
    earlier = np.empty(len(ids), bool)
    earlier[order] = ids[order][new][np.cumsum(new) - 1] < ids[order]
    return iter(np.split(earlier, np.cumsum([len(p["least"]) // 8 for p in pieces])[:-1]))


def without_repeats(docs: DataFrame, work: str, width: int = WIDTH, block_bytes: int = 4 << 20) -> DataFrame:
    """Each row's doc_id, ``n_words``, ``n_removed`` and ``text``: the words that no repeat covers, joined by one space.

    Null, empty and blank texts have no words and give an empty text.  A missing
    doc_id counts as smaller than all others; rows that share a doc_id take
    nothing from each other.  Other columns are left out.  No rows give no rows.
    ``work`` is a folder that executors share.
    """
    texts = _in_blocks(docs, work, block_bytes)
    slices = -(-(texts.agg(F.sum("size")).first()[0] or 1) // SLICE_BYTES)

    def owners(row: dict) -> np.ndarray:
        return np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys = Windows(row["texts"], width, slices).keys
            yield pa.RecordBatch.from_pylist([{"block": row["block"], "slice": k, "bits": keys[own].astype("<u4").tobytes()}
                                              for k, own in by_slice(keys)], schema=PIECE)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Windows(row["texts"], width, slices)
            own.groups(width, row["estimated"], owners(row))
            first, second = own.hashes[own.chosen][own.first], own.second[own.first]
            yield pa.RecordBatch.from_pylist([
                {"block": row["block"], "slice": k, "first": first[at].tobytes(), "second": second[at].tobytes(),
                 "least": own.least[at].tobytes()} for k, at in by_slice(own.group_keys)], schema=suspect)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Windows(row["texts"], width, slices)
            own.groups(width, row["estimated"], owners(row))
            repeat = bits(row["earlier"], own.group_keys)[own.group] | (own.ids > own.least[own.group])
            begun = np.zeros(len(own.words.hashes) + width, np.int64)
            begun[own.places[own.chosen[repeat]] + width] = 1
            total = np.cumsum(begun)
            stays = total[width:] == total[:-width]  # no repeat begins at the word or up to width - 1 before it
            out = [text.split() for text in row["texts"]]
            left = [[w for w, stay in zip(words, stays[a:b]) if stay] if not stays[a:b].all() else words
                    for words, a, b in zip(out, own.words.first, own.words.first[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": row["ids"], "n_words": [len(w) for w in out], "n_removed": [len(w) - len(k) for w, k in zip(out, left)],
                "text": [b" ".join(k) for k in left]}, schema=result)

    suspect = pa.schema([PIECE.field("block"), PIECE.field("slice"), *((c, pa.binary()) for c in ("first", "second", "least"))])
    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())])
    estimated = frames.saved(_answered(texts.select("block", "texts").mapInArrow(cells, ANSWER), _estimated), f"{work}/estimated")
    texts = _with_answers(texts, estimated, "estimated")
    found = texts.mapInArrow(suspects, "block long, slice int, first binary, second binary, least binary")
    earlier = frames.saved(_answered(found, _earlier), f"{work}/earlier")
    out = _with_answers(texts, earlier, "earlier").mapInArrow(kept, "doc_id long, n_words long, n_removed long, text binary")
    return out.withColumn("text", out["text"].cast("string"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]
