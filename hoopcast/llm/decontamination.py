"""Benchmark passages in a corpus, found by spaced seeds and verified word by word.

A mask such as ``11010111`` hashes the words at its ones and ignores those at
its zeros.  Benchmark and corpus positions with equal hashes are aligned, and
the stretch around them counts as an overlap if ``WINDOW`` aligned words agree
in at least ``SIMILARITY`` of them.  The two masks find every such window: two
substituted words, wherever they stand in 13, leave one of the masks a place.
Items shorter than a window have masks of their own for the same share of
substitutions.  In scripts written without spaces every character is a word.

The benchmark is the smaller side.  It is taken in blocks of bounded size,
each sent to all tasks and met with every document where it lies, so texts
are never shuffled.
"""

from __future__ import annotations

import math
import re
from bisect import bisect, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm import frames

MASKS = ["11010111", "11010010011"]
WINDOW, SIMILARITY = 13, 0.8
LEAST_WORDS = 3
"""Shorter benchmark items are passed over unless asked for: a word or two stand in many texts by chance."""
BLOCK_CHARS = 32_000_000
"""Benchmark text met in one pass over the corpus; it takes some 200 MB in each Python worker."""
REMEMBERED = 200_000
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
"""Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters."""


def split(text: str) -> list[str]:
    """The raw words of ``text``."""
    return (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()


def short_masks(words: int) -> list[np.ndarray]:
    """Places in an item of so many words; whichever words are substituted, one of the masks has none of them."""
    changed = words - math.ceil(SIMILARITY * words)
    parts = np.array_split(np.arange(words), changed + 2)
    return [np.concatenate(kept) for kept in combinations(parts, 2)]


def word(raw: str) -> str:
    """A word as it is compared: lower-case letters, digits and underscores only."""
    low = raw.lower()
    return low if low.isalnum() else re.sub(r"\W+", "", low)


class _Ids(dict):
    """raw word -> its id in the block; 0 if the block lacks it, -1 if it is only punctuation."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, raw: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        clean = word(raw)
        value = self[raw] = self.known.get(clean, 0) if clean else -1
        return value


class Block:
    """Spaced-seed hashes of some benchmark items (the item_ids of a text, text)."""

    def __init__(self, items: list[tuple[list[int | None], str]], least_words: int = LEAST_WORDS):
        self.known: dict[str, int] = {}
        self.items, starts, total = [], [], 0
        for item_ids, text in items:
            words = [w for w in map(word, split(text)) if w]
            if len(words) >= max(1, least_words):
                starts.append(total)
                total += len(words)
                ids = [self.known.setdefault(w, len(self.known) + 1) for w in words]
                self.items.append((item_ids, np.array(ids, np.int32)))
        self.starts = np.array(starts, np.int64)
        masks = [np.flatnonzero([c == "1" for c in mask]) for mask in MASKS]
        short = {n: short_masks(n) for n in range(1, WINDOW)}
        seeds: dict[tuple, list] = {}
        for start, (_, ids) in zip(starts, self.items):
            for places in short.get(len(ids), masks):
                ones = places - places[0]
                at = np.arange(len(ids) - ones[-1]) if len(ids) >= WINDOW else places[:1]
                seeds.setdefault(tuple(ones.tolist()), []).append((self.hashes(ids, at, ones), (at + start).astype(np.uint32)))
        self.seeds = []
        for ones, hashed in seeds.items():
            found, where = map(np.concatenate, zip(*hashed))
            order = np.argsort(found, kind="stable")
            self.seeds.append((np.array(ones), found[order], where[order]))

    @staticmethod
    def hashes(ids: np.ndarray, at: np.ndarray, ones: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for one in ones:
            total = (total ^ ids[at + one].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total

    def overlaps(self, ids: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item_id, first word, words, equal words) of each separate overlap with each item in a document.

        Where alignments with one item cover the same words, the one with most equal words counts.
        """
        known, found = ids > 0, {}
        for ones, hashes, places in self.seeds:
            size = len(ids) - int(ones[-1])
            if size <= 0:
                continue
            valid = known[:size].copy()
            for one in ones[1:]:
                valid &= known[one:one + size]
            at = np.flatnonzero(valid)
            if not len(at):
                continue
            own = self.hashes(ids, at, ones)
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
            for i in np.flatnonzero(high > low):
                where = places[low[i]:high[i]]
                item = np.searchsorted(self.starts, where, "right") - 1
                for k, shift in set(zip(item.tolist(), (at[i] - where + self.starts[item]).tolist())):
                    found.setdefault((k, shift), None)
        stretches: dict[int, list[tuple]] = {}
        for k, shift in found:
            words = self.items[k][1]
            a, b = max(0, -shift), min(len(words), len(ids) - shift)
            equal = words[a:b] == ids[a + shift:b + shift]
            wide = min(WINDOW, len(words))
            sums = np.concatenate([[0], np.cumsum(equal)])
            full = np.flatnonzero(sums[wide:] - sums[:-wide] >= math.ceil(SIMILARITY * wide)) if len(equal) >= wide else []
            if len(full):
                for run in np.split(full, np.flatnonzero(np.diff(full) > wide) + 1):
                    start, end = int(run[0]), int(run[-1]) + wide
                    own, first = np.flatnonzero(equal[start:end]), a + shift + start
                    stretches.setdefault(k, []).append((int(sums[end] - sums[start]), end - start, -first,
                                                        first + int(own[0]), first + int(own[-1]) + 1))
        return [(item_id, first, end - first, same) for k, own in sorted(stretches.items())
                for first, end, same in _separate(own) for item_id in self.items[k][0]]


def _separate(stretches: list[tuple[int, ...]]) -> list[tuple[int, int, int]]:
    """(first, end, equal) of those (equal, length, -first, first equal word, end of the last) apart from better ones.

    Two are apart if the parts from their first to their last equal word are.
    """
    kept: list[tuple[int, ...]] = []
    for same, length, first, low, high in sorted(stretches, reverse=True):
        row = (low, high, -first, length - first, same)
        at = bisect(kept, row)
        if (at == 0 or kept[at - 1][1] <= low) and (at == len(kept) or high <= kept[at][0]):
            insort(kept, row)
    return [row[2:] for row in kept]


def _blocks(benchmark: DataFrame, least_words: int) -> Iterator[Block]:
    """The distinct items in blocks of bounded size; each with all its item_ids."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.sort_array(F.collect_set(F.struct("item_id"))).alias("named"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = math.ceil(chars / BLOCK_CHARS)
    for k in range(count):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k)
        yield Block(sorted((([n.item_id for n in r.named], r.text) for r in part.collect()), key=lambda r: r[1]), least_words)


def _documents(block: Block, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[tuple]]]]:
    ids = _Ids(block.known)
    for batch in batches:
        found = []
        for _, texts in frames.texts(batch):
            for text in texts:
                words = np.array([ids[w] for w in split(text)], np.int64)
                found.append(block.overlaps(words[words >= 0]))
        yield batch, found


def overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Each document and benchmark item that share passages: one row per row of ``docs``, item and separate passage.

    doc_id, item_id, first_word (its number in the document), words, equal_words.
    Null and empty texts have none.  Items of fewer than ``least_words`` words
    are passed over; 1 finds every item.
    """
    spark, schema = docs.sparkSession, "doc_id long, item_id long, first_word long, words long, equal_words long"
    names = [f.split()[0] for f in schema.split(", ")]
    result = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, least_words):
        sent = spark.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch, rows in _documents(sent.value, batches):
                flat = [(doc_id, *row) for doc_id, own in zip(batch.column(0).to_pylist(), rows) for row in own]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*flat)] or [pa.array([], pa.int64())] * 5,
                                                 names)

        result = result.union(docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(found, schema))
    return result


def clean(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the documents that ``overlaps`` would list, all columns kept."""
    for block in _blocks(benchmark, least_words):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def kept(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch, rows in _documents(sent.value, batches):
                yield batch.filter(pa.array([not own for own in rows], pa.bool_()))

        docs = docs.mapInArrow(kept, docs.schema)
    return docs
