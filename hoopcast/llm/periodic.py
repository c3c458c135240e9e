"""Periodic runs: stretches of a text that repeat one sequence of words over and over.

A run is a stretch of words with smallest period q (words q apart are equal), at
least 2q and at least ``least`` words long, that no neighbouring word extends.

Runs are found online, by dynamic programming over sparse diagonals.  Diagonal q
pairs each word with the one q places earlier.  Reading a text once, every earlier
occurrence of what stands at a place makes its lag's match one longer; a lag that is
missing there has ended, and is a run if its match was long enough.  Two things keep
diagonals sparse without losing a run:

* in a run at least ``least / 2`` words in a row match, so occurrences of whole
  phrases of that width are followed instead of single words;
* inside a run of period q, lags 2q, 3q, ... match as long as q does, so they are
  not followed.  A text of one repeated line costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopcast.llm.phrases import Words, blocks

LEAST = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def runs(places: list[int], phrases: list[int], width: int, least: int = LEAST) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of one text, in order.

    ``places`` are the word numbers, ascending, at which a phrase of ``width``
    words begins that occurs more than once in the text; ``phrases`` names it.
    """
    seen: dict[int, list[int]] = {}
    active: dict[int, int] = {}  # lag -> words matched so far
    found, before = [], -1

    def end(ended: dict[int, int]) -> None:
        for lag, match in ended.items():
            if match >= max(lag, least - lag) and not any(
                    lag % q == 0 and q < lag and other + q >= match + lag for q, other in active.items()):
                found.append((before + width - match - lag, match + lag, lag))

    for place, phrase in zip(places, phrases):
        if place > before + 1:
            end(active)
            active = {}
        earlier, now = seen.setdefault(phrase, []), {}
        if earlier:
            lag = place - earlier[-1]
            now[lag] = active.get(lag, width - 1) + 1
            known = min(now[lag], now[lag] + lag - width) // lag  # lag, 2 * lag, ..., known * lag lie in one run
            if known < 2 or len(earlier) < known or earlier[-known] != place - known * lag:
                known = 1
            for at in earlier[:-known]:
                now[place - at] = active.get(place - at, width - 1) + 1
        end({lag: match for lag, match in active.items() if lag not in now})
        active, before = now, place
        earlier.append(place)
    end(active)
    return sorted(found)


def texts_runs(texts: list[bytes], least: int = LEAST) -> tuple[Words, list[list[tuple[int, int, int]]]]:
    """The words of ``texts`` and each text's runs."""
    words, width = Words(texts), (least + 1) // 2
    places, hashes = words.phrases(width)
    owner = words.text[places]
    _, names, counts = np.unique(hashes + owner.astype(np.uint64) * np.uint64(0xA24BAED4963EE407),
                                 return_inverse=True, return_counts=True)
    often = counts[names] > 1
    places, names, owner = places[often], names[often], owner[often]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return words, [runs((places[a:b] - words.first[k]).tolist(), names[a:b].tolist(), width, least) if a < b else []
                   for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def collapsed(text: bytes, found: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text`` joined by single spaces, of each run only the first period."""
    words = text.split()  # bytes split at just the six characters that part words
    if found:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            change[start + period] += 1
            change[start + length] -= 1
        words = compress(words, np.cumsum(change[:-1]) == 0)
    return b" ".join(words)


def collapse(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Each row's doc_id, its ``runs`` by start and period, and its ``text`` with every run cut to one period.

    A null, empty or blank text has no runs and gives an empty text.  Rows that
    repeat a doc_id, or have none, stay rows of their own.  Other columns are
    left out.  No rows give no rows.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1)):
                found = texts_runs(texts, least)[1]
                structs = [[{"start": s, "length": n, "period": q} for s, n, q in own] for own in found]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(structs, pa.list_(RUN)),
                    pa.array([collapsed(t, own) for t, own in zip(texts, found)], pa.binary())], ["doc_id", "runs", "text"])

    read = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    found = read.mapInArrow(task, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text binary")
    return found.withColumn("text", found["text"].cast("string"))
