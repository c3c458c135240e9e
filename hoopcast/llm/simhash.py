"""Near-duplicate groups by 64-bit SimHash over word shingles.

Fingerprints that differ in at most ``BITS`` = 3 bits differ in at most three
of their eight bytes, so they share at least five bytes at the same positions.
The index lists fingerprints under every choice of five positions and the
bytes there; a pair meets in a list exactly when its tally of shared bytes
reaches that minimum, and no pair below it is ever formed.  In its list, a
pair's tally says which of its lists counts it (the one of its first five
shared positions), and the differing bits are then verified.

Only distinct fingerprints are indexed, so copies cost one entry.  A list
fixes 40 of 64 bits and so has at most 2^24 members; each gives links that
span its groups, one per member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm import frames
from hoopcast.llm.components import components
from hoopcast.llm.frames import FILE, ROW

BYTES, BITS, SEED = 8, 3, 42
CHOICES = list(combinations(range(BYTES), BYTES - BITS))
"""Every choice of the byte positions that a pair must share."""

_MASKS = [sum(0xFF << 8 * p for p in choice) for choice in CHOICES]
_FIRST = np.full(1 << BYTES, -1)
for _shared in range(1 << BYTES):
    _at = [p for p in range(BYTES) if _shared >> p & 1]
    if len(_at) >= BYTES - BITS:
        _FIRST[_shared] = CHOICES.index(tuple(_at[:BYTES - BITS]))
_FLIPS = np.array(sorted(sum(1 << b for b in bits) for n in range(1, BITS + 1) for bits in combinations(range(24), n)),
                  np.uint32)


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats counted.

    A-Z is lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; one of none has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(shingle, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(rows: DataFrame, shingle: int = 3) -> DataFrame:
    """``rows`` (doc_id, address, text) with ``fingerprint`` (its bits as a long) in place of the text."""
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for _, part in frames.texts(batch) for t in part]
            keep = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(np.array(found, np.uint64).view(np.int64))],
                                             [*[n for n in batch.schema.names if n != "text"], "fingerprint"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(computed, ", ".join([*kinds, "fingerprint long"]))


def near(x: np.ndarray, y: np.ndarray, choice: np.ndarray | int) -> np.ndarray:
    """Which pairs of fingerprints count in the list of ``choice`` and differ in few enough bits."""
    differ = x ^ y
    shared = np.packbits(differ.view(np.uint8).reshape(*differ.shape, BYTES) == 0, axis=-1, bitorder="little")[..., 0]
    return (_FIRST[shared] == choice) & (np.bitwise_count(differ) <= BITS)


def spanning(members: np.ndarray, choice: int) -> np.ndarray:
    """For each member of one list, the first member of its linked group, as an index."""
    label = np.arange(len(members))
    if len(members) > len(_FLIPS):  # then trying every flip of up to three free bits is less work than all pairs
        free = np.zeros(len(members), np.uint32)
        for i, p in enumerate(p for p in range(BYTES) if p not in CHOICES[choice]):
            free |= (members >> np.uint64(8 * p) & np.uint64(0xFF)).astype(np.uint32) << np.uint32(8 * i)
        order = np.argsort(free)
        ranked = free[order]

        def neighbours() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for flip in _FLIPS:
                at = np.minimum(np.searchsorted(ranked, free ^ flip), len(ranked) - 1)
                a = np.flatnonzero(ranked[at] == free ^ flip)
                b = order[at[a]]
                ok = near(members[a], members[b], choice)
                yield a[ok], b[ok]
    else:
        def neighbours() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for k in range(0, len(members), 256):
                a, b = np.nonzero(near(members[k:k + 256, None], members[None, :], choice))
                yield a + k, b
    while True:
        before = label.copy()
        for a, b in neighbours():
            np.minimum.at(label, a, label[b])
        label = label[label]
        if (label == before).all():
            return label


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each list; rows arrive sorted by list, so a list may run over batches."""
    def linked(choice: np.ndarray, key: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (choice[1:] != choice[:-1])]))
        sizes = np.diff(np.append(new, len(key)))
        small = np.repeat(sizes <= 8, sizes)
        group = np.repeat(np.arange(len(new)), sizes)
        a, b = [], []
        for gap in range(1, 8):  # all small lists of the batch at once
            i = np.flatnonzero((group[gap:] == group[:-gap]) & small[gap:])
            i = i[near(members[i], members[i + gap], choice[i])]
            a.append(members[i])
            b.append(members[i + gap])
        for start, size in zip(new[sizes > 8], sizes[sizes > 8]):
            own = members[start:start + size]
            first = spanning(own, int(choice[start]))
            moved = np.flatnonzero(first != np.arange(size))
            a.append(own[first[moved]])
            b.append(own[moved])
        x, y = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    held = None
    for batch in batches:
        now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        now[2] = now[2].view(np.uint64)
        held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
        if not len(held[0]):
            continue
        open_from = int(np.flatnonzero((held[1] == held[1][-1]) & (held[0] == held[0][-1]))[0])
        if open_from:
            yield linked(*[x[:open_from] for x in held])
            held = [x[open_from:] for x in held]
    if held is not None and len(held[0]):
        yield linked(*held)


def links(distinct: DataFrame) -> DataFrame:
    """Links (a < b) that join all fingerprints in ``distinct`` within three bits, directly or in steps."""
    signed = [m - (1 << 64) if m >> 63 else m for m in _MASKS]
    listed = distinct.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "shared"))
    return (listed.select("choice", "shared", "fingerprint").repartition("choice", "shared")
            .sortWithinPartitions("choice", "shared").mapInArrow(_links, "a long, b long").distinct())


def groups(docs: DataFrame, work: str, shingle: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, address, fingerprint, component_id, kept.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    three bits, the row's own included.  One row of each component is
    ``kept``: the smallest ``doc_id`` (null ones last), then address.  ``docs``
    must have row addresses, see ``frames.on_files``.
    """
    rows = frames.saved(fingerprints(frames.located(docs, "doc_id", "text"), shingle), f"{work}/fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", FILE, ROW)).alias("first")
    distinct = frames.saved(rows.groupBy("fingerprint").agg(first), f"{work}/distinct")
    roots = components(frames.saved(links(distinct), f"{work}/links"), work)
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first"))
    found = frames.saved(grouped.drop("first").join(firsts, "root").select("fingerprint", "first"), f"{work}/groups")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", FILE, ROW)
    return rows.join(found, "fingerprint").select(
        "doc_id", FILE, ROW, "fingerprint", F.col("first.doc_id").alias("component_id"),
        own.eqNullSafe(F.col("first")).alias("kept"))


def deduplicate(docs: DataFrame, work: str, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept."""
    docs = frames.on_files(docs, work)
    return frames.without(docs, groups(docs, work, shingle).where("not kept"))
