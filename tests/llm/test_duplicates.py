"""Exact and near deduplication against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hoopcast.llm import components, exact_dedup, frames, simhash
from tests.llm.conftest import documents


def _lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.length(c).cast("string").cast("binary")])
def test_copies_equal_groups_of_texts_even_if_digests_collide(spark, work, odd, digest):
    docs = frames.on_files(documents(spark, odd), work)
    rows = exact_dedup.copies(docs, work, digest).collect()
    groups = {}
    for i, t in odd:
        groups.setdefault(_lower(t), []).append(i)
    expected = sorted((str(i), str(max((x for x in groups[_lower(t)] if x is not None), default=None)), len(groups[_lower(t)]))
                      for i, t in odd)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_deduplicate_keeps_one_whole_row_each(spark, work, odd):
    docs = documents(spark, odd)
    kept = exact_dedup.deduplicate(docs, work)
    assert kept.schema == docs.schema
    assert sorted(_lower(r.text) for r in kept.collect()) == sorted({_lower(t) for _, t in odd})
    assert exact_dedup.deduplicate(documents(spark, []), work + "-none").count() == 0


def test_the_stream_remembers_earlier_files(spark, work):
    rows = [[(1, "a"), (2, "b")], [(3, "a"), (0, "b")]]
    for k, part in enumerate(rows):
        digests = spark.createDataFrame([(i, k, i, t.encode()) for i, t in part],
                                        f"doc_id long, {frames.FILE} long, {frames.ROW} long, digest binary")
        digests.coalesce(1).write.mode("append").parquet(f"{work}/digests")
        found = {bytes(r.digest): (r.keeper.doc_id, r.copies) for r in
                 exact_dedup.stream_digests(spark, f"{work}/digests", work, files_per_batch=1).collect()}
    assert found == {b"a": (3, 2), b"b": (2, 2)}


def _fingerprint(text: str | None, shingle: int = 3) -> int:
    words = _lower(text).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + shingle]).encode(), 42) for k in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(values: list[int]) -> list[int]:
    """The first position of each fingerprint's group, by comparing all pairs."""
    roots = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 3 and roots[a] != roots[b]:
                old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                roots = [new if r == old else r for r in roots]
    return roots


def test_near_duplicates_equal_brute_force(spark, work, odd):
    rng = random.Random(1)
    base = [rng.choice("ab cd ef gh ij kl mn op qr st".split()) for _ in range(60)]
    texts = [(i, t) for i, t in odd if i is not None and len(t or "") < 100]
    for k in range(100, 160):
        changed = list(base)
        changed[rng.randrange(60)] = f"new{k}"
        texts.append((k, " ".join(changed)))
    docs = frames.on_files(documents(spark, texts), work)
    values = [_fingerprint(t) for _, t in texts]
    roots = _roots(values)
    least = {r: min(i for (i, _), own in zip(texts, roots) if own == r) for r in set(roots)}
    rows = simhash.groups(docs, work).collect()
    assert sorted((r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in rows) == sorted(
        (i, v, least[r]) for (i, _), v, r in zip(texts, values, roots))
    assert sum(r.kept for r in rows) == len(least)


def test_links_in_crowded_lists(spark, work):
    """A crowd within a few free bits: every list is long, and both ways to search one must agree."""
    rng = np.random.default_rng(2)
    crowd = {int(x) for x in rng.integers(0, 1 << 13, 3000)}
    members = np.array(sorted(crowd), np.uint64)
    choice = simhash.CHOICES.index((3, 4, 5, 6, 7))
    flips, simhash._FLIPS = simhash._FLIPS, simhash._FLIPS
    near = [simhash.near(members[k], members, choice).nonzero()[0] for k in range(0, len(members), 97)]
    found = simhash.spanning(members, choice)
    assert all((found[n] == found[k]).all() for k, n in zip(range(0, len(members), 97), near))
    values = [int(m) * 0x10001 % (1 << 62) for m in members[:300]]
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in components.components(frames.saved(simhash.links(distinct), f"{work}/links"), work).collect()}
    expected = _roots(values)
    assert len({roots.get(v, v) for v in values}) == len(set(expected))


def test_components_of_a_long_chain(spark, work):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501)], "a long, b long")
    found = {r.node: r.root for r in components.components(links, work).collect()}
    assert found == {k: 0 for k in range(201)} | {500: 500, 501: 500}
    assert components.components(links.limit(0), work + "-none").count() == 0
