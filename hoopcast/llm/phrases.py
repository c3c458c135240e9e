"""Words of many texts at once, as numbers: what the operators on repeated phrases share.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Words and phrases are compared by 64-bit hashes
that NumPy computes over the bytes of a whole block of texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
"""An odd multiplier; a word's hash is a polynomial of its bytes in it, modulo 2**64."""


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base, and those of its inverse."""
    powers = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    powers[:, 0] = 1
    return tuple(np.multiply.accumulate(powers, axis=1))


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit made to depend on all others."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


class Words:
    """The words of ``texts`` in turn: ``hashes``, and ``first``, where each text's words begin (and the last one's end)."""

    def __init__(self, texts: list[bytes]):
        joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        visible = ~_SPACE[joined]
        starts = np.flatnonzero(visible & ~np.append(False, visible[:-1]))
        powers, inverse = _powers(1 << len(joined).bit_length())
        values = np.where(visible, joined + np.uint64(1), np.uint64(0)) * powers[:len(joined)]
        sums = np.add.reduceat(values, starts) if len(starts) else np.zeros(0, np.uint64)
        self.hashes = mixed(sums * inverse[starts])
        self.first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def phrases(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``width`` words within one text begin, and their hashes (another hash for every ``seed``)."""
        count = max(0, len(self.hashes) - width + 1)
        factors = mixed(np.arange(1, width + 1, dtype=np.uint64) + np.uint64(width * seed + 1)) | np.uint64(1)
        total = np.zeros(count, np.uint64)
        for k in range(width):
            total += self.hashes[k:k + count] * factors[k]
        places = np.flatnonzero(self.text[:count] == self.text[width - 1:width - 1 + count])
        return places, mixed(total[places])


def blocks(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of ``texts`` (binary; null is empty) of about ``most_bytes``, each with its first row."""
    held, size, start = [], 0, 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= most_bytes:
            yield start, held
            held, size, start = [], 0, row + 1
    if held:
        yield start, held
