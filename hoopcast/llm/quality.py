"""Document quality from a factorisation machine.

A document is a sparse vector: its hashed words by their share of the text,
statistics of its structure, and its stored length.  The machine weighs each
feature and, through low-rank vectors, every pair of features.  The pairwise
sum takes linear time: it is half of (sum of v x)^2 - sum of (v x)^2.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm import learning

BUCKETS, RANK = 1 << 16, 6
PER_LABEL, MOST_CHARS = 1500, 50_000
"""Documents per label to learn from, and how long they may be."""
STEPS, BATCH = 400, 64
REMEMBERED = 400_000
STATISTICS = ("words", "distinct words", "most frequent word", "word length", "letters", "digits", "symbols",
              "upper case", "lines", "repeated neighbours", "stored length", "stored length differs")

_KIND = np.zeros(256, np.int64)  # of each byte: 0 other, 1 letter, 2 upper-case letter, 3 digit, 4 symbol, 5 line end
_KIND[[b for b in range(256) if chr(b).isalpha() and b < 128 or b > 127]] = 1
_KIND[list(range(65, 91))] = 2
_KIND[list(range(48, 58))] = 3
_KIND[[b for b in b"#$%&*+/<=>@[\\]^_`{|}~!"]] = 4
_KIND[10] = 5


class Buckets(dict):
    """word -> its feature number, after those of the statistics."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = len(STATISTICS) + zlib.crc32(word.lower().encode("utf-8", "replace")) % BUCKETS
        return self[word]


def features(text: str, stored: int | None, buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one whole text and its stored length (``n_chars``)."""
    words, data = text.split(), text.encode("utf-8", "replace")
    counts, total = Counter(words), max(1, len(words))
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=6) / max(1, len(data))
    same = sum(map(str.__eq__, words, words[1:])) / total
    stored_ = len(text) if stored is None else max(0, stored)
    values = [np.log1p(len(words)) / 10, len(counts) / total, max(counts.values(), default=0) / total,
              min(len(text) / total / 20, 2), kinds[1] + kinds[2], 5 * kinds[3], 5 * kinds[4], 5 * kinds[2],
              min(20 * kinds[5], 2), same, np.log1p(stored_) / 12, float(stored_ != len(text))]
    share = np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)) / total)
    return (np.concatenate([np.arange(len(values)), np.fromiter(map(buckets.__getitem__, counts), np.int64, len(counts))]),
            np.concatenate([np.array(values, np.float32), share]))


class Machine:
    """``table`` holds each feature's weight and its vector."""

    def __init__(self, seed: int = 9):
        rng = np.random.default_rng(seed)
        self.weights = {"base": np.zeros(1, np.float32),
                        "table": rng.normal(0, 0.02, (len(STATISTICS) + BUCKETS, 1 + RANK)).astype(np.float32)}
        self.buckets = Buckets()

    def __getstate__(self) -> dict:
        return {"weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.weights, self.buckets = state["weights"], Buckets()

    def logits(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple:
        """Of documents given by their features; also what the gradient needs."""
        sizes = np.array([len(r[0]) for r in rows])
        numbers, values = (np.concatenate(x) for x in zip(*rows))
        scaled = self.weights["table"][numbers] * values[:, None]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled[:, 1:] ** 2, starts).sum(axis=1)
        logits = self.weights["base"] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
        return logits, numbers, values, scaled, sums, sizes

    def gradients(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> dict[str, np.ndarray]:
        logits, numbers, values, scaled, sums, sizes = self.logits(rows)
        error = (1 / (1 + np.exp(-logits)) - labels) / len(rows)
        of_sum = np.repeat(sums, sizes, axis=0)
        slope = np.concatenate([values[:, None], values[:, None] * (of_sum[:, 1:] - scaled[:, 1:])], axis=1)
        return {"base": error.sum(keepdims=True),
                "table": learning.added(numbers, slope * np.repeat(error, sizes)[:, None], len(self.weights["table"]))}


def train(examples: list[tuple[str, int | None, int]], steps: int = STEPS) -> Machine:
    """A machine fitted to (text, stored length, label); the same input gives the same machine."""
    machine, rng = Machine(), np.random.default_rng(4)
    if not examples:
        return machine
    rows = [features(text, stored, machine.buckets) for text, stored, _ in examples]
    labels = np.array([e[2] for e in examples], np.float32)
    adam = learning.Adam(machine.weights, 0.01)
    for step in range(steps):
        adam.rate = 0.02 * (1 - step / steps) + 2e-4
        chosen = rng.integers(0, len(rows), BATCH)
        adam.update(machine.gradients([rows[i] for i in chosen], labels[chosen]))
    return machine


def learn(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> Machine:
    """Train on ``labels.quality`` outside the held-out fold of ``doc_id``."""
    return train(learning.labelled(docs, labels, "quality", folds, held_out, PER_LABEL, MOST_CHARS, ["n_chars"]))


def predict(docs: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; null texts count as empty."""
    return learning.scored(docs, machine, score, "score double", ["n_chars"])


def score(machine: Machine, texts: list[str], stored: list[int | None]) -> tuple[np.ndarray]:
    logits = machine.logits([features(t, n, machine.buckets) for t, n in zip(texts, stored)])[0]
    return (1 / (1 + np.exp(-logits.astype(np.float64))),)
