"""Toxicity scores from a bidirectional gated recurrent network with attention.

A word enters as a learned vector of its hash and the mean vector of its
character pairs, so spellings never seen still resemble known ones.  Gated
recurrent layers read a window of words in both directions, attention weighs
their states, and a logistic output scores the window.  Windows overlap and
cover the whole text; a document is as toxic as its worst window.

Labels name documents, not passages: while it trains, the network learns a
toxic document by the window that it scores highest so far, and clean
documents by any window and their highest.  Training is NumPy on a bounded
sample with a fixed number of steps; scoring is batched in every task.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopcast.llm import frames, learning

LENGTH, STRIDE = 32, 24
"""Words in a window, and from one window's start to the next."""
LONGEST = 24
"""Characters in a word; longer ones, as in scripts without spaces, are read in pieces."""
STATE, VECTOR = 8, 10
WORDS, PAIRS = 1 << 16, 1 << 12
TOXIC, CLEAN, MOST_CHARS = 1200, 3600, 8_000
"""Documents to learn from, and how long they may be."""
STEPS, BATCH = 420, 64
REMEMBERED = 150_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Words(dict):
    """word -> its number; ``spelled`` has the letters of each.  Number 0 is padding."""

    def __init__(self):
        super().__init__()
        self.spelled = [b"^$"]

    def __missing__(self, raw: str) -> int:
        self.spelled.append(b"^%b$" % raw.lower().strip(string.punctuation).encode("utf-8", "replace"))
        number = self[raw] = len(self.spelled) - 1
        return number


def hashed(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of some words: the table rows of their hashes, those of their character pairs in turn, and how many pairs each has."""
    sizes = np.array([len(w) for w in spelled])
    data = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64)
    inside = np.ones(len(data), bool)
    inside[np.cumsum(sizes) - 1] = False  # no pair runs from one word into the next
    pairs = (data * 263 + np.roll(data, -1))[inside] % PAIRS
    return np.array([zlib.crc32(w) for w in spelled]) % WORDS, pairs, sizes - 1


def split(text: str) -> list[str]:
    """The words of ``text``, long ones in successive pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[k:k + LONGEST] for w in words for k in range(0, len(w), LONGEST)]


def windows(rows: list[int]) -> np.ndarray:
    """Overlapping windows over a text's word rows; one of padding if it has none."""
    count = max(1, -(-(len(rows) - LENGTH) // STRIDE) + 1)
    held = np.zeros((count - 1) * STRIDE + LENGTH, np.int64)
    held[:len(rows)] = rows
    return np.lib.stride_tricks.sliding_window_view(held, LENGTH)[::STRIDE]


class Network:
    def __init__(self, seed: int = 5):
        rng, h = np.random.default_rng(seed), STATE
        self.weights = {
            "words": rng.normal(0, 0.3, (WORDS, VECTOR)), "pairs": rng.normal(0, 0.3, (PAIRS, VECTOR)),
            "enter": rng.normal(0, 0.25, (2 * VECTOR, 6 * h)), "shift": np.zeros(6 * h),
            "again": rng.normal(0, 0.3, (2, h, 3 * h)), "attend": rng.normal(0, 0.3, 2 * h),
            "out": rng.normal(0, 0.3, 2 * h), "base": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.forget()

    def forget(self) -> None:
        """Drop what this process remembers of words and their layer inputs."""
        self.known, self.entered, self.count = Words(), np.zeros((0, 6 * STATE), np.float32), 0

    def __getstate__(self) -> dict:
        return {"weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.weights = state["weights"]
        self.forget()

    def vectors(self, hashes: np.ndarray, pairs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The input vectors of words that ``hashed`` returned."""
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        means = np.add.reduceat(self.weights["pairs"][pairs], starts) / sizes[:, None]
        return np.concatenate([self.weights["words"][hashes], means], axis=1).astype(np.float32)

    def read(self, inputs: np.ndarray, real: np.ndarray, trace: list | None = None) -> tuple:
        """Logits of windows from their layer inputs (place, window, 6 * STATE); ``real`` marks words, not padding."""
        h, w, (places, count, _) = STATE, self.weights, inputs.shape
        both = np.stack([inputs[:, :, :3 * h], inputs[::-1, :, 3 * h:]], axis=1)
        state, states = np.zeros((2, count, h), np.float32), np.empty((places, 2, count, h), np.float32)
        for t in range(places):
            again = state @ w["again"]
            gates = sigmoid(both[t, :, :, :2 * h] + again[:, :, :2 * h])
            keep, reset = gates[:, :, :h], gates[:, :, h:]
            new = np.tanh(both[t, :, :, 2 * h:] + reset * again[:, :, 2 * h:])
            if trace is not None:
                trace.append((state, keep, reset, new, again[:, :, 2 * h:]))
            state = states[t] = new + keep * (state - new)
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        weight = np.exp(np.clip(joined @ w["attend"], -30, 30)) * real
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, joined)
        return pooled @ w["out"] + w["base"], pooled, weight, joined

    def gradients(self, rows: np.ndarray, labels: np.ndarray, words: Words) -> dict[str, np.ndarray]:
        """Of the log loss over windows of word rows."""
        h, w = STATE, self.weights
        distinct, where = np.unique(rows.T, return_inverse=True)
        where = where.reshape(rows.T.shape)
        hashes, pairs, sizes = hashed([words.spelled[i] for i in distinct])
        vectors = self.vectors(hashes, pairs, sizes)
        trace: list = []
        logits, pooled, weight, joined = self.read((vectors @ w["enter"] + w["shift"])[where], _real(rows), trace)
        error = ((sigmoid(logits) - labels) / len(rows)).astype(np.float32)
        pool = error[:, None] * w["out"]
        score = np.einsum("tbh,bh->tb", joined, pool)
        score = weight * (score - (weight * score).sum(axis=0))
        back = weight[:, :, None] * pool + score[:, :, None] * w["attend"]
        back = np.stack([back[:, :, :h], back[::-1, :, h:]], axis=1)
        entered, again, carry = np.empty((len(trace), 2, len(rows), 3 * h), np.float32), np.zeros_like(w["again"]), 0
        for t in reversed(range(len(trace))):
            before, keep, reset, new, held = trace[t]
            carry = carry + back[t]
            inner = carry * (1 - keep) * (1 - new * new)
            gate = np.concatenate([carry * (before - new) * keep * (1 - keep), inner * held * reset * (1 - reset)], axis=2)
            entered[t] = np.concatenate([gate, inner], axis=2)
            turned = np.concatenate([gate, inner * reset], axis=2)
            again += before.transpose(0, 2, 1) @ turned
            carry = carry * keep + turned @ w["again"].transpose(0, 2, 1)
        entered = np.concatenate([entered[:, 0], entered[::-1, 1]], axis=2).reshape(-1, 6 * h)
        per_word = learning.added(where.ravel(), entered, len(distinct))
        inputs = per_word @ w["enter"].T
        return {"out": pooled.T @ error, "base": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", score, joined),
                "again": again, "enter": vectors.T @ per_word, "shift": per_word.sum(axis=0),
                "words": learning.added(hashes, inputs[:, :VECTOR], WORDS),
                "pairs": learning.added(pairs, np.repeat(inputs[:, VECTOR:] / sizes[:, None], sizes, axis=0), PAIRS)}

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Of windows of word rows from ``known``."""
        if new := len(self.known.spelled) - self.count:
            if len(self.known.spelled) > len(self.entered):
                room = np.empty((len(self.known.spelled) * 3 // 2, 6 * STATE), np.float32)
                room[:self.count] = self.entered[:self.count]
                self.entered = room
            vectors = self.vectors(*hashed(self.known.spelled[-new:]))
            self.entered[self.count:self.count + new] = vectors @ self.weights["enter"] + self.weights["shift"]
            self.count += new
        return np.concatenate([self.read(self.entered[rows[k:k + 256].T], _real(rows[k:k + 256]))[0]
                               for k in range(0, len(rows), 256)])


def _real(rows: np.ndarray) -> np.ndarray:
    real = rows.T > 0
    real[0] = True  # so that a window of padding has a weight to share
    return real


def train(examples: list[tuple[str, int]], steps: int = STEPS) -> Network:
    """A network fitted to (text, label) pairs; the same input gives the same network."""
    network, rng = Network(), np.random.default_rng(3)
    words = network.known
    bags = {label: [windows([words[w] for w in split(text)]) for text, own in examples if own == label] for label in (0, 1)}
    if not bags[0] or not bags[1]:
        network.weights["out"][:] = 0
        network.weights["base"][:] = 4.0 if bags[1] else -4.0
        return network
    adam = learning.Adam(network.weights, 0.01)
    worst = {label: [bag[rng.integers(len(bag))] for bag in own] for label, own in bags.items()}
    labels = np.repeat([1.0, 0.0, 0.0, 0.0], BATCH // 4).astype(np.float32)  # toxic documents are the rarer ones
    for step in range(steps):
        adam.rate = 0.012 * (1 - step / steps) + 2e-4
        if step and step % 60 == 0:
            network.count = 0
            for label, own in bags.items():
                scores = np.split(network.logits(np.concatenate(own)), np.cumsum([len(b) for b in own])[:-1])
                worst[label] = [bag[s.argmax()] for bag, s in zip(own, scores)]
        toxic = [worst[1][i] for i in rng.integers(0, len(bags[1]), BATCH // 4)]
        clean = [worst[0][i] if i % 4 else bags[0][i][rng.integers(len(bags[0][i]))]
                 for i in rng.integers(0, len(bags[0]), BATCH // 4 * 3)]
        adam.update(network.gradients(np.stack(toxic + clean), labels, words))
    network.forget()
    return network


def learn(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> Network:
    """Train on ``labels.toxic`` outside the held-out fold of ``doc_id``."""
    return train(learning.labelled(docs, labels, "toxic", folds, held_out, {0: CLEAN, 1: TOXIC}, MOST_CHARS))


def score(network: Network, texts: list[str]) -> tuple[np.ndarray]:
    """The toxicity of each whole text, 0 to 1; an empty one is scored as a window of padding."""
    if len(network.known) > REMEMBERED:
        network.forget()
    rows = [windows(list(map(network.known.__getitem__, split(t)))) for t in texts]
    starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
    return (sigmoid(np.maximum.reduceat(network.logits(np.concatenate(rows)), starts)).astype(np.float64),)


def predict(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and score (0 to 1) of every document; null and empty texts are scored as a window of padding."""
    return learning.scored(docs, network, score, "score double")


def acceptable(docs: DataFrame, network: Network, limit: float = 0.5) -> DataFrame:
    """``docs`` scored below ``limit``, all columns kept."""
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(sent.value, texts)[0] for _, texts in frames.texts(batch)]
            if found:
                yield batch.filter(pa.array(np.concatenate(found) < limit))

    return docs.mapInArrow(kept, docs.schema)
