"""Language identification by a byte convolutional network.

Texts are read as UTF-8 bytes in windows of fixed length.  Each byte has a
learned vector; filters of several widths slide over a window, each keeps its
highest response there, and a softmax over these gives the language.  A
document's language is the one with the highest mean probability over all its
windows.  The network is trained in NumPy on a bounded sample and a fixed
number of steps, then applied to batches of windows in every task.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm import learning

WINDOW, WIDTHS, FILTERS, VECTOR = 192, (2, 3, 4), 10, 6
PER_LANGUAGE = 1500
"""Documents per language to learn from, one window of each."""
STEPS, BATCH = 500, 64
UNKNOWN = "und"


def windows(data: bytes) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``, the last one padded with zeros."""
    rows = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class Network:
    """The weights: byte vectors, one filter bank for all widths (short filters end in zeros), and the output layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng, count = np.random.default_rng(seed), FILTERS * len(WIDTHS)
        self.languages = languages
        self.inside = np.repeat([[w > k for w in WIDTHS for _ in range(FILTERS)] for k in range(max(WIDTHS))], VECTOR, axis=0)
        self.weights = {"bytes": rng.normal(0, 0.5, (256, VECTOR)), "filters": rng.normal(0, 0.3, self.inside.shape) * self.inside,
                        "bias": np.zeros(count), "out": rng.normal(0, 0.1, (count, len(languages))), "base": np.zeros(len(languages))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def seen(self, rows: np.ndarray) -> np.ndarray:
        """What a filter sees at each place: the vectors of the widest filter's bytes in turn."""
        vectors, steps = self.weights["bytes"][rows], WINDOW - max(WIDTHS) + 1
        return np.concatenate([vectors[:, k:k + steps] for k in range(max(WIDTHS))], axis=2)

    @functools.cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to every pair of bytes in a filter's first half and in its second: a convolution is then two lookups."""
        single = np.einsum("bv,kvf->kbf", self.weights["bytes"], self.weights["filters"].reshape(4, VECTOR, -1))
        first, second = (single[k][:, None] + single[k + 1][None] for k in (0, 2))
        return first.reshape(1 << 16, -1), second.reshape(1 << 16, -1)

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """Highest response of each filter in each window."""
        over = rows.T.astype(np.int64)  # places first, so that the maximum runs along memory
        pair, steps = over[:-1] * 256 + over[1:], WINDOW - max(WIDTHS) + 1
        response = self.pairs[0].take(pair[:steps], axis=0)
        response += self.pairs[1].take(pair[2:], axis=0)
        top = np.maximum.reduce(response.reshape(steps, -1), axis=0).reshape(len(rows), -1)
        return np.maximum(top + self.weights["bias"], 0)

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights["out"] + self.weights["base"]
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        seen = self.seen(rows)
        response = seen @ self.weights["filters"]
        at = response.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(response, at[:, None], axis=1)[:, 0] + self.weights["bias"], 0)
        error = self.chances(pooled)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = error @ self.weights["out"].T * (pooled > 0)
        best = np.take_along_axis(seen, at[:, :, None], axis=1)  # window, filter, input at the filter's best place
        vectors = back[:, :, None] * self.weights["filters"].T
        places = rows[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))]
        return {"out": pooled.T @ error, "base": error.sum(axis=0), "bias": back.sum(axis=0),
                "filters": np.einsum("nf,nfi->if", back, best) * self.inside,
                "bytes": learning.added(places.ravel(), vectors.reshape(-1, VECTOR), 256)}


def train(texts: list[str], languages: list[str], steps: int = STEPS) -> Network:
    """A network fitted to windows of labelled texts; the same input gives the same network."""
    network = Network(sorted(set(languages)))
    if not texts:
        return network
    parts = [(row, network.languages.index(lang)) for text, lang in zip(texts, languages) for row in windows(text.encode())[:4]]
    rows, labels = np.stack([p[0] for p in parts]), np.array([p[1] for p in parts])
    rng, adam = np.random.default_rng(11), learning.Adam(network.weights, 0.01)
    for step in range(steps):
        adam.rate = 0.01 * (1 - step / steps) + 1e-4
        chosen = rng.integers(0, len(rows), BATCH)
        adam.update(network.gradients(rows[chosen], labels[chosen]))
    return network


def learn(docs: DataFrame, folds: int = 4, held_out: int = 2) -> Network:
    """Train on documents with a ``lang``, outside the held-out fold of ``doc_id``."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (learning.remainder(F.col("doc_id"), folds) != held_out))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    part = F.substr("text", start, F.lit(WINDOW)).alias("part")  # a stretch from anywhere in the text
    rows = sorted(learning.sample(known, "lang", PER_LANGUAGE).select("doc_id", part, "lang").collect())
    return train([r[1] for r in rows], [r[2] for r in rows])


def identify(network: Network, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and its mean probability of each whole text; ``und`` and 0 without letters or languages."""
    parts = [windows(t.encode("utf-8", "replace")) for t in texts]
    counts, named = np.array([len(p) for p in parts]), [any(map(str.isalpha, t)) for t in texts]
    if not sum(counts) or not network.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    rows = np.concatenate(parts)
    chances = np.concatenate([network.chances(network.pooled(rows[k:k + 32])) for k in range(0, len(rows), 32)])
    sums = np.zeros((len(texts), len(network.languages)))
    np.add.at(sums, np.repeat(np.arange(len(texts)), counts), chances)
    means = sums / np.maximum(counts, 1)[:, None]
    best = means.argmax(axis=1)
    return ([network.languages[b] if ok else UNKNOWN for b, ok in zip(best, named)],
            np.where(named, np.minimum(means.max(axis=1), 1), 0))


def predict(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document; null texts are ``und``."""
    return learning.scored(docs, network, identify, "lang_pred string, score double")
