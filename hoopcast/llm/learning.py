"""What the text classifiers share: a bounded labelled sample, Adam, and scoring in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm import frames


def remainder(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its ``doc_id`` as text, modulo ``folds``; null without one."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample(rows: DataFrame, label: str, most: int | dict) -> DataFrame:
    """About ``most`` rows of each value of ``label`` (or ``most[value]``), chosen by a hash of ``doc_id``.

    The share to keep follows from one count per label, so the sample stays
    within a few per cent of its bound however many rows there are.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chance = F.lit(0.0)
    for value, n in counts.items():
        chance = F.when(F.col(label) == value, F.lit((most[value] if isinstance(most, dict) else most) / n)).otherwise(chance)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < chance * (1 << 30))


def labelled(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int | dict,
             most_chars: int, more: Sequence[str] = ()) -> list[tuple]:
    """(text, columns in ``more``, label) of a bounded sample to learn from, in a fixed order.

    Only documents outside the held-out fold with a label and at most
    ``most_chars`` characters of text are learned from.  A document labelled
    more than once counts with its largest label.
    """
    known = (labels.where(F.col(label).isNotNull() & (remainder(F.col("doc_id"), folds) != held_out))
             .groupBy("doc_id").agg(F.max(label).alias("label_")))
    chosen = F.broadcast(sample(known, "label_", most))
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select("doc_id", text.alias("text"), *more).where(F.length("text") <= most_chars).join(chosen, "doc_id")
            .select("doc_id", "text", *more, F.col("label_").cast("int")).collect())
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r[:2])]


class Adam:
    """Adaptive gradient steps on a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.weights[k].dtype)


def added(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``values`` per row number, as a table of ``size`` rows."""
    return np.stack([np.bincount(rows, values[:, k], size) for k in range(values.shape[1])], axis=1).astype(np.float32)


def scored(docs: DataFrame, model, score: Callable, columns: str, more: Sequence[str] = ()) -> DataFrame:
    """doc_id and what ``score(model, texts, *more)`` returns for whole texts, a tuple of values for ``columns``.

    The model, a few MB, is broadcast; rows stay where they are.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in frames.texts(batch):
                doc_id, _, *own = (c.slice(first, len(texts)) for c in batch.columns)
                found = score(sent.value, texts, *[c.to_pylist() for c in own])
                yield pa.RecordBatch.from_arrays([doc_id, *map(pa.array, found)], names)

    return docs.select("doc_id", "text", *more).mapInArrow(run, schema)
