"""Toxicity scores from a sparse logistic regression over hashed word n-grams."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.columns import append_columns, keep_where, texts_of

BITS = 18
# Keeps letters (lower-cased), digits and every byte of a non-ASCII character; all else separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs with one word skipped, as (row, feature) arrays."""
    split = [t.encode().translate(_FOLD).split() for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(w) for w in split])
    one = np.fromiter(map(zlib.crc32, itertools.chain.from_iterable(split)), np.uint64, len(rows))
    found, places = [], []
    for gap, odd in ((0, 0x9E3779B97F4A7C15), (1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB)):
        n = max(0, len(one) - gap)
        same = rows[:n] == rows[gap:]
        h = (one[:n] * np.uint64(0xD6E8FEB86659FD93) * np.uint64(gap > 0) + one[gap:] + np.uint64(gap)) * np.uint64(odd)
        found.append((h >> np.uint64(64 - BITS))[same].astype(np.int64))
        places.append(rows[:n][same])
    return np.concatenate(places), np.concatenate(found)


class FtrlProximal:
    """Follow-the-regularised-leader updates with a learning rate for each coordinate.

    The L1 term keeps coordinates at zero until their gradients add up to more than
    ``l1``. The last coordinate is the bias, which isn't regularised.
    """

    def __init__(self, size: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.full(len(self.z), self.l1)
        l1[-1] = 0
        pull = np.sign(z) * np.maximum(np.abs(z) - l1[at], 0)
        return -pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        at = np.append(at, len(self.z) - 1)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, epochs: int = 4, least_documents: int = 4) -> np.ndarray:
    """Weights learned from at most ``max_documents`` labelled documents, bias last.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with nulls are left out, of
    several labels the highest counts). The documents are those whose ids hash lowest.
    They are read where they lie; only their features meet in the one training task,
    whose input the bound limits. Features of fewer than ``least_documents`` of them tell
    nothing about others and are left out. Without labelled documents all weights are zero.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("_toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    # Bounded by max_documents rows of an id and a label.
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start():
        def compute(batch):
            row, feature = features(texts_of(batch, "text"))
            pairs = np.unique(row << BITS | feature)
            ends = np.searchsorted(pairs >> BITS, np.arange(1, batch.num_rows + 1))
            values = pa.array((pairs & ((1 << BITS) - 1)).astype(np.int32))
            return [pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values)]
        return compute

    examples = append_columns(joined, T.StructType([T.StructField("features", T.ArrayType(T.IntegerType()))]), start)

    def fit(batches):
        rows = [(np.asarray(f.values), y) for b in batches
                for f, y in zip(b.column("features"), b.column("_toxic").to_pylist())]
        seen = np.zeros(1 << BITS, np.int64)
        for f, _ in rows:
            seen[f] += 1
        rows = [(f[seen[f] >= least_documents], y) for f, y in rows]
        model = FtrlProximal(1 << BITS)
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                model.learn(*rows[i])
        w = model.weights()
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["feature", "weight"])

    ordered = examples.select("doc_id", "_toxic", "features").repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", F.hash("features"))
    weights = np.zeros((1 << BITS) + 1)
    for at, w in ordered.mapInArrow(fit, "feature long, weight double").collect():
        weights[at] = w
    return weights


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold`` on).

    Each feature counts once per text. Null and empty texts get the score of the bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        w = shared.value

        def compute(batch):
            row, feature = features(texts_of(batch, "text"))
            used = w[feature] != 0
            pairs = np.unique(row[used] << BITS | feature[used])
            total = w[-1] + np.bincount(pairs >> BITS, w[pairs & ((1 << BITS) - 1)], batch.num_rows)
            p = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            return [pa.array(p), pa.array((p >= threshold).astype(np.int32))]

        return compute

    return append_columns(docs, T.StructType([
        T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]), start)


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with the columns of ``docs``."""
    return keep_where(docs, lambda d: score(d, weights, threshold), "predicted = 0")
