"""A text quality classifier: a small convolutional network over bytes, in NumPy.

The bytes of a whole document are embedded and read in overlapping chunks of
eight bytes, four bytes apart. Every learned filter gives each chunk a value,
the largest value over the document is kept, and these are combined into one
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.llm.common import free_name, text_udf
from marketheat.session import ship_package

STEP = 4  # bytes from one chunk to the next; a chunk is two steps long
EMBEDDING = 8
FILTERS = 32
SAMPLE = 4000  # labelled documents to learn from, at most
EPOCHS = 8
_PIECE = 1 << 18  # bytes of a document looked at in one go


@dataclass
class Network:
    """``embedding``: 256 bytes by EMBEDDING; ``filters``: two steps by FILTERS; then a weight and bias for each filter, and a bias."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        n = 2 * STEP * EMBEDDING
        return cls(normal(256, EMBEDDING, scale=1), normal(n, FILTERS, scale=n**-0.5), np.zeros(FILTERS, np.float32), normal(FILTERS, scale=0.1), np.zeros(1, np.float32))

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest value of each filter over all chunks, and the first chunk that has it. Zero bytes fill up the last chunk."""
        n = max(2, -(-len(data) // STEP)) * STEP
        data = np.pad(data, (0, n - len(data)))
        half = len(self.filters) // 2
        most, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        both = np.concatenate([self.filters[:half], self.filters[half:]], axis=1)
        for start in range(0, n - STEP, _PIECE):
            steps = self.embedding[data[start : start + _PIECE + STEP]].reshape(-1, half)
            values = steps @ both
            values = values[:-1, :FILTERS] + values[1:, FILTERS:]
            top = values.argmax(0)
            found = values[top, np.arange(FILTERS)]
            where = np.where(found > most, top + start // STEP, where)
            most = np.maximum(most, found)
        return most, where

    def score(self, text: str) -> float:
        """The probability that the text is labelled 1."""
        most, _ = self.pooled(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
        return float(1 / (1 + np.exp(-np.float64(np.maximum(most + self.bias, 0) @ self.weights + self.offset[0]))))

    def gradients(self, data: np.ndarray, label: float) -> list[np.ndarray]:
        """Of the log loss of one document, in the order of the fields."""
        n = max(2, -(-len(data) // STEP)) * STEP
        data = np.pad(data, (0, n - len(data)))
        most, where = self.pooled(data)
        active = np.maximum(most + self.bias, 0)
        error = np.float32(1 / (1 + np.exp(-(active @ self.weights + self.offset[0]))) - label)
        back = error * self.weights * (active > 0)
        chunk = data[where[:, None] * STEP + np.arange(2 * STEP)]  # the eight bytes behind each filter's largest value
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, chunk, (self.filters.T * back[:, None]).reshape(FILTERS, 2 * STEP, EMBEDDING))
        return [embedding, self.embedding[chunk].reshape(FILTERS, -1).T * back, back, error * active, np.array([error])]


def train(texts: list[str], labels: list[float], epochs: int = EPOCHS, batch: int = 32, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit the network by Adam steps on batches of documents."""
    net, rng = Network.untrained(seed), np.random.default_rng(seed)
    fields = [net.embedding, net.filters, net.bias, net.weights, net.offset]
    mean, square = ([np.zeros_like(f) for f in fields] for _ in range(2))
    data = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    step, steps = 0, epochs * -(-len(data) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for rows in (order[i : i + batch] for i in range(0, len(data), batch)):
            step += 1
            total = [sum(g) / len(rows) for g in zip(*(net.gradients(data[i], labels[i]) for i in rows), strict=True)]
            for f, g, m, s in zip(fields, total, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                f -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Network:
    """Train on at most ``sample`` labelled documents, picked by a hash of their id.

    Their whole texts are read. The bound holds for training alone. Rows without an id or label teach nothing, repeated labels
    are averaged, and of texts that share an id one is used. Without any
    labelled document the network stays untrained. The picked ids, at most
    ``sample``, are broadcast, so documents aren't moved.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    picked = known.groupBy(doc_id).agg(F.avg(label).alias("label")).withColumn("pick", F.xxhash64(doc_id)).orderBy("pick", doc_id).limit(sample)
    found = docs.select(doc_id, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(picked), doc_id)
    rows = found.groupBy(doc_id, "label").agg(F.max("text").alias("text")).orderBy(doc_id).collect()
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_quality(docs: DataFrame, network: Network, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with the probability of a good label (null texts: as empty ones) in one more column; returns the frame and its name."""
    ship_package(docs.sparkSession)
    name = free_name(docs, "quality_score")
    return docs.withColumn(name, text_udf(lambda: network.score, "double", pa.float64())(F.col(text))), name
