"""Quality classifier: a small convolutional network over the bytes of a document.

Learned filters slide over every byte of the text. Overlapping chunks cover the whole document;
each keeps the strongest response of every filter, the chunks' responses are averaged, and a
logistic unit turns them into one probability. A repeated or monotonous chunk excites fewer
filters than running text does, so repetition shows without being counted.

The network is fitted in numpy on a bounded sample of labelled documents and then applied to every
document where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.llm.labels import sample_labelled

WIDTH = 5
HALF_CHUNK = 256  # chunks are two halves long and start at every half
BYTES_AT_ONCE = 64 * HALF_CHUNK
CHUNKS_AT_ONCE = 128


@dataclass
class Network:
    filters: np.ndarray  # WIDTH x 256 x filters: the weight of each byte at each place of a filter
    bias: np.ndarray
    output: np.ndarray
    output_bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of ``data``, whose last axis is bytes."""
        n = data.shape[-1] - WIDTH + 1
        out = self.filters[0][data[..., :n]]
        for k in range(1, WIDTH):
            out += self.filters[k][data[..., k : k + n]]
        return out

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in each chunk each filter responds most, and how much; a few chunks at a time."""
        places, values = [], []
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            found = self.responses(chunks[at : at + CHUNKS_AT_ONCE])
            places.append(found.argmax(axis=1))
            values.append(np.take_along_axis(found, places[-1][:, None], 1)[:, 0])
        return np.concatenate(places), np.concatenate(values)

    def score(self, text: bytes) -> float:
        """Probability of label 1. Texts shorter than a filter are filled up with zero bytes."""
        data = np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)
        halves = []
        for at in range(0, len(data) - WIDTH + 1, BYTES_AT_ONCE):
            found = self.responses(data[at : at + BYTES_AT_ONCE + WIDTH - 1])
            halves.append(np.maximum.reduceat(found, np.arange(0, len(found), HALF_CHUNK)))
        half = np.concatenate(halves)
        chunks = np.maximum(half[:-1], half[1:]) if len(half) > 1 else half
        pooled = np.maximum(chunks + self.bias, 0).mean(axis=0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.output + self.output_bias, -30, 30))))


def chunks_of(text: bytes) -> np.ndarray:
    """All chunks of a text as rows of bytes."""
    size = 2 * HALF_CHUNK + WIDTH - 1
    data = np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)
    # A short last chunk repeats its last places, which changes no maximum.
    return np.stack([data[s : s + size] if len(data) - s >= size else np.resize(data[s:], size) for s in range(0, max(1, len(text) - HALF_CHUNK), HALF_CHUNK)])


def fit(texts: list[bytes], labels: np.ndarray, filters: int = 16, epochs: int = 8, seed: int = 1) -> Network:
    """A network fitted by Adam to the log loss, from whole texts."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                  rng.normal(0, 0.3, filters).astype(np.float32), 0.0)
    data = [chunks_of(t) for t in texts]
    names = ("filters", "bias", "output", "output_bias")
    moments = {n: [np.zeros_like(getattr(net, n), np.float32), np.zeros_like(getattr(net, n), np.float32)] for n in names}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            if not len(batch):
                continue
            x, doc = np.concatenate([data[i] for i in batch]), np.repeat(np.arange(len(batch)), [len(data[i]) for i in batch])
            place, strongest = net.strongest(x)
            pooled = np.maximum(strongest + net.bias, 0)
            share = 1 / np.bincount(doc)
            mean = np.stack([np.bincount(doc, pooled[:, f]) for f in range(filters)], 1) * share[:, None]
            error = (1 / (1 + np.exp(-np.clip(mean @ net.output + net.output_bias, -30, 30))) - labels[batch]) / len(batch)
            back = (error * share)[doc][:, None] * net.output * (pooled > 0)
            gradient = np.stack([
                np.bincount((np.take_along_axis(x, place + k, 1).astype(np.int64) * filters + np.arange(filters)).ravel(), back.ravel(), 256 * filters).reshape(256, filters)
                for k in range(WIDTH)])
            step += 1
            for name, g in zip(names, (gradient, back.sum(0), error @ mean, error.sum())):
                m, v = moments[name]
                m[...] = 0.9 * m + 0.1 * g
                v[...] = 0.999 * v + 0.001 * g * g
                change = 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                setattr(net, name, (getattr(net, name) - change).astype(np.float32))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 3000, text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the label is 1, for every row of ``docs``.

    ``labels`` holds (doc_id, label). The network learns from the whole texts of at most
    ``max_examples`` of them, which the driver holds; scoring reads whole texts too. Null texts count
    as empty. Without any labels every score is close to a half.
    """
    data = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    rows = sorted(sample_labelled(data, labels, max_examples).select("doc_id", "data", "label").collect())
    net = fit([bytes(r.data) for r in rows], np.array([r.label for r in rows], np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array([net.score(t.as_py()) for t in batch.column(1)], pa.float64())})

    return data.mapInArrow(score, "doc_id long, score double")
