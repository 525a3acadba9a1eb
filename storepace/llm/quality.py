"""Document quality from a byte-level convolutional network in numpy.

Learned filters slide over overlapping chunks that cover the whole text.
Each chunk keeps every filter's strongest response, the chunks' responses
are averaged, and a logistic unit turns them into one probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storepace.llm.labels import training_sample
from storepace.llm.words import slices, text_bytes


@dataclass
class Network:
    """Byte vectors, filters over ``width`` bytes, and the output unit."""

    vectors: np.ndarray  # 256 x d
    filters: np.ndarray  # width * d x n
    bias: np.ndarray  # n
    output: np.ndarray  # n + 1, the last is its bias
    width: int = 8
    stride: int = 2

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Response of each filter at each place of each chunk, and the windows."""
        seen = self.vectors[chunks].reshape(len(chunks), -1)
        d = self.vectors.shape[1]
        at = np.lib.stride_tricks.sliding_window_view(seen, self.width * d, axis=1)[:, :: self.stride * d]
        out = at.reshape(-1, self.width * d) @ self.filters
        out = out.reshape(len(chunks), -1, out.shape[1])
        return out, at

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        return np.maximum(self.respond(chunks)[0].max(1) + self.bias, 0)

    def probability(self, mean_response: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(mean_response @ self.output[:-1] + self.output[-1], -30, 30)))


CHUNK, OVERLAP = 256, 8


def cut(data: np.ndarray, offsets: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray]:
    """Chunks that cover each row, padded with zero bytes, and the rows' counts."""
    size = np.diff(offsets)
    step = chunk - overlap
    count = np.maximum(1, -(-(size - overlap) // step))
    row = np.repeat(np.arange(len(size)), count)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * step
    at = start[:, None] + np.arange(chunk)
    inside = at < offsets[row + 1][:, None]
    if not len(data):
        return np.zeros(at.shape, np.uint8), count
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0), count


def train(
    chunks: list[np.ndarray],
    labels: np.ndarray,
    n: int = 24,
    d: int = 4,
    steps: int = 500,
    batch: int = 64,
    take: int = 6,
) -> Network:
    """Fit ``n`` filters by Adam; ``chunks`` has an array of chunks per text.

    A step sees ``take`` random chunks of ``batch`` random texts, half of
    each label. Without texts of both labels the network is a constant.
    """
    rng = np.random.default_rng(5)
    net = Network(
        rng.normal(0, 0.5, (256, d)).astype("f4"),
        rng.normal(0, 0.3, (8 * d, n)).astype("f4"),
        np.zeros(n, "f4"),
        np.append(rng.normal(0, 0.3, n), 0).astype("f4"),
    )
    weights = [net.vectors, net.filters, net.bias, net.output]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    of = [np.flatnonzero(labels == c) for c in (0, 1)]
    if not len(of[0]) or not len(of[1]):  # nothing to tell apart: the labels' share
        net.output[:] = 0
        net.output[-1] = np.log((len(of[1]) + 1) / (len(of[0]) + 1))
        return net
    for step in range(1, steps + 1):
        texts = np.concatenate([rng.choice(of[c], batch // 2) for c in (0, 1)])  # both classes alike
        x = np.concatenate([chunks[t][rng.integers(0, len(chunks[t]), take)] for t in texts])
        out, windows = net.respond(x)
        best = out.argmax(1)
        top = np.take_along_axis(out, best[:, None], 1)[:, 0] + net.bias
        mean = np.maximum(top, 0).reshape(batch, take, n).mean(1)
        error = (net.probability(mean) - labels[texts]).astype("f4") / batch
        back = np.repeat(error[:, None] * net.output[:-1] / take, take, 0) * (top > 0)
        won = windows[np.arange(len(x))[:, None], best]  # chunk x filter x window
        g_filters = np.einsum("cfw,cf->wf", won, back, optimize=True)
        to_bytes = (back[:, :, None] * net.filters.T).reshape(len(x), n, net.width, d)
        seen = x[np.arange(len(x))[:, None, None], best[:, :, None] * net.stride + np.arange(net.width)].ravel()
        g_vectors = np.stack([np.bincount(seen, to_bytes[..., i].ravel(), 256) for i in range(d)], 1)
        g_output = np.append(error @ mean, error.sum()) + 1e-4 * net.output
        rate = 0.01 * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, (g_vectors, g_filters, back.sum(0), g_output), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype("f4")
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, texts: int = 4000, chunks_per_text: int = 24) -> Network:
    """Train on at most ``texts`` labelled documents (``doc_id``, ``label``).

    Of each text up to ``chunks_per_text`` chunks are taken at random from
    all of it, so what reaches the Spark driver is bounded however long the
    texts are.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            drawn = []
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                own, _ = cut(data[a:b], np.array([0, b - a]))
                drawn.append(np.random.default_rng(b - a).permutation(own)[:chunks_per_text].tobytes())
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(drawn, pa.binary())], names=["label", "chunks"])

    sample = training_sample(docs, labels, texts).select("label", "text")
    rows = sample.mapInArrow(draw, "label int, chunks binary").collect()
    chunks = [np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK) for r in rows]
    return train(chunks, np.array([r["label"] for r in rows], int))


def score_quality(docs: DataFrame, network: Network, columns: Sequence[str] | None = None) -> DataFrame:
    """``columns`` (all by default) of each row and ``score``, the probability
    that the document is good.

    Every byte of every text is seen. A null or empty text is one chunk of
    zero bytes; equal texts score alike; a column named ``score`` is replaced.
    """
    net = docs.sparkSession.sparkContext.broadcast(pickle.dumps(network))
    columns = [c for c in (docs.columns if columns is None else columns) if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = pickle.loads(net.value)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            scores = [np.empty(0)]
            for lo, hi in slices(offsets, 1 << 19):
                chunks, count = cut(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                pooled = np.concatenate([network.pooled(chunks[i : i + 4096]) for i in range(0, len(chunks), 4096)])
                total = np.add.reduceat(pooled.astype("f8"), np.cumsum(count) - count)
                scores.append(network.probability(total / count[:, None]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(np.concatenate(scores))], names=[*columns, "score"]
            )

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns]
    return docs.mapInArrow(score, ", ".join([*fields, "score double"]))
