"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the UTF-8 bytes of the whole text. Their activations are
averaged in overlapping chunks, a hidden layer reads each chunk, and the greatest
value of each hidden unit over all chunks gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.hashing import text_blocks
from ledgerlens.llm.labels import held_out, labelled_sample

WIDTH, FILTERS, HIDDEN = 3, 16, 16
#: Bytes in half a chunk; chunks overlap by half.
HALF = 128
#: Weight, in bytes, of the usual activation in a chunk's mean, so that short texts aren't extreme.
PRIOR = 64.0
THRESHOLD = 0.3


class ByteNetwork:
    """The network's weights, its forward pass over a run of texts, and its training."""

    def __init__(self, seed: int = 11) -> None:
        chance = np.random.default_rng(seed)
        self.weights = {
            "filters": chance.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
            "usual": np.full(FILTERS, 0.35, np.float32),
            "hidden": chance.normal(0, 1.0, (FILTERS, HIDDEN)).astype(np.float32),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": chance.normal(0, 0.3, HIDDEN).astype(np.float32),
            "out_bias": np.ones(1, np.float32),
        }

    def forward(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Probabilities of the texts, and what the gradient needs."""
        w, sizes = self.weights, np.diff(offsets)
        halves = -(-(sizes + WIDTH - 1) // HALF)  # zeros part the texts
        first = np.concatenate(([0], np.cumsum(halves)))
        padded = np.zeros((first[-1] + 1) * HALF, np.uint8)
        real = np.zeros(len(padded), bool)
        at = np.arange(len(data)) + np.repeat(first[:-1] * HALF - offsets[:-1], sizes)
        padded[at], real[at] = data, True
        z = sum(w["filters"][k][padded[k:len(padded) - HALF + k]] for k in range(WIDTH))
        active = np.maximum(z, 0) * real[:-HALF, None]
        sums, counts = active.reshape(-1, HALF, FILTERS).sum(1), real[:-HALF].reshape(-1, HALF).sum(1)
        # Chunk i is half i with the next one; a text's last half joins only the one before it.
        joined = np.ones(len(sums), bool)
        joined[first[1:] - 1] = False
        counts, sums = counts + np.append(counts[1:], 0) * joined, sums + np.append(sums[1:], sums[:1], 0) * joined[:, None]
        means = (sums + PRIOR * w["usual"]) / (counts + PRIOR)[:, None]
        # The lone last half repeats the chunk before it.
        lone = np.flatnonzero(~joined & np.append(False, joined[:-1]))
        means[lone] = means[lone - 1]
        hidden = np.maximum(means @ w["hidden"] + w["hidden_bias"], 0)
        pooled = np.maximum.reduceat(hidden, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)))
        return {"p": score, "pooled": pooled, "hidden": hidden, "means": means, "counts": counts, "first": first, "z": z, "real": real, "bytes": padded}

    def gradient(self, run: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; only the chunks that won the pooling carry it."""
        w, first = self.weights, run["first"]
        error = (run["p"] - labels) / len(labels)
        grad = {"out": run["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}
        d_hidden = np.zeros_like(run["hidden"])
        for text, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            won = a + run["hidden"][a:b].argmax(0)
            d_hidden[won, np.arange(HIDDEN)] += error[text] * w["out"] * (run["pooled"][text] > 0)
        grad["hidden"], grad["hidden_bias"] = run["means"].T @ d_hidden, d_hidden.sum(0)
        chunks = np.flatnonzero(d_hidden.any(1))
        d_means = (d_hidden[chunks] @ w["hidden"].T) / (run["counts"][chunks] + PRIOR)[:, None]
        grad["usual"] = PRIOR * d_means.sum(0)
        last = np.isin(chunks + 1, first)
        places = np.concatenate((chunks, chunks[~last] + 1))[:, None] * HALF + np.arange(HALF)
        d_z = np.repeat(np.concatenate((d_means, d_means[~last])), HALF, 0)
        places = places.ravel()
        d_z *= (run["z"][places] > 0) & run["real"][places][:, None]
        grad["filters"] = np.stack([np.stack([np.bincount(run["bytes"][places + k], d_z[:, f], 256) for f in range(FILTERS)], 1) for k in range(WIDTH)])
        return grad

    def fit(self, texts: list[str], labels: list[int], steps: int = 700, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
        """Adam over batches of whole texts, drawn in a fixed random order; as many steps for any number of texts."""
        raw, labels = [t.encode() for t in texts], np.asarray(labels, np.float32)
        chance = np.random.default_rng(3)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order = np.zeros(0, np.int64)
        for step in range(1, steps + 1 if raw else 0):
            while len(order) < batch:
                order = np.concatenate((order, chance.permutation(len(raw))))
            rows, order = order[:batch], order[batch:]
            parts = [raw[r] for r in rows]
            run = self.forward(np.frombuffer(b"".join(parts), np.uint8), np.concatenate(([0], np.cumsum([len(p) for p in parts]))))
            for name, g in self.gradient(run, labels[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                change = rate * (1 - step / (steps + 1)) * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
                self.weights[name] = (self.weights[name] - change).astype(np.float32)
        return self

    def scores(self, column: pa.Array) -> np.ndarray:
        found = [self.forward(data, offsets)["p"] for _, data, offsets in text_blocks(column, 1 << 18)]
        return np.concatenate(found).astype(float) if found else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> ByteNetwork:
    """Fit on at most ``max_rows`` labelled documents that aren't held out.

    Without any labelled row the network stays as it was made, and its scores say nothing.
    """
    texts, marks = labelled_sample(docs, labels, "quality", max_rows)
    return ByteNetwork().fit(texts, marks)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, held_out, score and predicted for every row; a NULL text is an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.scores(batch.column(2))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    chosen = docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), docs["text"].cast("string").alias("text"))
    return chosen.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, score double, predicted int")


def keep_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The rows whose score reaches the threshold, with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(network.scores(batch.column(place)) >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table by a network fitted on its ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
