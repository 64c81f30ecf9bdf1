"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's own vector is the sum of the random vectors
of its neighbours over the whole corpus, which places words that keep the same company close
together. The mean over a document's words feeds a network with one hidden layer, and a temperature
fitted on documents that the network has not seen turns its output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.models import shared
from tunelake.llm.sampling import id_remainder, labelled_sample
from tunelake.llm.totals import summed
from tunelake.sources.tables import read_table

#: Words share vectors by hash, so the model has one size for any vocabulary.
WORD_SLOTS = 1 << 14
DIMENSIONS = 64
#: Non-zero entries of a word's random vector.
NON_ZERO = 4
HIDDEN_UNITS = 32
#: Most labelled documents that the network is fitted on.
TRAINING_DOCUMENTS = 20_000
ACCEPT_FROM = 0.7
#: Runs of letters and digits, and runs of other signs, are words.
WORD = re.compile(r"\w+|[^\w\s]+")


def word_slots(text: str | None) -> np.ndarray:
    """The slot of each word of a text, between two marks for its start and end (slot 0)."""
    words = WORD.findall(text or "")
    slots = np.zeros(len(words) + 2, np.int64)
    slots[1:-1] = [crc32(w.encode()) for w in words]
    return slots % WORD_SLOTS


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries of every slot's random vector."""
    rng = np.random.default_rng(7)
    return rng.integers(0, DIMENSIONS, (WORD_SLOTS, NON_ZERO)), rng.choice([-1, 1], (WORD_SLOTS, NON_ZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all slots, from the neighbours of every word in every text of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        places, signs = random_vectors()
        sums = np.zeros(WORD_SLOTS * DIMENSIONS)
        for batch in batches:
            for some in range(0, batch.num_rows, 500):
                slots = np.concatenate([word_slots(x) for x in batch["text"][some : some + 500].to_pylist()])
                for word, neighbour in ((slots[1:], slots[:-1]), (slots[:-1], slots[1:])):
                    for k in range(NON_ZERO):
                        cells = word * DIMENSIONS + places[neighbour, k]
                        sums += np.bincount(cells, signs[neighbour, k], len(sums))
        return np.rint(sums)

    sums = summed(docs.select("text"), count, WORD_SLOTS * DIMENSIONS).reshape(WORD_SLOTS, DIMENSIONS)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class Network:
    """Standardised inputs, one hidden layer of rectified units, and a calibrated logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden_weights, hidden_bias, out_weights, out_bias = self.weights
        hidden = np.maximum((x - self.mean) / self.scale @ hidden_weights + hidden_bias, 0)
        return hidden @ out_weights + out_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 3e-3) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the rest.

    Without rows of both labels, the network answers with the share of label 1 (0.5 without rows).
    """
    rng = np.random.default_rng(11)
    width = x.shape[1] if x.ndim == 2 else DIMENSIONS
    if len(np.unique(y)) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        flat = [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))]
        return Network(np.zeros(width), np.ones(width), flat)
    order = rng.permutation(len(y))
    unseen, seen = order[: len(y) // 5], order[len(y) // 5 :]
    start = [rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN_UNITS)), np.zeros(HIDDEN_UNITS), rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS), np.zeros(())]
    net = Network(x[seen].mean(0), x[seen].std(0) + 1e-6, start)
    inputs = (x - net.mean) / net.scale
    first, second, step = [np.zeros_like(w) for w in start], [np.zeros_like(w) for w in start], 0
    for _ in range(epochs):
        rng.shuffle(seen)
        for rows in np.split(seen, range(batch, len(seen), batch)):
            hidden_weights, hidden_bias, out_weights, out_bias = net.weights
            hidden = np.maximum(inputs[rows] @ hidden_weights + hidden_bias, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ out_weights + out_bias, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, out_weights) * (hidden > 0)
            gradients = [inputs[rows].T @ back + 1e-4 * hidden_weights, back.sum(0), hidden.T @ error, error.sum()]
            step += 1
            for i, g in enumerate(gradients):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                net.weights[i] = net.weights[i] - rate * change
    net.temperature = calibrated_temperature(net.logits(x[unseen]), y[unseen])
    return net


def calibrated_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of ``logits`` under which labels ``y`` are likeliest."""
    candidates = np.geomspace(0.25, 8, 60)
    signed = np.where(y == 1, -logits, logits)
    return float(candidates[np.argmin([np.logaddexp(0, signed / t).sum() for t in candidates])]) if len(y) else 1.0


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network | None = None

    def pooled(self, texts: list[str | None]) -> np.ndarray:
        """The mean word vector of each text."""
        means = np.zeros((len(texts), DIMENSIONS), np.float32)
        for mean, slots in zip(means, map(word_slots, texts), strict=True):
            for start in range(0, len(slots), 1 << 16):
                mean += self.vectors[slots[start : start + (1 << 16)]].sum(axis=0)
            mean /= len(slots)
        return means


def fit(docs: DataFrame, labels: DataFrame, modulus: int, held_out: int, size: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Word vectors from all texts, and a network fitted on at most ``size`` labelled documents."""
    model = QualityModel(word_vectors(docs))
    get_model = shared(docs.sparkSession, model)

    @F.arrow_udf("array<float>")
    def pool(texts: pa.Array) -> pa.Array:
        return pa.array(list(get_model().pooled(texts.to_pylist())), pa.list_(pa.float32()))

    rows = labelled_sample(docs, labels, "quality", modulus, held_out, size).select(pool("text"), "label").collect()
    model.network = fit_network(np.array([r[0] for r in rows], np.float64), np.array([r[1] for r in rows], np.float64))
    return model


def with_score(docs: DataFrame, model: QualityModel, name: str) -> DataFrame:
    """``docs`` with the probability of good quality of its ``text`` as column ``name``."""
    get_model = shared(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(get_model().network.probability(get_model().pooled(texts.to_pylist())))

    return docs.withColumn(name, score(docs["text"]))


def accepted(docs: DataFrame, labels: DataFrame, modulus: int = 4, held_out: int = 2) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``ACCEPT_FROM``, with all their columns."""
    name = "quality_score"
    while name in docs.columns:
        name += "_"
    return with_score(docs, fit(docs, labels, modulus, held_out), name).where(F.col(name) >= ACCEPT_FROM).drop(name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every whole text of ``documents``, learned from three quarters of ``labels``.

    Returns ``doc_id, held_out, score, predicted``, one row per input row. Null and empty texts are
    scored like a text without words.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels"), modulus=4, held_out=2)
    return with_score(docs, model, "score").select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )
