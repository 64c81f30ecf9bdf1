"""Toxic text, found by a linear classifier over character n-grams.

A text is the set of its n-grams. Each n-gram's feature is its naive Bayes log-count ratio, how much
likelier it is in a toxic training text than in another, and logistic regression learns one weight
a feature on top of that scale.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.models import shared
from tunelake.llm.quality import calibrated_temperature
from tunelake.llm.sampling import id_remainder, labelled_sample
from tunelake.sources.tables import read_table

NGRAM_BYTES = (3, 4, 5)
#: N-grams share features by hash, so the model has one size for any corpus.
FEATURE_BITS = 18
#: Weight, in documents, of the belief that an n-gram is as common in toxic texts as in others.
PRIOR_DOCUMENTS = 40
#: Most labelled documents that the classifier is fitted on.
TRAINING_DOCUMENTS = 10_000
TOXIC_FROM = 0.3
#: Bytes of a text hashed at a time, which bounds memory on very long texts.
BYTES_AT_ONCE = 1 << 20


def features(text: str | None) -> np.ndarray:
    """The distinct features of a text, ascending; letters A-Z count as a-z."""
    present = np.zeros(1 << FEATURE_BITS, bool)
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    for start in range(0, len(data), BYTES_AT_ONCE):
        part = data[start : start + BYTES_AT_ONCE + max(NGRAM_BYTES) - 1].astype(np.uint64)
        for size in NGRAM_BYTES:
            if len(part) >= size:
                packed = np.full(len(part) - size + 1, size, np.uint64)
                for i in range(size):
                    packed = packed << np.uint64(8) | part[i : len(part) - size + 1 + i]
                present[packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class ToxicityModel:
    """One weight a feature, already scaled by its log-count ratio."""

    weights: np.ndarray
    bias: float
    temperature: float = 1.0

    def logit(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) + self.bias

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(features(text)) / self.temperature, -30, 30))))


def log_count_ratios(texts: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """How much likelier each feature is in a text of label 1; rare features stay close to zero."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for found, label in zip(texts, y, strict=True):
        counts[int(label), found] += 1
    prior = PRIOR_DOCUMENTS * (counts.sum(axis=0) + 1) / (len(y) + 2)
    shares = (counts + prior) / (np.array([[(y == 0).sum()], [(y == 1).sum()]]) + PRIOR_DOCUMENTS)
    return np.log(shares[1]) - np.log(shares[0])


def fit_weights(texts: list[np.ndarray], y: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.05) -> ToxicityModel:
    """Log-count ratios and logistic regression by Adagrad on texts given as feature arrays.

    A fifth of the texts is kept back to set the temperature. Without texts of both labels, the
    model answers with the share of label 1 (0.5 without texts).
    """
    if len(np.unique(y)) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(5)
    order = rng.permutation(len(y))
    unseen, seen = order[: len(y) // 5], order[len(y) // 5 :]
    ratios = log_count_ratios([texts[i] for i in seen], y[seen])
    weights, bias = np.zeros(1 << FEATURE_BITS), float(np.log(y.mean() / (1 - y.mean())))
    squares, bias_square = np.full(1 << FEATURE_BITS, 1e-8), 1e-8
    for _ in range(epochs):
        rng.shuffle(seen)
        for rows in np.split(seen, range(batch, len(seen), batch)):
            scaled, gradient, bias_gradient = weights * ratios, np.zeros(1 << FEATURE_BITS), 0.0
            for i in rows:
                length = max(1, len(texts[i])) ** 0.5
                error = 1 / (1 + np.exp(-np.clip(scaled[texts[i]].sum() + bias, -30, 30))) - y[i]
                gradient[texts[i]] += error / length
                bias_gradient += error
            gradient *= ratios / len(rows)
            squares += gradient**2
            bias_square += (bias_gradient / len(rows)) ** 2
            weights -= rate * gradient / np.sqrt(squares)
            bias -= rate * bias_gradient / len(rows) / bias_square**0.5
    model = ToxicityModel((weights * ratios).astype(np.float32), bias)
    model.temperature = calibrated_temperature(np.array([model.logit(texts[i]) for i in unseen]), y[unseen])
    return model


def fit(docs: DataFrame, labels: DataFrame, modulus: int, held_out: int, size: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model fitted on at most ``size`` labelled documents."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([features(x).tobytes() for x in texts.to_pylist()], pa.binary())

    rows = labelled_sample(docs, labels, "toxic", modulus, held_out, size).select(packed("text"), "label").collect()
    return fit_weights([np.frombuffer(bytes(r[0]), np.int32) for r in rows], np.array([r[1] for r in rows], np.float64))


def with_score(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """``docs`` with the probability that its ``text`` is toxic as column ``name``."""
    get_model = shared(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([get_model().probability(x) for x in texts.to_pylist()], pa.float64())

    return docs.withColumn(name, score(docs["text"]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learned from three quarters of ``labels``.

    Returns ``doc_id, held_out, score, predicted``, one row per input row. Null and empty texts get
    the score of a text without n-grams.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels"), modulus=4, held_out=2)
    return with_score(docs, model, "score").select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
