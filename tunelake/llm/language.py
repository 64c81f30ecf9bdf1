"""The language of every word, by a linear-chain conditional random field.

Words of a text are labelled together: each word votes by its affixes, its character n-grams and a
lexicon of how often each language uses it, and learned transitions say how readily a text switches
from one language to another. Forward-backward gives every word's label probabilities, so texts that
mix languages come out as such; their mean is the language profile of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.models import shared
from tunelake.llm.sampling import id_remainder
from tunelake.llm.totals import summed
from tunelake.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Words and features share weights by hash, so the model has one size for any vocabulary.
LEXICON_SLOTS = 1 << 16
FEATURE_SLOTS = 1 << 15
#: Most training documents that the field is fitted on, and the spans of words taken from each.
TRAINING_DOCUMENTS = 4_000
SPAN_WORDS, SPANS_PER_DOCUMENT, SPANS_PER_CHAIN = 10, 8, 4
#: Texts are labelled together up to about this many bytes.
BYTES_AT_ONCE = 1 << 22
UNDETERMINED = "und"


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    runs = WORD.findall((text or "").lower())
    if all(map(str.isalpha, runs)):
        return runs
    # The pattern also takes number signs such as ½ and Ⅷ.
    return [w for run in runs for w in "".join(c if c.isalpha() else " " for c in run).split()]


def word_features(word: str) -> list[int]:
    """Feature slots of a word: affixes of up to three letters, and all trigrams."""
    marked = f"^{word}$"
    parts = [f"<{marked[: n + 1]}" for n in (1, 2, 3)] + [f">{marked[-n - 1 :]}" for n in (1, 2, 3)]
    parts += [marked[i : i + 3] for i in range(len(marked) - 2)]
    return [crc32(p.encode()) % FEATURE_SLOTS for p in parts]


def joined_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all ``words``, one word after the other, and how many each has."""
    features = [word_features(w) for w in words]
    counts = np.fromiter(map(len, features), np.int64, len(features))
    return np.fromiter(chain.from_iterable(features), np.int64, counts.sum()), counts


def feature_sums(weights: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The summed weights of each word's features."""
    return np.add.reduceat(weights[slots], np.cumsum(counts) - counts)


def lexicon(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Log-likelihood of each word slot under each language, centred, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((len(languages), LEXICON_SLOTS))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                slots = np.array([crc32(w.encode()) for w in words_of(text.as_py())], np.int64) % LEXICON_SLOTS
                counts[languages.index(lang)] += np.bincount(slots, minlength=LEXICON_SLOTS)
        return counts.ravel()

    counts = summed(docs.select("text", "lang"), count, len(languages) * LEXICON_SLOTS).reshape(len(languages), -1)
    likely = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * LEXICON_SLOTS))
    return (likely - likely.mean(axis=0)).T.astype(np.float32)


@dataclass
class LanguageField:
    """Feature weights by slot and label, a weight for the lexicon, and transition scores."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    lexicon_weight: float
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        known = np.array([crc32(w.encode()) % LEXICON_SLOTS for w in words], np.int64)
        return feature_sums(self.weights, *joined_features(words)) + self.lexicon_weight * self.lexicon[known]

    def profiles(self, texts: list[str | None]) -> np.ndarray:
        """The mean label probabilities of each text's words; zeros for a text without letters."""
        documents = [words_of(x) for x in texts]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for d in documents for w in d))}
        if not distinct:
            return np.zeros((len(texts), len(self.languages)))
        scores = self.emissions(list(distinct))
        order = sorted(range(len(texts)), key=lambda i: -len(documents[i]))
        lengths = np.array([len(documents[i]) for i in order])
        lengths = lengths[lengths > 0]
        flat = scores[np.array([distinct[w] for i in order for w in documents[i]], np.int64)]
        out = np.zeros((len(texts), len(self.languages)))
        labelled = np.add.reduceat(forward_backward(flat, lengths, self.transitions), np.cumsum(lengths) - lengths)
        out[order[: len(lengths)]] = labelled / lengths[:, None]
        return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word of several chains.

    ``scores`` holds the chains one after the other, longest first; ``lengths`` are theirs. All
    chains advance together, one word a step.
    """
    starts = np.cumsum(lengths) - lengths
    potentials, moves = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(transitions)
    forward, backward = potentials.copy(), np.ones_like(potentials)
    running = np.searchsorted(-lengths, -np.arange(lengths[0]))  # chains longer than each step
    forward[starts] /= forward[starts].sum(axis=1, keepdims=True)
    for step in range(1, lengths[0]):
        here = starts[: running[step]] + step
        now = forward[here - 1] @ moves * potentials[here]
        forward[here] = now / now.sum(axis=1, keepdims=True)
    for step in range(lengths[0] - 1, 0, -1):
        here = starts[: running[step]] + step
        before = (backward[here] * potentials[here]) @ moves.T
        backward[here - 1] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def spans_of(text: str | None) -> list[str]:
    """Spans of ``SPAN_WORDS`` words, spread evenly over a whole text."""
    words = words_of(text)
    last = len(words) - SPAN_WORDS
    starts = np.unique(np.linspace(0, last, min(SPANS_PER_DOCUMENT, last // SPAN_WORDS + 1)).astype(int)) if last >= 0 else []
    return [" ".join(words[i : i + SPAN_WORDS]) for i in starts]


def fit_field(sample: list[tuple[list[str], str]], languages: list[str], lexicon_scores: np.ndarray, epochs: int = 4) -> LanguageField:
    """Fit weights and transitions by Adagrad on chains of spans from texts of known language.

    Each chain strings together spans of several documents, so that it switches language in places
    and transitions can be learned from it.
    """
    size = len(languages)
    field = LanguageField(languages, lexicon_scores, np.zeros((FEATURE_SLOTS, size)), 0.1, np.eye(size))
    rng = np.random.default_rng(3)
    spans = [(span.split(), languages.index(lang)) for found, lang in sample for span in found]
    order = rng.permutation(len(spans))
    chains = len(spans) // SPANS_PER_CHAIN
    if not chains:
        return field
    length = SPAN_WORDS * SPANS_PER_CHAIN
    words = [w for i in order[: chains * SPANS_PER_CHAIN] for w in spans[i][0]]
    truth = np.repeat([spans[i][1] for i in order[: chains * SPANS_PER_CHAIN]], SPAN_WORDS).reshape(chains, length)
    features = [joined_features(words[i : i + length]) for i in range(0, len(words), length)]
    known = lexicon_scores[[crc32(w.encode()) % LEXICON_SLOTS for w in words]].reshape(chains, length, size)
    squares = [np.full((FEATURE_SLOTS, size), 1e-6), 1e-6, np.full((size, size), 1e-6)]
    for _ in range(epochs):
        for rows in np.split(rng.permutation(chains), range(64, chains, 64)):
            slots, counts = (np.concatenate(x) for x in zip(*(features[r] for r in rows), strict=True))
            scores = feature_sums(field.weights, slots, counts).reshape(-1, length, size) + field.lexicon_weight * known[rows]
            flat = forward_backward(scores.reshape(-1, size), np.full(len(rows), length), field.transitions)
            error = flat.reshape(len(rows), length, size) - np.eye(size)[truth[rows]]
            gradient = np.zeros((FEATURE_SLOTS, size))
            for label in range(size):
                gradient[:, label] = np.bincount(slots, np.repeat(error[..., label].ravel(), counts), FEATURE_SLOTS)
            labels = np.eye(size)[truth[rows]]
            expected = expected_moves(scores, flat.reshape(scores.shape), field.transitions)
            moved = expected - np.einsum("cti,ctj->ij", labels[:, :-1], labels[:, 1:])
            for i, g in enumerate((gradient / len(rows), float((error * known[rows]).sum()) / len(rows), moved / len(rows))):
                squares[i] = squares[i] + g * g
                change = 0.1 * g / squares[i] ** 0.5
                if i == 0:
                    field.weights -= change
                elif i == 1:
                    field.lexicon_weight -= change
                else:
                    field.transitions -= change
    return field


def expected_moves(scores: np.ndarray, marginals: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of moves between labels over chains of equal length.

    Given a word's label, the next word's depends only on what follows: its backward messages.
    """
    potentials, moves = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(transitions)
    total, backward = np.zeros_like(moves), np.ones_like(scores[:, 0])
    for step in range(scores.shape[1] - 1, 0, -1):
        ahead = moves * (potentials[:, step] * backward)[:, None, :]
        total += (marginals[:, step - 1, :, None] * ahead / ahead.sum(axis=2, keepdims=True)).sum(axis=0)
        backward = ahead.sum(axis=2)
        backward /= backward.sum(axis=1, keepdims=True)
    return total


def fit(docs: DataFrame, size: int = TRAINING_DOCUMENTS) -> LanguageField:
    """A field for the languages named in ``docs(doc_id, text, lang)``.

    The lexicon counts every text; weights are fitted on the at most ``size`` documents whose ids
    have the smallest hashes. Rows without text or language take no part.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(r[0] for r in usable.select("lang").distinct().collect())
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")

    @F.arrow_udf("array<string>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans_of(x.as_py()) for x in texts], pa.list_(pa.string()))

    rows = sample.select(spans("text"), "lang").collect()
    return fit_field([tuple(r) for r in rows], languages, lexicon(usable, languages))


def with_language(docs: DataFrame, field: LanguageField, name: str) -> DataFrame:
    """``docs`` with column ``name``: the main language of ``text`` and its mean word probability."""
    get_field = shared(docs.sparkSession, field)

    @F.arrow_udf("lang string, score double")
    def label(texts: pa.Array) -> pa.Array:
        languages, names, scores = get_field().languages, [], []
        bytes_before = np.cumsum([len(x.as_buffer() or b"") for x in texts])
        edges = [0, *(np.flatnonzero(np.diff(bytes_before // BYTES_AT_ONCE)) + 1).tolist(), len(texts)]
        for start, end in pairwise(edges):
            for profile in get_field().profiles(texts[start:end].to_pylist()):
                best = int(profile.argmax()) if len(profile) and profile.any() else None
                names.append(UNDETERMINED if best is None else languages[best])
                scores.append(0.0 if best is None else min(1.0, float(profile[best])))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(name, label(docs["text"]))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every whole text of ``documents``, learned from two thirds of them.

    Returns ``doc_id, held_out, lang_pred, score``, one row per input row. Texts that are null or
    have no letter are ``und`` with score 0.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    field = fit(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), field, "found").select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
