"""Removal of passages that an earlier document already has.

A passage is repeated where a window of consecutive words also stands in a document with a smaller
id. Every word that such a window covers goes; the first document to hold a passage keeps it.

The corpus is its own reference, so it is cut into shards by anchor: stretches of text that could hold
the same window meet in one shard. There they stream past a suffix automaton of the documents with
smaller ids, which tells how long a run of earlier text ends at each word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tunelake.llm.automata import SuffixAutomaton
from tunelake.llm.repeats import Windows, kept_parts, lists, merged, with_repeats
from tunelake.sources.tables import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def with_repeated_words(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``repeated``: stretches of words that a document with a smaller id has too."""

    def payloads(text: bytes, first: list[int], end: list[int]) -> list[bytes]:
        words = text.split()
        return [b" ".join(words[a : b + window_words - 1]) for a, b in zip(first, end, strict=True)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = holder = None
        earlier, own = SuffixAutomaton(), set()
        for batch in batches:
            rows, starts = [], []
            for anchor, doc, row, start, stretch in zip(*lists(batch.filter(batch["doc_id"].is_valid())), strict=True):
                if anchor != shard:
                    earlier, own = SuffixAutomaton(), set()
                elif doc != holder:
                    for new in own:
                        earlier.add(new.split())
                    own = set()
                shard, holder = anchor, doc
                words = stretch.split()
                ends = [i for i, n in enumerate(earlier.matching_statistics(words), 1) if n >= window_words]
                rows.extend([row] * len(ends))
                starts.extend(start + i - window_words for i in ends)
                if len(ends) <= len(words) - window_words:  # some window is new
                    own.add(stretch)
            # Neighbouring starts of a text are one run.
            row, start = np.array(rows, np.int64), np.array(starts, np.int64)
            new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(start) != 1)])) if rows else row
            last = np.append(new[1:], len(row)) - 1 if rows else row
            yield pa.RecordBatch.from_pydict({"row": row[new], "start": start[new], "end": start[last] + 1})

    windows = Windows(word_hashes, window_words, min(ANCHOR_WORDS, window_words))
    return with_repeats(docs, windows, F.min("doc_id") < F.max("doc_id"), payloads, compare, lambda doc_id, copies, first: first < doc_id)


def without_repeated_words(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars`` (if there) set to match.

    Texts without repeats stay as they are, null and empty ones too. Documents of which no word is left go.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, removed in zip(texts.cast(pa.binary()).to_pylist(), map(merged, repeated.to_pylist()), strict=True):
            if removed:
                edges = [m.start() for m in WORD.finditer(text)]
                total = len(edges)
                edges.append(len(text))
                text = b"".join(text[edges[a] : edges[b]] for a, b in kept_parts(total, removed)).rstrip()
            out.append(text)
        return pa.array(out, pa.binary()).cast(pa.string())

    columns, own = docs.columns, "own_repeated"
    while own in columns:
        own += "_"
    found = with_repeated_words(docs.withColumnRenamed("repeated", own), window_words)
    found = found.withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(cut("text", "repeated")))
    found = found.where("repeated IS NULL OR text <> ''")
    if "n_chars" in columns:
        found = found.withColumn("n_chars", F.when(F.col("repeated").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return found.select(*(F.col(own).alias(c) if c == "repeated" else c for c in columns))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every whole text of ``documents`` without passages of 13 repeated words.

    Returns ``doc_id, n_words, n_removed, kept_sha256``, one row per input row; the digest is of the
    kept words joined by single spaces. A null text has no words. A document without an id neither
    loses words nor takes them from others.
    """

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_sha256 string")
    def digest(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, removed in zip(texts.cast(pa.binary()).to_pylist(), map(merged, repeated.to_pylist()), strict=True):
            words = (text or b"").split()
            kept = [w for a, b in kept_parts(len(words), removed) for w in words[a:b]]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_repeated_words(docs).select("doc_id", digest("text", "repeated").alias("d")).select("doc_id", "d.*")
