"""Ranked search for words in documents, exact, with a pruned visit of each block of documents.

A block holds the posting lists of the searched terms: the documents with a term, in order, and the
impact of the term on each. A sparse table over a list gives the largest impact between any two places
at once. For a query, the largest impacts of its terms in an interval of documents add up to a bound
on every score in it. The search takes the interval with the highest bound, scores the document where
the term that adds most to the bound has its largest impact, and goes on with the intervals on both
sides. Intervals that cannot reach the k-th best score any more are never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.models import shared
from tunelake.llm.scratch import saved
from tunelake.sources.tables import read_table

MATCHES = 10
#: Documents of a block, and intervals that are opened at a time.
BLOCK_DOCS = 1 << 13
OPENED = 128
#: Different terms of the queries that are searched together; more queries take another pass.
QUERY_TERMS = 1 << 17

#: Terms are runs of ASCII letters and digits and of everything beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Postings:
    """The postings of a block, list after list: ``keys`` are term * docs + document, in order."""

    docs: int
    keys: np.ndarray
    impacts: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, docs: int, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray) -> Postings:
        keys = terms.astype(np.int64) * docs + places
        order = np.argsort(keys)
        keys, impacts = keys[order], impacts[order]
        # Row k of the sparse table has the place of the largest impact among the 2^k from each on.
        levels = [np.arange(len(keys), dtype=np.int32)]
        longest = int(np.bincount(terms).max(initial=1))
        while 2 << len(levels) - 1 <= longest:
            last, step = levels[-1], 1 << len(levels) - 1
            ahead = np.concatenate([last[step:], last[len(last) - step :]])
            levels.append(np.where(impacts[ahead] > impacts[last], ahead, last))
        return cls(docs, keys, impacts, np.stack(levels))

    def largest_in(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place and value of the largest impact in each range of postings; 0 if it is empty."""
        there = end > start
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        one = self.largest[level, np.where(there, start, 0)]
        two = self.largest[level, np.where(there, end - (1 << level), 0)]
        place = np.where(self.impacts[two] > self.impacts[one], two, one)
        return place, np.where(there, self.impacts[place], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, at_least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (places in the block) with the ``k`` highest scores of ``at_least`` or more.

        Of equal scores the first documents come first.
        """
        base = terms * self.docs
        best = np.zeros((2, 0), np.int64)
        starts, ends = (np.searchsorted(self.keys, x)[None] for x in (base, base + self.docs))
        place, value = self.largest_in(starts, ends)
        bounds = (value * weights).sum(axis=1)
        while len(bounds):
            if len(bounds) > OPENED:
                first = np.argpartition(-bounds, OPENED)
                now, later = first[:OPENED], first[OPENED:]
            else:
                now, later = slice(None), slice(0, 0)
            leading = (value[now] * weights).argmax(axis=1)
            doc = self.keys[place[now][np.arange(len(leading)), leading]] % self.docs
            cut = np.searchsorted(self.keys, base + doc[:, None])
            hit = self.keys[np.minimum(cut, len(self.keys) - 1)] == base + doc[:, None]
            scores = (np.where(hit, self.impacts[np.minimum(cut, len(self.keys) - 1)], 0) * weights).sum(axis=1)
            best = np.concatenate([best, np.stack([scores, doc])], axis=1)
            best = best[:, np.lexsort((best[1], -best[0]))[:k]]
            if best.shape[1] == k:
                at_least = max(at_least, int(best[0, -1]))
            halves = np.concatenate([starts[now], cut + hit]), np.concatenate([cut, ends[now]])
            found = self.largest_in(*halves)
            new = (found[1] * weights).sum(axis=1)
            starts, ends, place, value, bounds = (
                np.concatenate([old[later], more])
                for old, more in ((starts, halves[0]), (ends, halves[1]), (place, found[0]), (value, found[1]), (bounds, new))
            )
            open_ = bounds >= at_least
            starts, ends, place, value, bounds = (x[open_] for x in (starts, ends, place, value, bounds))
        good = best[0] >= at_least if best.shape[1] < k else slice(None)
        return best[1][good], best[0][good]


def passes(queries: DataFrame) -> Iterator[tuple[list[tuple[int, list[int]]], dict[bytes, int]]]:
    """Queries that are searched together, as numbers of their terms, and the numbers of the terms."""
    numbers: dict[bytes, int] = {}
    held: list[tuple[int, list[int]]] = []
    for query, text in queries.toLocalIterator():
        terms = sorted(set(terms_of(text.encode())))
        if held and len(numbers) + len(terms) > QUERY_TERMS:
            yield held, numbers
            held, numbers = [], {}
        held.append((query, [numbers.setdefault(t, len(numbers)) for t in terms]))
    yield held, numbers


def with_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of all documents with terms; only numbered terms are listed."""
    get_numbers = shared(docs.sparkSession, numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = get_numbers()
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                words = terms_of(text.as_py())
                found = Counter(words)
                both = found.keys() & known.keys()
                sizes.append(len(words))
                terms.append([known[t] for t in both])
                counts.append([found[t] for t in both])
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_terms bigint, terms array<int>, counts array<int>").where("n_terms > 0")


def search_pass(docs: DataFrame, queries: list[tuple[int, list[int]]], numbers: dict[bytes, int], k: int) -> DataFrame:
    """``query, doc_id, score``: at least the ``k`` best documents of each query."""
    listed = saved(with_terms(docs, numbers), "lexical-terms")
    n_docs, n_terms = listed.agg(F.count("*"), F.sum("n_terms")).first()
    held = np.zeros(len(numbers), np.int64)
    for term, df in listed.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    asked = [(query, np.array(terms, np.int64)) for query, terms in queries if terms]
    get_queries = shared(docs.sparkSession, (asked, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = get_queries()
        least = [1] * len(asked)

        def run(rows: pa.Table) -> pa.RecordBatch:
            ids = rows["doc_id"].combine_chunks()
            order = ids.to_numpy(zero_copy_only=False).argsort(kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            lists = rows["terms"].combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            counts = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = 10 + 90 * rows["n_terms"].to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norm, sizes))
            out = [], [], []
            if len(counts):
                block = Postings.of(len(ids), lists.flatten().to_numpy(), np.repeat(rank, sizes), impacts)
                for i, (query, terms) in enumerate(asked):
                    found, scores = block.search(terms, weights[terms], k, least[i])
                    if len(found) == k:  # later documents of this task have to reach these
                        least[i] = max(least[i], int(scores[-1]))
                    for column, values in zip(out, (np.full(len(found), query), order[found], scores), strict=True):
                        column.append(values)
            query, doc, score = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in out)
            return pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(doc)), pa.array(score)], ["query", "doc_id", "score"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK_DOCS:
                yield run(pa.Table.from_batches(waiting))
                waiting = []
        if waiting:
            yield run(pa.Table.from_batches(waiting))

    return listed.mapInArrow(search, f"query bigint, doc_id {dict(docs.dtypes)['doc_id']}, score bigint")


def ranked(docs: DataFrame, items: DataFrame, k: int = MATCHES) -> DataFrame:
    """The ``k`` best documents for the words of every item.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored. Returns ``item_id, rank,
    doc_id, score`` for scores above 0, ties to the smaller doc_id. A score sums, over the different
    terms of the item, a weight that is higher for rare terms times an impact that grows with the
    term's share of the document. Texts that are null or hold no term neither match nor are counted.
    Repeated items count once; an item_id with several texts gets a ranking for each. Repeated
    documents each take a rank.
    """
    queries = items.where("text IS NOT NULL").select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id())
    queries = saved(queries, "lexical-queries")
    found = None
    for asked, numbers in passes(queries.select("query", "text")):
        more = search_pass(docs, asked, numbers, k)
        found = more if found is None else found.union(more)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each item of ``benchmark``, out of all ``documents``."""
    return ranked(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
