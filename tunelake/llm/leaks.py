"""Benchmark items inside training documents, by size-partitioned MinHash containment search.

An item is found in a document that holds most of its word shingles, however long the document is.
Items are partitioned by size, and an item's sketch is as many of its smallest shingle hashes as its
partition needs: one more than the shingles that a leak at the threshold can lack in an item of that
size. So every document that holds the item has at least one hash of the sketch, and looking the
document's hashes up among the sketches finds it. Candidates are then verified on the shingles' text.

Items of fewer words than a shingle are looked up as a whole, among all runs of as many words.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.scratch import saved
from tunelake.sources.tables import read_table

SHINGLE_WORDS = 5
LEAK_FROM = 0.8
#: Sketches of up to this many hashes go to every task; more are joined by a shuffle.
BROADCAST_HASHES = 1_000_000


def with_words(texts: DataFrame) -> DataFrame:
    """``texts`` with ``words``: runs of letters and digits of ``text`` in lower case."""
    return texts.withColumn("words", F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), ""))


def shingles(of_words: Callable[[Column], Column], sizes: Sequence[int]) -> Column:
    """``of_words`` of every run of each of ``sizes`` words; fewer words than that make one run."""

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: of_words(F.slice("words", i, size)))

    return F.concat(*map(runs, sizes))


def shingle_hashes(sizes: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    return shingles(F.xxhash64, sizes)


def shingle_texts(sizes: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    return F.array_distinct(shingles(lambda words: F.concat_ws(" ", words), sizes))


def sketches(items: DataFrame, leak_from: float) -> DataFrame:
    """``item_id, hash``: the smallest shingle hashes of each item, more for larger items."""
    hashed = with_words(items).where("size(words) > 0").select("item_id", F.array_distinct(shingle_hashes()).alias("hashes"))
    partition_size = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    needed = F.floor(partition_size * (1 - leak_from) + 1e-9).cast("int") + 1
    return hashed.select("item_id", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), needed)).alias("hash")).distinct()


def leaks(docs: DataFrame, items: DataFrame, leak_from: float = LEAK_FROM) -> DataFrame:
    """Items of which ``docs`` hold at least the share ``leak_from`` of the distinct shingles.

    Takes ``doc_id, text`` and ``item_id, text``. Returns ``doc_id, text_hash, item_id,
    containment``, one row for each text and item, where ``text_hash`` is ``xxhash64(text)``. Texts
    that are null or hold no word neither leak nor are leaked; items without an id take no part. An
    item of fewer than ``SHINGLE_WORDS`` words is held by a text in which they follow each other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    items = items.select("item_id", "text")
    sketch = saved(sketches(items, leak_from), "leaks-sketches")
    if sketch.count() <= BROADCAST_HASHES:
        sketch = F.broadcast(sketch)
    short = with_words(items).where(F.size("words").between(1, SHINGLE_WORDS - 1)).select(F.size("words")).distinct()
    sizes = [SHINGLE_WORDS, *sorted(r[0] for r in short.collect())]
    hashed = with_words(docs).where("size(words) > 0").select("text_hash", F.explode(shingle_hashes(sizes)).alias("hash"))
    candidates = saved(hashed.join(sketch, "hash").select("text_hash", "item_id").distinct(), "leaks-candidates")

    wanted = with_words(items).where("size(words) > 0").select("item_id", shingle_texts().alias("item_shingles")).distinct()
    suspects = with_words(docs.join(candidates, "text_hash")).select("doc_id", "text_hash", "item_id", shingle_texts(sizes).alias("shingles"))
    share = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    verified = suspects.join(wanted, "item_id").withColumn("containment", share)
    return verified.where(F.col("containment") >= leak_from).groupBy("doc_id", "text_hash", "item_id").agg(F.max("containment").alias("containment"))


def without_leaks(docs: DataFrame, items: DataFrame, leak_from: float = LEAK_FROM) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    found = saved(leaks(docs, items, leak_from).select("text_hash").distinct(), "leaks-texts")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in whole texts of ``documents``: ``doc_id, item_id, containment``."""
    found = leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")
