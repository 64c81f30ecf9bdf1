"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits; bit i is set when more than half of the document's shingle hashes have
it set. Two fingerprints link when they differ in at most ``max_bits`` bits, and documents that are
connected through links form a group.

Candidates come from pigeonring filtering. The 64 bits are a ring of segments. If two fingerprints
differ in at most t of the bits, then from some segment on, every chain of l consecutive segments
differs in at most l * t / m of them. The chains too short to hold a whole difference must be equal,
which gives the join key; the budgets of the longer chains prune pairs before the full check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tunelake.llm.components import connected_components
from tunelake.llm.scratch import saved
from tunelake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = 9
#: Buckets of up to this many fingerprints are compared pairwise; larger ones through midpoints.
PAIRWISE_BUCKET = 16
#: Shingles hashed at a time, which bounds memory on very long texts.
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text; 0 for a text without words or a null."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : min(start + SHINGLES_AT_ONCE, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = b"".join([xxh64_digest(s, HASH_SEED) for s in shingles])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of its ``text`` as the bigint column ``name``."""

    @F.arrow_udf("bigint")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(x.as_buffer() and x.as_buffer().to_pybytes(), shingle_words) for x in texts], pa.int64())

    return docs.withColumn(name, of_text(docs["text"]))


def _ring_mask(start: int, length: int) -> int:
    """The signed mask of ``length`` segments from segment ``start`` on, around the ring."""
    edges = [i * 64 // SEGMENTS for i in range(SEGMENTS + 1)]
    mask = 0
    for i in range(start, start + length):
        low, high = edges[i % SEGMENTS], edges[i % SEGMENTS + 1]
        mask |= (1 << high) - (1 << low)
    return mask - (1 << 64) if mask >> 63 else mask


def _masks(length: int) -> Column:
    """The masks of all chains of ``length`` segments; element ``start`` is the chain from there."""
    return F.array(*(F.lit(_ring_mask(i, length)).cast("bigint") for i in range(SEGMENTS)))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Every edge joins two fingerprints within the distance. Not every such pair gets an edge, but any
    two are connected by a path of edges, so components come out whole. The number of edges grows
    with the number of fingerprints, not with the square of a crowded bucket.
    """
    chain = (SEGMENTS - 1) // max_bits if max_bits else SEGMENTS
    keyed = prints.select("fp", F.posexplode(_masks(chain)).alias("start", "mask")).select(
        "fp", "start", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    bucketed = saved(keyed.join(sizes, ["start", "key"]), "simhash-buckets")

    few = bucketed.where(F.col("n") <= PAIRWISE_BUCKET)
    left, right = few.select("start", "key", F.col("fp").alias("a")), few.select("start", "key", F.col("fp").alias("b"))
    pairs = left.join(right, ["start", "key"]).where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    for length in range(chain + 1, SEGMENTS):
        in_chain = differing.bitwiseAND(F.get(_masks(length), F.col("start")))
        pairs = pairs.where(F.bit_count(in_chain) <= length * max_bits // SEGMENTS)
    pairs = pairs.where(F.bit_count(differing) <= max_bits).select("a", "b")

    crowded = bucketed.where(F.col("n") > PAIRWISE_BUCKET).select("fp").distinct()
    return pairs.union(_midpoint_links(crowded, max_bits)).distinct()


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges between fingerprints that share a midpoint, for buckets too large to compare pairwise.

    Two fingerprints within t bits have a value within t // 2 bits of one and t - t // 2 of the
    other. At each such value, everything near links to the smallest fingerprint that is nearest.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(sum(1 << b for b in bits), n) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = [f"{m - (1 << 64) if m >> 63 else m}L".replace("-9223372036854775808L", "(-9223372036854775807L - 1L)") for m, _ in flips]
    table = F.arrays_zip(
        F.expr(f"array({','.join(signed)})").alias("flip"), F.array(*(F.lit(n) for _, n in flips)).alias("bits")
    )
    around = prints.select("fp", F.explode(table).alias("f")).select(
        F.col("fp").bitwiseXOR(F.col("f.flip")).alias("midpoint"), "fp", F.col("f.bits").alias("bits")
    )
    met = around.groupBy("midpoint").agg(
        F.min(F.when(F.col("bits") <= near, F.col("fp"))).alias("a"), F.collect_set("fp").alias("fps")
    )
    return met.where("a IS NOT NULL AND size(fps) > 1").select("a", F.explode("fps").alias("b")).where("a <> b")


def groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, root`` for distinct fingerprints: ``root`` is one fingerprint of the connected group."""
    found = connected_components(links(prints, max_bits)).withColumnRenamed("node", "fp")
    return prints.join(found, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the smallest
    doc_id of the group. Texts that are null or hold no word have fingerprint zero and group
    together. A null doc_id stays null and never names a group unless no member has an id.
    """
    marked = saved(with_fingerprint(docs.select("doc_id", "text"), "fp", shingle_words).drop("text"), "simhash")
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    rooted = saved(groups(firsts.select("fp"), max_bits).join(firsts, "fp"), "simhash-groups")
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row kept of each near-duplicate group: the one with the smallest doc_id.

    All columns are kept. Of rows that tie on doc_id, any one stays; null ids give way to others.
    """
    columns = docs.columns
    numbered = docs.select(F.struct(*(docs[c] for c in columns)).alias("doc"), "text", F.monotonically_increasing_id().alias("row"))
    marked = saved(with_fingerprint(numbered, "fp", shingle_words).drop("text"), "simhash-docs")
    rank = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "row")
    firsts = marked.groupBy("fp").agg(F.min(rank).alias("first"))
    rooted = groups(firsts.select("fp"), max_bits).join(firsts, "fp")
    winners = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return marked.join(winners, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
