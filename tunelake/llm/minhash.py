"""Near-duplicate documents by the share of word shingles they have in common.

Two documents link when their sets of shingles overlap in at least ``similarity`` of their union.
Documents that are connected through links form a group.

A signature holds the minimum of each of ``MINIMA`` hash functions over a document's shingles. Two
documents share any one minimum with a probability equal to their similarity. Bands of a few minima
are the join keys that bring similar documents together. Of each minimum the signature then keeps
only ``KEPT_BITS`` bits, packed into a few words, and counting equal ones estimates the similarity,
corrected for bits that are equal by chance. Pairs that pass are confirmed on their full sets.

Large groups are never spelled out in pairs. Identical sets count as one. Each band key first links its
documents to one of them, the pivot. Only where a key still holds documents of different groups are
these compared with each other, in blocks of a bounded size. A last comparison uses longer signatures,
as it has to tell apart many documents that are almost similar enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tunelake.llm.components import connected_components
from tunelake.llm.repeats import stretch_hashes
from tunelake.llm.scratch import saved
from tunelake.sources.tables import read_table

SHINGLE_WORDS = 4
SIMILARITY = 0.8
#: Two documents at the least similarity of 0.8 share no band with a probability of 5e-8.
BANDS = 32
BAND_ROWS = 4
MINIMA = BANDS * BAND_ROWS
#: Minima of the longer signatures, for documents whose group is still open.
MANY_MINIMA = 8 * MINIMA
KEPT_BITS = 2
#: Estimates may fall this many standard deviations short before a pair is dropped (3e-7 of pairs do).
SPREAD = 5
#: Shingles hashed at a time, and documents of a block that are compared with those of another.
SHINGLES_AT_ONCE = 1 << 9
BLOCK = 512

FACTORS = np.random.default_rng(12).integers(0, 1 << 63, MANY_MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
LOW_BITS = 0x5555555555555555


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``shingle_words`` words; fewer words make one run."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(stretch_hashes(hashes, min(shingle_words, len(words))))


def minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set that is not empty."""
    least = np.full(count, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        np.minimum(least, (FACTORS[:count, None] * shingles[start : start + SHINGLES_AT_ONCE]).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band of minima, different for equal minima of different bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low ``KEPT_BITS`` bits of every minimum in a few 64-bit words.

    Minima are small numbers of a product, so they are mixed first.
    """
    mixed = (least ^ least >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    low = (mixed >> np.uint64(40) & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)
    bits = low[:, None] >> np.arange(KEPT_BITS, dtype=np.uint8) & 1
    return np.packbits(bits.ravel(), bitorder="little").view(np.int64)


def least_equal(similarity: float, count: int = MINIMA) -> int:
    """How many of ``count`` minima must agree in the kept bits for a pair to be confirmed."""
    by_chance = 1 / (1 << KEPT_BITS)
    expected = similarity + (1 - similarity) * by_chance
    return math.floor(count * expected - SPREAD * math.sqrt(count * expected * (1 - expected)))


def equal_minima(a: str, b: str) -> Column:
    """In how many minima two signatures agree: those where no kept bit differs."""
    words = MINIMA * KEPT_BITS // 64
    differ = (F.col(a)[i].bitwiseXOR(F.col(b)[i]) for i in range(words))
    return MINIMA - sum(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(LOW_BITS))) for x in differ)


def with_signature(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text`` with ``row``, ``n_shingles`` and, for texts with words, ``content``, ``keys``
    and ``bits``. Equal shingle sets have equal ``content``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, keys, bits = [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = shingle_set(text.as_py(), shingle_words)
                least = minima(found) if len(found) else None
                sizes.append(len(found))
                contents.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                keys.append(band_keys(least) if len(found) else None)
                bits.append(packed_bits(least) if len(found) else None)
            longs = pa.list_(pa.int64())
            columns = [batch["doc_id"], batch["text"], pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(keys, longs), pa.array(bits, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_shingles", "content", "keys", "bits"])

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, text string, n_shingles bigint, content binary, keys array<bigint>, bits array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema).withColumn("row", F.monotonically_increasing_id())


def likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs(a, b)`` whose signatures and set sizes allow the similarity."""
    known = [nodes.select(F.col("node").alias(x), F.col("bits").alias(f"{x}_bits"), F.col("n_shingles").alias(f"{x}_n")) for x in "ab"]
    both = pairs.join(known[0], "a").join(known[1], "b")
    fits = F.least("a_n", "b_n") >= similarity * F.greatest("a_n", "b_n") - 1e-6
    return both.where(fits & (equal_minima("a_bits", "b_bits") >= least_equal(similarity))).select("a", "b")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The ``pairs(a, b)`` whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = lru_cache(16)(lambda text: shingle_set(text, shingle_words))
        for one, other in batches:
            out = []
            for x, y in zip(one.cast(pa.binary()), other.cast(pa.binary()), strict=True):
                a, b = known(x.as_py()), known(y.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.array(out, pa.bool_())

    sides = [texts.select(F.col("node").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(similar("a_text", "b_text")).select("a", "b")


def unsettled(keyed: DataFrame, roots: DataFrame) -> DataFrame:
    """``key, node, root, rest`` of the keys in ``keyed(key, node)`` with documents of several groups.

    ``rest`` is false for those in the group of the key's first document.
    """
    grouped = keyed.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    settled = F.min(F.struct("node", "root"))["root"].alias("settled")
    mixed = grouped.groupBy("key").agg(settled, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key", "settled")
    return grouped.join(mixed, "key").select("key", "node", "root", (F.col("root") != F.col("settled")).alias("rest"))


def with_long_signature(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``node, n_shingles, keys, bits`` of ``texts``, with the bits of ``MANY_MINIMA`` minima."""

    @F.arrow_udf("array<bigint>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([packed_bits(minima(shingle_set(t.as_py(), shingle_words), MANY_MINIMA)) for t in batch.cast(pa.binary())], pa.list_(pa.int64()))

    return texts.select("node", "n_shingles", "keys", sign("text").alias("bits"))


def likely_in_blocks(members: DataFrame, nodes: DataFrame, similarity: float, closest: bool) -> DataFrame:
    """Likely pairs ``a, b`` of ``members`` that share a key but are not yet in one group.

    A key's documents are cut into blocks: those that ``rest`` leaves out, which need not be compared
    with each other, and the rest. Every two blocks that may hold a new pair meet once, so no task
    has to hold more than two. A pair that shares several keys is returned for the first one only. With
    ``closest`` only the most similar of a document's partners in two blocks is returned.
    """
    sizes = members.groupBy("key").agg(F.count_if(~F.col("rest")).alias("n_settled"), F.count_if("rest").alias("n_rest"))
    small = F.col("n_settled") + F.col("n_rest") <= BLOCK
    sizes = sizes.select(
        "key",
        F.when(small, 0).otherwise(F.ceil(F.col("n_settled") / BLOCK)).cast("int").alias("first"),
        F.when(small, 1).otherwise(F.ceil(F.col("n_settled") / BLOCK) + F.ceil(F.col("n_rest") / BLOCK)).cast("int").alias("blocks"),
    )
    spread = F.xxhash64("node")
    in_rest = F.col("first") + F.pmod(spread, F.col("blocks") - F.col("first"))
    place = F.when(F.col("rest") | (F.col("first") == 0), in_rest).otherwise(F.pmod(spread, F.col("first")))
    placed = members.join(sizes, "key").withColumn("block", place.cast("int")).join(nodes.select("node", "bits", "keys", "n_shingles"), "node")
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where(F.greatest("block", "other") >= F.col("first"))
    cells = met.groupBy("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).agg(
        F.collect_list(F.struct("node", "root", "n_shingles", "bits", "keys", "block")).alias("members")
    )

    def pairs_of(key: int, i: int, j: int, rows: pa.StructArray) -> np.ndarray:
        node, root, size, block = (rows.field(c).to_numpy() for c in ("node", "root", "n_shingles", "block"))
        bits = rows.field("bits").flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        count = bits.shape[1] * 64 // KEPT_BITS
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        equal = np.full((len(left), len(right)), count, np.int32)
        for word in bits.T:
            differ = word[left, None] ^ word[None, right]
            equal -= np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(LOW_BITS))
        one, two = size[left, None], size[None, right]
        good = (equal >= least_equal(similarity, count)) & (np.minimum(one, two) >= similarity * np.maximum(one, two) - 1e-6)
        good &= root[left, None] != root[None, right]
        if i == j:
            good &= node[left, None] < node[None, right]
        x, y = np.nonzero(good)
        if closest and len(x):
            x = np.unique(x)
            y = np.where(good[x], equal[x], -1).argmax(axis=1)
        elif len(x):
            keys = rows.field("keys").flatten().to_numpy().reshape(len(node), -1)
            one, two = keys[left[x]], keys[right[y]]
            here = one[np.arange(len(x)), (one == two).argmax(axis=1)] == key
            x, y = x[here], y[here]
        return np.stack([node[left[x]], node[right[y]]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, i, j, cell in zip(*(batch[c].to_pylist() for c in ("key", "i", "j")), batch["members"], strict=True):
                pairs = np.sort(pairs_of(key, i, j, cell.values), axis=0)
                if pairs.size:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return cells.select("key", "i", "j", "members").mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate group of every document.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (the smallest doc_id of the
    group) and ``kept`` (whether that is the document itself). Texts that are null or hold no word
    link with nothing. A null doc_id stays null, is not kept and never names a group unless no member
    has an id. ``similarity`` counts in whole hundredths and should be 0.8 or more; below that, bands
    begin to miss pairs.
    """
    signed = saved(with_signature(docs, shingle_words), "minhash-documents")
    full = signed.where("content IS NOT NULL")
    contents = saved(full.groupBy("content").agg(F.min("row").alias("node"), F.min("doc_id").alias("first")), "minhash-contents")
    chosen = full.withColumnRenamed("row", "node").join(contents.select("node"), "node", "left_semi")
    nodes = saved(chosen.select("node", "n_shingles", "bits", "keys"), "minhash-nodes")
    keyed = nodes.select(F.explode("keys").alias("key"), "node")
    pivots = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").select("key", "a")
    shared = saved(keyed.join(pivots, "key"), "minhash-keys")

    # Only these texts are compared later; all others stay where they are.
    texts = full.withColumnRenamed("row", "node").join(shared.select("node").distinct(), "node", "left_semi")
    texts = saved(texts.select("node", "text", "n_shingles", "keys"), "minhash-texts")

    to_pivots = likely(shared.where("a < node").select("a", F.col("node").alias("b")).distinct(), nodes, similarity)
    links = saved(confirmed(to_pivots, texts, shingle_words, similarity), "minhash-links")
    roots = connected_components(links)
    for closest in (True, False):  # the first joins most groups, so that few pairs are left for the second
        members = saved(unsettled(shared.select("key", "node"), roots), "minhash-unsettled")
        if not closest:
            open_texts = texts.join(members.select("node").distinct(), "node", "left_semi")
            nodes = saved(with_long_signature(open_texts, shingle_words), "minhash-nodes")
        rest = likely_in_blocks(members, nodes, similarity, closest)
        more = saved(confirmed(rest, texts, shingle_words, similarity), "minhash-links")
        if not more.isEmpty():
            links = links.union(more)
            roots = connected_components(links)

    rooted = saved(contents.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "minhash-groups")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("content", "component_id")
    found = full.select("doc_id", "n_shingles", "content").join(named, "content").drop("content")
    alone = signed.where("content IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table by shared four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
