"""Long byte strings that occur more than once, found with suffix arrays.

Stretches of text that may hold a repeated string arrive grouped by anchor. Each batch of them gets a
suffix array: the suffixes ordered by as many bytes as a match must have, built by doubling the
length that the order takes into account. Suffixes that are equal that far stand next to each other,
and each of them starts a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.repeats import Windows, kept_parts, lists, merged, with_repeats
from tunelake.sources.tables import read_table

MATCH_BYTES = 200
ANCHOR_BYTES = 32
#: Stretches are indexed together up to about this size. Those of one anchor are never parted, but
#: there are only so many of them.
INDEX_BYTES = 1 << 22


BYTE_HASHES = np.random.default_rng(13).integers(0, 1 << 64, 256, np.uint64)


def byte_hashes(text: bytes) -> np.ndarray:
    """A fixed random number for each byte."""
    return BYTE_HASHES[np.frombuffer(text, np.uint8)]


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``data`` ordered by their first ``length`` bytes, and which equal the one before.

    Each round doubles the bytes that count and sorts only suffixes that were equal so far.
    """
    covered, size = min(length, 7), len(data)
    padded = np.concatenate([data, np.zeros(covered, np.uint8)]).astype(np.int64)
    keys = np.zeros(size, np.int64)
    for i in range(covered):
        keys = keys << 8 | padded[i : i + size]
    order, slots = np.argsort(keys), np.arange(size)
    keys, same = keys[order], np.zeros(size, bool)
    # A suffix's rank is the first slot of its equals, counted from 1; 0 stands for the end of the data.
    ranks = np.zeros(size + length, np.int64)
    while True:
        same[slots[1:]] = keys[1:] == keys[:-1]
        first = ~same[slots]
        ranks[order[slots]] = slots[first][np.cumsum(first) - 1] + 1
        if covered == length:
            return order, same
        step = min(covered, length - covered)
        slots = np.flatnonzero(same | np.append(same[1:], False))
        tied = order[slots]
        keys = ranks[tied] * (size + 1) + ranks[tied + step]
        sorting = np.argsort(keys)
        order[slots], keys = tied[sorting], keys[sorting]
        covered += step


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, where strings of ``length`` bytes start that also start elsewhere in them."""
    sizes = np.array([len(s) for s in stretches])
    begins = np.cumsum(sizes) - sizes
    order, same = suffix_order(np.frombuffer(b"".join(stretches), np.uint8), length)
    inside = np.arange(len(order)) - np.repeat(begins, sizes) <= np.repeat(sizes, sizes) - length
    # Suffixes that run over the end of their stretch are no strings of the text.
    order_inside = inside[order]
    group = np.cumsum(~same)[order_inside]
    several = np.bincount(group, minlength=1)[group] > 1
    starts = np.sort(order[order_inside][several])
    return [starts[a:b] - begin for begin, a, b in zip(begins, np.searchsorted(starts, begins), np.searchsorted(starts, begins + sizes), strict=True)]


def with_repeated_bytes(docs: DataFrame, match_bytes: int = MATCH_BYTES) -> DataFrame:
    """``docs`` with ``repeated``: stretches of UTF-8 bytes covered by strings that occur elsewhere.

    A string of ``match_bytes`` bytes counts when it also starts at any other place, in the same
    text or another; matches do not cross texts.
    """

    def payloads(text: bytes, first: list[int], end: list[int]) -> list[bytes]:
        return [text[a : b + match_bytes - 1] for a, b in zip(first, end, strict=True)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        # By content: anchor, row and start of the first such stretch, and whether it came again.
        held: dict[bytes, tuple[int, int, int, bool]] = {}

        def results() -> pa.RecordBatch:
            columns = np.array(found, np.int64).reshape(-1, 3).T
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "end"])

        def flush() -> pa.RecordBatch:
            anchors, counts = np.unique([h[0] for h in held.values()], return_counts=True)
            shared = set(anchors[counts > 1].tolist())
            stretches = [s for s, h in held.items() if h[0] in shared]
            for stretch, starts in zip(stretches, repeated_starts(stretches, match_bytes) if stretches else [], strict=True):
                _, row, start, again = held[stretch]
                if not again and len(starts):
                    runs = np.split(starts, np.flatnonzero(np.diff(starts) != 1) + 1)
                    found.extend((row, start + int(r[0]), start + int(r[-1]) + 1) for r in runs)
            held.clear()
            return results()

        size, current = 0, None
        for batch in batches:
            for anchor, row, start, stretch in zip(*lists(batch.select(["anchor", "row", "start", "payload"])), strict=True):
                if anchor != current and size > INDEX_BYTES:
                    yield flush()
                    size = 0
                current, windows = anchor, len(stretch) - match_bytes + 1
                if stretch in held:
                    at, first_row, first_start, again = held[stretch]
                    if not again:
                        found.append((first_row, first_start, first_start + windows))
                        held[stretch] = at, first_row, first_start, True
                    found.append((row, start, start + windows))
                else:
                    held[stretch] = anchor, row, start, False
                    size += len(stretch)
            yield results()
        yield flush()

    windows = Windows(byte_hashes, match_bytes, min(ANCHOR_BYTES, match_bytes))
    return with_repeats(docs, windows, F.count("*") > 1, payloads, compare, lambda doc_id, copies, first: copies > 1)


def document_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every whole text of ``documents`` without repeated strings of 200 bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, one row per input row. A null text
    counts as empty.
    """

    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def digest(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, removed in zip(texts.cast(pa.binary()).to_pylist(), map(merged, repeated.to_pylist()), strict=True):
            text = text or b""
            kept = b"".join(text[a:b] for a, b in kept_parts(len(text), removed))
            rows.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(removed), "kept_sha256": hashlib.sha256(kept).hexdigest()})
        kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
        return pa.array(rows, pa.struct(kinds))

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_repeated_bytes(docs).select("doc_id", digest("text", "repeated").alias("d")).select("doc_id", "d.*")
