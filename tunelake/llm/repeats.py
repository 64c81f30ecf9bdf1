"""Passages of a fixed length that occur more than once in a corpus.

Comparing every window of a large corpus would shuffle many times its size. Two steps avoid that.

Each window is represented by its anchor: of the short runs of units inside it, the one with the
smallest hash. Equal windows have equal anchors at equal places, and neighbouring windows mostly share
theirs, so there are far fewer anchors than windows. Only anchors that occur again can belong to a
repeated window. They are noted in a filter of fixed size. It may let others pass, which costs time
but never changes a result.

Windows with such anchors are then grouped by anchor and compared exactly within each group.

Text that is common everywhere would make one group of much of a corpus. Stretches with such a crowded
anchor are first counted by their whole text, which settles exact copies however many there are. The
rest are cut into shorter runs of windows, which share more text than the anchor and so fall into
smaller groups by it. Groups that are still too large are cut again, at last into single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.models import shared
from tunelake.llm.scratch import saved

FILTER_BITS = 27
#: The filter looks at this many leading bits of an anchor, so no more are counted.
KEY_BITS = 32
#: Most stretches that are compared as one group, which a task holds in memory.
GROUP_ROWS = 10_000
#: Copies of a stretch are held in one row for 2 to this power of documents that follow each other.
NEIGHBOURS = 6
#: Into how many runs the windows of a larger group are cut at a time.
CUTS = 4


def joined_hashes(hashes: np.ndarray, distance: int) -> np.ndarray:
    """Hashes of neighbouring stretches: each with the one that starts ``distance`` further on."""
    both = hashes[:-distance] * np.uint64(0x9E3779B97F4A7C15) + hashes[distance:]
    return (both ^ both >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def stretch_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of every stretch of ``length`` consecutive units (empty if there are fewer)."""
    if len(units) < length:
        return units[:0]
    hashes, covered = units, 1
    while covered < length:
        step = min(covered, length - covered)
        hashes, covered = joined_hashes(hashes, step), covered + step
    return hashes


def sliding_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value among each ``width`` consecutive ones, the first on ties."""
    keys = values & np.uint64(0xFFFFFFFF00000000) | np.arange(len(values), dtype=np.uint64)
    padded = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(keys) - width + 1
    return (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


@dataclass
class Windows:
    """How texts are read: ``units`` gives a text's unit hashes; windows hold ``length`` of them."""

    units: Callable[[bytes], np.ndarray]
    length: int
    anchor_length: int

    @property
    def places(self) -> int:
        """How many places an anchor can have in a window."""
        return self.length - self.anchor_length + 1

    def anchored(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of window starts that share an anchor: its hashes and places, first starts, ends (exclusive)."""
        if len(units) < self.length:
            none = np.zeros(0, np.int64)
            return none.astype(np.uint64), none, none, none
        hashes = stretch_hashes(units, self.anchor_length)
        places = sliding_places(hashes, self.places)
        first = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
        return hashes[places[first]], places[first], first, np.append(first[1:], len(places))

    def cut(self, place: int, first: int, end: int, width: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut a run of windows by how far before its anchor they start, ``width`` distances to a part.

        Equal windows always come into equal parts. Gives each part's first start and end, and the same
        for the text that all windows at the part's distances share, as a run that covers just that.
        """
        for part in range((place - end + 1) // width, (place - first) // width + 1):
            near, far = part * width, min((part + 1) * width, self.places) - 1
            yield max(first, place - far), min(end, place - near + 1), place - near, place - far + 1


def filter_keys(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(64 - KEY_BITS)).astype(np.uint32)


def filter_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)
    return (keys >> np.uint32(KEY_BITS - FILTER_BITS)).astype(np.int64), mixed.astype(np.int64)


def repeated_anchors(docs: DataFrame, windows: Windows, repeats: Column) -> np.ndarray:
    """Two filters of anchors: those for which ``repeats``, an aggregate over their ``doc_id``, is true,
    and those of them that have over ``GROUP_ROWS`` stretches."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"].cast(pa.binary()), strict=True):
                found = filter_keys(windows.anchored(windows.units(text.as_py() or b""))[0]).view(np.int32)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.repeat(doc, len(found))], ["key", "doc_id"])

    kinds = dict(docs.dtypes)
    found = docs.select("doc_id", "text").mapInArrow(anchors, f"key int, doc_id {kinds['doc_id']}")
    repeated = found.groupBy("key").agg(repeats.alias("repeats"), (F.count("*") > GROUP_ROWS).alias("crowded")).where("repeats")
    filter_words = 1 << FILTER_BITS - 6

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, crowded = batch["key"].to_numpy().view(np.uint32), batch["crowded"].to_numpy(zero_copy_only=False)
            for offset, chosen in ((0, keys), (filter_words, keys[crowded])):
                both = np.concatenate(filter_places(chosen))
                yield pa.RecordBatch.from_pydict({"word": (both >> 6) + offset, "bit": np.left_shift(np.int64(1), both & 63)})

    words = repeated.select("key", "crowded").mapInArrow(places, "word bigint, bit bigint").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    table, out = words.toArrow(), np.zeros(2 * filter_words, np.int64)
    out[table["word"].to_numpy()] = table["bits"].to_numpy()
    return out.reshape(2, -1)


def passes(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    one, two = filter_places(filter_keys(anchors))
    return (bits[one >> 6] >> (one & 63) & bits[two >> 6] >> (two & 63) & 1).astype(bool)


def joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of window starts, listed for several documents at a time, joined where they touch."""
    for batch in batches:
        for listed in batch["runs"]:
            row, start, end = (listed.values.field(n).to_numpy() for n in ("row", "start", "end"))
            order = np.lexsort((start, row))
            row, start, end = row[order], start[order], end[order]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (start[1:] != end[:-1])]))
            yield pa.RecordBatch.from_pydict({"row": row[new], "start": start[new], "end": end[np.append(new[1:], len(row)) - 1]})


def with_repeats(
    docs: DataFrame,
    windows: Windows,
    repeats: Column,
    payloads: Callable[[bytes, list[int], list[int]], list[bytes]],
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    again: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """``docs`` with ``repeated``: starts and ends, in units, of stretches covered by repeated windows.

    ``payloads`` packs runs of windows (text, first starts, ends) for ``compare``, which gets
    ``anchor, doc_id, row, start, payload`` ordered by anchor and doc_id, each anchor in one task and
    with at most ``GROUP_ROWS`` rows, and returns ``row, start, end`` of runs of repeated window
    starts. Stretches may touch or overlap and are in order of their starts; texts without any have
    null. A column of ``docs`` that is named ``repeated`` gives way to the result.

    ``again`` says of a whole stretch that its windows are repeated, from its doc_id, the number of
    its copies and the first doc_id among them.
    """
    filters = repeated_anchors(docs, windows, repeats)
    get_filters = shared(docs.sparkSession, filters)

    docs = docs.drop("repeated")
    packed = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    numbered = saved(docs.select(packed, F.monotonically_increasing_id().alias("row")), "repeats-documents")
    texts = numbered.select("doc.doc_id", "row", "doc.text")
    kind = dict(docs.dtypes)["doc_id"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text in zip(batch["doc_id"], batch["row"], batch["text"].cast(pa.binary()), strict=True):
                text = text.as_py() or b""
                anchors, _, first, end = windows.anchored(windows.units(text))
                repeated, crowded = get_filters()
                kept = passes(repeated, anchors) & ~passes(crowded, anchors)
                if kept.any():
                    packs = payloads(text, first[kept].tolist(), end[kept].tolist())
                    columns = [pa.array(anchors[kept].view(np.int64)), pa.repeat(doc, len(packs)), pa.repeat(row, len(packs)), pa.array(first[kept]), pa.array(packs, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "row", "start", "payload"])

    def parts(text: bytes, found: list[tuple[int, int, int]], width: int, doc: pa.Scalar, row: pa.Scalar, offset: int) -> pa.RecordBatch:
        cuts = [(place, *part) for place, first, end in found for part in windows.cut(place, first, end, width)]
        place, first, end, common_first, common_end = map(list, zip(*cuts, strict=True))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.repeat(doc, len(cuts)), "row": pa.repeat(row, len(cuts)),
            "place": np.array(place) + offset, "start": np.array(first) + offset, "end": np.array(end) + offset,
            "common": pa.array(payloads(text, common_first, common_end), pa.binary()), "payload": pa.array(payloads(text, first, end), pa.binary()),
        })

    def crowded_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text in zip(batch["doc_id"], batch["row"], batch["text"].cast(pa.binary()), strict=True):
                text = text.as_py() or b""
                anchors, *found = windows.anchored(windows.units(text))
                kept = passes(get_filters()[1], anchors)
                if kept.any():
                    yield parts(text, list(zip(*(f[kept].tolist() for f in found), strict=True)), windows.places, doc, row, 0)

    def cut_runs(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc, row, place, start, end, text in zip(*(batch[c] for c in ("doc_id", "row", "place", "start", "end", "payload")), strict=True):
                    at = start.as_py()
                    yield parts(text.as_py(), [(place.as_py() - at, 0, end.as_py() - at)], width, doc, row, at)

        return cut

    groups = texts.mapInArrow(runs, f"anchor bigint, doc_id {kind}, row bigint, start bigint, payload binary")
    part = f"doc_id {kind}, row bigint, place bigint, start bigint, end bigint, common binary, payload binary"
    settled, width = [], windows.places
    crowd = texts.mapInArrow(crowded_runs, part) if filters[1].any() else None
    while crowd is not None:
        # A text found everywhere would bring all its copies into one task, so each row holds those of some neighbouring documents.
        same = F.struct(
            F.xxhash64("common").alias("anchor"), (F.col("place") - F.col("start")).alias("ahead"), (F.col("end") - F.col("start")).alias("size"), "payload"
        )
        held = crowd.groupBy(F.sha2("payload", 256).alias("content"), F.shiftright("row", NEIGHBOURS).alias("block")).agg(
            F.first(same).alias("stretch"), F.collect_list(F.struct("doc_id", "row", "start")).alias("found"),
            F.count("*").alias("copies"), F.min("doc_id").alias("first"), F.min(F.struct("row", "start")).alias("lead"),
        )
        held = saved(held, "repeats-crowded")
        if held.isEmpty():
            break
        counted = held.groupBy("content").agg(F.sum("copies").alias("copies"), F.min("first").alias("first"), F.min("lead").alias("lead"))
        counted = held.select("content", "block").join(counted, "content")
        rated = held.drop("copies", "first", "lead").join(counted, ["content", "block"])
        known = lambda at: F.coalesce(again(at.doc_id, F.col("copies"), F.col("first")), F.lit(False))
        runs = F.transform(F.filter("found", known), lambda at: F.struct(at.row.alias("row"), at.start.alias("start"), (at.start + F.col("stretch.size")).alias("end")))
        blocks = rated.select("block", runs.alias("runs")).where(F.size("runs") > 0).groupBy("block").agg(F.flatten(F.collect_list("runs")).alias("runs"))
        settled.append(blocks.select("runs").mapInArrow(joined_runs, "row bigint, start bigint, end bigint"))
        if width == 1:
            break
        # One of the settled copies stays, for others to be compared with.
        left = F.filter("found", lambda at: ~known(at) | (F.struct(at.row, at.start) == F.col("lead")))
        rest = rated.select("stretch.*", F.explode(left).alias("at")).select("*", "at.*")
        rest = rest.withColumns({"place": F.col("start") + F.col("ahead"), "end": F.col("start") + F.col("size")})
        rest = rest.join(rest.groupBy("anchor").agg(F.count("*").alias("stretches")).where("stretches > 1"), "anchor")
        groups = groups.union(rest.where(F.col("stretches") <= GROUP_ROWS).select(groups.columns))
        width = -(-width // CUTS)
        crowd = rest.where(F.col("stretches") > GROUP_ROWS).select("doc_id", "row", "place", "start", "end", "payload").mapInArrow(cut_runs(width), part)

    met = groups.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(compare, "row bigint, start bigint, end bigint")
    for more in settled:
        met = met.union(more)
    covered = met.select("row", F.struct("start", (F.col("end") + (windows.length - 1)).alias("end")).alias("s"))
    covered = covered.groupBy("row").agg(F.array_sort(F.collect_list("s")).alias("repeated"))
    return numbered.join(covered, "row", "left").select("doc.*", "repeated")


def lists(batch: pa.RecordBatch) -> list[list]:
    """The columns of a batch without nulls as lists. Arrow's own way turns each number into an object
    of its own first, which takes many times as long."""
    return [c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns]


def merged(repeated: list[dict] | None) -> list[tuple[int, int]]:
    """Stretches joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for stretch in repeated or []:
        start, end = stretch["start"], stretch["end"]
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def kept_parts(length: int, removed: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The stretches of ``length`` units that ``removed`` leaves."""
    at = 0
    for start, end in [*removed, (length, length)]:
        if start > at:
            yield at, start
        at = end
