"""SentencePiece encoding and decoding, with very long texts split across tasks.

The tokens of a text depend on what stands before them, so a text cannot simply be cut anywhere. For
each chunk of a long text there is a transfer matrix: entry (i, j) is 0 if token i over the chunk's
left edge and token j over its right edge belong to one valid encoding of the text between, and minus
infinity if not. Max-plus products combine the matrices of neighbouring chunks, in any grouping. The
only finite path through them names the token over each edge, and every chunk is then encoded on its
own between two known tokens.

This relies on a property of byte-pair encoding: a token sequence is the encoding of its text exactly
when that holds for every stretch of it. An edge before a space is never crossed by a token, so there
the matrix has a single row or column.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tunelake.llm.models import shared
from tunelake.llm.scratch import saved
from tunelake.sources.tables import read_table

#: Texts of more characters are split into chunks of about this size.
CHUNK_CHARS = 1 << 15
#: How far back from a planned edge to look for a space.
EDGE_SEARCH = 1 << 10


@dataclass
class PieceModel:
    """A byte-pair SentencePiece model that leaves texts as they are but for a space put in front."""

    proto: bytes

    @cached_property
    def plain(self) -> sentencepiece.SentencePieceProcessor:
        """The model for parts of a text: nothing is put in front."""
        parts = sentencepiece_model_pb2.ModelProto.FromString(self.proto)
        parts.normalizer_spec.add_dummy_prefix = False
        return sentencepiece.SentencePieceProcessor(model_proto=parts.SerializeToString())

    @cached_property
    def whole(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def pieces(self) -> dict[str, int]:
        return {self.plain.id_to_piece(i).replace("▁", " "): i for i in range(self.plain.get_piece_size()) if not (self.plain.is_control(i) or self.plain.is_unknown(i) or self.plain.is_byte(i))}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    def __getstate__(self) -> dict:
        return {"proto": self.proto}

    def check(self) -> PieceModel:
        """Raise an error for models whose texts cannot be split in this way."""
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.proto)
        normal = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError("only byte-pair models that keep texts unchanged are supported")
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError("only models whose pieces end before the next space are supported")
        return self

    def edge_tokens(self, text: str, edge: int) -> list[tuple[int, int]]:
        """Spans of all tokens that may hold the last character before ``edge``.

        One empty span stands for an edge that no token crosses.
        """
        if edge in (0, len(text)) or (text[edge] == " " and text[edge - 1] != " "):
            return [(edge, edge)]
        spans = {(edge - 1, edge)}
        for start in range(max(0, edge - self.longest), edge):
            spans |= {(start, end) for end in range(edge, min(len(text), start + self.longest) + 1) if text[start:end] in self.pieces}
        return sorted(spans)

    def encoded(self, text: str, entry: tuple[int, int], leave: tuple[int, int]) -> list[int] | None:
        """Tokens after the one at ``entry`` up to and with the one at ``leave``, if both fit."""
        first, last = self.plain.encode(text[slice(*entry)]), self.plain.encode(text[slice(*leave)])
        ids = self.plain.encode(text[entry[0] : leave[1]])
        fits = ids[: len(first)] == first and ids[len(ids) - len(last) :] == last
        return ids[len(first) :] if fits else None

    def transfer(self, text: str, left: int, right: int) -> np.ndarray:
        """The transfer matrix of ``text[left:right]``; ``text`` also holds what surrounds it."""
        rows, columns = self.edge_tokens(text, left), self.edge_tokens(text, right)
        if len(rows) == len(columns) == 1:
            return np.zeros((1, 1))
        return np.array([[0.0 if self.encoded(text, i, j) is not None else -np.inf for j in columns] for i in rows])


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The max-plus product: the best way through both, for each pair of outer edges' tokens."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def tokens_at_edges(matrices: list[np.ndarray]) -> list[int]:
    """For each edge of a text, its first and last included, which of the edge's tokens is used."""
    after = [np.zeros((matrices[-1].shape[1], 1))]
    for matrix in reversed(matrices):
        after.append(combined(matrix, after[-1]))
    chosen = [int(after[-1].argmax())]
    for matrix, rest in zip(matrices, after[-2::-1], strict=True):
        chosen.append(int((matrix[chosen[-1]] + rest[:, 0]).argmax()))
    return chosen


def chunk_edges(text: str, size: int) -> list[int]:
    """Edges about ``size`` apart, set before a space where one is near."""
    edges = [0]
    while len(text) - edges[-1] > size:
        planned = edges[-1] + size
        space = text.rfind(" ", max(edges[-1] + 1, planned - min(EDGE_SEARCH, size // 2)), planned)
        while space > edges[-1] and text[space - 1] == " ":
            space -= 1
        edges.append(space if space > edges[-1] else planned)
    return [*edges, len(text)]


def with_tokens(docs: DataFrame, model: PieceModel, name: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the token ids of ``text`` as the array column ``name``.

    The ids equal the library's own for the whole text. A null text has null ids and an empty one
    has none. A column of that name gives way to the result.
    """
    docs = docs.drop(name)
    get_model = shared(docs.sparkSession, model.check())
    columns = docs.columns

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([None if x.as_py() is None else np.array(get_model().whole.encode(x.as_py()), np.int32) for x in texts], pa.list_(pa.int32()))

    long = F.coalesce(F.length(docs["text"]) > chunk_chars, F.lit(False))
    short = docs.where(~long).select("*", encode("text").alias(name))

    giants = docs.where(long).select(F.struct(*(docs[c] for c in columns)).alias("doc"), F.monotonically_increasing_id().alias("row"))
    giants = saved(giants, "pieces-long-texts")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = get_model().longest
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                text = " " + text.as_py().replace("▁", " ")  # to the model, the two are one
                edges = chunk_edges(text, chunk_chars)
                for chunk, (left, right) in enumerate(zip(edges, edges[1:], strict=False)):
                    start = max(0, left - around)
                    part = text[start : right + around]
                    yield pa.RecordBatch.from_pydict({"row": [row], "chunk": [chunk], "part": [part], "left": [left - start], "right": [right - start]})

    chunks = giants.select("row", "doc.text").mapInArrow(split, "row bigint, chunk bigint, part string, left bigint, right bigint")
    chunks = saved(chunks.repartition("row", "chunk"), "pieces-chunks")

    @F.arrow_udf("array<array<double>>")
    def transfer(parts: pa.Array, lefts: pa.Array, rights: pa.Array) -> pa.Array:
        rows = zip(parts.to_pylist(), lefts.to_pylist(), rights.to_pylist(), strict=True)
        return pa.array([get_model().transfer(*r).tolist() for r in rows], pa.list_(pa.list_(pa.float64())))

    @F.arrow_udf("array<int>")
    def edge_choices(matrices: pa.Array) -> pa.Array:
        return pa.array([tokens_at_edges([np.array(m) for m in x]) for x in matrices.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def between(parts: pa.Array, lefts: pa.Array, rights: pa.Array, entries: pa.Array, leaves: pa.Array) -> pa.Array:
        ids = []
        for part, left, right, entry, leave in zip(*(x.to_pylist() for x in (parts, lefts, rights, entries, leaves)), strict=True):
            tokens = get_model().edge_tokens
            ids.append(np.array(get_model().encoded(part, tokens(part, left)[entry], tokens(part, right)[leave]), np.int32))
        return pa.array(ids, pa.list_(pa.int32()))

    def in_order(column: str):
        return F.transform(F.array_sort(F.collect_list(F.struct("chunk", column))), lambda x: x[column])

    matrices = chunks.select("row", "chunk", transfer("part", "left", "right").alias("matrix"))
    chosen = matrices.groupBy("row").agg(in_order("matrix").alias("matrices")).select("row", edge_choices("matrices").alias("edges"))
    placed = chunks.join(chosen, "row").withColumns({"entry": F.get("edges", F.col("chunk").cast("int")), "leave": F.get("edges", F.col("chunk").cast("int") + 1)})
    encoded = placed.select("row", "chunk", between("part", "left", "right", "entry", "leave").alias("ids"))
    whole = encoded.groupBy("row").agg(F.flatten(in_order("ids")).alias(name))
    return short.union(giants.join(whole, "row").select("doc.*", name))


def with_text(tokens: DataFrame, model: PieceModel, ids: str, name: str) -> DataFrame:
    """``tokens`` with the text that the array column ``ids`` spells as column ``name``."""
    get_model = shared(tokens.sparkSession, model)

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        # Going through numpy, since Arrow turns numbers into Python's one by one.
        return pa.array([get_model().whole.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in batch], pa.string())

    return tokens.withColumn(name, decode(tokens[ids]))


def read_model(path: str | None = None) -> PieceModel:
    """The model file at ``path``, or the byte-pair model in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceModel(file.read())


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every whole text of ``documents``, and whether they decode to the same text.

    Returns ``doc_id, token_ids, n_tokens, restored``, one row per input row; all but the id are
    null where the text is.
    """
    model = read_model()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = with_text(with_tokens(docs, model, "token_ids"), model, "token_ids", "decoded")
    return decoded.select("doc_id", "token_ids", F.when(F.col("token_ids").isNotNull(), F.size("token_ids")).alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("restored"))
