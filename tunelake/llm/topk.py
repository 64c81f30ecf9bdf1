"""Exact top-k search by inner product, pruned a block at a time.

Vectors are cut into blocks that keep their rows (a forward index) and the highest and lowest value
of each component. These bound the score any row of the block can reach for a query. A query visits
blocks from the highest bound down and stops once the next bound falls below its k-th best score, so
the rest of the blocks cannot change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.scratch import saved
from tunelake.sources.tables import read_table

#: Rows of a block, of a shard (blocks searched in one go) and of a group of queries.
BLOCK_ROWS = 128
SHARD_ROWS = 8_192
QUERY_ROWS = 1_024
QUANTISATION = 64
MATCHES = 20


def packed(vectors: DataFrame, width: int, rows: int, name: str) -> DataFrame:
    """``vectors(row, id, terms)`` as rows of up to ``rows`` vectors: ``name``, ``ids`` and ``matrix``.

    ``ids`` holds the row and the id of each vector.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "matrix": [matrix.tobytes()]})

        ids, matrix = np.zeros((0, 2), np.int64), np.zeros((0, width), np.int64)
        for batch in batches:
            more = np.zeros((batch.num_rows, width), np.int64)
            lengths = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
            more[np.arange(width) < lengths[:, None]] = batch["terms"].flatten().to_numpy(zero_copy_only=False)
            ids, matrix = np.concatenate([ids, np.stack([batch["row"], batch["id"]], axis=1)]), np.concatenate([matrix, more])
            while len(ids) >= rows:
                yield row(ids[:rows], matrix[:rows])
                ids, matrix = ids[rows:], matrix[rows:]
        if len(ids):
            yield row(ids, matrix)

    return vectors.select("row", "id", "terms").mapInArrow(pack, "ids binary, matrix binary").withColumn(name, F.monotonically_increasing_id())


def search(queries: np.ndarray, query_numbers: np.ndarray, rows: np.ndarray, numbers: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best rows for each query, ties to smaller ids.

    The row with a query's own number is left out. Also returns which places hold a match.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # whole numbers up to 2^53 are exact as floats
    queries, rows = queries.astype(kind), rows.astype(kind)
    edges = range(0, len(rows), BLOCK_ROWS)
    highs = np.stack([rows[i : i + BLOCK_ROWS].max(axis=0) for i in edges])
    lows = np.stack([rows[i : i + BLOCK_ROWS].min(axis=0) for i in edges])
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    visits = np.argsort(-bounds, axis=1)
    lowest, no_id = kind(-(2.0**62)), np.iinfo(np.int64).max
    best, best_ids = np.full((len(queries), k), lowest), np.full((len(queries), k), no_id)
    everyone = np.arange(len(queries))
    for step in range(len(edges)):
        block = visits[:, step]
        open_ = bounds[everyone, block] >= best[:, -1]
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            who = np.flatnonzero(open_ & (block == b))
            there = slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS)
            scores = queries[who] @ rows[there].T
            own = query_numbers[who, None] == numbers[there]
            scores[own] = lowest
            scores = np.concatenate([best[who], scores], axis=1)
            found = np.concatenate([best_ids[who], np.where(own, no_id, ids[there])], axis=1)
            top = np.lexsort((found, -scores))[:, :k]
            best[who], best_ids[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
    return best.astype(np.int64), best_ids, best > lowest


def top_k(vectors: DataFrame, is_query: Column, k: int = MATCHES) -> DataFrame:
    """The ``k`` rows of ``vectors(id, terms)`` with the largest inner product for each query.

    ``terms`` are whole numbers; shorter vectors count as padded with zeros. Queries are the rows
    that satisfy ``is_query``, and each is held against every row but itself. Rows with a null id or
    null terms take no part. Rows may share an id: each is a match, and a query, of its own. Returns ``query_id, rank, id, score``, ties to the smaller id.
    """
    usable = vectors.where("id IS NOT NULL AND terms IS NOT NULL")
    usable = saved(usable.select(F.monotonically_increasing_id().alias("row"), "id", "terms"), "topk-vectors")
    width = usable.agg(F.max(F.size("terms"))).first()[0] or 1
    # Vectors that peak in the same component are stored together, which keeps the bounds tight.
    near = usable.repartitionByRange(F.array_position("terms", F.array_max("terms")), "id")
    shards = saved(packed(near, width, SHARD_ROWS, "shard"), "topk-index")
    queries = packed(usable.where(is_query), width, QUERY_ROWS, "part").withColumnsRenamed({"ids": "query_ids", "matrix": "queries"})
    work = queries.crossJoin(F.broadcast(shards.select("shard"))).repartition("part", "shard").join(shards, "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asking, held = (np.frombuffer(row[c], np.int64).reshape(-1, 2) for c in ("query_ids", "ids"))
                asked = np.frombuffer(row["queries"], np.int64).reshape(-1, width)
                matrix = np.frombuffer(row["matrix"], np.int64).reshape(-1, width)
                scores, found, kept = search(asked, asking[:, 0], matrix, held[:, 0], held[:, 1], k)
                query, query_id = np.repeat(asking, k, axis=0)[kept.ravel()].T
                yield pa.RecordBatch.from_pydict(
                    {"query": query, "query_id": query_id, "id": found[kept], "score": scores[kept]}
                )

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    matches = work.select("query_ids", "queries", "ids", "matrix").mapInArrow(run, "query bigint, query_id bigint, id bigint, score bigint")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` of every vector whose id is divisible by 20.

    Components count in whole 64ths, rounded down. Vectors that are null, or hold a null or
    non-finite component, take no part. Returns ``query_id, rank, vec_id, score``.
    """
    table = read_table(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * QUANTISATION).cast("bigint"))
    vectors = table.where(finite).select(F.col("vec_id").cast("bigint").alias("id"), terms.alias("terms"))
    return top_k(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
