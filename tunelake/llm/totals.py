"""Fixed-size arrays of counts, summed over every partition of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Cells that travel together; an array moves between tasks in pieces of this size.
SLICE_CELLS = 1 << 15


def summed(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], cells: int) -> np.ndarray:
    """The sum over all partitions of the ``cells`` integers that ``count`` makes of each.

    ``count`` gets the record batches of one partition. Tasks add the pieces up as they stream by,
    so memory is bounded by ``cells`` however many partitions there are, and only the final array
    reaches the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count(batches).astype(np.int64)
        for start in range(0, cells, SLICE_CELLS):
            piece = counts[start : start + SLICE_CELLS]
            if piece.any():
                yield pa.RecordBatch.from_pydict({"start": [start], "sums": [piece.tobytes()]})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, piece in zip(batch["start"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                values = np.frombuffer(piece, np.int64)
                sums[start] = sums[start] + values if start in sums else values
        for start, values in sums.items():
            yield pa.RecordBatch.from_pydict({"start": [start], "sums": [values.tobytes()]})

    schema = "start bigint, sums binary"
    pieces = rows.mapInArrow(partial, schema).repartition("start").mapInArrow(total, schema)
    out = np.zeros(cells, np.int64)
    for start, piece in pieces.toLocalIterator():
        out[start : start + SLICE_CELLS] = np.frombuffer(bytes(piece), np.int64)
    return out
