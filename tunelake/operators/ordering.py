"""Arrival order of rows.

Several load rules depend on the order in which rows arrived ("the first record of a file",
"a later write replaces an earlier one"). A file scan's order is made explicit as a sortable
struct ``(file path, split start, position)`` taken at the scan, so it survives shuffles and
does not depend on how many partitions read the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_ORDER = "_table_order"


def with_table_order(scan: DataFrame, name: str = TABLE_ORDER) -> DataFrame:
    """Add a sortable struct giving each row's position in its files.

    ``scan`` must be a file scan (Parquet, JSON, CSV, text) with no shuffle before this call;
    the struct orders by file path, then byte offset of the split, then position in the split.
    """
    return scan.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ),
    )


def play_order(ts: str = "ts", session: str = "sessionId", item: str = "itemInSession") -> Column:
    """The order of plays: time, then session, then position in the session."""
    return F.struct(F.col(ts).alias("ts"), F.col(session).alias("session"), F.col(item).alias("item"))
