"""Merge rules for loading batches into stored tables, and dense surrogate keys.

All rules reduce with ``min_by`` / ``max_by`` aggregates instead of ranking windows: the
aggregates combine partially before the shuffle, so a key holding a large share of the rows
never gathers those rows in one task.

Stored tables are Parquet folders. Spark cannot overwrite a folder it is reading, so callers
write the merged result to a new folder and then point readers at it; that is single-writer
and not atomic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _order_col(order: Column | str) -> Column:
    return F.col(order) if isinstance(order, str) else order


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row smallest in ``order``. Columns keep their order in ``df``."""
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), _order_col(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row largest in ``order``."""
    rest = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*rest), _order_col(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def new_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """The rows an insert-ignore merge adds: per key absent from ``stored``, the batch row
    first in ``order``. Appending them to the stored table completes the merge."""
    fresh = first_per_key(batch, keys, order).select(*stored.columns)
    return fresh.join(stored.select(*keys), list(keys), "left_anti")


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Stored rows win; among new rows the first in ``order`` per key is inserted.

    Merging the same batch again changes nothing.
    """
    return stored.unionByName(new_rows(stored, batch, keys, order))


def upsert_latest(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: str,
    update: Sequence[str],
) -> DataFrame:
    """Insert new keys; for known keys only the ``update`` columns change, to the latest values.

    ``stored`` and ``batch`` carry the same columns, including ``order``, the position of the
    row that last set the ``update`` columns. For every other column the stored row wins, and
    among new keys the batch row earliest in ``order`` wins. A late batch cannot roll the
    ``update`` columns back, and merging the same batch twice changes nothing.
    """
    kept = [c for c in stored.columns if c not in keys and c not in update and c != order]
    tagged = stored.withColumn("_stored", F.lit(0)).unionByName(batch.withColumn("_stored", F.lit(1)))
    aggs = [F.min_by(F.struct(*kept), F.struct("_stored", order)).alias("_kept")] if kept else []
    aggs.append(F.max_by(F.struct(*update, order), F.col(order)).alias("_upd"))
    merged = tagged.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_kept.{c}").alias(c) for c in kept]
    cols += [F.col(f"_upd.{c}").alias(c) for c in [*update, order]]
    return merged.select(*cols).select(*stored.columns)


def upsert_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """A write to an existing key replaces the whole row; the row latest in ``order`` wins."""
    return last_per_key(stored.unionByName(batch), keys, order)


def dense_keys(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    start_after: int = 0,
    name: str = "key",
) -> DataFrame:
    """Number rows 1..N in ``order``, then add ``start_after``: unique keys with no gaps.

    ``bucket`` must not decrease along ``order`` (for example the hour of a timestamp that
    leads ``order``); rows without a bucket come first. Rows are numbered inside their bucket, and each bucket is offset by the
    row count of all earlier buckets. Only the per-bucket counts meet in one place, never the
    rows, so the work spreads over as many tasks as there are buckets.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    offsets = offsets.withColumnRenamed("_bucket", "_of")
    numbered = b.withColumn("_n", F.row_number().over(within))
    numbered = numbered.join(offsets, F.col("_bucket").eqNullSafe(F.col("_of")))
    key = (F.col("_offset") + F.col("_n") + F.lit(start_after)).cast("bigint").alias(name)
    return numbered.select(key, *df.columns)


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same key in ``order`` (a lag).

    A plain window over ``keys`` puts every row of a key in one task, which fails when one key
    holds a large share of the data. Here rows are windowed per (key, slice) where ``slice_col``
    does not decrease along ``order`` (a day, say); the first row of each slice takes the last
    value of the key's previous non-empty slice from a small per-slice summary.
    """
    w = Window.partitionBy(*keys, slice_col).orderBy(*order)
    order_struct = F.struct(*[F.col(c) for c in order])
    lagged = df.withColumn("_prev_in_slice", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    ends = df.groupBy(*keys, slice_col).agg(F.max_by(F.col(value), order_struct).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(slice_col)
    ends = ends.select(*keys, slice_col, F.lag("_last").over(across).alias("_prev_slice"))
    joined = lagged.join(ends, [*keys, slice_col], "left")
    prev = F.when(F.col("_first"), F.col("_prev_slice")).otherwise(F.col("_prev_in_slice"))
    return joined.withColumn(out, prev).drop("_prev_in_slice", "_first", "_prev_slice")
