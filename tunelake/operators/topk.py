"""Top-k reports with a total order and an explicit rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which should be total), numbered 1..k in ``rank``.

    Sort and limit stay adjacent so Spark plans a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; ranks are assigned to those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    if rank is None:
        return head
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
