"""Intermediate tables in the shared checkpoint folder.

A table written there is computed once, survives the loss of any executor, and cuts the lineage of
what is built on it. Results read these tables lazily, so a job's folder may be removed only after
its result has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelake.runtime import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
