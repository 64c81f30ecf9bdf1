"""Parquet tables kept in one folder, one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators.ordering import with_table_order


def read_table(spark: SparkSession, tables_dir: str, name: str, ordered: bool = False) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; with ``ordered`` add its arrival-order column."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return with_table_order(df) if ordered else df
