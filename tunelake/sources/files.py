"""Listings of input files and loads of delimited, possibly compressed, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.sources.smallfiles import copied_files, lines_of


def file_manifest(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """One row per file below ``root`` matching ``glob``: relative path, non-blank lines
    (records, for JSON-lines files) and size in bytes."""
    files = copied_files(spark, root, glob)
    lines = lines_of(files, root).groupBy("source_file").agg(F.count_if(F.trim("value") != "").alias("records"))
    return files.join(lines, "source_file", "left").select(
        F.col("source_file").alias("path"), F.coalesce("records", F.lit(0)).alias("records"), "bytes"
    )


def load_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "|",
    partitions: int | None = None,
) -> DataFrame:
    """Load delimited text (gzip or plain; one file, a folder or a glob of parts) into a typed
    DataFrame. Empty fields are NULL. A gzip file cannot be split, so one task reads each
    file; pass ``partitions`` to spread the rows out again after a single-file load."""
    df = (
        spark.read.option("sep", sep)
        .option("header", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return df.repartition(partitions) if partitions else df
