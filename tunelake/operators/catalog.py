"""Catalog operations: resetting a set of tables, creating only missing ones, and keeping
same-named tables apart in separate namespaces (databases)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def reset_tables(spark: SparkSession, database: str, tables: Mapping[str, T.StructType]) -> DataFrame:
    """Drop and recreate each table empty as a managed Parquet table of ``database``.

    Dropping a managed table removes its data with it, so the recreated table starts empty.
    Returns each table's name and row count after the reset."""
    for name, schema in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({_ddl(schema)}) USING parquet")
    return table_counts(spark, database, tables)


def ensure_tables(spark: SparkSession, database: str, tables: Mapping[str, T.StructType]) -> DataFrame:
    """Create the missing tables; existing tables and their rows are kept."""
    for name, schema in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet")
    return table_counts(spark, database, tables)


def table_counts(spark: SparkSession, database: str, names) -> DataFrame:
    parts = [
        spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_namespace(spark: SparkSession, database: str, job):
    """Run ``job(spark)`` with ``database`` as the current namespace, so unqualified table
    names resolve there; the previous namespace is restored afterwards. The job's result is
    evaluated inside, as DataFrames resolve names when they are built."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return job(spark)
    finally:
        spark.catalog.setCurrentDatabase(previous)
