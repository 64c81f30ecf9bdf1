"""Table administration jobs for the star: reset, and namespaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import catalog
from tunelake.plans.pipelines import SCHEDULED_TABLES
from tunelake.plans.star import CATALOG, dim_songs_distinct_df, dim_songs_first_df
from tunelake.runtime import new_work_dir
from tunelake.sources import read_table


def tables_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star and staging tables once from the tables in ``tables_dir``, then drop and
    recreate them all empty; returns each table with its row count (zero)."""
    location = new_work_dir(spark, "star-db")
    database = "star_" + location.rsplit("-", 1)[-1]
    catalog.create_database(spark, database, location)
    catalog.reset_tables(spark, database, SCHEDULED_TABLES)
    songs = dim_songs_first_df(read_table(spark, tables_dir, CATALOG, ordered=True))
    songs.write.insertInto(f"{database}.songs")
    return catalog.reset_tables(spark, database, SCHEDULED_TABLES)


def namespace_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a ``songs`` table in two namespaces (one song per id, and distinct catalog rows),
    then count songs per year against each by switching the current namespace."""
    location = new_work_dir(spark, "namespaces")
    suffix = location.rsplit("-", 1)[-1]
    catalog_rows = read_table(spark, tables_dir, CATALOG, ordered=True)
    variants = {"first": dim_songs_first_df(catalog_rows), "distinct": dim_songs_distinct_df(catalog_rows.drop("_table_order"))}
    results = []
    for label, songs in variants.items():
        database = f"songs_{label}_{suffix}"
        catalog.create_database(spark, database, f"{location}/{label}")
        songs.write.mode("overwrite").saveAsTable(f"{database}.songs")

        def per_year(s: SparkSession, label: str = label) -> DataFrame:
            counted = s.table("songs").groupBy("year").agg(F.count(F.lit(1)).alias("songs"))
            return counted.select(F.lit(label).alias("namespace"), "year", "songs")

        results.append(catalog.in_namespace(spark, database, per_year))
    return results[0].unionByName(results[1])
