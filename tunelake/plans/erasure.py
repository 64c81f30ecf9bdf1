"""Removal of given users from a stored log and the star tables made from it.

Tables are stored in folders by day or month and by a share of the users, so that the rows of one user
lie in few files. Only folders that hold a given user are written again; all others are not touched.

Spark replaces a folder by removing it and moving the new files in. A run that breaks off in between
would lose the other users' rows, so they are first written to ``_pending``. The next run starts by
finishing what it finds there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions import as_int, epoch_millis_utc
from tunelake.plans.activity import LOG
from tunelake.plans.star import dim_users_last_level_df, play_rows
from tunelake.runtime import new_work_dir, read_if_there
from tunelake.sources import read_table

#: Users are dealt to this many files a day. More make erasure cheaper and files smaller.
USER_PARTS = 4
USER_PART = "user_part"
#: Folders of each table and the column that holds its user.
LAYOUTS = {"log_events": (["source_file", USER_PART], "userId"), "songplays": (["month", USER_PART], "user_id"), "users": ([USER_PART], "user_id")}


def _user_part(user: Column) -> Column:
    """The part of a user; rows without one have a part of their own."""
    return F.coalesce(F.pmod(user, F.lit(USER_PARTS)), F.lit(-1)).cast("int")


def _write(table: DataFrame, name: str, path: str) -> None:
    folders, _ = LAYOUTS[name]
    table.hint("rebalance", *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def store_tables(log: DataFrame, root: str) -> None:
    """Store the log below ``root``, and the plays and users made from the stored log."""
    spark = log.sparkSession
    _write(log.withColumn(USER_PART, _user_part(as_int("userId"))), "log_events", f"{root}/log_events")
    stored = spark.read.parquet(f"{root}/log_events")
    month = F.date_format(epoch_millis_utc("ts"), "yyyy-MM").alias("month")
    _write(play_rows(stored, False, month, _user_part(as_int("userId")).alias(USER_PART)), "songplays", f"{root}/songplays")
    _write(dim_users_last_level_df(stored).withColumn(USER_PART, _user_part(F.col("user_id"))), "users", f"{root}/users")


def _folder(values: Sequence, folders: Sequence[str]) -> str:
    """The path of a folder below its table, as Spark names it."""
    escaped = (str(v).replace("%", "%25").replace("/", "%2F").replace(":", "%3A") for v in values)
    return "/".join(f"{name}={value}" for name, value in zip(folders, escaped, strict=True))


def _finish(spark: SparkSession, root: str, name: str) -> None:
    """Replace the folders listed as pending by the rows kept for them, then empty the list."""
    folders, _ = LAYOUTS[name]
    listed = read_if_there(spark, f"{root}/_pending/{name}/folders")
    if listed is None:
        return
    kept = spark.read.parquet(f"{root}/_pending/{name}/rows")
    if not listed.isEmpty():
        _write(kept, name, f"{root}/{name}")
    # Spark leaves a folder alone if there are no rows for it. There is at most one a file of the table.
    for values in listed.join(kept.select(*folders).distinct(), folders, "left_anti").collect():
        kept.drop(*folders).limit(0).write.mode("overwrite").parquet(f"{root}/{name}/{_folder(values, folders)}")
    # The list goes first: rows without a list are of no use, but a list without rows would empty folders.
    for part, schema in (("folders", listed.schema), ("rows", kept.schema)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/_pending/{name}/{part}")


def erase(spark: SparkSession, root: str, user_ids: Sequence[int]) -> DataFrame:
    """Remove the users from all tables below ``root``; returns ``table_name, rows_before, rows_removed``.

    The log goes first, so that tables made from it again do not bring the users back. Raises an
    error if a row of them is left. A second run removes nothing; a run that broke off can be
    repeated, and then counts what was left for it. Row order within files may change."""
    report = []
    for name, (folders, user) in LAYOUTS.items():
        _finish(spark, root, name)
        stored = spark.read.parquet(f"{root}/{name}")
        theirs = F.coalesce(as_int(user).isin(*user_ids), F.lit(False))
        before, removed = stored.agg(F.count("*"), F.count_if(theirs)).first()
        report.append((name, before, removed))
        if removed:
            held = stored.where(theirs).select(*folders).distinct()
            kept = stored.where(~theirs).join(F.broadcast(held), folders, "left_semi")  # one row a folder
            kept.select(*stored.columns).write.mode("overwrite").parquet(f"{root}/_pending/{name}/rows")
            held.write.mode("overwrite").parquet(f"{root}/_pending/{name}/folders")
            _finish(spark, root, name)
            left = spark.read.schema(stored.schema).parquet(f"{root}/{name}").where(theirs).count()
            if left:
                raise RuntimeError(f"{left} rows of erased users are left in {name}")
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint")


def erase_users(spark: SparkSession, tables_dir: str, user_ids: Sequence[int] = (17, 101)) -> DataFrame:
    """Store the log and its star tables, then remove the users from them; returns the row counts."""
    root = new_work_dir(spark, "erasure")
    store_tables(read_table(spark, tables_dir, LOG), root)
    return erase(spark, root, user_ids)


ERASE_USERS_SQL = """
WITH l AS (SELECT *, TRY_CAST(userId AS INTEGER) AS user_id FROM log_events),
p AS (SELECT * FROM l WHERE page = 'NextSong' AND user_id IS NOT NULL)
SELECT 'log_events' AS table_name, count(*) AS rows_before, count(*) FILTER (user_id IN (17, 101)) AS rows_removed FROM l
UNION ALL SELECT 'songplays', count(*), count(*) FILTER (user_id IN (17, 101)) FROM p
UNION ALL SELECT 'users', count(DISTINCT user_id), count(DISTINCT user_id) FILTER (user_id IN (17, 101)) FROM p
"""
