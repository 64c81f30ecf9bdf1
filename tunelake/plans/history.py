"""Every version of a user's details, with the time it was valid.

Three tables are kept, each made from the one before:

* ``moments``: per user and millisecond with plays, the details then and the plays' identities;
* ``runs``: per user and day, stretches of moments with equal details;
* the versions: runs joined across days where the details stay the same.

Late plays change only the days they belong to: those are merged and written again, and the versions
follow from the runs, which are few however much a user plays. Merging is free of order, so any
sequence of loads gives the table that one load of everything gives, and loading the same files again
changes nothing. A load that broke off is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions import epoch_millis_utc
from tunelake.plans.activity import LOG
from tunelake.plans.star import user_plays
from tunelake.runtime import new_work_dir, read_if_there, stored_once
from tunelake.sources import read_table

DETAILS = ["first_name", "last_name", "gender", "level"]


def moments(log: DataFrame) -> DataFrame:
    """``user_id, ts, day, greatest, plays``: of plays at the same ts the greatest sets the details."""
    greatest = F.struct(
        "sessionId",
        "itemInSession",
        "level",
        F.col("lastName").alias("last_name"),
        F.col("firstName").alias("first_name"),
        "gender",
    )
    identity = F.xxhash64(F.to_json(F.struct(*log.columns)))
    day = F.floor(F.col("ts") / 86_400_000).cast("int").alias("day")
    found = user_plays(log).where("ts IS NOT NULL").select("user_id", "ts", day, greatest.alias("greatest"), F.array(identity).alias("plays"))
    return _merged(found)


def _merged(rows: DataFrame) -> DataFrame:
    """One row per user and ts; plays that were there before count once."""
    return rows.groupBy("user_id", "ts", "day").agg(
        F.max("greatest").alias("greatest"), F.array_distinct(F.flatten(F.collect_list("plays"))).alias("plays")
    )


def _joined(rows: DataFrame, keys: list[str], plays: Column) -> DataFrame:
    """Neighbours of ``rows(*keys, ts, details)`` in time that have equal details, as one row each."""
    in_order = Window.partitionBy(*keys).orderBy("ts")
    changed = ~F.col("details").eqNullSafe(F.lag("details").over(in_order))
    numbered = rows.withColumn("changed", changed.cast("int")).withColumn("stretch", F.sum("changed").over(in_order))
    return numbered.groupBy(*keys, "stretch").agg(F.min("ts").alias("ts"), F.first("details").alias("details"), F.sum(plays).alias("plays")).drop("stretch")


def _replace_days(rows: DataFrame, path: str) -> None:
    """Write the days of ``rows``; other stored days stay as they are."""
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def merge_history(log: DataFrame, history_dir: str) -> None:
    """Merge log rows into the history stored below ``history_dir``, which may not exist yet."""
    spark = log.sparkSession
    new = stored_once(moments(log), "history-new")
    days = [r.day for r in new.select("day").distinct().collect()]  # bounded by the calendar
    stored = read_if_there(spark, f"{history_dir}/moments", new.schema)
    if stored is not None:
        new = stored_once(_merged(stored.where(F.col("day").isin(days)).unionByName(new)), "history-merged")
    details = F.struct(*(F.col(f"greatest.{c}") for c in DETAILS)).alias("details")
    runs = _joined(new.select("user_id", "day", "ts", details, "plays"), ["user_id", "day"], F.size("plays"))
    _replace_days(new, f"{history_dir}/moments")
    _replace_days(runs, f"{history_dir}/runs")


def user_versions(spark: SparkSession, history_dir: str) -> DataFrame:
    """The versions in a stored history, with the plays in each. The last has no ``valid_to``."""
    runs = spark.read.parquet(f"{history_dir}/runs")
    versions = _joined(runs.drop("day"), ["user_id"], F.col("plays"))
    until = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    return versions.withColumn("until", until).select(
        "user_id", "details.*", epoch_millis_utc("ts").alias("valid_from"), epoch_millis_utc("until").alias("valid_to"), "plays"
    )


def users_history_load(spark: SparkSession, tables_dir: str, later_from: str = "log_data/2018/12/") -> DataFrame:
    """The history after two loads: log files before ``later_from``, then the later ones merged in."""
    log = read_table(spark, tables_dir, LOG)
    history_dir = new_work_dir(spark, "users-history")
    for part in (log.where(F.col("source_file") < later_from), log.where(F.col("source_file") >= later_from)):
        merge_history(part, history_dir)
    return user_versions(spark, history_dir)


USERS_HISTORY_LOAD_SQL = """
WITH p AS (
  SELECT DISTINCT *, TRY_CAST(userId AS INTEGER) AS user_id FROM log_events
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
n AS (SELECT user_id, ts, count(*) AS plays FROM p GROUP BY 1, 2),
m AS (
  SELECT user_id, ts, firstName, lastName, gender, level FROM p
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
    level DESC NULLS LAST, lastName DESC NULLS LAST, firstName DESC NULLS LAST, gender DESC NULLS LAST) = 1),
c AS (
  SELECT *, lag(ts) OVER w IS NULL OR firstName IS DISTINCT FROM lag(firstName) OVER w
    OR lastName IS DISTINCT FROM lag(lastName) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
    OR level IS DISTINCT FROM lag(level) OVER w AS starts
  FROM m WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS until FROM c WHERE starts)
SELECT v.user_id, v.firstName AS first_name, v.lastName AS last_name, v.gender, v.level,
       make_timestamp(v.ts * 1000) AS valid_from, make_timestamp(v.until * 1000) AS valid_to,
       CAST(sum(n.plays) AS BIGINT) AS plays
FROM v JOIN n ON n.user_id = v.user_id AND n.ts >= v.ts AND (v.until IS NULL OR n.ts < v.until)
GROUP BY ALL
"""
