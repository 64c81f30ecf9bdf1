"""Listening habits over days: how long users keep playing, and whether they come back to a song.

Both questions first reduce the log to distinct days, so a hot user or song leaves only as many rows
as it has days. Days are UTC dates of the event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions import utc_date
from tunelake.plans.activity import LOG, plays
from tunelake.sources import read_table

# --- streaks ---------------------------------------------------------------------------------


def listening_streaks_df(log: DataFrame) -> DataFrame:
    signed_in = plays(log).where("userId <> '' AND ts IS NOT NULL")
    days = signed_in.select(F.col("userId").alias("user_id"), utc_date("ts").alias("day")).distinct()
    # Within an unbroken run, the date less its position among the user's days stays the same.
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        days.withColumn("run", F.date_sub("day", position))
        .groupBy("user_id", "run")
        .agg(F.count(F.lit(1)).cast("int").alias("days"), F.min("day").alias("start"), F.max("day").alias("end"))
    )
    per_user = streaks.groupBy("user_id").agg(
        F.min(F.struct((-F.col("days")).alias("less"), "start")).alias("longest"),
        F.max(F.struct("end", "days")).alias("last"),
    )
    latest = days.agg(F.max("day")).scalar()
    return per_user.select(
        "user_id",
        (-F.col("longest.less")).alias("longest_streak"),
        F.col("longest.start").alias("longest_start"),
        F.when(F.col("last.end") == latest, F.col("last.days")).otherwise(0).alias("current_streak"),
    )


def listening_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: most consecutive days with a play, the first of them, and the streak that still runs."""
    return listening_streaks_df(read_table(spark, tables_dir, LOG))


LISTENING_STREAKS_SQL = """
WITH d AS (
  SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS day
  FROM log_events WHERE page = 'NextSong' AND userId <> ''),
starts AS (
  SELECT userId, day FROM d
  WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.userId = d.userId AND b.day = d.day - 1)),
s AS (
  SELECT d.userId, start, count(*) AS n, max(d.day) AS last
  FROM (SELECT d.userId, d.day, max(starts.day) AS start
        FROM d JOIN starts ON d.userId = starts.userId AND starts.day <= d.day GROUP BY 1, 2) d
  GROUP BY 1, 2)
SELECT userId AS user_id, CAST(max(n) AS INTEGER) AS longest_streak,
       arg_min(start, (-n, start)) AS longest_start,
       CAST(coalesce(max(n) FILTER (WHERE last = (SELECT max(day) FROM d)), 0) AS INTEGER) AS current_streak
FROM s GROUP BY userId
"""

# --- returns to a song -------------------------------------------------------------------------


def song_retention_df(log: DataFrame, within_days: int = 7) -> DataFrame:
    known = plays(log).where("userId <> '' AND song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL")
    days = known.select("song", "artist", "userId", utc_date("ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("song", "artist", "userId").orderBy("day"))
    counted = (
        days.withColumn("back", F.date_diff(following, "day") <= within_days)
        .groupBy("song", "artist", "day")
        .agg(F.count(F.lit(1)).alias("listeners"), F.count_if("back").alias("returned"))
    )
    return counted.withColumn("retention", F.col("returned") / F.col("listeners"))


def song_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a song's listeners of a day who play it again on one of the next seven days."""
    return song_retention_df(read_table(spark, tables_dir, LOG))


SONG_RETENTION_SQL = """
WITH d AS (
  SELECT DISTINCT song, artist, userId, CAST(epoch_ms(ts) AS DATE) AS day
  FROM log_events WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL),
r AS (
  SELECT *, EXISTS (SELECT 1 FROM d e WHERE e.song = d.song AND e.artist = d.artist AND e.userId = d.userId
                    AND e.day > d.day AND e.day <= d.day + 7) AS back
  FROM d)
SELECT song, artist, day, count(*) AS listeners, count(*) FILTER (WHERE back) AS returned,
       count(*) FILTER (WHERE back) / count(*) AS retention
FROM r GROUP BY song, artist, day
"""

# --- cohorts ---------------------------------------------------------------------------------


def cohorts(log: DataFrame) -> DataFrame:
    """Users by the week of their first play, with how many of them played in it and each later week.

    Every cohort has a row for every week up to the last one with a play, also without listeners."""
    day = utc_date("ts")
    monday = F.date_sub(day, F.weekday(day)).alias("week")
    weeks = plays(log).where("userId <> '' AND ts IS NOT NULL").select("userId", monday).distinct()
    firsts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = weeks.join(firsts, "userId").groupBy("cohort_week", later).agg(F.count("*").alias("active"))

    sizes = firsts.groupBy("cohort_week").agg(F.count("*").alias("users"))
    last = weeks.agg(F.max("week")).scalar()
    until = (F.date_diff(last, F.col("cohort_week")) / 7).cast("int")
    grid = sizes.select("cohort_week", "users", F.explode(F.sequence(F.lit(0), until)).alias("weeks_later"))
    return grid.join(active, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "users", F.coalesce("active", F.lit(0)).alias("active"), (F.coalesce("active", F.lit(0)) / F.col("users")).alias("share")
    )


def listener_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users who began in a week still listen in each later week."""
    return cohorts(read_table(spark, tables_dir, LOG))


LISTENER_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
           FROM log_events WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(week) AS cohort FROM w GROUP BY 1),
s AS (SELECT cohort, count(*) AS users FROM f GROUP BY 1),
g AS (SELECT cohort, users, unnest(range(0, (last - cohort) // 7 + 1)) AS n
      FROM s, (SELECT max(week) AS last FROM w))
SELECT g.cohort AS cohort_week, CAST(g.n AS INTEGER) AS weeks_later, g.users, count(w.userId) AS active,
       count(w.userId) / g.users AS share
FROM g LEFT JOIN (w JOIN f USING (userId)) ON f.cohort = g.cohort AND w.week = g.cohort + CAST(7 * g.n AS INTEGER)
GROUP BY g.cohort, g.n, g.users
"""
