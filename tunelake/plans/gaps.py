"""What the time between a user's events tells: where sessions begin, and which songs are broken off.

Events are compared with their neighbours in time within slices of a day, which are then joined up, so
a user or session with a large share of the log is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions import epoch_millis_utc
from tunelake.operators.merge import previous_in_order
from tunelake.plans.activity import LOG, plays
from tunelake.sources import read_table

GAP_MS = 1_800_000


def rebuilt_sessions(log: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions that end where a user does nothing for more than ``gap_ms``, held against the logged ones.

    Rows without a user or time take no part, and repeated rows count once."""
    rows = log.where("userId <> '' AND ts IS NOT NULL").distinct()
    counted = rows.groupBy("userId", "sessionId", "ts").agg(F.count("*").alias("events"))
    day = F.floor(F.col("ts") / 86_400_000).alias("day")
    moments = previous_in_order(counted.select("userId", "ts", day).distinct(), ["userId"], "day", ["ts"], "ts", "before")
    starts = moments.withColumn("start", F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") > gap_ms), F.col("ts")))

    # The start that a moment belongs to is the last one of its day so far, or else of the days before.
    so_far = F.max("start").over(Window.partitionBy("userId", "day").orderBy("ts"))
    earlier = Window.partitionBy("userId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = starts.groupBy("userId", "day").agg(F.max("start").alias("last")).withColumn("open", F.max("last").over(earlier))
    placed = starts.withColumn("so_far", so_far).join(days.select("userId", "day", "open"), ["userId", "day"])
    placed = placed.select("userId", "ts", F.coalesce("so_far", "open").alias("start"))

    totals = counted.groupBy("sessionId").agg(F.sum("events").alias("logged_events"))
    parts = counted.join(placed, ["userId", "ts"]).groupBy("userId", "start", "sessionId").agg(F.max("ts").alias("end"), F.sum("events").alias("events"))
    whole = (F.count("*") == 1) & (F.sum("events") == F.max("logged_events"))
    return (
        parts.join(totals, "sessionId")
        .groupBy(F.col("userId").alias("user_id"), "start")
        .agg(F.max("end").alias("end"), F.sum("events").alias("events"), F.count("*").alias("logged_sessions"), whole.alias("same_as_logged"))
        .select("user_id", epoch_millis_utc("start").alias("session_start"), epoch_millis_utc("end").alias("session_end"), "events", "logged_sessions", "same_as_logged")
    )


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions rebuilt from gaps of over 30 minutes, and whether the log has the same ones."""
    return rebuilt_sessions(read_table(spark, tables_dir, LOG))


SESSION_GAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_events WHERE userId <> ''),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS starts FROM r),
s AS (SELECT *, sum(starts) OVER (PARTITION BY userId ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS n FROM f),
t AS (SELECT sessionId, count(*) AS total FROM r GROUP BY 1)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events, count(DISTINCT sessionId) AS logged_sessions,
       count(DISTINCT sessionId) = 1 AND count(*) = max(total) AS same_as_logged
FROM s JOIN t USING (sessionId) GROUP BY userId, n
"""


def skips(log: DataFrame) -> DataFrame:
    """Per song as logged: its plays that another play of the session follows, and how many of them
    it cut short.

    The next play is the one at the next later time; several can share it. Equal plays count once."""
    told = ["sessionId", "ts", "song", "artist", "length"]
    played = plays(log).where("ts IS NOT NULL").select(*told).distinct()
    # Backwards in time, the play before is the next one.
    back = played.select("sessionId", (-F.col("ts")).alias("back")).distinct().withColumn("day", F.floor(F.col("back") / 86_400_000))
    following = previous_in_order(back, ["sessionId"], "day", ["back"], "back", "after")
    following = following.where("after IS NOT NULL").select("sessionId", (-F.col("back")).alias("ts"), (F.col("back") - F.col("after")).alias("ms"))
    judged = played.where("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL").join(following, ["sessionId", "ts"])
    counts = judged.groupBy("song", "artist").agg(F.count("*").alias("plays"), F.count_if(F.col("ms") / 1000 < F.col("length")).alias("skipped"))
    return counts.withColumn("skip_share", F.col("skipped") / F.col("plays"))


def skipped_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each song is broken off because the listener goes on to the next one."""
    return skips(read_table(spark, tables_dir, LOG))


SKIPPED_SONGS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, ts, song, artist, length FROM log_events WHERE page = 'NextSong'),
n AS (SELECT sessionId, ts, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) AS next
      FROM (SELECT DISTINCT sessionId, ts FROM p))
SELECT song, artist, count(*) AS plays, count(*) FILTER ((next - ts) / 1000 < length) AS skipped,
       count(*) FILTER ((next - ts) / 1000 < length) / count(*) AS skip_share
FROM p JOIN n USING (sessionId, ts)
WHERE next IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
GROUP BY song, artist
"""
