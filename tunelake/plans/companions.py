"""Songs that are played in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.plans.activity import LOG, plays
from tunelake.runtime import stored_once
from tunelake.sources import read_table

COMPANIONS = 10
MIN_SESSIONS = 2
#: Songs of a session that one task pairs with all others of that session.
BLOCK_SONGS = 256


def companions(log: DataFrame, k: int = COMPANIONS, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """For each song as logged, the ``k`` songs that share most sessions with it.

    Songs heard in too few sessions cannot be in a pair that counts, so they go before pairs are made.
    The rest are numbered in the order of their names: pairs travel as two numbers, and ties can be
    settled without the names. A very long session is cut into blocks, which tasks pair separately."""
    heard = plays(log).where("song IS NOT NULL AND artist IS NOT NULL").select("sessionId", "song", "artist").distinct()
    heard = stored_once(heard, "songs-heard")
    often = heard.groupBy("song", "artist").agg(F.count("*").alias("n")).where(F.col("n") >= min_sessions)
    songs = stored_once(often.select("song", "artist").orderBy("song", "artist").withColumn("id", F.monotonically_increasing_id()), "songs")

    numbered = stored_once(heard.join(songs, ["song", "artist"]).select("sessionId", "id"), "songs-of-sessions")
    blocks = numbered.groupBy("sessionId").agg(F.ceil(F.count("*") / BLOCK_SONGS).cast("int").alias("blocks"))
    one = numbered.join(blocks, "sessionId").select("sessionId", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id")
    other = numbered.join(blocks, "sessionId").select("sessionId", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("id").alias("companion"))
    pairs = one.join(other, ["sessionId", "block"]).where("id < companion").groupBy("id", "companion").agg(F.count("*").alias("sessions"))
    pairs = pairs.where(F.col("sessions") >= min_sessions)

    both = F.explode(F.array(F.struct("id", "companion"), F.struct(F.col("companion").alias("id"), F.col("id").alias("companion"))))
    best = Window.partitionBy("id").orderBy(F.desc("sessions"), "companion")
    top = pairs.select(both.alias("pair"), "sessions").select("pair.*", "sessions").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = songs.select(F.col("id").alias("companion"), F.col("song").alias("companion_song"), F.col("artist").alias("companion_artist"))
    return top.join(names, "companion").join(songs, "id").select("song", "artist", "rank", "companion_song", "companion_artist", "sessions")


def songs_played_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each song, the ten songs most often played in the same sessions."""
    return companions(read_table(spark, tables_dir, LOG))


SONGS_PLAYED_TOGETHER_SQL = """
WITH p AS (
  SELECT DISTINCT sessionId, song, artist FROM log_events
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
c AS (
  SELECT a.song, a.artist, b.song AS companion_song, b.artist AS companion_artist, count(*) AS sessions
  FROM p a JOIN p b ON a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist)
  GROUP BY ALL HAVING count(*) >= 2)
SELECT song, artist, CAST(row_number() OVER (PARTITION BY song, artist
         ORDER BY sessions DESC, companion_song, companion_artist) AS INTEGER) AS rank,
       companion_song, companion_artist, sessions
FROM c QUALIFY rank <= 10
"""
