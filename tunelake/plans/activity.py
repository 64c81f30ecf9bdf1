"""Questions about the activity log alone: when and how people listen, and how clean the feed is.

A play is a log row whose ``page`` is exactly ``NextSong``. Times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions import approx_distinct, epoch_millis_utc, utc_date
from tunelake.operators.merge import previous_in_order
from tunelake.sources import read_table

LOG = "log_events"


def is_play() -> Column:
    return F.col("page") == F.lit("NextSong")


def plays(log: DataFrame) -> DataFrame:
    """Rows that are song plays. The equality is case-sensitive and drops NULL pages."""
    return log.where(is_play())


def signed_in_user() -> Column:
    """``userId`` when the row carries one, else NULL (logged-out rows have '')."""
    return F.when(F.col("userId") != F.lit(""), F.col("userId"))


# --- plays per hour of day and level ---------------------------------------------------------


def plays_by_hour_level_df(log: DataFrame) -> DataFrame:
    hour = F.hour(epoch_millis_utc("ts")).alias("hour")
    return plays(log).groupBy(hour, "level").agg(F.count(F.lit(1)).alias("plays"))


def plays_by_hour_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per UTC hour of day, split by free and paid level."""
    return plays_by_hour_level_df(read_table(spark, tables_dir, LOG))


PLAYS_BY_HOUR_LEVEL_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, level, count(*) AS plays
FROM log_events WHERE page = 'NextSong'
GROUP BY 1, 2
"""

# --- daily active users ----------------------------------------------------------------------


def daily_active_users_df(log: DataFrame) -> DataFrame:
    return log.groupBy(utc_date("ts").alias("day")).agg(
        F.count_distinct(signed_in_user()).alias("active_users"),
        F.count_if(is_play()).alias("plays"),
    )


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct signed-in users and plays per UTC day of the event time."""
    return daily_active_users_df(read_table(spark, tables_dir, LOG))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM log_events GROUP BY 1
"""

# --- sessions --------------------------------------------------------------------------------


def row_digest(df: DataFrame) -> Column:
    """A key that is equal only for rows equal in every column. It takes far less memory than the row."""
    # Adding zero makes -0.0 and 0.0 the same, as they are for distinct().
    values = [F.col(name) + F.lit(0.0) if kind == "double" else F.col(name) for name, kind in df.dtypes]
    return F.unhex(F.sha2(F.to_json(F.struct(*[v.alias(n) for v, n in zip(values, df.columns)])), 256))


def session_summary_df(log: DataFrame) -> DataFrame:
    rows = log.select("sessionId", "ts", "userId", "page", "song", "artist", row_digest(log).alias("_row")).distinct()
    per_session = rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        epoch_millis_utc(F.min("ts")).alias("first_ts"),
        epoch_millis_utc(F.max("ts")).alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct(F.when(is_play(), F.struct("song", "artist"))).alias("distinct_songs"),
    )
    # The session's user: its most frequent signed-in user id, the smallest on ties.
    users = (
        rows.where(F.col("userId") != "")
        .groupBy(F.col("sessionId").alias("session_id"), "userId")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("session_id")
        .agg(F.min_by("userId", F.struct(-F.col("n"), F.col("userId"))).alias("user_id"))
    )
    return per_session.join(users, "session_id", "left").select(
        "session_id", "user_id", "first_ts", "last_ts", "events", "plays", "distinct_songs"
    )


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: its user, first and last event time, events, plays and distinct songs."""
    return session_summary_df(read_table(spark, tables_dir, LOG))


SESSION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_events),
s AS (
  SELECT sessionId AS session_id, make_timestamp(min(ts) * 1000) AS first_ts,
         make_timestamp(max(ts) * 1000) AS last_ts, count(*) AS events,
         count(*) FILTER (WHERE page = 'NextSong') AS plays,
         count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(song := song, artist := artist) END)
           AS distinct_songs
  FROM r GROUP BY sessionId),
u AS (
  SELECT sessionId, userId, count(*) AS n FROM r WHERE userId <> '' GROUP BY 1, 2),
top AS (
  SELECT sessionId, arg_min(userId, (-n, userId)) AS user_id FROM u GROUP BY 1)
SELECT s.session_id, top.user_id, first_ts, last_ts, events, plays, distinct_songs
FROM s LEFT JOIN top ON s.session_id = top.sessionId
"""

# --- level changes ---------------------------------------------------------------------------


def level_changes_df(log: DataFrame) -> DataFrame:
    rows = (
        log.where(F.col("userId") != "")
        .distinct()
        .select(
            F.col("userId").alias("user_id"),
            "ts",
            "sessionId",
            "itemInSession",
            "level",
            F.floor(F.col("ts") / F.lit(86_400_000)).alias("_day"),
        )
    )
    order = ["ts", "sessionId", "itemInSession", "level"]
    with_prev = previous_in_order(rows, ["user_id"], "_day", order, "level", "from_level")
    return with_prev.where(F.col("from_level") != F.col("level")).select(
        "user_id",
        epoch_millis_utc("ts").alias("changed_at"),
        "from_level",
        F.col("level").alias("to_level"),
    )


def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a signed-in user's level, in the order of (ts, session, item)."""
    return level_changes_df(read_table(spark, tables_dir, LOG))


LEVEL_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM
             (SELECT DISTINCT * FROM log_events WHERE userId <> '')),
l AS (SELECT userId, ts, level,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev
      FROM r)
SELECT userId AS user_id, make_timestamp(ts * 1000) AS changed_at, prev AS from_level, level AS to_level
FROM l WHERE prev <> level
"""

# --- artists, pages ---------------------------------------------------------------------------


def artist_reach_df(log: DataFrame) -> DataFrame:
    return plays(log).groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(signed_in_user()).alias("listeners")
    )


def artist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct signed-in listeners per artist name exactly as logged."""
    return artist_reach_df(read_table(spark, tables_dir, LOG))


ARTIST_REACH_SQL = """
SELECT artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM log_events WHERE page = 'NextSong' GROUP BY artist
"""


def page_counts_df(log: DataFrame) -> DataFrame:
    return log.groupBy("page", "auth").agg(F.count(F.lit(1)).alias("requests"))


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per page and sign-in state; NULL is a group of its own."""
    return page_counts_df(read_table(spark, tables_dir, LOG))


PAGE_COUNTS_SQL = "SELECT page, auth, count(*) AS requests FROM log_events GROUP BY page, auth"

# --- feed health: late and repeated rows ----------------------------------------------------------


def late_and_repeated_rows_df(log: DataFrame) -> DataFrame:
    # Collapse exact copies first (partial aggregation keeps hot files cheap), then per file.
    late = utc_date("ts") < F.try_to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1))
    rows = log.select("source_file", late.alias("_late"), row_digest(log).alias("_row"))
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("_n"))), F.lit(0)).alias("late"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
    )


def late_and_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: its rows, rows dated before the file's day, and exact repeats in the file."""
    return late_and_repeated_rows_df(read_table(spark, tables_dir, LOG))


LATE_AND_REPEATED_ROWS_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM log_events GROUP BY ALL)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN CAST(epoch_ms(ts) AS DATE)
                      < TRY_CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
                    THEN n END), 0) AS BIGINT) AS late,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM c GROUP BY source_file
"""

# --- approximate summaries -----------------------------------------------------------------------


def approx_daily_users_df(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    return log.groupBy(utc_date("ts").alias("day")).agg(approx_distinct(signed_in_user(), rsd).alias("users"))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct signed-in users per UTC day, estimated with HyperLogLog++ (0.5% standard error).
    Each day costs a fixed-size sketch per partition in the shuffle, however many users it has."""
    return approx_daily_users_df(read_table(spark, tables_dir, LOG))


def approx_session_quantiles_df(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    order = F.struct("ts", "itemInSession", "level")
    sessions = (
        log.select("sessionId", "ts", "itemInSession", "level")
        .groupBy("sessionId")
        .agg(
            ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("seconds"),
            F.max_by("level", order).alias("level"),
        )
    )
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("level").agg(q.alias("_q")).select(
        "level",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_session_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session length quantiles (median, 90th, 99th) per level of the session's last row,
    with rank error at most 1/10,000."""
    return approx_session_quantiles_df(read_table(spark, tables_dir, LOG))
