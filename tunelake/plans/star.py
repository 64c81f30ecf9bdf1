"""The music star schema: dimensions, song matching and fact rows, under each loading policy.

Four policies build the same five tables (``songplays``, ``users``, ``songs``, ``artists``,
``time``) with different rules:

* **first**: one row per key, the first record of each catalog file and the lowest file
  winning; plays matched on exact title, artist name and duration, lowest ``song_id`` on ties;
  users keep their first name and gender and their latest level; time at millisecond grain.
* **distinct**: dimensions are distinct whole rows; plays join every catalog record with equal
  title and artist name, so repeated records fan out; times cut to the second, Sunday = 0.
* **whole seconds**: as *distinct*, but durations are also compared cut to whole seconds, and
  the fact key is an MD5 of session and second.

Every join here is an equi-join. Candidate tables are reduced before joining so that a play
matches at most the rows its policy allows, and no join compares a play against all songs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions import approx_distinct, as_int, calendar_parts, epoch_millis_utc, epoch_seconds_utc, hash_key
from tunelake.functions.coerce import whole_seconds
from tunelake.operators.merge import first_per_key
from tunelake.operators.ordering import TABLE_ORDER, play_order
from tunelake.operators.topk import top_k
from tunelake.plans.activity import LOG, plays, signed_in_user
from tunelake.sources import read_table

CATALOG = "song_records"

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
FACT_COLUMNS = [
    "start_time",
    "user_id",
    "session_id",
    "item_in_session",
    "song",
    "artist",
    "length",
    "song_id",
    "artist_id",
]


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG, ordered=True)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG)


# --- catalog dimensions ------------------------------------------------------------------------


def first_records(catalog: DataFrame, order: str = TABLE_ORDER) -> DataFrame:
    """The first record of each catalog file, by arrival order within the file."""
    return first_per_key(catalog, ["source_file"], order)


def _song_row(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration", *extra)


def _artist_row(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(
        *extra,
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def songs_first(firsts: DataFrame) -> DataFrame:
    """One row per song id, from the kept record of the lowest file."""
    keyed = _song_row(firsts, "source_file")
    return first_per_key(keyed, ["song_id"], "source_file").select(*SONG_COLUMNS)


def artists_first(firsts: DataFrame) -> DataFrame:
    """One row per artist id, from the kept record of the lowest file."""
    keyed = _artist_row(firsts, "source_file")
    return first_per_key(keyed, ["artist_id"], "source_file").select(*ARTIST_COLUMNS)


def dim_songs_first_df(catalog: DataFrame) -> DataFrame:
    return songs_first(first_records(catalog))


def dim_artists_first_df(catalog: DataFrame) -> DataFrame:
    return artists_first(first_records(catalog))


def dim_songs_distinct_df(catalog: DataFrame) -> DataFrame:
    return _song_row(catalog).distinct()


def dim_artists_distinct_df(catalog: DataFrame) -> DataFrame:
    return _artist_row(catalog).distinct()


def dim_songs_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs, one per id: the first record of each file counts, the lowest file wins."""
    return dim_songs_first_df(_catalog(spark, tables_dir))


def dim_artists_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists, one per id: the first record of each file counts, the lowest file wins."""
    return dim_artists_first_df(_catalog(spark, tables_dir))


def dim_songs_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs as distinct catalog rows; an id repeats when its records differ."""
    return dim_songs_distinct_df(read_table(spark, tables_dir, CATALOG))


def dim_artists_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists as distinct catalog rows; conflicting records give several rows per id."""
    return dim_artists_distinct_df(read_table(spark, tables_dir, CATALOG))


# Catalog records with their position in the table: the first record of each file, by position.
_FIRST_RECORDS_SQL = """
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM song_records))
  WHERE rn = 1),
songs AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM firsts
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file) = 1),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude
  FROM firsts
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY source_file) = 1)"""

DIM_SONGS_FIRST_SQL = f"""
WITH {_FIRST_RECORDS_SQL.strip()}
SELECT f.song_id, f.title, f.artist_id, CAST(f.year AS INTEGER) AS year, f.duration
FROM firsts f
QUALIFY row_number() OVER (PARTITION BY f.song_id ORDER BY f.source_file) = 1
"""

DIM_ARTISTS_FIRST_SQL = f"""
WITH {_FIRST_RECORDS_SQL.strip()}
SELECT artist_id, name, location, latitude, longitude FROM artists
"""

DIM_SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_records
"""

DIM_ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""

# --- user and time dimensions ---------------------------------------------------------------------


def user_plays(log: DataFrame) -> DataFrame:
    """Plays by users whose id is a number, with the id as ``int``."""
    return plays(log).withColumn("user_id", as_int("userId")).where(F.col("user_id").isNotNull())


def dim_users_last_level_df(log: DataFrame) -> DataFrame:
    order = play_order()
    return (
        user_plays(log)
        .groupBy("user_id")
        .agg(
            F.min_by(F.struct("firstName", "lastName", "gender"), order).alias("_first"),
            F.max_by(F.col("level"), order).alias("level"),
        )
        .select(
            "user_id",
            F.col("_first.firstName").alias("first_name"),
            F.col("_first.lastName").alias("last_name"),
            F.col("_first.gender").alias("gender"),
            "level",
        )
    )


def dim_users_distinct_df(log: DataFrame) -> DataFrame:
    return (
        user_plays(log)
        .select(
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def dim_users_last_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users seen in plays: names and gender of the first play, level of the latest play."""
    return dim_users_last_level_df(_log(spark, tables_dir))


def dim_users_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users as distinct rows over plays: one row per level or name seen."""
    return dim_users_distinct_df(_log(spark, tables_dir))


_USER_PLAYS_SQL = """
up AS (SELECT *, TRY_CAST(userId AS INTEGER) AS user_id FROM log_events
       WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL)"""

DIM_USERS_LAST_LEVEL_SQL = f"""
WITH {_USER_PLAYS_SQL.strip()}
SELECT user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender AS gender, l.level AS level
FROM (SELECT user_id,
             arg_min(struct_pack(firstName := firstName, lastName := lastName, gender := gender),
                     (ts, sessionId, itemInSession)) AS f,
             arg_max(struct_pack(level := level), (ts, sessionId, itemInSession)) AS l
      FROM up GROUP BY user_id)
"""

DIM_USERS_DISTINCT_SQL = f"""
WITH {_USER_PLAYS_SQL.strip()}
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM up
"""


def time_rows(start_times: DataFrame, convention: str, *extra: str) -> DataFrame:
    """Calendar parts of a ``start_time`` column, with any ``extra`` columns kept."""
    return start_times.select("start_time", *calendar_parts("start_time", convention), *extra)


def dim_time_distinct_df(log: DataFrame) -> DataFrame:
    starts = plays(log).select(epoch_millis_utc("ts").alias("start_time")).distinct()
    return time_rows(starts, "monday0")


def dim_time_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of play times, one row per distinct millisecond; Monday = 0."""
    return dim_time_distinct_df(_log(spark, tables_dir))


DIM_TIME_DISTINCT_SQL = """
WITH t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM log_events WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM t
"""

# --- song matching ------------------------------------------------------------------------------


def play_rows(log: DataFrame, seconds: bool, *extra: Column | str) -> DataFrame:
    """Plays by numeric users, with the fact's typed columns, the logged song fields and ``extra``."""
    start = epoch_seconds_utc("ts") if seconds else epoch_millis_utc("ts")
    return user_plays(log).select(
        start.alias("start_time"),
        "user_id",
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        "song",
        "artist",
        "length",
        "level",
        "location",
        F.col("userAgent").alias("user_agent"),
        "ts",
        "sessionId",
        "itemInSession",
        *extra,
    )


def lookup_candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One catalog entry per (title, artist name, duration): the lowest song id among equals."""
    return (
        songs.join(artists.select("artist_id", "name"), "artist_id")
        .groupBy(F.col("title").alias("_title"), F.col("name").alias("_name"), F.col("duration").alias("_duration"))
        .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
        .select("_title", "_name", "_duration", F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id"))
    )


def match_first(plays_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each play with the ids of its one candidate, or NULL ids; keeps the play count."""
    cond = (
        (plays_df["song"] == candidates["_title"])
        & (plays_df["artist"] == candidates["_name"])
        & (plays_df["length"] == candidates["_duration"])
    )
    return plays_df.join(candidates, cond, "left").drop("_title", "_name", "_duration")


def match_title_artist(plays_df: DataFrame, catalog: DataFrame, whole_second_durations: bool) -> DataFrame:
    """Each play joined to every catalog record with equal title and artist name (and, when
    asked, equal duration cut to whole seconds); a play with none keeps one row of NULL ids."""
    records = catalog.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_name"),
        whole_seconds("duration").alias("_secs"),
        "song_id",
        "artist_id",
    )
    cond = (plays_df["song"] == records["_title"]) & (plays_df["artist"] == records["_name"])
    if whole_second_durations:
        cond = cond & (whole_seconds(plays_df["length"]) == records["_secs"])
    return plays_df.join(records, cond, "left").drop("_title", "_name", "_secs")


def resolve_first(log: DataFrame, catalog: DataFrame, seconds: bool = False) -> DataFrame:
    firsts = first_records(catalog)
    candidates = lookup_candidates(songs_first(firsts), artists_first(firsts))
    return match_first(play_rows(log, seconds), candidates)


def fact_lookup_first_df(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return resolve_first(log, catalog).select(*FACT_COLUMNS)


def fact_fanout_title_artist_df(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return match_title_artist(play_rows(log, True), catalog, False).select(*FACT_COLUMNS)


def fact_match_whole_seconds_df(log: DataFrame, catalog: DataFrame) -> DataFrame:
    matched = match_title_artist(play_rows(log, True), catalog, True)
    return matched.select(*FACT_COLUMNS, hash_key("sessionId", "start_time").alias("songplay_id"))


def fact_lookup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play resolved to at most one song by exact title, artist and duration."""
    return fact_lookup_first_df(_log(spark, tables_dir), _catalog(spark, tables_dir))


def fact_fanout_title_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play joined to every catalog record with its title and artist name."""
    return fact_fanout_title_artist_df(_log(spark, tables_dir), read_table(spark, tables_dir, CATALOG))


def fact_match_whole_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play joined on title, artist and whole-second duration, keyed by a hash."""
    return fact_match_whole_seconds_df(_log(spark, tables_dir), read_table(spark, tables_dir, CATALOG))


_PLAYS_SQL = """
p AS (SELECT *, TRY_CAST(userId AS INTEGER) AS user_id,
             make_timestamp(ts * 1000) AS start_ms,
             make_timestamp((ts // 1000) * 1000000) AS start_s
      FROM log_events WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL)"""

_CANDIDATES_SQL = """
cand AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id,
                arg_min(s.artist_id, s.song_id) AS artist_id
         FROM songs s JOIN artists a ON s.artist_id = a.artist_id
         GROUP BY s.title, a.name, s.duration)"""

FACT_LOOKUP_FIRST_SQL = f"""
WITH {_FIRST_RECORDS_SQL.strip()}, {_CANDIDATES_SQL.strip()}, {_PLAYS_SQL.strip()}
SELECT p.start_ms AS start_time, p.user_id, CAST(p.sessionId AS INTEGER) AS session_id,
       CAST(p.itemInSession AS INTEGER) AS item_in_session, p.song, p.artist, p.length,
       cand.song_id, cand.artist_id
FROM p LEFT JOIN cand ON p.song = cand.title AND p.artist = cand.name AND p.length = cand.duration
"""

FACT_FANOUT_TITLE_ARTIST_SQL = f"""
WITH {_PLAYS_SQL.strip()}
SELECT p.start_s AS start_time, p.user_id, CAST(p.sessionId AS INTEGER) AS session_id,
       CAST(p.itemInSession AS INTEGER) AS item_in_session, p.song, p.artist, p.length,
       r.song_id, r.artist_id
FROM p LEFT JOIN song_records r ON p.song = r.title AND p.artist = r.artist_name
"""

FACT_MATCH_WHOLE_SECONDS_SQL = f"""
WITH {_PLAYS_SQL.strip()}
SELECT p.start_s AS start_time, p.user_id, CAST(p.sessionId AS INTEGER) AS session_id,
       CAST(p.itemInSession AS INTEGER) AS item_in_session, p.song, p.artist, p.length,
       r.song_id, r.artist_id,
       md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_s, '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM p LEFT JOIN song_records r
  ON p.song = r.title AND p.artist = r.artist_name AND trunc(p.length) = trunc(r.duration)
"""


def dim_time_per_play_df(log: DataFrame, catalog: DataFrame) -> DataFrame:
    fact = match_title_artist(play_rows(log, True), catalog, False)
    return time_rows(fact.select("start_time"), "sunday0")


def dim_time_per_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every fan-out fact row's start second; Sunday = 0."""
    return dim_time_per_play_df(_log(spark, tables_dir), read_table(spark, tables_dir, CATALOG))


DIM_TIME_PER_PLAY_SQL = f"""
WITH {_PLAYS_SQL.strip()},
f AS (SELECT p.start_s AS start_time FROM p
      LEFT JOIN song_records r ON p.song = r.title AND p.artist = r.artist_name)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM f
"""

# --- listening reports ------------------------------------------------------------------------------


def top_songs_df(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    firsts = first_records(catalog)
    songs, artists = songs_first(firsts), artists_first(firsts)
    resolved = match_first(play_rows(log, False), lookup_candidates(songs, artists))
    counts = resolved.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("song_id").asc()]
    head = F.broadcast(top_k(counts, k, order, rank="rank"))
    return (
        # Inner joins, so that the ten rows can be the broadcast side: both tables hold every counted song.
        head.join(songs.select("song_id", "title", "artist_id"), "song_id")
        .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
        .select("song_id", "title", "artist_name", "plays", "rank")
        .orderBy("rank")
    )


def top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most played songs that the catalog resolves, with title and artist name."""
    return top_songs_df(_log(spark, tables_dir), _catalog(spark, tables_dir))


TOP_SONGS_SQL = f"""
WITH {_FIRST_RECORDS_SQL.strip()}, {_CANDIDATES_SQL.strip()}, {_PLAYS_SQL.strip()},
c AS (SELECT cand.song_id, count(*) AS plays FROM p
      JOIN cand ON p.song = cand.title AND p.artist = cand.name AND p.length = cand.duration
      GROUP BY cand.song_id),
t AS (SELECT song_id, plays, CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank
      FROM c ORDER BY plays DESC, song_id LIMIT 10)
SELECT t.song_id, songs.title, artists.name AS artist_name, t.plays, t.rank
FROM t LEFT JOIN songs ON t.song_id = songs.song_id
LEFT JOIN artists ON songs.artist_id = artists.artist_id
"""


def unmatched_plays_df(log: DataFrame, catalog: DataFrame) -> DataFrame:
    firsts = first_records(catalog)
    songs, artists = songs_first(firsts), artists_first(firsts)
    candidates = lookup_candidates(songs, artists)
    missing = match_first(play_rows(log, False), candidates).where(F.col("song_id").isNull())

    def fold(c):
        return F.lower(F.trim(c))

    near_keys = (
        candidates.select(
            fold(F.col("_title")).alias("_t"), fold(F.col("_name")).alias("_a"), whole_seconds("_duration").alias("_s")
        )
        .distinct()
        .withColumn("_near", F.lit(True))
    )
    flagged = missing.join(
        near_keys,
        (fold(missing["song"]) == near_keys["_t"])
        & (fold(missing["artist"]) == near_keys["_a"])
        & (whole_seconds(missing["length"]) == near_keys["_s"]),
        "left",
    )
    return flagged.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("_near").isNotNull()).alias("near")
    )


def unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays the exact match cannot resolve, per logged title and artist, with how many would
    match if text were trimmed and case-folded and durations cut to whole seconds."""
    return unmatched_plays_df(_log(spark, tables_dir), _catalog(spark, tables_dir))


UNMATCHED_PLAYS_SQL = f"""
WITH {_FIRST_RECORDS_SQL.strip()}, {_CANDIDATES_SQL.strip()}, {_PLAYS_SQL.strip()},
m AS (SELECT p.song, p.artist, p.length FROM p
      LEFT JOIN cand ON p.song = cand.title AND p.artist = cand.name AND p.length = cand.duration
      WHERE cand.song_id IS NULL),
nk AS (SELECT DISTINCT lower(trim(title)) AS t, lower(trim(name)) AS a, trunc(duration) AS s FROM cand)
SELECT m.song, m.artist, count(*) AS plays, count(nk.t) AS near
FROM m LEFT JOIN nk ON lower(trim(m.song)) = nk.t AND lower(trim(m.artist)) = nk.a AND trunc(m.length) = nk.s
GROUP BY m.song, m.artist
"""


def catalog_conflicts_df(catalog: DataFrame) -> DataFrame:
    variant = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    return (
        catalog.groupBy("artist_id")
        .agg(F.count_distinct(variant).alias("variants"), F.count_distinct("source_file").alias("files"))
        .where(F.col("variants") > 1)
    )


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists whose catalog records disagree on name, location or coordinates."""
    return catalog_conflicts_df(read_table(spark, tables_dir, CATALOG))


CATALOG_CONFLICTS_SQL = """
SELECT artist_id, count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants,
       count(DISTINCT source_file) AS files
FROM song_records GROUP BY artist_id
HAVING count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) > 1
"""


def approx_song_listeners_df(log: DataFrame, catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    resolved = resolve_first(log, catalog).where(F.col("song_id").isNotNull())
    listener = F.when(F.col("user_id").isNotNull(), F.col("user_id"))
    return resolved.groupBy("song_id").agg(approx_distinct(listener, rsd).alias("listeners"))


def approx_song_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listeners per matched song (HyperLogLog++, 1% standard error)."""
    return approx_song_listeners_df(_log(spark, tables_dir), _catalog(spark, tables_dir))


def sample_plays_df(log: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Plays kept independently with probability ``fraction``.

    ``log`` is a Parquet scan. A row's place in its file decides, so the same seed keeps the same
    rows however the files are split over tasks."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return (
        log.where(F.shiftrightunsigned(place, 11) < int(fraction * 2**53))
        .transform(plays)
        .select(
            "ts",
            F.col("sessionId").alias("session_id"),
            F.col("itemInSession").alias("item_in_session"),
            F.col("userId").alias("user_id"),
            "song",
            "artist",
        )
    )


def sample_plays(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of plays for a quick look at the fact."""
    return sample_plays_df(_log(spark, tables_dir), fraction, seed)


__all__ = [name for name in dir() if not name.startswith("_")] + ["signed_in_user"]
