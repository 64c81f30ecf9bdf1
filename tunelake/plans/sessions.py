"""Session lookups: tables shaped for one access path each, and the lookups themselves.

Input rows are log events whose ``artist`` is neither NULL nor ''. Each table has a key; when
a key repeats, the row latest in arrival order (file, then position in the file) wins, as a
later write to the same key replaces an earlier one.

The lookups filter on the key before anything else, so the filter reaches the Parquet scan
and only matching row groups are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions import as_int
from tunelake.operators.merge import last_per_key
from tunelake.operators.ordering import TABLE_ORDER, with_table_order
from tunelake.plans.activity import LOG
from tunelake.sinks.files import write_csv_quoted
from tunelake.sources import read_table

ARRIVAL = "_arrival"

# The eleven columns of the consolidated event file, in file order.
CONSOLIDATED_COLUMNS = [
    "artist",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "sessionId",
    "song",
    "userId",
]


def has_artist() -> F.Column:
    return F.col("artist").isNotNull() & (F.col("artist") != "")


def _arrival(rows: DataFrame) -> DataFrame:
    """Arrival order: the log file named in the row, then the row's position in the table."""
    return with_table_order(rows).withColumn(ARRIVAL, F.struct("source_file", TABLE_ORDER)).drop(TABLE_ORDER)


def session_item_rows(rows: DataFrame) -> DataFrame:
    """One row per (session_id, item_session): artist, song and length as text."""
    keyed = rows.select(
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_session"),
        "artist",
        "song",
        F.col("length").cast("string").alias("length"),
        ARRIVAL,
    )
    return last_per_key(keyed, ["session_id", "item_session"], ARRIVAL).drop(ARRIVAL)


def user_session_rows(rows: DataFrame) -> DataFrame:
    """One row per ((session_id, user_id), item_session): artist, song and the user's name."""
    keyed = rows.select(
        F.col("sessionId").cast("int").alias("session_id"),
        as_int("userId").alias("user_id"),
        F.col("itemInSession").cast("int").alias("item_session"),
        "artist",
        "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        ARRIVAL,
    )
    return last_per_key(keyed, ["session_id", "user_id", "item_session"], ARRIVAL).drop(ARRIVAL)


def user_song_rows(rows: DataFrame) -> DataFrame:
    """One row per (song, user_id): the user's name from the latest such row."""
    keyed = rows.select(
        "song",
        as_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        ARRIVAL,
    )
    return last_per_key(keyed, ["song", "user_id"], ARRIVAL).drop(ARRIVAL)


def session_item(spark: SparkSession, tables_dir: str, session_id: int = 338, item_session: int = 4) -> DataFrame:
    """What played in ``session_id`` at position ``item_session``: zero or one row."""
    log = read_table(spark, tables_dir, LOG)
    rows = log.where(has_artist() & (F.col("sessionId") == session_id) & (F.col("itemInSession") == item_session))
    return session_item_rows(_arrival(rows)).select("artist", "song", "length")


def user_session_playlist(spark: SparkSession, tables_dir: str, user_id: int = 10, session_id: int = 182) -> DataFrame:
    """What ``user_id`` played in ``session_id``, in item order, with the user's name."""
    log = read_table(spark, tables_dir, LOG)
    rows = log.where(has_artist() & (F.col("sessionId") == session_id) & (as_int("userId") == user_id))
    playlist = user_session_rows(_arrival(rows))
    return playlist.select("item_session", "artist", "song", "first_name", "last_name").orderBy("item_session")


def song_listeners(spark: SparkSession, tables_dir: str, title: str = "All Hands Against His Own") -> DataFrame:
    """Everyone who played ``title`` (exact, case-sensitive): one row per user id."""
    log = read_table(spark, tables_dir, LOG)
    rows = log.where(has_artist() & (F.col("song") == title))
    return user_song_rows(_arrival(rows)).select("user_id", "first_name", "last_name").orderBy("user_id")


_ROWS_SQL = """
r AS (SELECT *, row_number() OVER () AS pos FROM log_events),
e AS (SELECT * FROM r WHERE artist IS NOT NULL AND artist <> '')"""

SESSION_ITEM_SQL = f"""
WITH {_ROWS_SQL.strip()}
SELECT artist, song, CAST(length AS VARCHAR) AS length FROM e
WHERE sessionId = 338 AND itemInSession = 4
QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file DESC, pos DESC) = 1
"""

USER_SESSION_PLAYLIST_SQL = f"""
WITH {_ROWS_SQL.strip()}
SELECT CAST(itemInSession AS INTEGER) AS item_session, artist, song, firstName AS first_name, lastName AS last_name
FROM e WHERE sessionId = 182 AND TRY_CAST(userId AS INTEGER) = 10
QUALIFY row_number() OVER (PARTITION BY itemInSession ORDER BY source_file DESC, pos DESC) = 1
ORDER BY item_session
"""

SONG_LISTENERS_SQL = f"""
WITH {_ROWS_SQL.strip()}
SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name
FROM e WHERE song = 'All Hands Against His Own'
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER) ORDER BY source_file DESC, pos DESC) = 1
ORDER BY user_id
"""

# --- key-shaped tables ---------------------------------------------------------------------------


def write_query_table(df: DataFrame, partition_keys: list[str], clustering: list[str], path: str) -> None:
    """Store a table for one access path: rows range-partitioned on the partition key and
    sorted by the full key, so a key lookup reads few files and few row groups."""
    (
        df.repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, *clustering)
        .write.mode("overwrite")
        .parquet(path)
    )


def build_session_tables(log: DataFrame, out_dir: str) -> DataFrame:
    """Write the consolidated event file and the three lookup tables under ``out_dir``;
    return the session_item table read back, ordered by its key.

    ``log`` must be a file scan (its arrival order is taken from the files)."""
    spark = log.sparkSession
    rows = _arrival(log.where(has_artist()))
    write_csv_quoted(rows.select(*CONSOLIDATED_COLUMNS), f"{out_dir}/event_datafile_new")
    write_query_table(session_item_rows(rows), ["session_id"], ["item_session"], f"{out_dir}/session_item")
    write_query_table(user_session_rows(rows), ["session_id", "user_id"], ["item_session"], f"{out_dir}/user_session")
    write_query_table(user_song_rows(rows), ["song"], ["user_id"], f"{out_dir}/user_song")
    return spark.read.parquet(f"{out_dir}/session_item").orderBy("session_id", "item_session")


def sessions_query_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the consolidated file and the session, playlist and listener tables."""
    from tunelake.runtime import new_work_dir

    return build_session_tables(read_table(spark, tables_dir, LOG), new_work_dir(spark, "sessions"))


SESSIONS_QUERY_TABLES_SQL = f"""
WITH {_ROWS_SQL.strip()}
SELECT CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_session,
       artist, song, CAST(length AS VARCHAR) AS length
FROM e
QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file DESC, pos DESC) = 1
ORDER BY session_id, item_session
"""


def consolidate_events(spark: SparkSession, csv_root: str, out_path: str) -> DataFrame:
    """Read every daily event CSV below ``csv_root`` (header in each file), keep rows with an
    artist, project the eleven session columns and write them as one quoted CSV dataset at
    ``out_path``. Returns the consolidated rows."""
    from tunelake.schemas import LOG_EVENT_CSV
    from tunelake.sinks.files import read_csv

    events = read_csv(spark, csv_root, LOG_EVENT_CSV, recursive=True)
    plays = events.where(has_artist()).select(*CONSOLIDATED_COLUMNS)
    write_csv_quoted(plays, out_path)
    return plays
