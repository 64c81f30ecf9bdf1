"""Declared schemas for every input the jobs read and every table they write.

Declaring schemas skips inference passes over the data and pins types that inference would
get wrong (a numeric user id kept as text, epoch milliseconds as ``bigint``, durations as
``double`` because they are join keys).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ, nullable) for name, typ, nullable in fields])


def _nullable(*pairs: tuple) -> T.StructType:
    return _struct(*[(n, t, True) for n, t in pairs])


# One record of a song catalog file.
SONG_RECORD = _nullable(
    ("num_songs", L),
    ("artist_id", S),
    ("artist_latitude", D),
    ("artist_longitude", D),
    ("artist_location", S),
    ("artist_name", S),
    ("song_id", S),
    ("title", S),
    ("duration", D),
    ("year", L),
)

# One request of the activity log, as its JSON lines carry it.
LOG_EVENT = _nullable(
    ("artist", S),
    ("auth", S),
    ("firstName", S),
    ("gender", S),
    ("itemInSession", L),
    ("lastName", S),
    ("length", D),
    ("level", S),
    ("location", S),
    ("method", S),
    ("page", S),
    ("registration", D),
    ("sessionId", L),
    ("song", S),
    ("status", L),
    ("ts", L),
    ("userAgent", S),
    ("userId", S),
)

# The activity log's CSV export: the log's columns in order, without the user agent.
LOG_EVENT_CSV = T.StructType([f for f in LOG_EVENT.fields if f.name != "userAgent"])

# Staged log events, typed as the warehouse table declares them.
STAGING_EVENTS = _nullable(
    ("artist", S),
    ("auth", S),
    ("firstName", S),
    ("gender", S),
    ("itemInSession", I),
    ("lastName", S),
    ("length", D),
    ("level", S),
    ("location", S),
    ("method", S),
    ("page", S),
    ("registration", L),
    ("sessionId", I),
    ("song", S),
    ("status", I),
    ("ts", L),
    ("userAgent", S),
    ("userId", I),
    ("source_file", S),
)

# Staged catalog records.
STAGING_SONGS = _nullable(
    ("num_songs", I),
    ("artist_id", S),
    ("artist_latitude", D),
    ("artist_longitude", D),
    ("artist_location", S),
    ("artist_name", S),
    ("song_id", S),
    ("title", S),
    ("duration", D),
    ("year", I),
)

# The star schema. ``songplay_id`` is a bigint except in the scheduled profile (an MD5 text).
SONGPLAYS = _nullable(
    ("songplay_id", L),
    ("start_time", NTZ),
    ("user_id", I),
    ("level", S),
    ("song_id", S),
    ("artist_id", S),
    ("session_id", I),
    ("location", S),
    ("user_agent", S),
)
USERS = _nullable(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = _nullable(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
ARTISTS = _nullable(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
TIME = _nullable(
    ("start_time", NTZ),
    ("hour", I),
    ("day", I),
    ("week", I),
    ("month", I),
    ("year", I),
    ("weekday", I),
)

# Columns that may never be NULL, per star table, and each table's key.
REQUIRED = {
    "songplays": ["songplay_id", "start_time", "user_id", "level", "session_id"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year", "duration"],
    "artists": ["artist_id", "name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}
PRIMARY_KEYS = {
    "songplays": ["songplay_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}
STAR = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}

# Ticket sales for the bulk-load exercise.
TICKETS = _struct(
    ("id", D, False),
    ("sporting_event_id", D, False),
    ("sport_location_id", D, False),
    ("seat_level", T.DecimalType(1, 0), False),
    ("seat_section", S, False),
    ("seat_row", S, False),
    ("seat", S, False),
    ("ticketholder_id", D, True),
    ("ticket_price", T.DecimalType(8, 2), False),
)

# The star-schema benchmark, every column required.
SSB = {
    "lineorder": _struct(
        *[
            (n, t, False)
            for n, t in [
                ("lo_orderkey", L),
                ("lo_linenumber", I),
                ("lo_custkey", L),
                ("lo_partkey", L),
                ("lo_suppkey", L),
                ("lo_orderdate", I),
                ("lo_orderpriority", S),
                ("lo_shippriority", S),
                ("lo_quantity", I),
                ("lo_extendedprice", I),
                ("lo_ordertotalprice", I),
                ("lo_discount", I),
                ("lo_revenue", I),
                ("lo_supplycost", I),
                ("lo_tax", I),
                ("lo_commitdate", I),
                ("lo_shipmode", S),
            ]
        ]
    ),
    "part": _struct(
        *[
            (n, t, False)
            for n, t in [
                ("p_partkey", L),
                ("p_name", S),
                ("p_mfgr", S),
                ("p_category", S),
                ("p_brand1", S),
                ("p_color", S),
                ("p_type", S),
                ("p_size", I),
                ("p_container", S),
            ]
        ]
    ),
    "supplier": _struct(
        *[
            (n, t, False)
            for n, t in [
                ("s_suppkey", L),
                ("s_name", S),
                ("s_address", S),
                ("s_city", S),
                ("s_nation", S),
                ("s_region", S),
                ("s_phone", S),
            ]
        ]
    ),
    "customer": _struct(
        *[
            (n, t, False)
            for n, t in [
                ("c_custkey", L),
                ("c_name", S),
                ("c_address", S),
                ("c_city", S),
                ("c_nation", S),
                ("c_region", S),
                ("c_phone", S),
                ("c_mktsegment", S),
            ]
        ]
    ),
    "dwdate": _struct(
        *[
            (n, t, False)
            for n, t in [
                ("d_datekey", I),
                ("d_date", S),
                ("d_dayofweek", S),
                ("d_month", S),
                ("d_year", I),
                ("d_yearmonthnum", I),
                ("d_yearmonth", S),
                ("d_daynuminweek", I),
                ("d_daynuminmonth", I),
                ("d_daynuminyear", I),
                ("d_monthnuminyear", I),
                ("d_weeknuminyear", I),
                ("d_sellingseason", S),
                ("d_lastdayinweekfl", S),
                ("d_lastdayinmonthfl", S),
                ("d_holidayfl", S),
                ("d_weekdayfl", S),
            ]
        ]
    ),
}
