"""Operators on small hand-built rows, including NULLs, repeats and ties."""

import datetime as dt
import hashlib

from pyspark.sql import Window
from pyspark.sql import functions as F

from tunelake.functions import calendar_parts, epoch_millis_utc, epoch_seconds_utc, hash_key, hour_start, truncate_scale
from tunelake.operators.merge import dense_keys, first_per_key, insert_ignore, previous_in_order, upsert_latest
from tunelake.operators.topk import top_k


def test_time_is_utc_whatever_the_session_zone(spark):
    # 2018-12-31 23:59:59.999 UTC is a Monday in ISO week 1 of 2019, calendar year 2018.
    df = spark.createDataFrame([(1546300799999,)], "ts long")
    row = df.select(
        epoch_millis_utc("ts").alias("t"),
        epoch_seconds_utc("ts").alias("s"),
        hour_start(epoch_millis_utc("ts")).alias("h"),
        *calendar_parts(epoch_millis_utc("ts"), "monday0"),
    ).first()
    assert row.t == dt.datetime(2018, 12, 31, 23, 59, 59, 999000)
    assert row.s == dt.datetime(2018, 12, 31, 23, 59, 59)
    assert row.h == dt.datetime(2018, 12, 31, 23, 0)
    assert (row.hour, row.day, row.week, row.month, row.year, row.weekday) == (23, 31, 1, 12, 2018, 0)


def test_weekday_conventions_on_a_sunday(spark):
    df = spark.createDataFrame([(1541289600000,)], "ts long")  # 2018-11-04, a Sunday
    t = epoch_millis_utc("ts")
    got = [df.select(calendar_parts(t, c)[-1]).first()[0] for c in ("monday0", "sunday0", "sunday1")]
    assert got == [6, 0, 1]


def test_hash_key_matches_md5_of_text(spark):
    df = spark.createDataFrame([(338, 1541903636796), (None, 1541903636796)], "sid long, ts long")
    got = [r[0] for r in df.select(hash_key("sid", epoch_seconds_utc("ts"))).collect()]
    assert got[0] == hashlib.md5(b"3382018-11-11 02:33:56").hexdigest()
    assert got[1] is None


def test_truncation_differs_from_rounding(spark):
    df = spark.createDataFrame([(120.75,), (-3.75,), (None,)], "x double")
    assert [r[0] for r in df.select(truncate_scale("x")).collect()] == [120, -3, None]
    assert [r[0] for r in df.select(truncate_scale("x", 0, "round")).collect()] == [121.0, -4.0, None]


def test_first_per_key_is_repeatable_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, None), ("a", 1, "x"), ("b", 5, None), ("b", 5, None)], "k string, o int, v string"
    )
    got = sorted(first_per_key(df, ["k"], "o").collect())
    assert [tuple(r) for r in got] == [("a", 1, "x"), ("b", 5, None)]


def test_insert_ignore_keeps_stored_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([("s1", "old")], "song_id string, title string")
    batch = spark.createDataFrame(
        [("s1", "new", "f2"), ("s2", "second", "f3"), ("s2", "first", "f1")], "song_id string, title string, f string"
    )
    once = insert_ignore(stored, batch, ["song_id"], "f")
    twice = insert_ignore(once, batch, ["song_id"], "f")
    assert sorted(map(tuple, once.collect())) == [("s1", "old"), ("s2", "first")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_level_free_paid_free_and_late_batch(spark):
    schema = "user_id int, first_name string, level string, last_play long"
    stored = spark.createDataFrame([(1, "Ann", "paid", 20)], schema)
    late = spark.createDataFrame([(1, "Anna", "free", 10), (2, "Bo", "free", 5)], schema)
    newer = spark.createDataFrame([(1, "Anne", "free", 30)], schema)
    after_late = upsert_latest(stored, late, ["user_id"], "last_play", ["level"])
    assert sorted(map(tuple, after_late.collect())) == [(1, "Ann", "paid", 20), (2, "Bo", "free", 5)]
    after_new = upsert_latest(after_late, newer, ["user_id"], "last_play", ["level"])
    again = upsert_latest(after_new, newer, ["user_id"], "last_play", ["level"])
    assert sorted(map(tuple, after_new.collect())) == [(1, "Ann", "free", 30), (2, "Bo", "free", 5)]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after_new.collect()))


def test_dense_keys_have_no_gaps_across_buckets_and_repeats(spark):
    rows = [(t, s, i) for t in (5, 5, 3_600_001, 3_600_002, 9_000_000) for s, i in ((1, 0),)]
    df = spark.createDataFrame(rows, "ts long, s long, i long")
    keyed = dense_keys(df, ["ts", "s", "i"], F.floor(F.col("ts") / 3_600_000), 1000, "k")
    got = sorted((r.k, r.ts) for r in keyed.collect())
    assert [k for k, _ in got] == [1001, 1002, 1003, 1004, 1005]
    assert [t for _, t in got] == [5, 5, 3_600_001, 3_600_002, 9_000_000]


def test_previous_in_order_equals_a_plain_lag(spark):
    rows = [("u", day * 10 + j, day, lvl) for day, j, lvl in [(0, 1, "f"), (0, 2, "p"), (2, 1, "p"), (2, 3, "f"), (5, 0, "f")]]
    rows += [("v", 7, 0, "p")]
    df = spark.createDataFrame(rows, "user string, ts long, day long, level string")
    got = previous_in_order(df, ["user"], "day", ["ts"], "level", "prev")
    want = df.withColumn("prev", F.lag("level").over(Window.partitionBy("user").orderBy("ts")))
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_top_k_breaks_ties_and_ranks(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "w string, n long")
    got = top_k(df, 3, [F.col("n").desc(), F.col("w").asc()]).collect()
    assert [(r.w, r["rank"]) for r in got] == [("c", 1), ("a", 2), ("b", 3)]
