"""Jobs on small hand-built inputs: matching policies, parsing, text, quality and sinks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tunelake.plans import activity, star, text, weblog
from tunelake.schemas import LOG_EVENT, SONG_RECORD
from tunelake.operators.ordering import with_table_order


def _log(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(LOG_EVENT.fieldNames())
        base.update(auth="Logged In", level="free", page="NextSong", sessionId=1, itemInSession=0, status=200)
        base.update(r)
        full.append(tuple(base[c] for c in LOG_EVENT.fieldNames()))
    return spark.createDataFrame(full, LOG_EVENT).withColumn("source_file", F.lit("log_data/2018/11/2018-11-01-events.json"))


def _catalog(spark, tmp, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(SONG_RECORD.fieldNames())
        base.update(num_songs=1, year=0)
        base.update(r)
        full.append(tuple(base[c] for c in SONG_RECORD.fieldNames()) + (r["source_file"],))
    df = spark.createDataFrame(full, SONG_RECORD.add("source_file", "string") if False else SONG_RECORD.simpleString()[:-1] + ",source_file:string>")
    path = os.path.join(tmp, "catalog.parquet")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return with_table_order(spark.read.parquet(path))


def test_matching_policies_differ_as_specified(spark, tmp_path):
    # Two records with the same title and artist: durations 200.75 and 200.25, ids S2 < S9.
    catalog = _catalog(
        spark,
        str(tmp_path),
        [
            dict(song_id="S9", title="T", artist_id="A1", artist_name="Art", duration=200.75, source_file="song_data/a.json"),
            dict(song_id="S2", title="T", artist_id="A1", artist_name="Art", duration=200.75, source_file="song_data/b.json"),
            dict(song_id="S5", title="T", artist_id="A1", artist_name="Art", duration=200.25, source_file="song_data/c.json"),
        ],
    )
    log = _log(
        spark,
        [
            dict(ts=1541041589447, userId="7", song="T", artist="Art", length=200.75),  # exact: S2 (lowest id)
            dict(ts=1541041589448, userId="7", song="T", artist="Art", length=200.5),  # none exact; 3 by seconds
            dict(ts=1541041589449, userId="", song="T", artist="Art", length=200.75),  # logged out: rejected
            dict(ts=1541041589450, userId="8", song="t", artist="Art", length=200.75),  # case differs: no match
        ],
    )
    first = star.fact_lookup_first_df(log, catalog).collect()
    assert sorted((r.length, r.song, r.song_id) for r in first) == [(200.5, "T", None), (200.75, "T", "S2"), (200.75, "t", None)]
    fanout = star.fact_fanout_title_artist_df(log, catalog).collect()
    assert len(fanout) == 3 + 3 + 1
    seconds = star.fact_match_whole_seconds_df(log, catalog.drop("_table_order")).collect()
    assert len([r for r in seconds if r.song == "T"]) == 6


def test_strict_and_lenient_log_patterns(spark):
    # Invented access-log lines covering the documented irregularities.
    lines = [
        '10.0.0.1 - - [31/Oct/2018:19:58:38 -0500] "GET /a HTTP/1.0" 200 9999',
        '10.0.0.1 - - [31/Oct/2018:19:58:38 -0500] "GET /b HTTP/1.0" 200 100000',
        '10.0.0.2 - - [01/Nov/2018:01:14:24 +0200] "GET /c HTTP/1.0" 200 5',
        '10.0.0.3 - - [01/Nov/2018:01:14:24 -0500] "GET /d HTTP/1.0" 404 -',
        '10.0.0.4 - - [01/Nov/2018:01:14:24 -0500] "GET /e" 200 7',
        "\x00\x01 junk",
        "",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    strict = weblog.typed_df(df).collect()
    parsed = [r for r in strict if r.host is not None]
    assert [r.endpoint for r in parsed] == ["/a", "/b"]
    assert parsed[0].timestamp == dt.datetime(2018, 11, 1, 0, 58, 38)
    assert len(strict) == len(lines)
    lenient = [r for r in weblog.typed_df(df, weblog.LENIENT_PATTERN).collect() if r.host is not None]
    assert {r.endpoint for r in lenient} == {"/a", "/b", "/c", "/d", "/e"}
    plus = [r for r in lenient if r.endpoint == "/c"][0]
    assert plus.timestamp == dt.datetime(2018, 10, 31, 23, 14, 24)


def test_word_count_keeps_empty_tokens_and_case(spark):
    posts = spark.createDataFrame(
        [(("1", "a  b"),), (("2", ""),), (("3", None),), (("4", "A a"),)], "data struct<id:string,title:string>"
    )
    got = {r.col: r["count"] for r in text.title_word_count_df(posts).collect()}
    assert got == {"a": 2, "": 2, "b": 1, "A": 1}


def test_tagger_is_accurate_on_held_out_sentences(spark, sf001):
    row = text.pos_tagger_eval(spark, sf001).first()
    assert row.tokens > 0 and row.accuracy >= 0.9


def test_tagged_titles_keep_tokens_in_order(spark, sf001):
    posts = spark.createDataFrame([(("p1", "Hello, world!"),), (("p2", ""),)], "data struct<id:string,title:string>")
    labelled = spark.read.parquet(f"{sf001}/tagged_words.parquet")
    got = {r.id: r.pos for r in text.tag_title_tokens_df(posts, labelled).collect()}
    assert [a.metadata["word"] for a in got["p1"]] == ["Hello", ",", "world", "!"]
    assert got["p2"] == []


def test_sample_is_reproducible_and_sized(spark, sf001):
    log = spark.read.parquet(f"{sf001}/log_events.parquet")
    a = star.sample_plays_df(log, 0.1, 3)
    b = star.sample_plays_df(log, 0.1, 3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = log.where(F.col("page") == "NextSong").count()
    assert abs(a.count() - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5


def test_approximate_counts_within_bounds(spark, sf001):
    from tunelake.plans import activity

    approx = {r.day: r.users for r in activity.approx_daily_users(spark, sf001).collect()}
    exact = {r.day: r.active_users for r in activity.daily_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.02 * exact[d] for d in exact)
    heavy = {r.host: r["count"] for r in weblog.approx_top_hosts(spark, sf001).collect()}
    counts = weblog.parsed_df(spark.read.parquet(f"{sf001}/access_lines.parquet")).groupBy("host").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * total:
            assert heavy.get(r.host) == r["count"]
        if r["count"] < 0.005 * total:
            assert r.host not in heavy


def test_approximate_listeners_per_song(spark, sf001):
    approx = {r.song_id: r.listeners for r in star.approx_song_listeners(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/log_events.parquet")
    catalog = with_table_order(spark.read.parquet(f"{sf001}/song_records.parquet"))
    exact = (
        star.fact_lookup_first_df(log, catalog)
        .where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count_distinct("user_id").alias("n"))
    )
    exact = {r.song_id: r.n for r in exact.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_log_summaries_compare_digests_instead_of_whole_rows(spark):
    row = {"ts": 1541030740600, "page": "NextSong", "userId": "7", "sessionId": 3, "song": "s", "userAgent": "long text"}
    log = _log(spark, [row | {"length": 0.0}, row | {"length": -0.0}, row | {"length": None}, row | {"userAgent": None}])
    late, sessions = activity.late_and_repeated_rows_df(log), activity.session_summary_df(log)
    assert [(r.rows, r.repeated) for r in late.collect()] == [(4, 1)]
    assert [(r.events, r.plays) for r in sessions.collect()] == [(3, 3)]
    for df in (late, sessions):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not any("userAgent" in line for line in plan.splitlines() if "Aggregate [" in line)
