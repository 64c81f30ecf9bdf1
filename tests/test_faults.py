"""Cases in which files, keys or reruns once lost or changed rows. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tunelake.functions.coerce import approx_distinct, truncate_scale
from tunelake.operators.merge import dense_keys
from tunelake.plans import star, text
from tunelake.sources.jsonfiles import read_log_permissive, read_song_catalog, split_rejects


def song(i, **more):
    return {"num_songs": 1, "song_id": f"SO{i}", "artist_id": f"AR{i}", "artist_name": f"n{i}", "title": f"t{i}", "duration": 1.5, "year": 2000} | more


def play(ts, **more):
    return {"page": "NextSong", "ts": ts, "userId": "5", "firstName": "A", "lastName": "B", "gender": "F", "level": "free", "sessionId": 1, "itemInSession": ts % 1000, "song": "t1", "artist": "n1", "length": 1.5, "registration": 1.0} | more


def write_lines(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(r if isinstance(r, str) else json.dumps(r) for r in rows))


@pytest.fixture
def songs(tmp_path):
    root = tmp_path / "song data+1" / "songs"
    for i in range(3):
        write_lines(root / "A" / f"TR {i}.json", [song(i)])
    return root


@pytest.mark.parametrize("pattern", ["{root}", "file://{root}", "{root}/*", "{root}/A/TR*.json"])
def test_files_keep_their_identity(spark, songs, pattern):
    found = read_song_catalog(spark, pattern.format(root=songs))
    names = {r.source_file for r in found.select("source_file").collect()}
    inside = "" if "/A/" in pattern else "A/"
    assert names == {f"{inside}TR {i}.json" for i in range(3)}
    assert star.first_records(read_song_catalog(spark, pattern.format(root=songs), ordered=True)).count() == 3


def test_each_log_line_is_loaded_or_rejected(spark, tmp_path):
    bad = [json.dumps(play(3, registration="soon")), '{"page": "NextSong", ', "not json"]
    write_lines(tmp_path / "log.json", [play(1), play(2), "", *bad])
    good, rejects = split_rejects(read_log_permissive(spark, str(tmp_path)))
    assert good.count() == 2 and rejects.count() == 3
    assert rejects.select("corrupt_record").count() == 3
    assert {r.corrupt_record for r in rejects.select("corrupt_record").collect()} == set(bad)
    assert rejects.where(F.col("ts").isNotNull()).count() == 0


def test_keys_keep_rows_without_a_time(spark):
    rows = spark.createDataFrame([(None,), (None,), (5,), (9_000_000,)], "ts bigint")
    keyed = dense_keys(rows, ["ts"], F.floor(F.col("ts") / 3_600_000))
    assert sorted(r.key for r in keyed.collect()) == [1, 2, 3, 4]


def test_sample_does_not_depend_on_splits(spark, sf001):
    rows = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows.append(sorted(map(tuple, star.sample_plays(spark, sf001, 0.1, 3).collect()), key=str))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows[0] == rows[1] and len(rows[0]) > 100


def test_posts_that_share_an_id_keep_their_own_tokens(spark):
    posts = spark.createDataFrame([(("x", "Blue Sky"),), (("x", "Red"),), (("x", "Red"),), (("y", ""),), (("z", None),)], "data struct<id string, title string>")
    words = spark.createDataFrame([(1, 0, "Blue", "NNP"), (1, 1, "sky", "NN")], "sentence_id bigint, position int, word string, tag string")
    found = text.tag_title_tokens_df(posts, words).collect()
    assert sorted((r.id, r.title or "", [t.metadata["word"] for t in r.pos]) for r in found) == [
        ("x", "Blue Sky", ["Blue", "Sky"]), ("x", "Red", ["Red"]), ("x", "Red", ["Red"]), ("y", "", []), ("z", "", [])
    ]


def test_cut_to_two_decimals(spark):
    rows = spark.createDataFrame([(0.29,), (-0.29,), (1.999,), (None,)], "x double")
    assert [r[0] for r in rows.select(truncate_scale("x", 2)).collect()] == [0.29, -0.29, 1.99, None]


def test_approximate_counts(spark):
    rows = spark.range(40_000).select((F.col("id") % 4 == 0).alias("g"), F.when(F.col("id") > 9, F.col("id") % 10_000).alias("v"))
    for group, count in rows.groupBy("g").agg(approx_distinct("v", 0.01)).collect():
        assert count == pytest.approx(2_500 if group else 7_500, rel=0.03)
    assert rows.limit(5).agg(approx_distinct("v")).first()[0] == 0


def test_access_line_fields_equal_a_plain_search(spark):
    """Made-up lines with text around the match, separators inside fields and no match at all."""
    import re

    from tunelake.plans import weblog

    good = 'h - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 5'
    lines = [good, f"x y {good} tail", f"a\nb {good}\nmore", good.replace("h -", "|h| ||"), good.replace("/a", "/a|b| "),
             good + "\n" + good, "", "a |b |c |d |e |f |g |h |i", good.replace(" 5", " -"), "$1 |x", "[ ] \\1"]
    rows = spark.createDataFrame([(v,) for v in lines] + [(None,)], "value string")
    for pattern in (weblog.STRICT_PATTERN, weblog.LENIENT_PATTERN):
        got = {r[0]: tuple(r)[1:] for r in rows.select("value", *weblog.parse_fields("value", pattern)).collect()}
        for v in lines:
            hit = re.search(pattern, v)
            assert got[v] == (hit.groups() if hit else (None,) * 9), v
        assert got[None] == (None,) * 9
