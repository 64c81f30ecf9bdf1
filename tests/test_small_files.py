"""Reading folders of many small files, on made-up records."""

import json

from pyspark.sql import types as T
from tunelake.sources import jsonfiles
from tunelake.sources.files import file_manifest


def test_each_line_is_parsed_once(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps({"ts": "x", "userId": "7"}) + "\n{cut\n")

    def parsers(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
        return plan.count("from_json(") + plan.count("parsejson") + plan.count("parse_json(")

    events, report = jsonfiles.conformed_events(spark, str(tmp_path))
    songs, _ = jsonfiles.conformed_by_paths(spark, str(tmp_path), jsonfiles.SONG_PATHS, jsonfiles.STAGING_SONGS)
    assert [parsers(events), parsers(songs)] == [1, 1]
    assert [r.userId for r in events.collect()] == [7] and songs.count() == 1
    assert sorted(tuple(r) for r in report.select("column", "value", "rows").collect()) == [("corrupt_record", "{cut", 1), ("ts", "x", 1)]


def test_staging_stores_the_parsed_lines_once(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(json.dumps({"ts": "1.5E3", "registration": "x"}) + "\n{cut\n")
    stored = []
    monkeypatch.setattr(jsonfiles, "stored_once", lambda df, label, store=jsonfiles.stored_once: stored.append(label) or store(df, label))
    staged = jsonfiles.stage_events(spark, str(tmp_path / "in"), str(tmp_path / "staged"), str(tmp_path / "report"))
    assert [r.ts for r in staged.collect()] == [1500] and len(stored) == 1
    assert {r.value for r in spark.read.parquet(str(tmp_path / "report")).collect()} == {"x", "{cut"}


def test_each_value_is_converted_once(spark):
    # Made-up texts at the edges of what an integer column takes.
    texts = ["7", "-7", " 7 ", "007", "7.9", "1.5E3", "2147483647", "2147483648", "999999999", "7\n", "", " ", "x", None]
    lines = spark.createDataFrame([(t,) for t in texts], "userId string")
    typed = jsonfiles.checked(lines, T.StructType([T.StructField("userId", T.IntegerType())]))
    assert [r.userId for r in typed.collect()] == [7, -7, 7, 7, 7, 1500, 2147483647, None, 999999999, 7, None, None, None, None]
    assert [r._failed[0].value for r in typed.where("_failed IS NOT NULL").collect()] == ["2147483648", "x"]
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("decimal(38,10)") == 1
