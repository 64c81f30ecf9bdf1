"""Posts and access logs read from files, on made-up lines."""

import gzip
import json
import time

from tunelake.plans import weblog
from tunelake.sources.jsonfiles import read_posts
from tunelake.streaming import weblogstream

LINE = 'h{} - u [01/Feb/2020:23:30:00 {}] "GET /a b" {} {}'


def test_gzip_logs_load_once_by_day_with_rejects(spark, tmp_path):
    landed, out = tmp_path / "landed", str(tmp_path / "out")
    landed.mkdir()

    def put(name, *lines):
        with gzip.open(landed / name, "wt") as f:
            f.write("".join(f"{line}\n" for line in lines))

    def run():
        return sorted((r.host, r.protocol, r.status, r.content_size_bytes, str(r.day)) for r in weblogstream.load_requests(spark, str(landed), out).collect())

    good = LINE.format(1, "-0100", 200, "-")
    put("a.gz", good, good, "junk", "", LINE.format(2, "+0000", 99999999999, 5))
    first = [("h1", "b", 200, 0, "2020-02-02")] * 2
    assert run() == first == run()
    put("b.gz", 'h3 - u [01/Feb/2020:23:30:00 +0200] "GET /a" 404 7000000000')
    assert run() == [*first, ("h3", None, 404, 7_000_000_000, "2020-02-01")]
    rejects = sorted(r.value for r in spark.read.parquet(f"{out}/rejects").collect())
    assert rejects == ["", LINE.format(2, "+0000", 99999999999, 5), "junk"]


def test_very_long_lines_parse_in_time(spark):
    good = 'h1 - u [01/Feb/2020:23:30:00 -0100] "GET /a b" 200 5'
    fields = ("h1", "-", "u", "01/Feb/2020:23:30:00 -0100", "GET", "/a", "b", "200", "5")
    none, long = (None,) * 9, "/a" * 200_000
    lines = {
        "x" * 1_000_000: none,
        "x " * 500_000: none,
        "y" * 300_000 + " " + good: fields,
        f"a b c {good} d": fields,
        good.replace("/a", long): (*fields[:5], long, *fields[6:]),
        good.replace("h1", 'q"[h1'): ('q"[h1', *fields[1:]),
    }
    began = time.monotonic()
    rows = weblog.typed_df(spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1)).collect()
    assert time.monotonic() - began < 60
    assert {r.value: tuple(r[name] for name in weblog.FIELDS) for r in rows} == lines


def test_posts_of_all_folders_are_one_table(spark, tmp_path):
    data = {"id": "1", "title": 'two\nlines "é" ', "author": "", "created_utc": 5, "score": -1, "num_comments": 0}
    for folder, lines in (("a", [{"kind": "t3", "data": data | {"more": [1]}}, {"data": {"id": "2"}}]), ("b/c", [{"kind": "t3", "data": data}])):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "posts.json").write_text("".join(json.dumps(x) + "\n" for x in lines) + '{"kind": "t3", "da\n')
    rows = read_posts(spark, str(tmp_path))
    assert rows.columns == ["kind", *data]
    whole = ("t3", *data.values())
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([whole, whole, (None, "2", *[None] * 5)], key=str)
