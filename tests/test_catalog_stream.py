"""Catalog and log files that land in any order, and malformed catalog lines, on made-up files."""

import pytest

from tests.test_incremental import DAY_MS, _play, _put, _song
from tunelake.sources.jsonfiles import stage_events, stage_songs

CUT_OFF = _song(9, "nine")[:50]  # a line cut short on purpose


def test_staging_reports_malformed_lines(spark, tmp_path):
    _put(tmp_path / "songs" / "1.json", CUT_OFF, _song(1, "one"), "[1]")
    _put(tmp_path / "log" / "1.json", _play(DAY_MS, "paid"), "junk", "junk")
    for job, source, lines in ((stage_songs, "songs", {(CUT_OFF, 1), ("[1]", 1)}), (stage_events, "log", {("junk", 2)})):
        staged = job(spark, str(tmp_path / source), str(tmp_path / f"{source}-staged"), str(tmp_path / f"{source}-report"))
        assert staged.count() == 1
        assert {(r.value, r.rows) for r in spark.read.parquet(str(tmp_path / f"{source}-report")).collect()} == lines
