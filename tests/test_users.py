"""Versions of users' details and the erasure of users, on made-up log rows."""

import itertools
import os

import pytest
from pyspark.sql import types as T

from tests.test_incremental import DAY_MS
from tunelake.plans import erasure, history
from tunelake.schemas import LOG_EVENT


def log_of(spark, *rows):
    """Log rows from ``(userId, ts, level, source_file)``; later values overwrite the defaults."""
    base = {"page": "NextSong", "firstName": "Ann", "gender": "F", "sessionId": 1, "itemInSession": 0, "song": "s"}
    values = [base | {"userId": user, "ts": ts, "level": level, "source_file": file} for user, ts, level, file in rows]
    schema = T.StructType([*LOG_EVENT.fields, T.StructField("source_file", T.StringType())])
    return spark.createDataFrame([tuple(v.get(n) for n in schema.names) for v in values], schema)


def test_late_plays_split_and_move_versions(spark, tmp_path):
    day = [DAY_MS * n + 5 for n in range(9)]
    batches = [
        [("7", day[1], "free", "a"), ("7", day[4], "free", "a"), ("7", day[4], "free", "a"), ("", day[4], "free", "a")],
        [("7", day[2], "paid", "b"), ("7", day[6], "free", "b"), ("8", day[2], "paid", "b")],
        [("7", day[0], "free", "c"), ("7", day[4] + 1, "paid", "c"), ("x", day[0], "free", "c")],
    ]
    want = {
        (7, "free", 1, 3, 2), (7, "paid", 3, 5, 1), (7, "free", 5, 5, 1), (7, "paid", 5, 7, 1), (7, "free", 7, None, 1), (8, "paid", 3, None, 1),
    }
    for n, order in enumerate([(0, 1, 2), (2, 1, 0, 1)]):
        for batch in order:
            history.merge_history(log_of(spark, *batches[batch]), str(tmp_path / str(n)))
        rows = history.user_versions(spark, str(tmp_path / str(n))).collect()
        assert {(r.user_id, r.level, r.valid_from.day, r.valid_to and r.valid_to.day, r.plays) for r in rows} == want
        assert len(rows) == len(want)


def files_below(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_erasure_rewrites_only_the_users_files_and_can_be_repeated(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    rows = [(str(u), DAY_MS * d + u, "free", f"log/{d}.json") for u, d in itertools.product((1, 2, 5, 6), range(2))]
    rows += [("", 5, "free", "log/0.json"), ("05", 6, "paid", "log/0.json"), ("9", 7, "free", "log/3.json"), rows[0]]
    erasure.store_tables(log_of(spark, *rows), root)
    before = files_below(f"{root}/log_events")

    def breaks(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(erasure, "_write", breaks)
        erasure.erase(spark, root, [5, 9])
    report = {r.table_name: r.rows_removed for r in erasure.erase(spark, root, [5, 9]).collect()}
    assert report == {"log_events": 0, "songplays": 4, "users": 2}  # the log was finished first
    assert {r.rows_removed for r in erasure.erase(spark, root, [5, 9]).collect()} == {0}

    left = spark.read.parquet(f"{root}/log_events")
    assert sorted(r.userId for r in left.collect()) == ["", "1", "1", "1", "2", "2", "6", "6"]
    assert sorted(r.user_id for r in spark.read.parquet(f"{root}/users").collect()) == [1, 2, 6]
    after = files_below(f"{root}/log_events")
    untouched = [f for f in before if "user_part=2" in f or "user_part=-1" in f]
    assert untouched and all(after.get(f) == before[f] for f in untouched)
    assert spark.read.parquet(f"{root}/_pending/log_events/rows").count() == 0
