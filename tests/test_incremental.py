"""The incremental star load over files that land in two runs, and the benchmark layouts."""

import json

from pyspark.sql import functions as F

from tunelake.plans import ssb
from tunelake.schemas import LOG_EVENT, SONG_RECORD

DAY_MS = 86_400_000


def _record(schema, **values):
    return json.dumps({f.name: values.get(f.name) for f in schema.fields if f.name != "source_file"})


def _song(n, title):
    return _record(SONG_RECORD, song_id=f"S{n}", title=title, artist_id=f"A{n}", artist_name=f"band {n}", duration=100.5, year=2000)


def _play(ts, level, song="one", n=1, user="7"):
    return _record(
        LOG_EVENT, ts=ts, level=level, page="NextSong", userId=user, song=song, artist=f"band {n}", length=100.5,
        sessionId=1, itemInSession=ts % 100, firstName=f"name at {ts}",
    )


def _put(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_distributed_layout_broadcasts_small_dimensions_only(spark, sf001, tmp_path):
    tables = ssb.read_tables(spark, sf001)
    before = {d.name for d in spark.catalog.listDatabases()}
    placed = ssb.store_distributed(tables, str(tmp_path), "layout_test", buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ssb.city_drill(placed)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 3
        large = ssb.replicated(spark.table("layout_test.customer"), limit=10)
        joined = tables["lineorder"].join(large, F.col("lo_custkey") == F.col("c_custkey"))
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
        for query in ssb.QUERIES.values():
            assert sorted(map(tuple, query(placed).collect())) == sorted(map(tuple, query(tables).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql("DROP DATABASE layout_test CASCADE")
    assert ssb.star_join_colocated(spark, sf001).count() == ssb.ssb_daily_revenue(spark, sf001).count()
    assert {d.name for d in spark.catalog.listDatabases()} == before
