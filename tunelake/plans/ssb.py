"""Star-schema benchmark: four revenue queries, two physical layouts and their comparison.

The queries take a mapping of the five tables (``lineorder``, ``part``, ``supplier``,
``customer``, ``dwdate``), so the same plan runs over the plain Parquet tables or over the
distributed layout, where line orders and parts are bucketed by part key and the small
dimensions are broadcast to every task.

``dwdate`` is always broadcast by hint: it is a fixed calendar (one row per day of 1992-1998).
The other dimensions grow with the data. The distributed layout broadcasts them after a check of
their size; otherwise the choice is left to the optimizer and to adaptive execution.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.sources import read_table

TABLES = ("lineorder", "part", "supplier", "customer", "dwdate")
SOURCE_NAMES = {
    "lineorder": "ssb_lineorder",
    "part": "ssb_part",
    "supplier": "ssb_supplier",
    "customer": "ssb_customer",
    "dwdate": "ssb_date",
}

Tables = Mapping[str, DataFrame]


def read_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five benchmark tables from their Parquet files in ``tables_dir``."""
    return {t: read_table(spark, tables_dir, SOURCE_NAMES[t]) for t in TABLES}


def _dates(t: Tables) -> DataFrame:
    return F.broadcast(t["dwdate"])


# --- the four queries -------------------------------------------------------------------------


def discount_revenue(t: Tables, year: int = 1997, discount: tuple[int, int] = (1, 3), quantity_below: int = 24) -> DataFrame:
    """Revenue gained from discounts in ``year`` on small, lightly discounted lines."""
    lines = t["lineorder"].where(
        F.col("lo_discount").between(*discount) & (F.col("lo_quantity") < quantity_below)
    )
    dates = _dates(t).where(F.col("d_year") == year).select("d_datekey")
    joined = lines.join(dates, lines["lo_orderdate"] == dates["d_datekey"])
    return joined.agg(F.sum(F.col("lo_extendedprice").cast("bigint") * F.col("lo_discount")).alias("revenue"))


def brand_revenue(t: Tables, category: str = "MFGR#12", region: str = "AMERICA") -> DataFrame:
    """Revenue per year and brand for one part category sold by suppliers of one region."""
    parts = t["part"].where(F.col("p_category") == category).select("p_partkey", "p_brand1")
    suppliers = t["supplier"].where(F.col("s_region") == region).select("s_suppkey")
    dates = _dates(t).select("d_datekey", "d_year")
    joined = (
        t["lineorder"]
        .select("lo_orderdate", "lo_partkey", "lo_suppkey", "lo_revenue")
        .join(parts, F.col("lo_partkey") == F.col("p_partkey"))
        .join(suppliers, F.col("lo_suppkey") == F.col("s_suppkey"))
        .join(dates, F.col("lo_orderdate") == F.col("d_datekey"))
    )
    return joined.groupBy("d_year", "p_brand1").agg(F.sum(F.col("lo_revenue").cast("bigint")).alias("revenue")).select(
        "revenue", "d_year", "p_brand1"
    )


def city_drill(t: Tables, cities: tuple[str, ...] = ("UNITED KI1", "UNITED KI5"), yearmonth: str = "Dec1997") -> DataFrame:
    """Revenue between customers and suppliers of the given cities in one month, ranked by
    year ascending and revenue descending. The ranking runs over the grouped result, whose
    size is bounded by the number of city pairs and years, never over line orders."""
    customers = t["customer"].where(F.col("c_city").isin(*cities)).select("c_custkey", "c_city")
    suppliers = t["supplier"].where(F.col("s_city").isin(*cities)).select("s_suppkey", "s_city")
    dates = _dates(t).where(F.col("d_yearmonth") == yearmonth).select("d_datekey", "d_year")
    grouped = (
        t["lineorder"]
        .select("lo_custkey", "lo_suppkey", "lo_orderdate", "lo_revenue")
        .join(dates, F.col("lo_orderdate") == F.col("d_datekey"))
        .join(customers, F.col("lo_custkey") == F.col("c_custkey"))
        .join(suppliers, F.col("lo_suppkey") == F.col("s_suppkey"))
        .groupBy("c_city", "s_city", "d_year")
        .agg(F.sum(F.col("lo_revenue").cast("bigint")).alias("revenue"))
    )
    order = [F.col("d_year").asc(), F.col("revenue").desc(), F.col("c_city").asc(), F.col("s_city").asc()]
    return grouped.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_revenue(t: Tables, join_hint: str | None = None) -> DataFrame:
    """Discount revenue per order date for lines whose part is known, by date.

    Parts are unique by key, so the inner join that drops unknown parts is a semi join: no
    part columns are carried and no line is repeated."""
    parts = t["part"].select("p_partkey")
    if join_hint:
        parts = parts.hint(join_hint)
    known = t["lineorder"].join(parts, F.col("lo_partkey") == F.col("p_partkey"), "left_semi")
    return (
        known.groupBy("lo_orderdate")
        .agg(F.sum(F.col("lo_extendedprice").cast("bigint") * F.col("lo_discount")).alias("revenue"))
        .orderBy("lo_orderdate")
    )


def ssb_discount_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount revenue for 1997, discounts 1-3, quantities below 24."""
    return discount_revenue(read_tables(spark, tables_dir))


def ssb_brand_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per year and brand for category MFGR#12 sold by American suppliers."""
    return brand_revenue(read_tables(spark, tables_dir))


def ssb_city_drill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue between two United Kingdom cities in December 1997."""
    return city_drill(read_tables(spark, tables_dir))


def ssb_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount revenue per order date for lines with a known part."""
    return daily_revenue(read_tables(spark, tables_dir))


SSB_DISCOUNT_REVENUE_SQL = """
SELECT CAST(sum(CAST(lo_extendedprice AS BIGINT) * lo_discount) AS BIGINT) AS revenue
FROM ssb_lineorder JOIN ssb_date ON lo_orderdate = d_datekey
WHERE d_year = 1997 AND lo_discount BETWEEN 1 AND 3 AND lo_quantity < 24
"""

SSB_BRAND_REVENUE_SQL = """
SELECT CAST(sum(lo_revenue) AS BIGINT) AS revenue, d_year, p_brand1
FROM ssb_lineorder
JOIN ssb_date ON lo_orderdate = d_datekey
JOIN ssb_part ON lo_partkey = p_partkey
JOIN ssb_supplier ON lo_suppkey = s_suppkey
WHERE p_category = 'MFGR#12' AND s_region = 'AMERICA'
GROUP BY d_year, p_brand1
"""

SSB_CITY_DRILL_SQL = """
WITH g AS (
  SELECT c_city, s_city, d_year, CAST(sum(lo_revenue) AS BIGINT) AS revenue
  FROM ssb_lineorder
  JOIN ssb_customer ON lo_custkey = c_custkey
  JOIN ssb_supplier ON lo_suppkey = s_suppkey
  JOIN ssb_date ON lo_orderdate = d_datekey
  WHERE c_city IN ('UNITED KI1', 'UNITED KI5') AND s_city IN ('UNITED KI1', 'UNITED KI5')
    AND d_yearmonth = 'Dec1997'
  GROUP BY c_city, s_city, d_year)
SELECT c_city, s_city, d_year, revenue,
       CAST(row_number() OVER (ORDER BY d_year, revenue DESC, c_city, s_city) AS INTEGER) AS rank
FROM g
"""

SSB_DAILY_REVENUE_SQL = """
SELECT lo_orderdate, CAST(sum(CAST(lo_extendedprice AS BIGINT) * lo_discount) AS BIGINT) AS revenue
FROM ssb_lineorder JOIN ssb_part ON lo_partkey = p_partkey
GROUP BY lo_orderdate ORDER BY lo_orderdate
"""

QUERIES: dict[str, Callable[[Tables], DataFrame]] = {
    "ssb_discount_revenue": discount_revenue,
    "ssb_brand_revenue": brand_revenue,
    "ssb_city_drill": city_drill,
    "ssb_daily_revenue": daily_revenue,
}

# --- layouts ------------------------------------------------------------------------------------


def store_plain(tables: Tables, location: str) -> dict[str, DataFrame]:
    """Write each table as plain Parquet under ``location`` and read it back."""
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name, df in tables.items():
        path = f"{location}/plain/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


# About 400 MB of line orders a bucket.
ROWS_PER_BUCKET = 10_000_000
# The largest table, as text, that is sent whole to every executor.
REPLICATED_BYTES = 64 * 2**20

# Part key and sort column of the tables placed by part; sort column of the replicated ones.
PLACED = {"lineorder": ("lo_partkey", "lo_orderdate"), "part": ("p_partkey", "p_partkey")}
REPLICATED = {"supplier": "s_suppkey", "customer": "c_custkey", "dwdate": "d_datekey"}


def bucket_count(lines: DataFrame) -> int:
    """Buckets for a line order table: one for every :data:`ROWS_PER_BUCKET` rows, and enough to use
    every core."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // ROWS_PER_BUCKET))


def replicated(table: DataFrame, limit: int = REPLICATED_BYTES) -> DataFrame:
    """The table, broadcast in joins if its text takes at most ``limit`` bytes; a larger one is left
    to adaptive execution."""
    size = table.agg(F.sum(F.octet_length(F.to_csv(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def store_distributed(tables: Tables, location: str, database: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the distributed layout as catalog tables under ``location``.

    Line orders and parts are hash-bucketed by part key into the same number of buckets, so a
    join on part key reads matching buckets side by side with no shuffle; line orders are
    sorted by order date within each bucket so date filters skip row groups. The dimensions
    are sorted by key and broadcast when read, as long as they are small (a replicated layout).
    """
    spark = next(iter(tables.values())).sparkSession
    buckets = buckets or bucket_count(tables["lineorder"])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/catalog'")
    out = {}
    for name, df in tables.items():
        if name in PLACED:
            key, sort = PLACED[name]
            # Dealt out by bucket first, so each bucket is one file and not one for every task.
            writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(sort)
        else:
            writer = df.sort(REPLICATED[name]).write
        path = f"{location}/distributed/{name}"
        writer.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"{database}.{name}")
        stored = spark.table(f"{database}.{name}")
        out[name] = replicated(stored) if name in REPLICATED else stored
    return out


def _forget(spark: SparkSession, database: str) -> None:
    """Drop the catalog entries of one run. The files stay, so DataFrames over them still work."""
    spark.sql(f"DROP DATABASE {database} CASCADE")


def colocated_daily_revenue(distributed: Tables) -> DataFrame:
    """Daily discount revenue over the distributed layout: a merge join on part key pairs the
    buckets of the two tables directly, so neither table is shuffled or broadcast for it."""
    return daily_revenue(distributed, join_hint="merge")


def star_join_colocated(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Store line orders and parts bucketed by part key, then sum discount revenue per date."""
    from tunelake.runtime import new_work_dir

    location = new_work_dir(spark, "ssb-colocated")
    database = "ssb_" + location.rsplit("-", 1)[-1]
    source = read_tables(spark, tables_dir)
    distributed = store_distributed(
        {"lineorder": source["lineorder"], "part": source["part"]}, location, database, buckets
    )
    result = colocated_daily_revenue(distributed)
    _forget(spark, database)
    return result


STAR_JOIN_COLOCATED_SQL = SSB_DAILY_REVENUE_SQL


def _timed(df: DataFrame) -> tuple[float, list]:
    start = time.perf_counter()
    rows = df.collect()
    return time.perf_counter() - start, rows


def layout_gain_df(plain: Tables, distributed: Tables, runs: int = 3) -> DataFrame:
    """Time each query on both layouts (median of ``runs``), check that the answers agree and
    report ``100 * (plain - distributed) / plain``. Only timings and small query answers
    reach the driver."""
    spark = next(iter(plain.values())).sparkSession
    rows = []
    for name, query in QUERIES.items():
        plain_times, dist_times = [], []
        for _ in range(runs):
            pt, plain_rows = _timed(query(plain))
            dt, dist_rows = _timed(query(distributed))
            plain_times.append(pt)
            dist_times.append(dt)
        if sorted(map(tuple, plain_rows)) != sorted(map(tuple, dist_rows)):
            raise AssertionError(f"{name}: answers differ between layouts")
        p, d = sorted(plain_times)[runs // 2], sorted(dist_times)[runs // 2]
        rows.append((name, float(p), float(d)))
    df = spark.createDataFrame(rows, "query string, plain_sec double, distributed_sec double")
    gain = F.when(F.col("plain_sec") != 0, F.lit(100.0) * (F.col("plain_sec") - F.col("distributed_sec")) / F.col("plain_sec"))
    return df.withColumn("gain_pct", gain)


def layout_gain(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Compare the four queries' run times on the plain and distributed layouts."""
    from tunelake.runtime import new_work_dir

    location = new_work_dir(spark, "ssb-layouts")
    database = "ssb_" + location.rsplit("-", 1)[-1]
    source = read_tables(spark, tables_dir)
    plain = store_plain(source, location)
    distributed = store_distributed(source, location, database, buckets)
    result = layout_gain_df(plain, distributed)
    _forget(spark, database)
    return result


# --- bulk load from delimited text --------------------------------------------------------------


def load_layouts(
    spark: SparkSession, sources: Mapping[str, str], location: str, database: str, buckets: int | None = None
) -> DataFrame:
    """Load the five tables from pipe-delimited (gzip) text with their declared types, store
    them in the plain and the distributed layout, and report rows loaded per table and layout."""
    from tunelake.schemas import SSB
    from tunelake.sources.files import load_delimited

    loaded = {name: load_delimited(spark, sources[name], SSB[name], "|") for name in TABLES}
    plain = store_plain(loaded, location)
    distributed = store_distributed(plain, location, database, buckets)
    counts = [
        layout[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(label).alias("layout"), "row_count"
        )
        for label, layout in (("plain", plain), ("distributed", distributed))
        for name in TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
