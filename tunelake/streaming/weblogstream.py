"""Access-log files read as they land: requests per status code and hour, and a typed table by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions import hour_start
from tunelake.plans.weblog import LENIENT_PATTERN, log_time_utc, parse_fields, typed_df
from tunelake.runtime import read_if_there
from tunelake.streaming.common import BATCH, latest_per_key, read_batches, run_available, write_batch

STATUS_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def weblog_status_stream(spark: SparkSession, lines_path: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running request counts per (UTC hour, status); lines that do not parse count under a
    NULL hour and status. Counts live in the stream's state; each batch writes the keys it
    changed."""
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(lines_path)
    typed = typed_df(lines)
    counts = typed.groupBy(hour_start("timestamp").alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    run_available(counts, handle, f"{out_dir}/checkpoint", mode="update")
    return latest_per_key(read_batches(spark, f"{out_dir}/updates", STATUS_COUNTS), ["window_start", "status"]).select(
        "window_start", "status", "requests"
    )


# --- typed table -----------------------------------------------------------------------------------

REQUESTS = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("clientid", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_size_bytes", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
    ]
)
STORED_REQUESTS = T.StructType([*REQUESTS.fields, T.StructField(BATCH, T.IntegerType())])


def typed_requests(lines: DataFrame) -> DataFrame:
    """``value`` and the columns of a request, also for requests without size or protocol. Lines that
    do not parse, or whose time, status or size cannot be read, have a NULL ``day``."""
    fields = lines.select("value", *parse_fields("value", LENIENT_PATTERN)).withColumns(
        {
            "protocol": F.when(F.col("protocol") != "", F.col("protocol")),
            "status": F.col("status").try_cast("int"),
            "content_size_bytes": F.when(F.col("content_size") == "-", F.lit(0)).otherwise(F.col("content_size").try_cast("bigint")),
            "timestamp": log_time_utc("date_time"),
        }
    )
    readable = F.col("status").isNotNull() & F.col("content_size_bytes").isNotNull()
    return fields.withColumn("day", F.when(readable, F.to_date("timestamp"))).select("value", *REQUESTS.names)


def load_requests(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the access-log files (plain or gzip) that have landed since the last run, and return all
    requests.

    The files of a run are one batch, stored by day. Which files are loaded is kept in the stream's
    checkpoint, so a file counts once however often the job runs. Rejected lines are in ``rejects``."""
    lines = spark.readStream.schema("value string").text(lines_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = typed_requests(batch).persist()
        requests = typed.where("day IS NOT NULL").drop("value").hint("rebalance", "day")
        write_batch(requests, f"{out_dir}/requests", batch_id, ["day"])
        write_batch(typed.where("day IS NULL").select("value"), f"{out_dir}/rejects", batch_id)
        typed.unpersist()

    run_available(lines, handle, f"{out_dir}/checkpoint")
    stored = read_if_there(spark, f"{out_dir}/requests", STORED_REQUESTS)
    return spark.createDataFrame([], REQUESTS) if stored is None else stored.select(*REQUESTS.names)


WEBLOG_GZIP_LOAD_SQL = r"""
WITH m AS (
  SELECT regexp_extract(value,
    '(\S+) (\S+) (\S+) \[([\w:/+\-\s]+)\] "(\w+) (\S+)(?: (\S+))?" (\d+) (\d+|-)',
    ['host', 'clientid', 'userid', 'date_time', 'method', 'endpoint', 'protocol', 'status', 'size']) AS f
  FROM access_lines),
t AS (
  SELECT f.host, f.clientid, f.userid, f.method, f.endpoint, nullif(f.protocol, '') AS protocol,
    TRY_CAST(f.status AS INTEGER) AS status,
    CASE WHEN f.size = '-' THEN 0 ELSE TRY_CAST(f.size AS BIGINT) END AS content_size_bytes,
    CAST(timezone('UTC', try_strptime(f.date_time, '%d/%b/%Y:%H:%M:%S %z')) AS TIMESTAMP) AS timestamp
  FROM m WHERE f.host <> '')
SELECT *, CAST(timestamp AS DATE) AS day FROM t
WHERE status IS NOT NULL AND content_size_bytes IS NOT NULL AND timestamp IS NOT NULL
"""
