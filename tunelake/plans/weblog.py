"""Web server access log: schema on read with native regular expressions.

A line parses when it *contains* a match of the Common Log Format pattern below (an unanchored
search). The strict pattern needs a numeric size, a protocol and an offset made of word
characters, so '-' sizes, '+' offsets and requests without protocol do not parse; the lenient
pattern accepts those three. Parsing uses Spark's own regex functions, so no line ever goes
through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.topk import top_k
from tunelake.sources import read_table

ACCESS = "access_lines"

# The nine fields of a Common Log Format line, in pattern-group order.
FIELDS = ["host", "clientid", "userid", "date_time", "method", "endpoint", "protocol", "status", "content_size"]
# A match can only begin where a word does, and a group before a space takes its whole word (++). So
# the search never tries parts of words, which would take time with the square of a line's length.
STRICT_PATTERN = r'(?<!\S)(\S++) (\S++) (\S++) \[([\w:/\-\s]+)\] "(\w++) (\S++) (\S+)" (\d+) (\d+)'
LENIENT_PATTERN = r'(?<!\S)(\S++) (\S++) (\S++) \[([\w:/+\-\s]+)\] "(\w++) (\S+)(?: (\S+))?" (\d+) (\d+|-)'

# English month abbreviations, as the log's date format writes them.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
_DATE_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})$"


def _value(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Separates the extracted fields. No field can hold it: only the time may hold spaces, and it holds no bars.
_SEPARATOR = " |"


def parse_fields(value: Column | str = "value", pattern: str = STRICT_PATTERN) -> list[Column]:
    """The nine fields of each line, all NULL when the line does not match.

    One replacement rewrites the line as its fields, so each line is searched once. A line without a
    match is rewritten as nine empty fields; a match always has a host."""
    groups = _SEPARATOR.join(f"${i + 1}" for i in range(len(FIELDS)))
    line = F.regexp_replace(_value(value), f"(?s)^(?:.*?{pattern}.*|.*)", groups)
    parts = F.split(line, r" \|", len(FIELDS))
    return [F.when(parts[0] != "", parts[i]).alias(name) for i, name in enumerate(FIELDS)]


def log_time_utc(date_time: Column | str) -> Column:
    """'dd/MMM/yyyy:HH:mm:ss Z' text to a UTC ``timestamp_ntz``; NULL when it is not a valid time.

    Built from the text's parts, so the result does not depend on the session's time zone or
    default timestamp type."""
    s = _value(date_time)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _DATE_PATTERN, i)

    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(months, F.upper(part(2)))
    local = F.try_make_timestamp_ntz(
        part(3).cast("int"), month, part(1).cast("int"), part(4).cast("int"), part(5).cast("int"), part(6).cast("int")
    )
    offset_h, offset_m = part(8).cast("int"), part(9).cast("int")
    sign = F.when(part(7) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (offset_h * 60 + offset_m)
    valid = s.rlike(_DATE_PATTERN) & (offset_m < 60) & (offset_h <= 18)
    return F.when(valid, F.timestamp_add("MINUTE", -offset_minutes, local))


def typed_df(lines: DataFrame, pattern: str = STRICT_PATTERN) -> DataFrame:
    parsed = lines.select("value", *parse_fields("value", pattern))
    return parsed.withColumns(
        {
            "content_size_bytes": F.col("content_size").try_cast("int"),
            "timestamp": log_time_utc("date_time"),
        }
    )


def parsed_df(lines: DataFrame) -> DataFrame:
    """Only the lines that parse, with their typed columns."""
    return typed_df(lines).where(F.col("host").isNotNull())


def weblog_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access line with its nine fields, size in bytes and UTC time (NULL when unparsed)."""
    return typed_df(read_table(spark, tables_dir, ACCESS))


_PARSED_SQL = r"""
m AS (SELECT value, regexp_matches(value, '(\S+) (\S+) (\S+) \[([\w:/\-\s]+)\] "(\w+) (\S+) (\S+)" (\d+) (\d+)') AS hit
      FROM access_lines),
t AS (SELECT value,
  CASE WHEN hit THEN regexp_extract(value, '(\S+) (\S+) (\S+) \[([\w:/\-\s]+)\] "(\w+) (\S+) (\S+)" (\d+) (\d+)',
       ['host', 'clientid', 'userid', 'date_time', 'method', 'endpoint', 'protocol', 'status', 'content_size'])
  END AS f FROM m),
typed AS (SELECT value, f.host, f.clientid, f.userid, f.date_time, f.method, f.endpoint, f.protocol, f.status,
       f.content_size, TRY_CAST(f.content_size AS INTEGER) AS content_size_bytes,
       CAST(timezone('UTC', try_strptime(f.date_time, '%d/%b/%Y:%H:%M:%S %z')) AS TIMESTAMP) AS timestamp
  FROM t),
parsed AS (SELECT * FROM typed WHERE host IS NOT NULL)"""

WEBLOG_TYPED_SQL = f"WITH {_PARSED_SQL.strip()}\nSELECT * FROM typed"


def weblog_parse_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access line with a map of its nine named fields, or NULL when it does not parse."""
    lines = read_table(spark, tables_dir, ACCESS).select("value", *parse_fields("value"))
    fields = F.create_map(*[x for name in FIELDS for x in (F.lit(name), F.col(name))])
    return lines.select("value", F.when(F.col("host").isNotNull(), fields).alias("parsed"))


WEBLOG_PARSE_MAP_SQL = f"""WITH {_PARSED_SQL.strip()}
SELECT value, CASE WHEN host IS NOT NULL THEN MAP {{'host': host, 'clientid': clientid, 'userid': userid,
  'date_time': date_time, 'method': method, 'endpoint': endpoint, 'protocol': protocol, 'status': status,
  'content_size': content_size}} END AS parsed
FROM typed"""


def _top_by_count(parsed: DataFrame, col: str, k: int) -> DataFrame:
    counts = parsed.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col(col).asc()])


def weblog_top_hosts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The hosts with the most parsed requests, ties by host."""
    return _top_by_count(parsed_df(read_table(spark, tables_dir, ACCESS)), "host", k)


def weblog_top_endpoints(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most requested endpoints (query strings included), ties by endpoint."""
    return _top_by_count(parsed_df(read_table(spark, tables_dir, ACCESS)), "endpoint", k)


def _top_sql(col: str, k: int) -> str:
    return f"""WITH {_PARSED_SQL.strip()},
c AS (SELECT {col}, count(*) AS count FROM parsed GROUP BY {col})
SELECT {col}, count, CAST(row_number() OVER (ORDER BY count DESC, {col}) AS INTEGER) AS rank
FROM c ORDER BY count DESC, {col} LIMIT {k}"""


WEBLOG_TOP_HOSTS_SQL = _top_sql("host", 5)
WEBLOG_TOP_ENDPOINTS_SQL = _top_sql("endpoint", 5)


def weblog_largest_as_text(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The largest responses when sizes are compared as text ('9999' above '100000')."""
    parsed = parsed_df(read_table(spark, tables_dir, ACCESS)).select("endpoint", "content_size")
    return top_k(parsed, k, [F.col("content_size").desc(), F.col("endpoint").asc()])


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"^0+(?=\d)", "")


def weblog_largest_numeric(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The largest responses by size in bytes. Sizes compare as whole numbers of any length
    (digit count, then digits), so no size is lost to an integer overflow."""
    parsed = parsed_df(read_table(spark, tables_dir, ACCESS)).select("endpoint", "content_size")
    d = _digits(F.col("content_size"))
    return top_k(parsed, k, [F.length(d).desc(), d.desc(), F.col("endpoint").asc()])


WEBLOG_LARGEST_AS_TEXT_SQL = f"""WITH {_PARSED_SQL.strip()}
SELECT endpoint, content_size,
       CAST(row_number() OVER (ORDER BY content_size DESC, endpoint) AS INTEGER) AS rank
FROM parsed ORDER BY content_size DESC, endpoint LIMIT 10"""

WEBLOG_LARGEST_NUMERIC_SQL = f"""WITH {_PARSED_SQL.strip()}
SELECT endpoint, content_size,
       CAST(row_number() OVER (ORDER BY CAST(content_size AS HUGEINT) DESC, endpoint) AS INTEGER) AS rank
FROM parsed ORDER BY CAST(content_size AS HUGEINT) DESC, endpoint LIMIT 10"""


def daily_status_df(parsed: DataFrame) -> DataFrame:
    status = F.col("status").try_cast("int")
    return (
        parsed.groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(status >= 400).alias("errors"))
        .withColumn("error_share", F.col("errors") / F.col("requests"))
    )


def weblog_daily_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests per UTC day, how many had a status of 400 or more, and their share."""
    return daily_status_df(parsed_df(read_table(spark, tables_dir, ACCESS)))


WEBLOG_DAILY_STATUS_SQL = f"""WITH {_PARSED_SQL.strip()}
SELECT CAST(timestamp AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE TRY_CAST(status AS INTEGER) >= 400) AS errors,
       count(*) FILTER (WHERE TRY_CAST(status AS INTEGER) >= 400) / count(*) AS error_share
FROM parsed GROUP BY 1"""


def heavy_hosts_df(parsed: DataFrame, share: float = 0.0075) -> DataFrame:
    """Hosts holding at least ``share`` of parsed lines, with their counts.

    Counts are exact: a grouped count combines per partition before the shuffle, so even a
    host with a large share of the traffic costs one row per partition. Exact counts satisfy
    any error bound a sketch would, and the threshold sits between the 0.5% floor and the 1%
    guarantee of a heavy-hitter report. Only the total line count reaches the driver.
    """
    total = parsed.count()
    counts = parsed.groupBy("host").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(share * total))


def approx_top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter hosts of the access log and their request counts."""
    return heavy_hosts_df(parsed_df(read_table(spark, tables_dir, ACCESS)))
