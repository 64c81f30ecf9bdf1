"""JSON readers for the song catalog and the activity log.

Schemas are always declared: inference would cost a pass over the files and type a numeric
user id as text in one file and a number in another. Files are found at any depth below the
root, and each row carries ``source_file``, its file's path relative to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.operators.ordering import TABLE_ORDER
from tunelake.runtime import stored_once
from tunelake.schemas import LOG_EVENT, SONG_RECORD, STAGING_EVENTS, STAGING_SONGS
from tunelake.sources.paths import relative_path
from tunelake.sources.smallfiles import copied_files, lines_of

CORRUPT = "corrupt_record"


def _json_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every ``*.json`` file below ``root`` as ``value``."""
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(root)


def read_catalog_permissive(spark: SparkSession, root: str, ordered: bool = False) -> DataFrame:
    """One row per line of every catalog file below ``root``, typed as declared, with the line as
    ``corrupt_record`` if it is malformed; with ``ordered``, also its arrival order."""
    return parse_catalog_files(copied_files(spark, root), root, ordered)


def parse_catalog_files(files: DataFrame, root: str, ordered: bool = False) -> DataFrame:
    """:func:`read_catalog_permissive` for files that are already copied."""
    return parse_json_lines(lines_of(files, root), SONG_RECORD, *([TABLE_ORDER] if ordered else []))


def read_song_catalog(spark: SparkSession, root: str, ordered: bool = False) -> DataFrame:
    """The well-formed records of :func:`read_catalog_permissive`."""
    return split_rejects(read_catalog_permissive(spark, root, ordered))[0]


def read_log_permissive(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every log file below ``root``.

    Well-formed lines give typed fields and ``corrupt_record`` NULL. Malformed lines, and lines with
    a value of the wrong type, are not dropped and do not fail the job: their fields are NULL and
    ``corrupt_record`` holds the raw line, so they can be routed to a rejects table. Lines are read
    as text and parsed whole, so which lines are bad does not depend on the columns a query reads."""
    return parse_log_lines(_json_lines(spark, root).withColumn("source_file", relative_path(root)))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Log rows from text lines in ``value``, with their ``source_file`` and ``corrupt_record``."""
    return parse_json_lines(lines, LOG_EVENT)


def parse_json_lines(lines: DataFrame, record: T.StructType, *kept: str) -> DataFrame:
    """Rows of the type ``record`` from text lines in ``value``, with their ``source_file``, the
    columns ``kept`` and ``corrupt_record``. Blank lines are no rows."""
    schema = T.StructType([*record.fields, T.StructField(CORRUPT, T.StringType(), True)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    # Exploding a one-item array keeps later filters above the parsing, so each line is parsed once.
    record_once = F.explode(F.array(F.from_json("value", schema, options)))
    parsed = lines.where(F.trim("value") != "").withColumn("_record", record_once)
    bad = F.col("_record").isNull() | F.col(f"_record.{CORRUPT}").isNotNull()
    fields = [F.when(~bad, F.col(f"_record.{f.name}")).alias(f.name) for f in record.fields]
    return parsed.select(*fields, *kept, "source_file", F.when(bad, F.col("value")).alias(CORRUPT))


def split_rejects(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows (without the corrupt column) and rejected lines of a permissive scan."""
    good = scanned.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejects = scanned.where(F.col(CORRUPT).isNotNull())
    return good, rejects


POST = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("title", T.StringType()),
                    T.StructField("author", T.StringType()),
                    T.StructField("created_utc", T.LongType()),
                    T.StructField("score", T.LongType()),
                    T.StructField("num_comments", T.LongType()),
                ]
            ),
        ),
    ]
)


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """Forum posts from every ``*.json`` file below ``root``, their nested fields as columns.

    A field missing from a line is NULL, and fields that are not declared are dropped. Lines that are
    not JSON, or hold a value of the wrong type, are left out."""
    lines = _json_lines(spark, root).withColumn("source_file", relative_path(root))
    return split_rejects(parse_json_lines(lines, POST))[0].select("kind", "data.*")


SCAN_POSTS_NESTED_SQL = """
SELECT kind, data.id, data.title, data.author, data.created_utc, data.score, data.num_comments FROM posts
"""


# --- staging: load as text, then conform to the table's types ------------------------------------


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def conform(raw: DataFrame, target: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The columns of :func:`checked`, and a report with one row per (column, value) that failed."""
    typed = checked(raw, target)
    return typed.drop("_failed"), _failures(typed)


def checked(raw: DataFrame, target: T.StructType, *kept: str) -> DataFrame:
    """Coerce text columns to ``target``'s types by column name.

    Integers accept whole numbers written as text; a decimal value bound for an integer
    column loses its fraction (as '1540919166796.0' → 1540919166796); '' becomes NULL. A value
    that still cannot be converted becomes NULL and is listed in ``_failed``, which is NULL if there is none. Text columns are
    copied unchanged ('' stays ''), and so are the columns ``kept``."""
    conformed, texts, failures, any_failed = [], [], [], F.lit(False)
    for f in target.fields:
        if f.name not in raw.columns:
            conformed.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            conformed.append(text.alias(f.name))
            continue
        blank = F.trim(text) == ""
        whole = text.try_cast(f.dataType)
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            # Decimals are slow, and most numbers are plain digits that surely fit the type.
            digits = 9 if isinstance(f.dataType, T.IntegerType) else 18
            # A failed conversion costs far more than one that succeeds, and decimals take both forms.
            via_decimal = text.try_cast("decimal(38,10)").try_cast(f.dataType)
            value = F.when(text.rlike(f"^[0-9]{{1,{digits}}}\\z"), whole).when(~blank, F.coalesce(via_decimal, whole))
        else:
            value = F.when(~blank, whole)
        conformed.append(value.alias(f.name))
        texts.append(text.alias(f"_text_{f.name}"))
        text = F.col(f"_text_{f.name}")
        failed = F.col(f.name).isNull() & (F.trim(text) != "")
        any_failed |= failed
        failures.append(F.when(failed, F.struct(F.lit(f.name).alias("column"), text.alias("value"))))
    # In two steps, so that the check for failures does not convert the values once more.
    converted = raw.select(*conformed, *kept, *texts)
    listed = F.when(any_failed, F.array_compact(F.array(*failures)))
    return converted.select(*target.fieldNames(), *kept, listed.alias("_failed"))


def _failures(typed: DataFrame) -> DataFrame:
    return (
        # Unlike explode, explode_outer adds no filter that would convert all values once more.
        typed.select(F.explode_outer("_failed").alias("f"))
        .where("f IS NOT NULL")
        .groupBy(F.col("f.column").alias("column"), F.col("f.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _with_report(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed rows of :func:`checked` lines, and a report of values that could not be converted
    and of malformed lines, these under the column ``corrupt_record``."""
    good, rejects = split_rejects(typed)
    lines = rejects.groupBy(F.col(CORRUPT).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return good.drop("_failed"), _failures(good).unionByName(lines.withColumn("column", F.lit(CORRUPT)))


def _stage(
    spark: SparkSession, typed: DataFrame, target: T.StructType, staging_path: str, report_path: str, mode: str
) -> DataFrame:
    """Write :func:`checked` lines to a staging table, write their report, and return the table.

    Table and report come from one stored copy, so each line is parsed and converted once."""
    good, report = _with_report(stored_once(typed, "checked-lines"))
    good.write.mode(mode).parquet(staging_path)
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.schema(target).parquet(staging_path)


def _checked_events(spark: SparkSession, root: str) -> DataFrame:
    fields = [f for f in _as_text(STAGING_EVENTS).fields if f.name != "source_file"]
    lines = _json_lines(spark, root).withColumn("source_file", relative_path(root))
    return checked(parse_json_lines(lines, T.StructType(fields)), STAGING_EVENTS, CORRUPT)


def conformed_events(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The log files below ``root``, fields bound by name and coerced to the staging table's types,
    and a report of malformed lines and of values that could not be converted."""
    return _with_report(_checked_events(spark, root))


def stage_events(spark: SparkSession, root: str, staging_path: str, report_path: str, mode: str = "append") -> DataFrame:
    """Append the log files below ``root`` to the staging table at ``staging_path``, or replace it if
    ``mode`` is "overwrite"; conversion failures are written to ``report_path``. Returns the staging table."""
    return _stage(spark, _checked_events(spark, root), STAGING_EVENTS, staging_path, report_path, mode)


# JSON paths feeding the staged catalog columns, in column order.
SONG_PATHS = [
    "$.num_songs",
    "$.artist_id",
    "$.artist_latitude",
    "$.artist_longitude",
    "$.artist_location",
    "$.artist_name",
    "$.song_id",
    "$.title",
    "$.duration",
    "$.year",
]


def _checked_by_paths(spark: SparkSession, root: str, paths: Sequence[str], target: T.StructType) -> DataFrame:
    if len(paths) != len(target.fields):
        raise ValueError(f"{len(paths)} paths for {len(target.fields)} columns")
    lines = lines_of(copied_files(spark, root), root).where(F.trim("value") != "")
    parsed = lines.select("value", F.explode(F.array(F.try_parse_json("value"))).alias("record"))
    is_object = F.coalesce(F.schema_of_variant("record").startswith("OBJECT"), F.lit(False))
    # Paths find nothing in lines that are no objects.
    fields = [F.try_variant_get("record", p, "string").alias(f.name) for p, f in zip(paths, target.fields)]
    return checked(parsed.select(*fields, F.when(~is_object, F.col("value")).alias(CORRUPT)), target, CORRUPT)


def conformed_by_paths(
    spark: SparkSession, root: str, paths: Sequence[str], target: T.StructType
) -> tuple[DataFrame, DataFrame]:
    """Records where the n-th JSON path feeds the n-th column, coerced to ``target``'s types, and a
    report of failures. Each line of each ``*.json`` file below ``root`` is one record; lines that
    are not JSON objects are only reported."""
    return _with_report(_checked_by_paths(spark, root, paths, target))


def stage_by_paths(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    target: T.StructType,
    staging_path: str,
    report_path: str,
    mode: str = "append",
) -> DataFrame:
    """Append the records of :func:`conformed_by_paths` to a staging table, or replace it if ``mode`` is
    "overwrite", and return the table."""
    return _stage(spark, _checked_by_paths(spark, root, paths, target), target, staging_path, report_path, mode)


def stage_songs(spark: SparkSession, root: str, staging_path: str, report_path: str, mode: str = "append") -> DataFrame:
    """Stage catalog records through :data:`SONG_PATHS`."""
    return stage_by_paths(spark, root, SONG_PATHS, STAGING_SONGS, staging_path, report_path, mode)
