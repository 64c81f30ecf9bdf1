"""Bulk loading of ticket sales from ';'-delimited gzip text, split into parts or as one file.

A gzip file cannot be split, so a single file is read by one task however large it is; a
prefix of many parts is read by as many tasks as there are parts. Both loads give the same
typed table; their times are written to a small report.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tunelake.schemas import TICKETS
from tunelake.sources.files import load_delimited


def bulk_load(spark: SparkSession, parts_path: str, single_path: str, out_dir: str, sep: str = ";") -> DataFrame:
    """Load both inputs into typed Parquet tables under ``out_dir`` and record the load
    times in ``out_dir/load_report``. Returns the table loaded from the parts."""
    timings = []
    for name, path in (("parts", parts_path), ("single", single_path)):
        start = time.perf_counter()
        load_delimited(spark, path, TICKETS, sep).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        timings.append((name, path, time.perf_counter() - start))
    spark.createDataFrame(timings, "load string, source string, seconds double").write.mode("overwrite").json(
        f"{out_dir}/load_report"
    )
    return spark.read.schema(TICKETS).parquet(f"{out_dir}/parts")
