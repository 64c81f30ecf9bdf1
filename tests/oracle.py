"""Helpers for comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = [
    "log_events",
    "song_records",
    "access_lines",
    "tickets",
    "posts",
    "tagged_words",
    "ssb_lineorder",
    "ssb_part",
    "ssb_supplier",
    "ssb_customer",
    "ssb_date",
]


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def duck_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sql: str, tables_dir: str) -> list[str]:
    """Differences between a Spark DataFrame and DuckDB SQL, ignoring row order."""
    problems = []
    cols, expected = duck_rows(sql, tables_dir)
    if cols != df.columns:
        problems.append(f"columns {df.columns} != {cols}")
    got = Counter(tuple(canon(x) for x in r) for r in df.collect())
    want = Counter(tuple(canon(x) for x in r) for r in expected)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        problems.append(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}"
        )
    return problems
