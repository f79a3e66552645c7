"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from pathlib import Path

import duckdb

PLANS_DIR = Path(__file__).resolve().parent.parent / "clickpulse" / "plans"


def oracle_sql(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {Path(path).stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(t):
    return tuple((x is not None, str(x)) for x in t)


def assert_same(spark_df, expected: tuple[list[str], list[tuple]], ordered: bool = False):
    cols, want = expected
    got = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(norm(x) for x in r) for r in want]
    assert list(spark_df.columns) == list(cols)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]
