"""Comparing a Spark job with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for p in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}e}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(df: DataFrame, sql: str, root: str, digits: int = 6) -> list[str]:
    """Differences between the job's rows and the reference rows (empty when they agree as multisets)."""
    cols, ref = duckdb_rows(sql, root)
    got_cols = df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {got_cols} vs {cols}")
        return problems
    got = sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v, digits) for v in r) for r in ref), key=_key)
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    got_n, exp_n = Counter(got), Counter(exp)
    missing = sorted((exp_n - got_n).elements(), key=_key)
    extra = sorted((got_n - exp_n).elements(), key=_key)
    if missing or extra:
        problems.append(f"{len(missing)} reference rows missing, e.g. {missing[:2]}; {len(extra)} extra, e.g. {extra[:2]}")
    return problems
