"""Helpers for comparing a Spark result with the same query stated in SQL.

The SQL runs in DuckDB over the Parquet tables of one folder, each registered
as a view under its table name.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "listings properties survey_history retail_phases snapshots universe "
    "apt_surveys apt_history unit_mix unit_history vendor_ids geo"
).split()


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {len(list((a - b).elements()))}: {only_a}\nsql-only {len(list((b - a).elements()))}: {only_b}"


def same(left: list[tuple], right: list[tuple]) -> bool:
    from collections import Counter

    return Counter(left) == Counter(right)
