"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

LOG_TABLES = ("auth_log", "proc_log", "flow_log", "dns_log", "redteam_log", "log_lines", "rdf_lines")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df, sql: str, tables_dir: str) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    if s_cols != d_cols:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs == cd:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    return False, f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; duckdb only {only_d}"
