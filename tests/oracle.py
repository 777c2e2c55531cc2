"""Run a reference SQL query in DuckDB over a folder of tables and compare it with a DataFrame."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (type(v).__name__, v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between a DataFrame and the reference SQL, as readable lines (empty if equal)."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck_rows = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns {df.columns} != {cols}")
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        problems.append(f"rows {len(a)} vs {len(b)}; only in job: {only_spark}; only in SQL: {only_duck}")
    return problems
