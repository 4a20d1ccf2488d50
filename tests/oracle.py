"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
from importlib import resources

import duckdb


def reference_sql(name: str) -> str:
    return resources.files("pluvio.plans").joinpath("sql", f"{name}.sql").read_text()


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables_dir)):
        table, suffix = os.path.splitext(name)
        if suffix == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    got = spark_rows(spark_df)
    want = [tuple(norm(x) for x in row) for row in duck_rows(tables_dir, sql)]
    if ordered:
        if got == want:
            return None
        return f"order or values differ: {len(got)} vs {len(want)} rows; first got {got[:2]} want {want[:2]}"
    g, w = collections.Counter(got), collections.Counter(want)
    if g == w:
        return None
    extra, missing = list((g - w).elements()), list((w - g).elements())
    return f"{len(got)} vs {len(want)} rows; unexpected {len(extra)} e.g. {extra[:2]}; missing {len(missing)} e.g. {missing[:2]}"
