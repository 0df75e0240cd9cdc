"""Compare a job's rows with the rows its reference SQL gives in DuckDB."""

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql):
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
                             f"unexpected: {extra}\nmissing: {missing}")
