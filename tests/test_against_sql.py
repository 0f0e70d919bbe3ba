"""Every report that has a plain-SQL statement returns the same rows as
that SQL run by DuckDB over the same tables (small scale and the table
copies with nulls, repeated rows and repeated keys)."""

import datetime
import decimal
import os
from collections import Counter

import duckdb
import pytest

from hrlake.plans import corpus, feed, hr
from hrlake.plans.report_sql import report_sql

SQL = report_sql()


def _report(name):
    for module in (hr, feed, corpus):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)[:19]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')"
            )
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, tables, name):
    folder, con = tables
    df = _report(name)(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.execute(SQL[name])
    assert df.columns == [d[0] for d in res.description]
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == want
