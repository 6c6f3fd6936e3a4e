"""Each job with a reference query in ``linkrank/plans/sql`` returns the same
rows as DuckDB running that query over the same Parquet tables.

Rows are compared as multisets; floats are rounded to nine decimals and
lists compared in order."""

import math
import os

import duckdb
import pytest

from linkrank.plans import estimates, extraction, feed, graphalgo, linkgraph, ranking
from linkrank.plans.oracle import oracle_queries

PLAN_MODULES = [extraction, linkgraph, ranking, feed, graphalgo, estimates]
QUERIES = oracle_queries()


def _job(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duckdb(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    res = con.execute(sql)
    return [c[0] for c in res.description], res.fetchall()


def test_every_query_names_a_job():
    assert QUERIES
    for name in QUERIES:
        assert callable(_job(name))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_dir, name, tables):
    tables_dir = f"{data_dir}/{tables}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} tables")
    df = _job(name)(spark, tables_dir)
    cols, expected = _duckdb(tables_dir, QUERIES[name])
    assert df.columns == cols
    got = _rows(df.collect())
    want = _rows(expected)
    assert len(got) == len(want)
    assert got == want
