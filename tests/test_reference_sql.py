"""Every job that has reference SQL returns the same multiset of rows."""

import collections
import datetime
import decimal
import glob
import os
from pathlib import Path

import duckdb
import pytest

import sanitas
from sanitas import jobs
from sanitas.plans.reference_sql import REFERENCE_SQL

SQL_DIR = Path(sanitas.__file__).parent / "plans" / "sql"
STATEMENTS = {p.stem: p.read_text() for p in SQL_DIR.glob("*.sql")}
STATEMENTS.update(REFERENCE_SQL)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_root):
    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con, folder


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, duck, name):
    con, folder = duck
    expected = _bag(con.execute(STATEMENTS[name]).fetchall())
    got = _bag(getattr(jobs, name)(spark, folder).collect())
    assert got == expected
