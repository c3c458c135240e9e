"""Each job with a SQL statement of its result is compared with DuckDB.

The SQL runs over views named after the stored tables, on the sf0.01
tables and on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from hoopcast.plans import jobs
from hoopcast.schemas import TABLES

CHECKED = sorted(n[:-4].lower() for n in dir(jobs)
                 if n.endswith("_SQL") and not n.startswith("_"))
FOLDERS = ["sf0.01", "odd"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet")
            if os.path.exists(path):
                con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, duck, folder, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(jobs, name)(spark, tables)
    rel = duck[folder].sql(getattr(jobs, f"{name.upper()}_SQL"))
    assert got.columns == rel.columns
    assert rows_of(got.collect()) == rows_of(rel.fetchall())
