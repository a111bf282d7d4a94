"""Jobs whose result plain SQL can state, checked against that SQL run on DuckDB."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest

from changeviews import jobs
from changeviews.plans import oracle

TABLES = ("variant_records", "package_records", "quantity_records", "db_changes", "load_lines", "sink_errors")
STATEMENTS = oracle.all_sql()


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float):
        return round(v, 4)
    return v


def _rows(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, tables, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    expected = con.execute(STATEMENTS[name])
    columns = [d[0] for d in expected.description]
    expected_rows = _rows(expected.fetchall())
    got = getattr(jobs, name)(spark, tables)
    assert got.columns == columns
    assert _rows(got.collect()) == expected_rows
