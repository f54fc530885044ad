"""Every job with reference SQL returns exactly the rows the SQL returns.

Run on the sf0.01 tables and on the ``odd`` tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import duck_rows, normalise, register_views
from voltstack.plans import jobs, reference_sql

NAMES = sorted(reference_sql.QUERIES)
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    out = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        register_views(con, os.path.join(data_root, folder))
        out[folder] = con
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, ducks, folder, name):
    tables = os.path.join(data_root, folder)
    got = normalise(getattr(jobs, name)(spark, tables).collect())
    expected = duck_rows(ducks[folder], reference_sql.QUERIES[name])
    assert len(got) == len(expected), f"{name}: {len(got)} rows, reference {len(expected)}"
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, f"{name}: first differences {diffs[:3]}"
