"""Every named query equals its DuckDB statement on the shipped scales and on the odd-rows copy."""

import os

import pytest
from tabledata import data_dir
from sqlcompare import compare, duck

from barlake.plans import queries
from barlake.plans import sql as query_sql

STATEMENTS = query_sql.statements()
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    con = duck(path)
    df = getattr(queries, name)(spark, path)
    report = compare(df, con, STATEMENTS[name])
    assert report is None, f"{name} on {folder}: {report}"
