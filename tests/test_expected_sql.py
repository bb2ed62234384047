"""Every report against the DuckDB SQL stating its result, on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import diff, duckdb_connection, spark_rows, sql_rows
from conftest import data_dir
from shelfscan import jobs
from shelfscan.oracles import oracle_queries

ORACLES = oracle_queries()
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    base = data_dir(request.param)
    return base, duckdb_connection(base)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_expected_sql(spark, folder, name):
    base, con = folder
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = sql_rows(con, ORACLES[name])
    assert got == want, diff(got, want)
