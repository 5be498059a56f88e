"""Each job with a SQL statement beside its plan returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from warchest import jobs
from warchest.plans import sql_statements

from .sql_compare import compare, duck

STATEMENTS = sql_statements()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, tables, name):
    folder, con = tables
    got, want = compare(getattr(jobs, name)(spark, folder), con, STATEMENTS[name])
    assert len(got) == len(want)
    assert got == want
