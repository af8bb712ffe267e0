"""Every job with reference SQL returns exactly what the SQL states (DuckDB)."""

import pytest

from plantledger.plans import queries as Q
from plantledger.plans import reference_sql as S
from plantledger.testing import compare, duckdb_connection

JOBS = sorted(
    name for name in dir(Q)
    if not name.startswith("_") and callable(getattr(Q, name)) and hasattr(S, name.upper())
    and getattr(Q, name).__module__ == Q.__name__
)


def test_most_jobs_have_reference_sql():
    assert len(JOBS) >= 60


@pytest.fixture(scope="module")
def con(sf0001):
    return duckdb_connection(sf0001)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, sf0001, con, name):
    res = compare(getattr(Q, name)(spark, sf0001), con, getattr(S, name.upper()))
    assert res["ok"], res
