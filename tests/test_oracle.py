"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""
import os

import pytest

from modaflow import jobs, oracle
from tests.oracle_compare import compare, duck_connection

SQL = oracle.all_sql()


def job(name):
    return getattr(jobs, name, None) or getattr(jobs, f"{name}_job")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, tables, name):
    path, con = tables
    assert compare(job(name)(spark, path), con, SQL[name]) is None


def test_monthly_revenue_sorted(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    con = duck_connection(path)
    assert compare(jobs.monthly_revenue(spark, path), con, SQL["monthly_revenue"], ordered=True) is None
