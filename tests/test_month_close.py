"""Differences since a month's close: agreement with SQL, and their sum."""

import pytest

from helpers import assert_same_rows, duckdb_rows
from starforge.plans import sql as oracle
from starforge.plans.month_close import month_close_differences


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_matches_sql_and_adds_up(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    found = month_close_differences(spark, tables_dir)
    assert_same_rows(found, duckdb_rows(tables_dir, oracle.statement("month_close_differences")))
    rows = found.collect()
    assert all(r["closed_revenue"] + r["late_revenue"] + r["corrected_revenue"] == r["current_revenue"] for r in rows)
    assert sum(r["late_sales"] for r in rows) and sum(r["corrected_sales"] for r in rows)
