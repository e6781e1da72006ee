"""Test that every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from dewline.plans.catalog import JOBS
from dewline.plans.sql import has_sql, render_sql
from tests.support import assert_same_rows, run_sql

parametrize_sql_jobs = pytest.mark.parametrize(
    "name", [name for name in JOBS if has_sql(name)]
)


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(render_sql(name), data_dir))


@parametrize_sql_jobs
def test_matches_sql_on_fleet_data(spark, fleet_data, name):
    assert_matches_sql(spark, name, fleet_data)


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_small_slices(
    spark, awkward_data, tiny_slices, name
):
    assert_matches_sql(spark, name, awkward_data)


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(spark, name, empty_data)
