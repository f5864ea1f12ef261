"""Compare every job that can be expressed in plain SQL against its reference query."""

from importlib.resources import files

import pytest

from holdfast.plans import expected_sql, jobs
from tests.support import assert_matches_sql

JOBS_WITH_SQL = sorted(
    file.name.removesuffix(".sql")
    for file in files("holdfast.plans").joinpath("sql").iterdir()
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, tables, name):
    assert_matches_sql(jobs()[name](spark, tables), tables, expected_sql(name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_large_table_code_paths(
    spark, odd_tables, as_if_large, name
):
    assert_matches_sql(jobs()[name](spark, odd_tables), odd_tables, expected_sql(name))
