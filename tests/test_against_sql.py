"""Compare each job's output with its reference SQL query."""

import pytest

from tests.support import assert_matches_sql
from tillwork.jobs import JOBS
from tillwork.plain_sql import plain_sql
from tillwork.plans.audit.profile import column_profile

parametrize_sql_jobs = pytest.mark.parametrize(
    "job", list(filter(plain_sql, JOBS.values()))
)


@parametrize_sql_jobs
def test_matches_sql_on_typical_data(spark, small_shop, job):
    assert_matches_sql(job(spark, small_shop), job, small_shop)


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_and_skewed_keys(spark, odd_shop, as_if_large, job):
    assert_matches_sql(job(spark, odd_shop), job, odd_shop)


@pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if job is not column_profile]
)
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []
