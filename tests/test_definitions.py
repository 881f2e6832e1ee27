"""Test every job against its reference SQL definition and on empty tables."""

import pytest

from flagfall.definitions import get_sql_definition
from flagfall.jobs import discover_jobs
from flagfall.session import overridden
from tests.support.compare import assert_same_table, run_sql
from tests.support.running import run_selected_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]

# Job results must not depend on these Spark settings.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def realistic(spark, request, medium_dir):
    return run_selected_jobs(spark, request, medium_dir)


@pytest.fixture(scope="module")
def on_edge_cases(spark, request, awkward_dir):
    with overridden(spark, NON_DEFAULT_SETTINGS):
        return run_selected_jobs(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def on_nothing(spark, request, empty_dir):
    return run_selected_jobs(spark, request, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_realistic_tables(realistic, medium_dir, name):
    assert_same_table(
        realistic[name].result(), run_sql(get_sql_definition(JOBS[name]), medium_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases(on_edge_cases, awkward_dir, name):
    expected = run_sql(get_sql_definition(JOBS[name]), awkward_dir)
    assert len(expected) > 0
    assert_same_table(on_edge_cases[name].result(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_on_empty_tables(on_nothing, name):
    assert len(on_nothing[name].result()) == 0
