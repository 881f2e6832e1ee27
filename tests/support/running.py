"""Run jobs concurrently, since a single job on small tables leaves most cores idle."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from flagfall.jobs import discover_jobs
from flagfall.operators.frames import BROADCAST_LIMIT_KEY

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_KEY: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def run_selected_jobs(
    spark: SparkSession, request: pytest.FixtureRequest, data_dir: str
) -> dict[str, Future]:
    """Run the job given by the `name` parameter of each selected test using the calling fixture.

    Return a future per job name, holding its Arrow result or exception.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return run_jobs_concurrently(
        spark, [test.callspec.params["name"] for test in tests], data_dir
    )


def run_jobs_concurrently(
    spark: SparkSession, job_names: list[str], data_dir: str
) -> dict[str, Future]:
    """Run the named jobs and return a future for each, holding its Arrow result or exception."""
    jobs = discover_jobs()

    def run_job(name: str):
        return jobs[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}
