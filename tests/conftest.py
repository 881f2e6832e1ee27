"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flagfall.session import overridden
from flagfall.sources import scratch
from tests.support import awkward
from tests.support.rows import write_tables

# The tests run thousands of tiny jobs, so setup and bookkeeping overhead dominates the runtime.
LOW_OVERHEAD_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": 10,
    "spark.ui.retainedJobs": 10,
    "spark.ui.retainedStages": 10,
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=LOW_OVERHEAD_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def either_mode(request, spark):
    """Yield the Spark session, once with ANSI mode enabled and once with it disabled."""
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.fixture
def stored_purposes(spark, tmp_path_factory, monkeypatch):
    """Isolate the test's scratch storage and return a function listing its tables' purpose labels."""
    scratch.shared_folder(spark)
    scratch_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(scratch_dir))
    return lambda: sorted(
        path.name.rpartition("-")[0] for path in scratch_dir.glob("flagfall/*")
    )


def _sample_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Run the test against both a realistic dataset and an edge-case dataset."""
    return request.getfixturevalue(request.param)
