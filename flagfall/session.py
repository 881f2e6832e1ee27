"""SparkSession configuration and helpers. Every job also accepts a caller-provided session."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Parsing movetext costs far more than opening a file, so split even small inputs across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Sketch reports have a few thousand groups; keep them in memory instead of sorting the plies.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
ROWS_PER_TASK = 50_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings`, applying `SQL_DEFAULTS` to any keys left unset."""
    builder = SparkSession.builder.appName("flagfall")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the caller's config, so changes do not affect other jobs."""
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def tune_for_iterations(
    isolated_session: SparkSession, n_rows: int, max_partitions: int
) -> None:
    """Tune a session from `create_isolated_session` for iterations that each shuffle into `n_rows`.

    Data sizes are known, so adaptive query execution (AQE) would only add overhead per iteration.
    Without AQE, checkpoints also keep their partitioning, which later joins can reuse. Whole-stage
    codegen is enabled only when there are enough rows to justify its cost. Nearly all join rows
    have a match, so rebuilding runtime Bloom filters in every iteration would gain nothing.
    """
    for key, value in {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.codegen.wholeStage": n_rows >= ROWS_PER_TASK,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
        "spark.sql.requireAllClusterKeysForCoPartition": False,
        "spark.sql.shuffle.partitions": min(
            n_rows // ROWS_PER_TASK + 1, max_partitions
        ),
        "spark.sql.ui.explainMode": "simple",
    }.items():
        isolated_session.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply `func` to each item in a thread pool so their Spark jobs run concurrently."""

    def make_thread_target() -> Callable:
        return inheritable_thread_target(spark)(func)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(make_thread_target(), item) for item in items]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
