"""Working storage that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.files import join_path, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ITERATIONS_PER_PARQUET_WRITE = 6
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flagfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = join_path(shared_folder(spark), "flagfall", f"{purpose}-{uuid.uuid4().hex}")
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every `scratch_folder` that this thread created inside the context.

    No other paths are deleted. DataFrames backed by the deleted paths must not be used afterwards.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating lineage so reuse and executor loss are cheap."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame,
    purpose: str,
    compression: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Materialize a DataFrame as Parquet, so scans can prune columns and push down filters.

    The result is bound to the `reader` session, which defaults to the session of `df`.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `compute()` as Parquet and delete its intermediate tables."""
    path = scratch_folder(spark, purpose)
    with working_tables(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_iteration(state_df: DataFrame, iteration: int) -> DataFrame:
    """Materialize the state of an iterative algorithm for the next iteration.

    A checkpoint is faster than a Parquet write but inherits the plan's size estimate. Every join
    multiplies that estimate until the number itself is expensive to compute, so a periodic Parquet
    write resets it.
    """
    if iteration % _ITERATIONS_PER_PARQUET_WRITE == _ITERATIONS_PER_PARQUET_WRITE - 1:
        return materialize_as_parquet(state_df, "state")
    return materialize(state_df)
