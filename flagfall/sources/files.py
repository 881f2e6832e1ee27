"""File listing and marker file helpers for any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto `base_dir`, which may be a URI."""
    return "/".join((str(base_dir).rstrip("/"), *parts))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark resolves it to."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths matching a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob pattern, keyed by path."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return {status.getPath().toString(): status.getLen() for status in statuses}


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final `path`, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not publish {staging_path} as {path}")


def write_marker(spark: SparkSession, directory: str, name: str, content: dict) -> None:
    """Atomically write a small JSON marker file."""
    staging_path = join_path(directory, f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    publish(spark, staging_path, join_path(directory, name))


def read_marker(spark: SparkSession, directory: str, name: str) -> dict:
    """Read a JSON marker file written by `write_marker`."""
    fs, hadoop_path = resolve_hadoop_path(spark, join_path(directory, name))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
