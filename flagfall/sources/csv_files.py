"""CSV reports and move-table exports that round-trip losslessly."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.sources.files import join_path, list_matching_names

MULTI_FILE_PARTITIONS = 4

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as `""`. The reader distinguishes them only if
# `nullValue` is something else, so use a Unicode noncharacter, which never appears in the data.
_STRICT_READ_OPTIONS = {"nullValue": chr(0xFFFF), "multiLine": True, "mode": "FAILFAST"}


def write_report(
    report: DataFrame,
    path: str,
    sort_cols: Sequence[str] = (),
    single_file: bool = True,
) -> None:
    """Overwrite the directory `path` with an aggregated report, sorted by `sort_cols`."""
    if single_file:
        # Unlike `coalesce`, `repartition` keeps the upstream aggregation parallel.
        report = report.repartition(1)
        report = report.sortWithinPartitions(*sort_cols) if sort_cols else report
    elif sort_cols:
        report = report.orderBy(*sort_cols)
    report.write.options(**_DIALECT).csv(path, mode="overwrite")


def write_reports_by(
    report: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: Sequence[str],
    keep_others: bool = True,
) -> None:
    """Overwrite each partition `path/<partition_col>=<value>` with one sorted file, in one job.

    The value is stored only in the path. Other partitions are preserved if `keep_others` is true.
    """
    (
        report.repartition(partition_col)
        .sortWithinPartitions(partition_col, *sort_cols)
        .write.partitionBy(partition_col)
        .options(
            partitionOverwriteMode="dynamic" if keep_others else "static", **_DIALECT
        )
        .csv(path, mode="overwrite")
    )


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema. Partition values are taken from the directory names."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = spark.read.schema(schema).options(**_DIALECT, **_STRICT_READ_OPTIONS).csv(path)
    return df.select(*schema.names)


def write_moves(
    moves: DataFrame,
    path: str,
    file_format: Literal["parquet", "csv"] = "parquet",
    partitions: int | None = None,
    dealt: bool = False,
) -> None:
    """Overwrite `path` with a move table.

    Writes one file per task. Setting `partitions` fixes the file count and adds a shuffle, unless
    `dealt` indicates that `moves` already has that many partitions. Without `partitions`, output
    of at most two files is rewritten with `MULTI_FILE_PARTITIONS` partitions.
    """
    options = _DIALECT if file_format == "csv" else {}
    writer = moves.write
    if partitions:
        writer = (moves if dealt else moves.repartition(partitions)).write
        writer = writer.option("maxRecordsPerFile", 0)
    writer.format(file_format).options(**options).save(path, mode="overwrite")
    if (
        not partitions
        and len(list_matching_names(moves.sparkSession, join_path(path, "part-*"))) <= 2
    ):
        write_moves(moves, path, file_format, MULTI_FILE_PARTITIONS)
