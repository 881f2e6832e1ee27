"""Checkpointed corpus builds that resume from the last completed stage after an interruption."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flagfall.llm.tables import load_table
from flagfall.sources.files import (
    join_path,
    list_matching_names,
    qualify_path,
    read_marker,
    write_marker,
)
from flagfall.sources.scratch import working_tables
from flagfall.sources.tables import table_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageCheckpoint(NamedTuple):
    """Metadata for a completed stage: its input and output paths and row counts."""

    name: str
    source: str
    path: str
    rows_in: int
    rows_out: int


def build_corpus(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> list[StageCheckpoint]:
    """Run the stages on the documents in `data_dir`, checkpointing each output in `output_dir`.

    Each attempt writes to a unique path, which is committed only once the `<stage>.json` marker
    references it. Stages with a marker are skipped. Raises `ValueError` if a checkpoint's source
    differs from the current upstream table. Use a new `output_dir` if data, labels or settings change.
    """
    docs = load_table(spark, data_dir, "documents")
    source = qualify_path(spark, table_path(data_dir, "documents"))
    checkpoints = []
    for name, stage in stages:
        marker = f"{name}.json"
        if not list_matching_names(spark, join_path(output_dir, marker)):
            path = qualify_path(
                spark, join_path(output_dir, f"{name}-{uuid.uuid4().hex}")
            )
            with working_tables(spark):
                stage(spark, docs, data_dir).write.parquet(path)
            new_checkpoint = StageCheckpoint(
                name, source, path, docs.count(), spark.read.parquet(path).count()
            )
            write_marker(spark, output_dir, marker, new_checkpoint._asdict())
        checkpoint = StageCheckpoint(**read_marker(spark, output_dir, marker))
        if checkpoint.source != source:
            raise ValueError(
                f"{name} in {output_dir} was made from {checkpoint.source}, not {source}"
            )
        checkpoints.append(checkpoint)
        docs = spark.read.parquet(checkpoint.path)
        source = checkpoint.path
    return checkpoints
