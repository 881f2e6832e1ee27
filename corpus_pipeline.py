"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The
filtering stages preserve the input schema, including any extra columns. The first stage drops null
and empty texts, and the third keeps one copy of duplicate rows. A null `doc_id` does not cause a
row to be dropped, and all five stages accept an empty table.

When run as a script, it checkpoints every stage and outputs the sequences' ids last; see `build`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.llm.builds import Stage, StageCheckpoint, build_corpus
from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.quality_classifier import drop_low_quality
from flagfall.llm.quality_rules import clean_documents
from flagfall.llm.queries import (
    build_packed_pieces,
    build_packed_sequences,
    load_training_labels,
)
from flagfall.llm.simhash import drop_near_duplicates
from flagfall.llm.tables import load_table
from flagfall.session import build_session
from flagfall.sources.scratch import materialize_with_cleanup


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped texts."""
    return clean_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, load_training_labels(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the one with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack similar documents into sequences and return the pieces of each sequence."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_duplicates),
    ("benchmark_decontamination", decontamination),
    ("packing", packing),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each output to shared storage.

    Each output is deleted once the next is written, so at most two are stored at a time.
    """
    if not stages:
        return load_table(spark, sf_dir, "documents")
    *upstream, (name, stage) = stages
    return materialize_with_cleanup(
        spark, lambda: stage(spark, run(spark, sf_dir, upstream), sf_dir), name
    )


def build(spark: SparkSession, data_dir: str, output_dir: str) -> list[StageCheckpoint]:
    """Checkpoint each filter's output and then the full sequences, resuming an incomplete build."""
    sequences_stage = "sequences", lambda spark, docs, data_dir: build_packed_sequences(
        docs
    )
    return build_corpus(spark, [*STAGES[:-1], sequences_stage], data_dir, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus and print each stage's input and output row counts."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    for stage in build(spark, args.data, args.output):
        print(f"{stage.name}: {stage.rows_in} -> {stage.rows_out} rows in {stage.path}")


if __name__ == "__main__":
    main()
