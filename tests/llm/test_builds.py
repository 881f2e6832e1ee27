"""Tests for resuming interrupted corpus builds."""

from pathlib import Path

import pytest

from flagfall.llm.builds import build_corpus
from flagfall.sources.scratch import materialize_as_parquet
from tests.llm.support import read_table


def test_build_resumes_after_last_completed_stage(spark, small_dir, tmp_path):
    scratch_files = []

    def filter_even_ids(spark, docs, data_dir):
        materialized_df = materialize_as_parquet(docs, "working")
        scratch_files.append(
            Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        )
        assert scratch_files[-1].exists()
        return materialized_df.filter("doc_id % 2 = 0")

    def failing_stage(spark, docs, data_dir):
        return docs.filter("raise_error('stopped') IS NULL")

    def select_ids(spark, docs, data_dir):
        return docs.select("doc_id")

    with pytest.raises(Exception, match="stopped"):
        build_corpus(
            spark,
            [("even", filter_even_ids), ("ids", failing_stage)],
            small_dir,
            str(tmp_path),
        )
    stages = [("even", filter_even_ids), ("ids", select_ids)]
    results = build_corpus(spark, stages, small_dir, str(tmp_path))

    ids = read_table(small_dir, "documents", "doc_id")
    even_ids = sorted(row for row in ids if row[0] % 2 == 0)
    assert sorted(spark.read.parquet(results[-1].path).collect()) == even_ids
    assert [stage[3:] for stage in results] == [
        (len(ids), len(even_ids)),
        (len(even_ids), len(even_ids)),
    ]
    assert build_corpus(spark, stages, small_dir, str(tmp_path)) == results
    assert [file.exists() for file in scratch_files] == [False]
    with pytest.raises(ValueError, match="was made from"):
        build_corpus(spark, stages[1:], small_dir, str(tmp_path))
