"""Tests for the corpus pipeline, using synthetic documents with injected defects."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from flagfall.llm.tables import SCHEMAS
from flagfall.sources.scratch import materialize_as_parquet
from tests.llm.support import (
    edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)


def write_folder(spark, folder, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        df = table(spark, tables.get(name, []), SCHEMAS[name])
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_its_target_defect(spark, tmp_path):
    item = generate_text(7000, 30)
    footer = "Subscribe to our newsletter!"
    original = generate_text(7001, 3000)
    clean = [(n, f"{generate_text(n)}\n{footer}") for n in range(60)] + [
        (60, original),
        (None, generate_text(61)),
    ]
    low_quality = [(n, generate_text(n).replace(" ", "$$$ ")) for n in range(100, 120)]
    duplicates = [(200, original), (201, f"{original} more"), clean[0]]
    contaminated = [(300, f"{generate_text(300)} {item.upper()} {generate_text(301)}")]
    rows = clean + low_quality + duplicates + contaminated + edge_case_documents()
    labels = [(n, 1) for n in range(30)] + [(n, 0) for n in range(100, 112)]
    folder = write_folder(spark, tmp_path, labels=labels, benchmark=[(1, item)])

    docs = with_clashing_columns(table(spark, rows, SCHEMAS["documents"]))
    expected_ids = Counter(n for n, _ in rows)
    expected_dtypes = docs.dtypes
    *filters, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), bad_rows in zip(
        filters,
        [edge_case_documents(), low_quality, duplicates, contaminated],
        strict=True,
    ):
        docs = materialize_as_parquet(stage(spark, docs, folder), name)
        output_rows = docs.collect()
        expected_ids -= Counter(n for n, _ in bad_rows)
        assert Counter(row.doc_id for row in output_rows) == expected_ids, name
        assert docs.dtypes == expected_dtypes and not any(
            footer in row.text for row in output_rows
        )

    pieces = packing_stage(spark, docs, folder).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == expected_ids


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path)).collect() == []


def test_build_writes_same_sequences_as_run(
    spark, small_dir, tmp_path, stored_purposes
):
    pieces = corpus_pipeline.run(spark, small_dir).drop("ids_crc32")
    *_, packing_result = corpus_pipeline.build(spark, small_dir, str(tmp_path))
    assert stored_purposes() == ["packing"]

    sequences = spark.read.parquet(packing_result.path)
    stored_pieces = sequences.selectExpr("sequence_id", "inline(pieces)").select(
        *pieces.columns
    )
    assert packing_result.rows_out > 1 and sorted(stored_pieces.collect()) == sorted(
        pieces.collect()
    )
    assert len(sequences.filter("sequence_id = 0").first().ids) == 4 * 2048
