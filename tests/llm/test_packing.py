"""Tests for sequence packing in Hilbert curve order."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from flagfall.llm.packing import hilbert_index, pack_documents
from flagfall.llm.queries import run_packing
from flagfall.llm.tokenizing import Vocabulary
from flagfall.session import overridden
from tests.llm.support import (
    documents,
    edge_case_documents,
    plain_ids,
    generate_text,
    read_table,
)

BYTE_VOCABULARY = Vocabulary.named("byte_bpe_50k.json", 1)


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    duplicates = [
        (doc_id, "a third of all rows are copies") for doc_id in range(100, 150)
    ]
    rows = (
        edge_case_documents()
        + duplicates
        + [(doc_id, generate_text(doc_id)) for doc_id in range(100)]
    )
    sequences = sorted(
        pack_documents(
            documents(spark, rows), BYTE_VOCABULARY, 1000, pad_id=7
        ).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(row.n_tokens == 1000 for row in sequences[:-1])

    unpacked, current_tokens = Counter(), []
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        offset = 0
        for piece in row.pieces:
            assert (piece.offset, piece.start) == (offset, len(current_tokens))
            offset += piece.length
            current_tokens += token_ids[piece.offset : offset]
            if len(current_tokens) == piece.doc_tokens:
                unpacked[piece.doc_id, tuple(current_tokens)] += 1
                current_tokens = []
        assert offset == row.n_tokens and token_ids[offset:] == [7] * (1000 - offset)
    assert unpacked == Counter(
        (doc_id, plain_ids(BYTE_VOCABULARY, text)) for doc_id, text in rows
    )

    with overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        repacked = pack_documents(
            documents(spark, rows[::-1]), BYTE_VOCABULARY, 1000, pad_id=7
        ).collect()
    assert sorted(repacked) == sequences


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    [sequence] = pack_documents(
        documents(spark, [(1, "a b c")]), BYTE_VOCABULARY, 16
    ).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (4, 16)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), BYTE_VOCABULARY).collect() == []


def test_query_packs_every_token_once_and_clusters_by_language(spark, medium_dir):
    docs = read_table(medium_dir, "documents", "doc_id", "text", "lang")
    pieces = run_packing(spark, medium_dir).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    tokens_by_doc = {
        doc_id: np.array(plain_ids(BYTE_VOCABULARY, text), "<u4")
        for doc_id, text, _ in docs
    }
    packed_counts, position = defaultdict(int), 0
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.offset + piece.length <= 2048
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }

    lang_by_doc = {doc_id: lang for doc_id, _, lang in docs}
    lang_changes = sum(
        lang_by_doc[prev] != lang_by_doc[curr] for prev, curr in pairwise(packed_counts)
    )
    baseline_lang_changes = sum(
        prev != curr for prev, curr in pairwise(lang_by_doc.values())
    )
    assert lang_changes < baseline_lang_changes / 3
