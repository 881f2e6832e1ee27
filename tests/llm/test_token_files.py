"""Test tokenization and the write/read round trip for flat token files."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from flagfall.llm.queries import run_token_files
from flagfall.llm.token_files import read_token_files, write_token_files
from flagfall.llm.tokenizing import Encoder, Vocabulary
from flagfall.session import overridden
from tests.llm.support import (
    documents,
    edge_case_documents,
    plain_ids,
    generate_text,
    read_table,
)
from tests.support.compare import collect_rows

WORD_VOCABULARY = Vocabulary.named("word_bpe_49k.json", 1)
BYTE_VOCABULARY = Vocabulary.named("byte_bpe_50k.json", 1)
FRAGMENTS = [
    *" \n\t\r.,'!-$;)\u00a0\u0085\u2003\u3000\u0301\x1c\x00éİΣß語ж🙂1",
    *(" ", " ", "a", "The", "word", "'s", "'ll", "<|endoftext|>"),
]


@cache
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    return Encoder(Path(vocabulary.path).read_text(encoding="utf-8"), vocabulary.end_id)


def encode(encoder: Encoder, texts: list[str]) -> list[tuple]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [tuple(ids[start:stop].tolist()) for start, stop in pairwise(offsets)]


@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY], ids=["words", "bytes"]
)
@settings(max_examples=300, deadline=None)
@example(["a\n\n<|endoftext|>\n\nb  ", "c\n", "d"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    assert encoder_of(vocabulary).by_word
    assert encode(encoder_of(vocabulary), texts) == [
        plain_ids(vocabulary, text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("flagfall.llm.tokenizing.REMEMBERED_WORDS", 50)
    for text in (generate_text(seed, 300) for seed in (1, 2, 1)):
        assert encode(encoder_of(BYTE_VOCABULARY), [text]) == [
            plain_ids(BYTE_VOCABULARY, text)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(BYTE_VOCABULARY.path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str(), 70_000)
    text = "One, two.\nThree"
    assert not encoder.by_word and encoder.dtype == "<u4"
    assert encode(encoder, [text]) == [(*tokenizer.encode(text).ids, 70_000)]


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = Encoder(
        Path(BYTE_VOCABULARY.path).read_text(encoding="utf-8"), 1, specials_as_text=True
    )
    assert 50256 not in encode(encoder, ["a <|endoftext|>"])[0]
    assert 50256 in encode(encoder_of(BYTE_VOCABULARY), ["a <|endoftext|>"])[0]


def test_edge_case_rows_round_trip_across_multiple_part_files(spark, tmp_path):
    rows = edge_case_documents() + [
        (doc_id, generate_text(doc_id)) for doc_id in range(200, 0, -1)
    ]
    output_dir = str(tmp_path / "with space")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        parts = sorted(
            write_token_files(
                documents(spark, rows), output_dir, WORD_VOCABULARY
            ).collect()
        )
    assert len(parts) > 4

    # Orphaned files from failed tasks are not in the manifest, so the reader must ignore them.
    Path(output_dir, "part-000000-lost.tokens").write_bytes(b"\x07\x00")
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, plain_ids(WORD_VOCABULARY, text)) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    start_offsets = list(accumulate((row.n_tokens for row in stored_rows), initial=0))
    assert [row.start for row in stored_rows] == start_offsets[:-1]

    # A training job can read the files using only NumPy and the manifest.
    part = parts[2]
    tokens = np.memmap(f"{output_dir}/{part.name}.tokens", part.dtype, "r")
    offsets = np.memmap(f"{output_dir}/{part.name}.offsets", "<u8", "r")
    assert tuple(tokens[offsets[1] : offsets[2]]) == actual[part.first_doc + 1][1]
    assert part.first_token == start_offsets[part.first_doc]


def test_empty_input_writes_empty_manifest_that_cannot_be_overwritten(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), WORD_VOCABULARY
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), WORD_VOCABULARY)


def test_query_reports_every_document(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_table(small_dir, "documents", "doc_id", "text")):
        ids = np.array(plain_ids(WORD_VOCABULARY, text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_rows(run_token_files(spark, small_dir))) == expected
