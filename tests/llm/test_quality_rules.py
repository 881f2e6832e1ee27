"""Test text statistics, boilerplate removal and verdicts against a reference implementation."""

import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm.quality_rules import QualityRules, clean_documents, evaluate_documents
from flagfall.llm.queries import run_quality_rules
from flagfall.llm.statistics import SYMBOLS, TextCounts
from flagfall.session import overridden
from tests.llm.support import (
    edge_case_documents,
    generate_text,
    read_table,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import collect_rows
from tests.support.running import NO_BROADCAST_SETTINGS

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
STRIP_CHARS_TABLE = str.maketrans("", "", string.whitespace + string.punctuation)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_verdicts(rows: list[tuple]) -> Counter:
    def normalize_lines(text: str | None) -> list[tuple]:
        lines = (text or "").split("\n")
        return [
            (normalized, line)
            for line in lines
            if (normalized := line.lower().translate(STRIP_CHARS_TABLE))
        ]

    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text)
        for normalized, _ in normalize_lines(text):
            texts_by_line[host, normalized].add(text)

    verdicts = Counter()
    for doc_id, text, host in rows:
        limit = min(100, max(5, len(texts_by_host[host]) / 100))
        removed = [
            line
            for normalized, line in normalize_lines(text)
            if len(texts_by_line[host, normalized]) > limit
        ]
        counts = reference_counts(text)
        n_removed = len(split_words(" ".join(removed)))
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        verdicts[
            doc_id,
            *counts,
            failed,
            not failed and 2 * n_removed <= counts[0],
            n_removed,
        ] += 1
    return verdicts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab#é\u00a0   \n\n\t\r\x0b\x1c", max_size=60), min_size=1, max_size=5
    )
)
def test_text_counts_match_reference(texts):
    counts = TextCounts(pa.array(["skipped", *texts])[1:])
    columns = [counts.n_words(), counts.word_chars(), counts.n_characters(SYMBOLS)]
    columns += [counts.n_dup_lines(), counts.n_repeat_words()]
    assert list(zip(*columns)) == [reference_counts(text) for text in texts]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_removes_boilerplate_lines_and_mostly_boilerplate_documents(spark, settings):
    menu = "Home | About Us"
    notice = generate_text(-1, 60)
    duplicate_text = generate_text(-2)
    cleaned_rows = [(n, generate_text(n), "a") for n in range(10, 16)]
    rows = [
        (n, f"{(menu, menu.upper())[n % 2]}\n{text}\n{notice}.", "a")
        for n, text, _ in cleaned_rows
    ]
    cleaned_rows += [
        (20, f"---\n\n{generate_text(20, 59)}", "a"),
        (None, generate_text(21), "a"),
        (None, generate_text(21), "a"),
    ]
    rows += [(n, f"{notice}\n{text}", host) for n, text, host in cleaned_rows[-3:]]
    unchanged_rows = [
        (n, f"{menu}\n{menu}\n{generate_text(n)}", None) for n in range(30, 35)
    ]
    unchanged_rows += [(n, duplicate_text, "a") for n in range(40, 60)] + [
        (10, generate_text(60, 50), "a")
    ]
    rejected_rows = [
        (70, f"{notice}\n{generate_text(70, 59)}", "a"),
        (71, generate_text(71, 49), "a"),
        (10, None, "a"),
    ]
    rejected_rows += [(72, "again and " * 40, "b")]

    input_rows = [(*row, -1) for row in rows + unchanged_rows + rejected_rows]
    docs_df = with_clashing_columns(table(spark, input_rows, DOCUMENTS_SCHEMA))
    with overridden(spark, settings):
        cleaned_df = clean_documents(docs_df)
        assert cleaned_df.dtypes == docs_df.dtypes
        actual = Counter(
            collect_rows(cleaned_df.select("doc_id", "text", "source", "n_chars"))
        )
    expected_cleaned = [(*row, len(row[1])) for row in cleaned_rows]
    assert actual == Counter(expected_cleaned + [(*row, -1) for row in unchanged_rows])


def test_line_limit_scales_with_host_size_within_bounds(spark):
    sizes_df = table(spark, zip([1, 500, 2000, 10**9]), "n long")
    limits_df = sizes_df.select(QualityRules().line_limit(sizes_df["n"]))
    assert collect_rows(limits_df) == [(5,), (5,), (20,), (100,)]


def test_edge_case_verdicts_match_reference(spark):
    rows = [
        (doc_id, text, None if doc_id == -2 else "a")
        for doc_id, text in edge_case_documents()
    ]
    verdicts = evaluate_documents(
        with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    ).collect()
    actual = Counter(
        (row.doc_id, *row[2:8], row.kept, row.n_removed_words) for row in verdicts
    )
    assert actual == reference_verdicts(rows)


def test_query_matches_reference(spark, large_dir):
    expected = reference_verdicts(
        read_table(large_dir, "documents", "doc_id", "text", "source")
    )
    assert any(verdict[-1] for verdict in expected)
    assert (
        Counter(
            collect_rows(run_quality_rules(spark, large_dir).drop("n_removed_lines"))
        )
        == expected
    )
