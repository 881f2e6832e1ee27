"""Tests for fuzzy matching, checked against the full edit distance matrix per item and document."""

import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from flagfall.llm.decontamination import (
    find_best_match_end,
    drop_contaminated,
    find_contamination,
)
from flagfall.llm.queries import run_decontamination
from tests.llm.support import (
    documents,
    is_single_pass,
    edge_case_documents,
    generate_text,
    read_table,
    table,
)
from tests.support.compare import collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(st.lists(st.integers(0, 3), min_size=1), st.lists(st.integers(0, 4)))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_edit_distance(pattern, text)


def test_finds_exactly_the_items_within_max_edit_distance(spark):
    rng, alphabet = random.Random(4), list("abcdefgh")
    items = [
        rng.choices(alphabet, k=length) for length in (4, 5, 9, 10, 14, 20, 33, 80)
    ]
    texts = []
    for _ in range(150):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, len(passage) // 3)):
            position = rng.randrange(len(passage))
            inserted = rng.choices([*alphabet, "z"], k=rng.randint(0, 1))
            passage[position : position + rng.randint(0, 1)] = inserted
        prefix, suffix = (rng.choices(alphabet, k=rng.choice([0, 1, 25])) for _ in "ba")
        texts.append(prefix + passage + suffix)

    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches = find_contamination(docs, benchmark, block_bytes=200).collect()
    assert sorted((row.doc_id, row.item_id, row.distance) for row in matches) == [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)[0]) <= len(item) // 5
    ]
    for row in matches:
        passage = texts[row.doc_id][row.first_word : row.first_word + row.n_words]
        assert reference_edit_distance(items[row.item_id], passage) == (
            row.distance,
            row.n_words,
        )

    clean_ids = sorted(set(range(len(texts))) - {row.doc_id for row in matches})
    clean_df = drop_contaminated(docs, benchmark, block_bytes=200)
    assert clean_ids and sorted(row.doc_id for row in clean_df.collect()) == clean_ids
    assert is_single_pass(clean_df)


def test_handles_edge_case_items_and_documents(spark):
    question = "Which river flows through the invented town of Ébène?"
    cjk_question = "这条河流经哪个虚构的城镇"
    items = [
        (1, question),
        (1, question),
        (None, cjk_question),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    contaminated = [
        (10, "Quiz:\nWHICH river ﬂows—through the invented\ttown of E\u0301bène"),
        (
            None,
            f"{generate_text(1, 500_000)} which river runs through the invented town of ébène",
        ),
        (12, f"问题{cjk_question}吗"),
        (12, f"问题{cjk_question}吗"),
    ]
    partial_matches = [
        (10, "Which river flows through"),
        (13, "the invented town of Ébène?"),
    ]
    docs = documents(spark, contaminated + partial_matches + edge_case_documents())
    benchmark = table(spark, items, ITEMS_SCHEMA)
    matches_df = find_contamination(docs, benchmark)
    assert Counter(
        collect_rows(matches_df.select("doc_id", "item_id", "distance", "first_word"))
    ) == {
        (10, 1, 0, 1): 1,
        (None, 1, 1, 500_000): 1,
        (12, None, 0, 2): 2,
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert Counter(collect_rows(clean_df.select("doc_id", "text"))) == Counter(
        partial_matches + edge_case_documents()
    )


def test_empty_benchmark_or_corpus_returns_no_matches(spark):
    rows = [(1, generate_text(1))]
    assert find_contamination(
        documents(spark, rows), table(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), table(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()


def test_query_finds_exact_matches_and_reports_correct_distances(spark, medium_dir):
    def read_normalised_texts(table_name: str, id_col: str) -> dict:
        rows = read_table(medium_dir, table_name, id_col, "text")
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower())) for row_id, text in rows
        }

    texts = read_normalised_texts("documents", "doc_id")
    items = read_normalised_texts("benchmark", "item_id")
    exact_matches = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    matches = run_decontamination(spark, medium_dir).collect()
    assert exact_matches and exact_matches <= {
        (row.doc_id, row.item_id) for row in matches
    }
    for row in matches:
        assert (
            reference_edit_distance(
                items[row.item_id].split(), texts[row.doc_id].split()
            )[0]
            == row.distance
        )
