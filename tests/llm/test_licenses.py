"""Tests for license scanning. The copyright holders are fictional."""

import textwrap
from collections import Counter

from flagfall.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    known_licenses,
)
from flagfall.llm.licenses import scan_licenses
from flagfall.llm.queries import run_license_scan
from flagfall.session import overridden
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    read_table,
    table,
)
from tests.support.running import NO_BROADCAST_SETTINGS


def scan(spark, texts) -> list[tuple]:
    rows = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    return [(row.license, row.scope) for row in rows]


def as_comment(text: str, width: int) -> str:
    return textwrap.indent(textwrap.fill(text, width), " * ").replace("\n", "\r\n")


def test_each_known_text_matches_only_its_own_license(spark):
    names, texts = zip(*known_licenses())
    rows = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [(row.license, row.scope) for row in rows] == [
        (name, "document") for name in names
    ]
    assert all(len(row.licenses) == 1 for row in rows)


def test_matching_ignores_layout_spelling_and_copyright_lines_but_not_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    apache = LICENSE_TEXTS["Apache-2.0"]
    bulleted = (
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("HOLDER OR", "OWNER OR")
    )
    titled = f"The MIT Licence (MIT)\n\nCopyright (c) 2031 Ada Example\n{mit.upper()}"
    respelled = mit.replace("sublicense", "sub-licence").replace(" and ", " & ")
    header = as_comment(apache.replace("http", "https"), 70)
    expected = {
        titled: ("MIT", "document"),
        as_comment(respelled, 24): ("MIT", "document"),
        f"© 1999 Example Ltd\nAll rights reserved.\n{bulleted}": (
            "BSD-3-Clause",
            "document",
        ),
        f"/*\r\n{header}\r\n */\r\n\r\nint x;": ("Apache-2.0", "paragraph"),
        f"{generate_text(1)}\n// SPDX-License-Identifier: MPL-2.0\n{generate_text(2)}": (
            "MPL-2.0",
            "line",
        ),
        f"{generate_text(1)}\nall rights RESERVED": (ALL_RIGHTS_RESERVED, "line"),
        mit.replace("free of charge", "for a fee"): (None, None),
        f"{mit}The Software shall be used for good.": (None, None),
        "This is not released under the MIT License.": (None, None),
        "Copyright 2031 Ada Example": (None, None),
    }
    assert scan(spark, expected) == list(expected.values())


def test_edge_case_rows_with_custom_catalog_and_broadcast_disabled(spark):
    entries = [
        ("B", "the same row twice"),
        ("A", "The same row, twice!"),
        ("A", "thesamerowtwice"),
    ]
    entries += [("C", "new"), (None, "one"), ("D", None), ("E", "--")]
    catalog = table(spark, entries, "license string, text string")
    with overridden(spark, NO_BROADCAST_SETTINGS):
        rows = scan_licenses(documents(spark, edge_case_documents()), catalog).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        n for n, _ in edge_case_documents()
    )
    assert sorted(tuple(row) for row in rows if row.licenses) == [
        (-1, "C", "line", ["C"]),
        (9001, "A", "document", ["A", "B"]),
        (9001, "A", "document", ["A", "B"]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []


def test_query_finds_all_license_notices_in_corpus(spark, medium_dir):
    notices = {
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    expected = {
        doc_id: sorted({notices[line] for line in text.split("\n") if line in notices})
        for doc_id, text in read_table(medium_dir, "documents", "doc_id", "text")
    }
    rows = run_license_scan(spark, medium_dir).collect()
    assert {row.doc_id: row.licenses for row in rows} == expected
