"""Test sweep-based URL rule matching against brute-force evaluation of every rule on every URL."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb

from flagfall.definitions import get_sql_definition
from flagfall.llm.queries import run_url_filter
from flagfall.llm.url_filter import apply_url_rules
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import assert_same_table, collect_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def collect_url_verdicts(spark, pages, rules, **options) -> list[tuple]:
    input_dfs = table(spark, pages, PAGES), table(spark, rules, RULES)
    return collect_rows(
        apply_url_rules(*map(with_clashing_columns, input_dfs), **options)
    )


def test_matches_hosts_and_paths_and_breaks_ties(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.NET", "/en/", "allow"),
        ("shop.test", None, "block"),
        ("shop.test", "", "allow"),
        ("a.org", "/x", "allow"),
        ("org", "/x/y", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
    ]
    expected = {
        "https://M.example.net/en/1?x=/de/": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/#top": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "review"),
        "http://internet/": ("internet", "/", None, "review"),
        "http://net.com/to/http://b.net/": (
            "net.com",
            "/to/http://b.net/",
            None,
            "review",
        ),
        "http://É.shop.test": ("É.shop.test", "", "shop.test", "block"),
        "ftp://a.org/x/y": ("a.org", "/x/y", "a.org/x", "allow"),
        "example.net/en/": ("", "", None, "review"),
        "": ("", "", None, "review"),
        None: ("", "", None, "review"),
        "http://b.net/"
        + "x" * 200_000: ("b.net", "/" + "x" * 200_000, "net/", "block"),
    }
    actual = collect_url_verdicts(spark, enumerate(expected), rules, default="review")
    assert len(actual) == len(expected)
    assert {row[1]: row[2:] for row in actual} == expected


def test_handles_nested_rules_skewed_urls_and_duplicate_rows(spark):
    rng = random.Random(3)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xy/.", k=rng.randint(0, 4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [
        (n, f"http://{generate_host()}{generate_path()}" if n % 3 else "http://b.a/x")
        for n in range(3000)
    ]
    pages += [*pages[:50], *((None, url) for _, url in pages[:50])]

    def match_brute_force(page_id, url):
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=("allow", None))
        return page_id, url, host, path, rule, verdict

    assert Counter(collect_url_verdicts(spark, pages, rules)) == Counter(
        match_brute_force(*page) for page in pages
    )


def test_handles_empty_pages_or_rules(spark):
    assert collect_url_verdicts(spark, [], [("net", "/", "block")]) == []
    assert collect_url_verdicts(spark, [(1, "x://a/b")], []) == [
        (1, "x://a/b", "a", "/b", None, "allow")
    ]


def test_query_matches_sql_definition(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(medium_dir, "pages.parquet"))).create_view(
            "pages"
        )
        expected = connection.sql(get_sql_definition(run_url_filter)).to_arrow_table()
    assert_same_table(run_url_filter(spark, medium_dir), expected)
