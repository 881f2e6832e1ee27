"""Test splitter selection by histogram refinement and the resulting shard assignment."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flagfall.llm.queries import run_sharding
from flagfall.llm.sharding import assign_shards, write_shards
from flagfall.llm.splitters import HIGHEST_KEY, LOWEST_KEY, find_splitters
from flagfall.sources.scratch import materialize
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    read_table,
    table,
)


def check_contiguous_shard_sizes(rows: list) -> dict[int, int]:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_splitters_balance_skewed_keys_with_exact_counts(spark):
    rng = random.Random(1)
    rows = [
        (10**15 + int(rng.expovariate(1e-4)), rng.randint(1, 9)) for _ in range(5000)
    ]
    rows += [(LOWEST_KEY, 1), (HIGHEST_KEY, 1)]
    splitters = find_splitters(
        materialize(table(spark, rows, "key long, weight long")), 7, 0.01
    )
    target_weight = sum(weight for _, weight in rows) / 7
    for partition, splitter in enumerate(splitters):
        weights_below = [weight for key, weight in rows if key < splitter.key]
        assert (splitter.rows_below, splitter.weight_below) == (
            len(weights_below),
            sum(weights_below),
        )
        assert (
            abs(splitter.weight_below - partition * target_weight)
            <= 0.005 * target_weight + 1
        )


def test_splits_duplicate_group_only_when_it_exceeds_tolerance(spark):
    rows = [(n, generate_text(n // 4 if n % 3 else -1, 10)) for n in range(6000)]
    sharded_rows = assign_shards(documents(spark, rows), 5).collect()
    sizes = check_contiguous_shard_sizes(sharded_rows)
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert all(
        abs(5 * size / sum(sizes.values()) - 1) <= 0.01 for size in sizes.values()
    )
    shard_count_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert [text for text, count in shard_count_by_text.items() if count > 1] == [
        generate_text(-1, 10)
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = documents(spark, edge_case_documents())
    sharded_df = assign_shards(docs_df, 3)
    assert sharded_df.columns == docs_df.columns
    rows = sharded_df.collect()
    assert set(check_contiguous_shard_sizes(rows)) <= {0, 1, 2}
    assert {(row.sort_key, row.key_range) for row in rows} == {("extra", "extra")}
    assert Counter((row.doc_id, row.text, row.size) for row in rows) == Counter(
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in edge_case_documents()
    )


def test_written_shards_are_sorted_by_the_given_key(spark, tmp_path):
    docs_df = table(
        spark, [(n * 37 % 600, "text") for n in range(600)], "doc_id long, text string"
    )
    write_shards(
        assign_shards(docs_df, 3, 0.0, F.col("doc_id")), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        stored_ids = [
            n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert stored_ids == list(range(200 * shard, 200 * shard + 200))


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_query_balances_bytes_with_one_exchange_and_no_python_udfs(
    spark, medium_dir, capsys
):
    result_df = run_sharding(spark, medium_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan

    texts = dict(read_table(medium_dir, "documents", "doc_id", "text"))
    rows = result_df.collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    sizes = check_contiguous_shard_sizes(rows)
    mean_shard_size = sum(sizes.values()) / 8
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sizes[shard] - mean_shard_size) <= max_doc_size for shard in range(8)
    )
