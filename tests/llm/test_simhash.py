"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flagfall.llm.queries import run_simhash_groups
from flagfall.llm.simhash import (
    drop_near_duplicates,
    embed_fingerprint,
    grid_masks,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from flagfall.session import overridden
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    read_table,
    table,
    split_words,
)
from tests.support.compare import collect_rows
from tests.support.running import NO_BROADCAST_SETTINGS


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def brute_force_edges(fingerprints, max_bits: int) -> set[tuple]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits}


def reference_groups(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = [bits for _, bits in fingerprints]
    components = reference_components(nodes, brute_force_edges(nodes, 4))

    def get_min_doc_id(bits: int) -> int | None:
        return min(
            {n for n, other in fingerprints if other in components[bits]} - {None},
            default=None,
        )

    return Counter(
        (doc_id, bits, get_min_doc_id(bits)) for doc_id, bits in fingerprints
    )


def near_duplicate_documents() -> list[tuple]:
    return [
        (n, f"{generate_text(n % 5, 1500)} {generate_text(n, n // 3).upper()}")
        for n in range(60)
    ]


@pytest.mark.parametrize("n_points", [10, 10**8, 10**11])
def test_any_four_segments_are_masked_out_by_at_least_one_grid(n_points):
    masks = np.array(grid_masks(n_points, 4))
    for segments in combinations(range(32), 4):
        assert (
            masks & signed(sum(3 << 2 * segment for segment in segments)) == 0
        ).any()


def test_embedding_distance_equals_l1_distance_of_segment_bit_counts(spark):
    rng = random.Random(2)
    pairs = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(200)]
    pairs_df = table(spark, [map(signed, pair) for pair in pairs], "a long, b long")
    actual = pairs_df.select(
        F.bit_count(
            embed_fingerprint(F.col("a")).bitwiseXOR(embed_fingerprint(F.col("b")))
        )
    ).collect()
    for (a, b), (distance,) in zip(pairs, actual):
        deltas = (
            (a >> shift & 3).bit_count() - (b >> shift & 3).bit_count()
            for shift in range(0, 64, 2)
        )
        assert distance == sum(map(abs, deltas)) <= (a ^ b).bit_count()


@pytest.mark.parametrize("max_bits, block_size", [(4, 1024), (4, 5), (2, 3)])
def test_spanning_edges_match_brute_force_components(spark, max_bits, block_size):
    rng, fingerprints = random.Random(max_bits), set()
    for _ in range(25):
        cluster = [rng.getrandbits(64)]
        for _ in range(40):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            cluster.append(rng.choice(cluster[:8]) ^ flip_mask)
        fingerprints.update(map(signed, cluster))
    # Equal segment bit counts make these collide in every grid, though not all are near-duplicates.
    fingerprints.update(
        0x5555555555555555 ^ 3 * (rng.getrandbits(20) & 0x55555) for _ in range(40)
    )

    nodes_df = table(spark, zip(fingerprints), "node long")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        edges = collect_rows(find_spanning_edges(nodes_df, max_bits, block_size))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges(fingerprints, max_bits)
    )


def test_groups_edge_cases_and_hot_key_without_broadcast_joins(spark):
    rows = (
        edge_case_documents()
        + near_duplicate_documents()
        + [(n, "copied often") for n in range(100, 150)]
    )
    with overridden(spark, NO_BROADCAST_SETTINGS):
        groups = find_near_duplicate_groups(documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == reference_groups(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (7, long_text),
        (3, f"{long_text} again"),
        (None, long_text),
        (None, "no id"),
        (8, ""),
    ]
    rows += [
        (5, "twice over"),
        (5, "twice over"),
        (6, "Twice  OVER"),
        (6, "shared id"),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[index] for index in (1, 3, 4, 5, 8)]
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )


def test_query_matches_brute_force(spark, medium_dir):
    expected = reference_groups(read_table(medium_dir, "documents", "doc_id", "text"))
    assert len({bits for _, bits, _ in expected}) > len(
        {component_id for *_, component_id in expected}
    )
    assert sorted(collect_rows(run_simhash_groups(spark, medium_dir))) == sorted(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )
