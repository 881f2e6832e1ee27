"""Near-duplicate detection with 64-bit SimHash fingerprints.

Each distinct fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Candidate pairs are found with a grid range join and
then verified against the exact Hamming distance.

In 32 dimensions a cell has too many neighbors to enumerate. However, points within distance `d`
differ on at most `d` axes, so the join uses several unit grids, each ignoring `d` groups of axes,
and every such pair shares a cell in at least one grid. Oversized cells are split into tiles of
bounded size, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flagfall.llm.decisions import only, text_digest, exclude_documents
from flagfall.llm.splitters import constant_array
from flagfall.llm.texts import (
    apply_to_text,
    sizes_to_offsets,
    to_byte_buffer,
    split_words,
    materialize_in_chunks,
)
from flagfall.operators.components import connected_components, min_component_labels
from flagfall.operators.skew import lookup_join
from flagfall.sources.scratch import materialize_as_parquet

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
SEGMENTS = 32
BLOCK_SIZE = 1024

_LOW_BITS_MASK = 0x5555555555555555
_SHINGLE_BATCH_SIZE = 2**16
# Probability that two random segments have equal popcounts, and a row's shuffle cost in comparisons.
_EQUAL_COUNTS, _ROW_COST = 3 / 8, 200


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_to_text(partial(_compute_fingerprints, shingle_words), text, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `digest`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints within Hamming distance `max_bits` share an edge, and each connected component is a
    group. `component_id` is the group's smallest `doc_id`, null only if all its IDs are null.
    `is_first` marks that document, with ties broken by the lowest digest. Texts with no words all
    have the same fingerprint and therefore belong to the same group.
    """
    fingerprints = materialize_in_chunks(
        docs.select(
            "doc_id", text_digest(), fingerprint("text", shingle_words).alias("node")
        ),
        "fingerprints",
    )
    nodes = materialize_as_parquet(
        fingerprints.select("node").distinct(), "different-fingerprints"
    )
    edges = materialize_as_parquet(
        find_spanning_edges(nodes, max_bits, block_size), "links"
    )
    members = lookup_join(fingerprints, connected_components(edges), ["node"], "doc_id")
    members = members.withColumn("component", F.coalesce("component", "node"))
    members = materialize_as_parquet(members, "members")

    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    representatives = (
        members.groupBy("component")
        .agg(first_doc["doc_id"], first_doc["digest"], F.count("*"))
        .toDF("component", "first_id", "first_digest", "n_members")
        .filter(F.col("n_members") > 1)
        .drop("n_members")
    )
    first_id = F.coalesce("first_id", "doc_id")
    first_digest = F.coalesce("first_digest", "digest")
    return lookup_join(
        members,
        materialize_as_parquet(representatives, "firsts"),
        ["component"],
        "doc_id",
    ).select(
        "doc_id",
        "digest",
        F.col("node").alias("fingerprint"),
        first_id.alias("component_id"),
        (F.equal_null("doc_id", first_id) & (F.col("digest") == first_digest)).alias(
            "is_first"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row for the first document of each group, preserving all columns."""
    duplicates = materialize_as_parquet(
        find_near_duplicate_groups(docs, shingle_words, max_bits)
        .groupBy("doc_id", "digest", "is_first")
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1)),
        "surplus",
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_representatives = duplicates.filter("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(docs, repeated_representatives).dropDuplicates(["doc_id", "text"])
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_bits: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges with the same connectivity as all pairs within Hamming distance `max_bits`.

    `fingerprints` must be a materialized single-column DataFrame of distinct values. A cell with
    more than `block_size` fingerprints is hashed into blocks, and each pair of blocks forms a tile
    that is compared within one task.
    """
    node = F.col("node")
    n_blocks = F.coalesce("blocks", F.lit(1))
    masks = constant_array(grid_masks(fingerprints.count(), max_bits), "long")
    cells = (
        fingerprints.toDF("node")
        .select(node, F.explode(masks).alias("axes"))
        .select(
            node,
            F.xxhash64("axes", embed_fingerprint(node).bitwiseAND(F.col("axes"))).alias(
                "cell"
            ),
        )
    )
    oversized_cells = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    oversized_cells = materialize_as_parquet(
        oversized_cells.filter(n_blocks > 1), "crowded-cells"
    )

    block = F.pmod(F.hash(node), n_blocks)
    other_block = F.col("other")
    tile = F.xxhash64(
        "cell", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        lookup_join(cells, oversized_cells, ["cell"], "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .filter((block != other_block) | (n_blocks == 1))
        .select(tile.alias("tile"), node)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("point", embed_fingerprint(node))
        .mapInArrow(partial(_link_tiles, max_bits), "node long, linked_to long")
    )


def embed_fingerprint(bits: Column) -> Column:
    """Replace each two-bit segment with the unary encoding of its popcount.

    The Manhattan distance between two embedded points is the popcount of their XOR.
    """
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(n_points: int, max_bits: int) -> list[int]:
    """Return one bitmask per grid that extracts the cell key from an embedded point.

    More axis groups produce more grids with sparser cells. Every group count finds all matching
    pairs, so the one with the lowest estimated cost for `n_points` is used.
    """
    if not 0 <= max_bits <= SEGMENTS - 2:
        raise ValueError(f"max_bits must lie between 0 and {SEGMENTS - 2}")

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * _EQUAL_COUNTS ** (
            SEGMENTS * (n_groups - max_bits) / n_groups
        )
        return comb(n_groups, max_bits) * (_ROW_COST + points_per_cell / 2)

    n_groups = min(range(max_bits + 2, SEGMENTS + 1), key=estimate_cost)
    masks = [
        sum(3 << 2 * axis for axis in range(SEGMENTS) if axis % n_groups not in ignored)
        for ignored in combinations(range(n_groups), max_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_to_doc = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = to_byte_buffer(words)
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))

    doc_offsets = sizes_to_offsets(np.bincount(word_to_doc, minlength=len(texts)))
    index = np.arange(len(word_to_doc))
    doc_end = doc_offsets[word_to_doc + 1]
    shingle_starts = np.flatnonzero(
        (index + shingle_words <= doc_end) | (index == doc_offsets[word_to_doc])
    )
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_offset in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts = shingle_starts[batch_offset : batch_offset + _SHINGLE_BATCH_SIZE]
        end_offsets = offsets[np.minimum(starts + shingle_words, doc_end[starts])] - 1
        spans = zip(offsets[starts].tolist(), end_offsets.tolist())
        hashes = np.array(
            [xxh64_intdigest(joined_words[a:b], HASH_SEED) for a, b in spans], np.uint64
        )
        doc_indices, doc_starts = np.unique(word_to_doc[starts], return_index=True)
        # A batch's counts fit in 32 bits, so each 64-bit sum counts two bit positions at once.
        for bit in range(32):
            sums = np.add.reduceat((hashes >> bit) & (2**32 + 1), doc_starts)
            bit_counts[doc_indices, bit::32] += (
                sums.astype("<u8").view("<u4").reshape(-1, 2)
            )
    majority = (
        2 * bit_counts
        > np.bincount(word_to_doc[shingle_starts], minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _link_tiles(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by tile, buffering each batch's last tile until it is complete."""
    pending = np.empty((3, 0), np.uint64)
    for batch in batches:
        rows = np.hstack(
            [pending, [column.to_numpy().view(np.uint64) for column in batch.columns]]
        )
        complete, pending = np.hsplit(rows, [np.argmax(rows[0] == rows[0, -1])])
        yield _spanning_forest(*complete, max_bits)
    yield _spanning_forest(*pending, max_bits)


def _spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, points: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    indices = np.arange(len(tiles))
    roots, left, gap = indices, indices, 0
    while left.size:
        gap += 1
        left = left[left + gap < len(tiles)]
        left = left[tiles[left] == tiles[left + gap]]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + gap]) <= max_bits
        ]
        candidates = candidates[roots[candidates] != roots[candidates + gap]]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_bits
        ]
        if matches.size:
            roots = min_component_labels(
                len(tiles), roots[np.stack([matches, matches + gap])]
            )[roots]
    edges = np.unique(
        np.stack([fingerprints, fingerprints[roots]])[:, roots != indices], axis=1
    )
    node, linked_to = (
        np.ascontiguousarray(endpoints).view(np.int64) for endpoints in edges
    )
    return pa.record_batch({"node": node, "linked_to": linked_to})
