"""Pack similar documents into the same training sequence using a space-filling curve.

Each document's token counts are feature-hashed and projected to a low-dimensional point. Sorting by
the point's Hilbert index clusters similar documents, and the resulting token stream is split into
sequences. Each partition is assigned a whole number of sequences. Token count histograms locate the
documents at partition boundaries, so token IDs are shuffled only once.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.splitters import bracket_targets, partition_index
from flagfall.llm.texts import (
    apply_to_text,
    to_binary_array,
    chunk_bounds,
    sizes_to_offsets,
    to_byte_buffer,
    materialize_in_chunks,
)
from flagfall.llm.tokenizing import Encoder, Vocabulary, shared_encoder
from flagfall.session import shuffle_partitions

VECTOR_BITS = 10
DIMENSIONS = 5
BITS_PER_AXIS = 8

_TIE_BITS = 63 - DIMENSIONS * BITS_PER_AXIS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<offset: long, doc_id: long, start: long, length: long, doc_tokens: long>>"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per packed sequence: zero-based `sequence_id`, `n_tokens`, `ids`, `pieces`.

    `ids` holds little-endian unsigned 32-bit integers. Every sequence but the last has `length`
    tokens. The last is padded to `length` with `pad_id`, unless its own length is a power of two.
    Each piece records its `doc_id`, its `start` within that document's `doc_tokens` tokens, its
    `length` and its `offset` in the sequence.

    Null or empty text is packed as a single EOS token, and long documents span as many sequences
    as needed. Duplicate rows are preserved. Documents with the same Hilbert index are ordered by a
    hash of `doc_id`, which spreads heavily duplicated texts across tasks. The result is independent
    of input partitioning and the session's shuffle partition count.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    encoded = apply_to_text(
        partial(_encode, shared_encoder(spark, vocabulary)),
        "text",
        "curve long, weight long, ids binary",
    )
    key = F.shiftleft("encoded.curve", _TIE_BITS) + F.pmod(
        F.xxhash64("doc_id"), 2**_TIE_BITS
    )
    encoded_docs = materialize_in_chunks(
        docs.select(F.col("doc_id").cast("long"), encoded.alias("encoded")).select(
            "doc_id", key.alias("key"), "encoded.weight", "encoded.ids"
        ),
        "encoded",
        compression="zstd",
    )

    total_tokens = encoded_docs.agg(F.sum("weight")).first()[0] or 0
    n_tasks = shuffle_partitions(spark)
    starts = range(0, total_tokens, length * (total_tokens // (length * n_tasks) + 1))
    bounds = [bracket[0] for bracket in bracket_targets(encoded_docs, starts)]
    spans = pairwise([*starts, total_tokens])
    shares = [(bound.weight_below, *span) for bound, span in zip(bounds, spans)]

    # Replicate a document that crosses a partition boundary to every partition it overlaps.
    key, n_tokens = F.col("key"), F.col("n_tokens")
    partition_ids = F.sequence(
        F.greatest(partition_index(key - 1, bounds), F.lit(0)),
        partition_index(key, bounds),
    )
    padded_ids = F.rpad("ids", 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    needs_padding = (n_tokens < length) & (F.bit_count(n_tokens) > 1)
    return (
        encoded_docs.withColumn("share", F.explode(partition_ids))
        .repartitionById(max(len(shares), 1), "share")
        .sortWithinPartitions("key", "doc_id", "ids")
        .mapInArrow(partial(_pack_partition, shares, length), _SEQUENCE_SCHEMA)
        .withColumn("ids", F.when(needs_padding, padded_ids).otherwise(F.col("ids")))
    )


def project_to_grid(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Project documents onto an integer grid, returning one row of coordinates per dimension."""
    n_docs = len(offsets) - 1
    n_buckets = 2**VECTOR_BITS
    buckets = (ids * _GOLDEN_RATIO) >> np.uint32(32 - VECTOR_BITS)
    row_offsets = np.repeat(np.arange(n_docs) * n_buckets, np.diff(offsets))
    counts = np.bincount(row_offsets + buckets, minlength=n_docs * n_buckets).reshape(
        n_docs, n_buckets
    )
    # Square roots of the frequencies form a unit vector and keep common tokens from dominating.
    vectors = np.sqrt(counts / np.diff(offsets)[:, None])
    points = vectors @ np.random.RandomState(0).standard_normal((n_buckets, DIMENSIONS))
    return (
        ((np.tanh(points.T) + 1) / 2 * (2**BITS_PER_AXIS - 1)).round().astype(np.int64)
    )


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each column of `points` (Skilling, 2004)."""
    axes = points.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the index in Gray code.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> bit)) & 1)
    return index


def _encode(encoder: Callable[[], Encoder], texts: pa.Array) -> pa.Array:
    ids, offsets = encoder().encode(texts)
    hilbert_indices = hilbert_index(project_to_grid(ids, offsets), BITS_PER_AXIS)
    columns = [
        hilbert_indices,
        np.diff(offsets),
        to_binary_array(ids, offsets).cast(pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["curve", "weight", "ids"])


def _pack_partition(
    shares: list[tuple[int, int, int]], length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's sorted documents, buffering those in an incomplete sequence.

    `shares` holds three global token offsets per partition: the start of its first document, and
    the start and stop of its assigned range.
    """
    buffer = None
    for batch in batches:
        if buffer is None:
            buffer, (buffer_offset, cursor, stop) = (
                batch[:0],
                shares[batch["share"][0].as_py()],
            )
        for chunk_start, chunk_stop in chunk_bounds(to_byte_buffer(batch["ids"])[1]):
            docs = pa.concat_batches([buffer, batch[chunk_start:chunk_stop]])
            doc_offsets = buffer_offset + sizes_to_offsets(docs["weight"].to_numpy())
            emit_end = (
                stop if doc_offsets[-1] >= stop else doc_offsets[-1] // length * length
            )
            if emit_end > cursor:
                yield _build_sequence_batch(
                    docs, doc_offsets, np.r_[cursor:emit_end:length, emit_end], length
                )
                cursor = emit_end
            n_consumed = (
                len(docs)
                if cursor == stop
                else np.searchsorted(doc_offsets, cursor, "right") - 1
            )
            buffer = docs[n_consumed:]
            buffer_offset = doc_offsets[n_consumed]


def _build_sequence_batch(
    docs: pa.RecordBatch, doc_offsets: np.ndarray, seq_offsets: np.ndarray, length: int
) -> pa.RecordBatch:
    data, _ = to_byte_buffer(docs["ids"])
    tokens = data.view(f"<u{len(data) // (doc_offsets[-1] - doc_offsets[0])}")
    ids = tokens[
        seq_offsets[0] - doc_offsets[0] : seq_offsets[-1] - doc_offsets[0]
    ].astype("<u4")

    piece_offsets = np.union1d(
        doc_offsets.clip(seq_offsets[0], seq_offsets[-1]), seq_offsets
    )
    doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
    pieces = pa.record_batch(
        {
            "offset": piece_offsets[:-1] % length,
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": docs["weight"].take(doc_indices),
        }
    )
    list_offsets = np.searchsorted(piece_offsets, seq_offsets).astype(np.int32)
    return pa.record_batch(
        {
            "sequence_id": seq_offsets[:-1] // length,
            "n_tokens": np.diff(seq_offsets),
            "ids": to_binary_array(ids, seq_offsets - seq_offsets[0]).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(list_offsets, pieces.to_struct_array()),
        }
    )
