"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains numbered parts, each made up of three little-endian files:

- `<name>.tokens`: the concatenated token ids of its documents, unsigned 16- or 32-bit;
- `<name>.offsets`: document start offsets within the part plus the end offset, unsigned 64-bit;
- `<name>.docs`: the document ids, signed 64-bit.

The Parquet table `manifest` lists the parts. Its `first_doc` and `first_token` are prefix sums over
the earlier parts, so parts are written independently and still form one stream. Each task attempt
uses a unique file name and the manifest is written last, so orphaned files from a lost executor are
never read, and a folder without a manifest is incomplete.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.texts import to_binary_array, chunk_bounds, text_chunks, sanitize_text
from flagfall.llm.tokenizing import Encoder, Vocabulary, shared_encoder
from flagfall.session import shuffle_partitions
from flagfall.sources.files import (
    join_path,
    make_folder,
    list_matching_names,
    qualify_path,
)

_PART_SCHEMA = (
    "part int, name string, dtype string, n_docs long, n_without_id long, n_tokens long"
)
_MANIFEST_SCHEMA = f"{_PART_SCHEMA}, first_doc long, first_token long"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize all documents into `folder` in ascending `doc_id` order and return the manifest.

    A null or empty text is stored as just the end-of-document token. Rows with a null id sort
    first, and rows with duplicate ids are all kept, ordered by text hash. One part is written per
    non-empty shuffle partition. If the folder already has a manifest, it is left unchanged and
    `FileExistsError` is raised.
    """
    spark = docs.sparkSession
    manifest_path = join_path(folder, "manifest")
    if list_matching_names(spark, manifest_path):
        raise FileExistsError(manifest_path)
    make_folder(spark, folder)

    sort_keys = "doc_id", F.xxhash64("text")
    write_partition = partial(
        _write_part, qualify_path(spark, folder), shared_encoder(spark, vocabulary)
    )
    parts = sorted(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _PART_SCHEMA)
        .collect()
    )
    doc_offsets = accumulate((part.n_docs for part in parts), initial=0)
    token_offsets = accumulate((part.n_tokens for part in parts), initial=0)
    manifest_rows = [
        (*part, *offsets) for part, *offsets in zip(parts, doc_offsets, token_offsets)
    ]
    schema = spark.createDataFrame([], _MANIFEST_SCHEMA).schema
    table = pa.table(
        {name: [row[i] for row in manifest_rows] for i, name in enumerate(schema.names)}
    )
    spark.createDataFrame(table, schema).coalesce(1).write.parquet(manifest_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per part. A part's first `n_without_id` documents have no id."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(join_path(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest = read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    return manifest.mapInArrow(
        partial(_read_parts, qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def load_array(path: str, dtype: str) -> np.ndarray:
    """Load a part file as an array, memory-mapping local files and downloading remote ones."""
    with _open(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _open(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve_filesystem(path)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    return opener(resolved_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_part(
    folder: str, encoder: Callable[[], Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    filesystem, stem = _resolve_filesystem(f"{folder}/{name}")
    n_docs = n_without_id = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(filesystem.open_output_stream(f"{stem}.{suffix}"))
            for suffix in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            docs_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs += len(batch)
            n_without_id += batch["doc_id"].null_count
            for token_ids, chunk_offsets in map(
                encoder().encode, text_chunks(batch["text"])
            ):
                tokens_file.write(token_ids)
                offsets_file.write((n_tokens + chunk_offsets[1:]).astype("<u8"))
                n_tokens += len(token_ids)
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "name": [name],
            "dtype": [encoder().dtype],
            "n_docs": [n_docs],
            "n_without_id": [n_without_id],
            "n_tokens": [n_tokens],
        }
    )


def _read_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{part['name']}"
        with _open(f"{stem}.tokens") as tokens_file:
            yield from _read_part(part, stem, tokens_file)


def _read_part(
    part: dict, stem: str, tokens_file: pa.NativeFile
) -> Iterator[pa.RecordBatch]:
    """Stream token ids in chunks to avoid loading an entire remote part into memory."""
    bytes_per_token = np.dtype(part["dtype"]).itemsize
    offsets = load_array(f"{stem}.offsets", "<u8").view("<i8")
    doc_ids = load_array(f"{stem}.docs", "<i8")
    has_all_docs = len(doc_ids) == len(offsets) - 1 == part["n_docs"]
    if not has_all_docs or tokens_file.size() != bytes_per_token * offsets[-1]:
        raise OSError(
            f"the files of {stem} do not have the sizes that the manifest lists"
        )
    for start, stop in chunk_bounds(offsets):
        chunk_offsets = offsets[start : stop + 1]
        token_ids = np.frombuffer(
            tokens_file.read_buffer(
                bytes_per_token * (chunk_offsets[-1] - chunk_offsets[0])
            ),
            part["dtype"],
        )
        null_mask = np.arange(start, stop) < part["n_without_id"]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[start:stop], mask=null_mask),
                "start": part["first_token"] + chunk_offsets[:-1],
                "n_tokens": np.diff(chunk_offsets),
                "ids": to_binary_array(
                    token_ids.astype("<u4"), chunk_offsets - chunk_offsets[0]
                ).cast(pa.binary()),
            }
        )
